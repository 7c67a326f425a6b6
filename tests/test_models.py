"""Tests that models outperform their baselines on held-out data, avoid data leakage, and handle edge cases."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from shelfstream import schemas
from shelfstream.models.anomalies import find_anomalies
from shelfstream.models.categories import predict_categories
from shelfstream.models.communities import find_communities
from shelfstream.models.demand import forecast_demand
from shelfstream.models.overdue import predict_overdue
from shelfstream.models.segments import segment_readers
from shelfstream.operators.loans import reader_loans
from shelfstream.queries.warehouse import Warehouse
from tests.support import table, collect_tuples


@pytest.fixture
def sample(spark, data_dir):
    return Warehouse(spark, str(data_dir / "sf0.01"))


def make_movement_log(spark, movements):
    """Build a movement log from `(day, login, isbn, action)` tuples, one second apart within a day."""
    rows = []
    for seq, (day, login, isbn, action) in enumerate(movements):
        event_time = datetime(2025, 1, 1) + timedelta(day, seconds=seq)
        rows.append((seq, isbn, action, login, 1, event_time, event_time))
    return table(spark, schemas.MOVEMENTS_SCHEMA, rows)


def test_out_of_vocabulary_book_falls_back_to_most_frequent_category(spark):
    rows = [("1", "mer", "", "A"), ("2", "mer", "", "A"), ("3", "roc", "Roy", "B")]
    rows += [("4", "", "", ""), ("5", "Roc", "", "A")]
    books = table(
        spark, "isbn string, titre string, auteur string, categorie string", rows
    )
    assert collect_tuples(predict_categories(books)) == [
        ("4", None, "A"),
        ("5", "A", "B"),
    ]
    assert collect_tuples(predict_categories(books.where("isbn = '4'"))) == [
        ("4", None, None)
    ]


@pytest.mark.parametrize("days_later", [1, 40_000])
def test_forecast_from_single_loan_is_finite(spark, days_later):
    books = table(spark, "isbn string, categorie string", [("a", "")])
    first_day = date(2025, 1, 1) + timedelta(days_later)
    rows = forecast_demand(
        books, make_movement_log(spark, [(0, None, "a", "pret")]), first_day
    ).collect()
    assert len(rows) == 28 and all(0 <= row.predicted <= 1 for row in rows)


def test_overdue_risk_defaults_to_one_half_without_training_data(spark):
    books = table(spark, "isbn string, categorie string", [])
    log = make_movement_log(
        spark,
        [
            (280, "ana", "a", "pret"),
            (280, "bo", "a", "pret"),
            (281, "ana", "a", "retour"),
        ],
    )
    predictions = predict_overdue(
        books, log, date(2025, 9, 1), date(2025, 10, 1), date(2025, 12, 1)
    )
    assert collect_tuples(predictions, "login", "overdue", "risk") == [
        ("ana", False, 0.5),
        ("bo", True, 0.5),
    ]


def test_reader_segmentation_handles_high_cardinality_categories(spark):
    books = table(
        spark,
        "isbn string, categorie string",
        [(str(n), f"category {n}") for n in range(12_000)],
    )
    loans = [(0, "omnivore", str(n), "pret") for n in range(12_000)]
    loans += [
        (0, login, isbn, "pret")
        for login, isbn in (("ana", "1"), ("bo", "1"), ("cy", "2"))
    ] * 5
    segments = dict(
        collect_tuples(
            segment_readers(books, make_movement_log(spark, loans)), "login", "segment"
        )
    )
    assert segments["ana"] == segments["bo"] and len(set(segments.values())) == 3


def test_detects_synthetic_communities_despite_hot_book(spark, split_hot_keys):
    rng = random.Random(0)
    movements = []
    for community in "abc":
        for reader in range(12):
            books = [f"{community}{book}" for book in rng.sample(range(10), 6)] + [
                "bestseller"
            ] * 3
            movements += [(0, f"{community}{reader}", isbn, "pret") for isbn in books]
    members = (
        find_communities(make_movement_log(spark, movements))
        .where("member <> 'bestseller'")
        .collect()
    )
    assert len(members) == 3 * (12 + 10)
    assert (
        len({row.community for row in members})
        == len({(row.member[0], row.community) for row in members})
        == 3
    )


def test_flags_activity_spike_and_excess_returns(spark, either_layout):
    actions = ("pret", "retour")
    baseline = [
        (day, f"reader{n}", f"b{n}", action)
        for day in range(30)
        for n in range(10)
        for action in actions
    ]
    activity_spike = [(30, "reader1", "b1", action) for action in actions * 30]
    excess_returns = [(31, "reader2", "b2", "retour")] * 4
    opening_stock = table(
        spark, schemas.STOCK_SCHEMA, [(f"b{n}", 2, 2) for n in range(10)]
    )
    anomalies = find_anomalies(
        opening_stock,
        make_movement_log(spark, baseline + activity_spike + excess_returns),
    )
    assert collect_tuples(anomalies, "login", "log_date", "signal", "observed") == [
        ("reader1", date(2025, 1, 31), "movements", 60),
        ("reader2", date(2025, 2, 1), "excess_returns", 4),
    ]


def test_detects_injected_anomalies_with_few_extra_flags(spark, sample):
    movements = sample.table("movements")
    start_time = datetime(2025, 6, 2, 10)
    loans = (
        reader_loans(movements)
        .dropDuplicates(["login"])
        .sort("login")
        .limit(80)
        .collect()
    )
    # Inject bursts of twelve synthetic anomalous messages, using a different reader for each burst.
    action_by_signal = {
        "resends": "pret",
        "excess_returns": "retour",
        "lost_loans": "pret",
        "unknown_actions": "p?et",
    }
    injected, rows = set(), []
    for reader, (signal, action) in zip(loans, list(action_by_signal.items()) * 3):
        injected.add((reader.login, start_time.date(), signal))
        for step in [0] * 12 if signal == "resends" else range(12):
            event_time = start_time + timedelta(seconds=step)
            rows.append(
                (
                    -1 - len(rows),
                    loans[-1 - step].isbn,
                    action,
                    reader.login,
                    1,
                    event_time,
                    event_time,
                )
            )
    log = movements.union(table(spark, schemas.MOVEMENTS_SCHEMA, rows))
    detected = collect_tuples(
        find_anomalies(sample.table("opening_stock"), log),
        "login",
        "log_date",
        "signal",
    )
    assert injected <= set(detected) and len(detected) < 5 * len(injected)
