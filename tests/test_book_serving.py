"""Tests for point-in-time book serving: edge-case requests and avoiding recomputation."""

from datetime import datetime, timedelta
from unittest.mock import patch

from shelfstream import schemas
from shelfstream.operators.serving import answer_as_of
from shelfstream.queries.desk import live_book_serving
from shelfstream.streaming import availability
from tests.support import append_parquet, collect_tuples
from tests.unruly import write_warehouse


def timestamp_at(hour):
    return datetime(2026, 1, 1) + timedelta(hours=hour)


def test_restarted_job_computes_responses_once_directly_from_ledger(spark, tmp_path):
    tables = {
        "catalogue": [(1, "a", "T", "A", "C", "", "5", "B")],
        "opening_stock": [("a", 5, 5)],
        "movements": [
            (hour, "a", "pret", "ana", 1, timestamp_at(hour), timestamp_at(hour))
            for hour in range(1, 5)
        ],
        "desk_requests": [
            (hour, timestamp_at(hour), "livre", "a") for hour in (0, 2, 9)
        ],
    }
    with patch.object(availability, "answer_as_of", wraps=answer_as_of) as answer_spy:
        responses = live_book_serving(spark, write_warehouse(tmp_path, tables))
    assert collect_tuples(responses, "request_id", "stock_actuel") == [
        (0, 5),
        (2, 3),
        (9, 1),
    ]
    assert answer_spy.call_count == 1
    assert {
        path.split("/")[-2] for path in responses.inputFiles() if "/ledger/" in path
    } == {"batch=0", "batch=1"}


def test_as_of_lookup_handles_nulls_and_duplicate_ids(spark, tmp_path, either_layout):
    def parquet_round_trip(name, schema, rows):
        return spark.read.parquet(append_parquet(spark, schema, rows, tmp_path / name))

    books = [
        (isbn, "T", "A", "C", "", 5, 5, first_seq)
        for isbn, first_seq in (("a", 1), ("", 2), ("b", 3), ("b", 3))
    ]
    changes = [
        (1, "a", timestamp_at(1), 4),
        (2, "a", timestamp_at(5), 3),
        (3, "a", timestamp_at(3), 2),
        (4, "", None, 0),
        (5, None, timestamp_at(1), 9),
    ]
    requests = [
        *[(1, timestamp_at(1), "livre", "a")] * 2,
        (2, timestamp_at(6), "livre", "a"),
        (3, None, "livre", "a"),
        (4, timestamp_at(1), "livre", "b"),
        (5, timestamp_at(1), "livre", ""),
        (6, timestamp_at(1), "livre", None),
        (7, timestamp_at(3), "livres", None, None, None, 2),
        (8, timestamp_at(3), "livres", None, None, 9, 2),
        (None, timestamp_at(3), "livre", "a"),
    ]
    responses = answer_as_of(
        parquet_round_trip("requests", schemas.DESK_REQUESTS_SCHEMA, requests),
        parquet_round_trip(
            "books",
            f"{schemas.BOOKS_SCHEMA}, stock_actuel bigint, first_seq bigint",
            books,
        ),
        parquet_round_trip(
            "ledger",
            "seq bigint, isbn string, logged_at timestamp_ntz, stock_actuel bigint",
            changes,
        ),
    )
    assert collect_tuples(responses, "request_id", "book_no", "stock_actuel") == [
        *[
            (None, 0, None),
            *[(1, 1, 4)] * 4,
            (2, 1, 2),
            (3, 1, 5),
            (4, 3, 5),
            (4, 4, 5),
        ],
        *[(5, 0, None), (6, 0, None), (7, 1, 2), (7, 2, 0), (8, 0, None)],
    ]
