"""Tests that approximate queries match exact brute-force results within their error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise

import pytest

from shelfstream.operators.loans import reader_loans, reader_movements
from shelfstream.operators.near_duplicates import choose_lsh_params, find_similar_books
from shelfstream.queries import catalogue, circulation, reports, words
from shelfstream.queries.warehouse import Warehouse
from tests.support import collect_tuples


@pytest.fixture(params=["sample", "unruly"])
def data(request, spark, data_dir, unruly):
    return Warehouse(
        spark, unruly if request.param == "unruly" else str(data_dir / "sf0.01")
    )


def approx_distinct_count(values):
    return pytest.approx(len(set(values)), rel=0.05, abs=2)


def test_distinct_books(data):
    groups = defaultdict(list)
    for row in data.holdings().filter("isbn IS NOT NULL").collect():
        year = row.date_publication and str(row.date_publication.year)
        for group in (
            ("bibliotheque", row.bibliotheque),
            ("categorie", row.categorie),
            ("annee", year),
            ("total", None),
        ):
            groups[group].append(row.isbn)
    estimates = reports.approx_catalogue_distincts(data.spark, data.folder).collect()
    assert {row[:2]: row.n_isbns for row in estimates} == {
        group: approx_distinct_count(isbns) for group, isbns in groups.items()
    }


def test_active_readers(data):
    loans = (
        reader_loans(data.table("movements"))
        .selectExpr("date(logged_at)", "login", "isbn")
        .collect()
    )
    first_day, last_day = min(loans)[0], max(loans)[0]
    expected = []
    for end in (
        first_day + timedelta(days) for days in range((last_day - first_day).days + 1)
    ):
        window = [
            (login, isbn) for day, login, isbn in loans if 0 <= (end - day).days < 30
        ]
        expected.append(
            (
                end,
                len(window),
                approx_distinct_count(loan[0] for loan in window),
                approx_distinct_count(loan[1] for loan in window),
            )
        )
    assert (
        sorted(
            map(
                tuple,
                circulation.approx_active_readers(data.spark, data.folder).collect(),
            )
        )
        == expected
    )


def test_duration_quantiles(data):
    categories = dict(data.books().select("isbn", "categorie").collect())
    durations = defaultdict(list)
    for event, next_event in pairwise(
        reader_movements(data.table("movements")).sort("login", "isbn", "seq").collect()
    ):
        if (event.login, event.isbn, event.action, next_event.action) == (
            next_event.login,
            next_event.isbn,
            "pret",
            "retour",
        ):
            durations[categories.get(event.isbn)].append(
                (next_event.logged_at - event.logged_at) // timedelta(seconds=1)
            )

    rows = circulation.approx_loan_duration_quantiles(data.spark, data.folder).collect()
    assert {row.categorie: row.n_durations for row in rows} == {
        category: len(values) for category, values in durations.items()
    }
    for row in rows:
        seconds = durations[row.categorie]
        for quantile, value in (0.5, row.p50), (0.9, row.p90), (0.99, row.p99):
            assert value in seconds
            assert sum(duration < value for duration in seconds) <= (
                quantile + 0.005
            ) * len(seconds)
            assert sum(duration <= value for duration in seconds) >= (
                quantile - 0.005
            ) * len(seconds)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_frequent_words(spark, data_dir, scale):
    data = Warehouse(spark, str(data_dir / scale))
    counts = Counter(
        word for row in data.table("text_lines").collect() for word in row.line.split()
    )
    total = counts.total()
    rows = words.approx_frequent_words(spark, data.folder).collect()
    assert {row.word for row in rows} >= {
        word for word, count in counts.items() if count >= 0.001 * total
    }
    for row in rows:
        assert row.n_total == total and counts[row.word] >= 0.0008 * total
        assert abs(row.estimate - counts[row.word]) <= 0.0001 * total


def test_near_duplicates(data):
    trigrams = {}
    for book in data.books().filter("isbn <> '' AND titre <> ''").collect():
        text = " ".join(f"{book.titre} {book.auteur}".lower().split())
        trigrams[book.isbn] = {
            text[start : start + 3] for start in range(len(text) - 2)
        }
    expected = {}
    for a, b in combinations(sorted(trigrams), 2):
        if (n_shared := len(trigrams[a] & trigrams[b])) and (
            score := n_shared / len(trigrams[a] | trigrams[b])
        ) >= 0.8:
            expected[a, b] = score

    rows = catalogue.near_duplicate_books(data.spark, data.folder).collect()
    actual = {row[:2]: row.similarity for row in rows}
    assert len(actual) == len(rows) and actual.items() <= expected.items()
    missed_scores = [score for pair, score in expected.items() if pair not in actual]
    assert 1 not in missed_scores and len(missed_scores) <= 0.05 * sum(
        score < 1 for score in expected.values()
    )


def test_splitting_skewed_buckets_preserves_all_pairs(data):
    assert collect_tuples(
        find_similar_books(data.books(), crowded=1)
    ) == collect_tuples(find_similar_books(data.books(), crowded=10**9))


@pytest.mark.parametrize("n_texts", [0, 1000, 10**9])
def test_lsh_params_meet_target_miss_rate_at_any_scale(n_texts):
    n_bands, band_size = choose_lsh_params(n_texts, threshold=0.8, miss_rate=0.001)
    assert (1 - 0.8**band_size) ** n_bands <= 0.001
