"""Approximate aggregations using mergeable, bounded-size sketches."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.operators.loans import compute_loan_durations, reader_loans
from shelfstream.operators.skew import find_hot_keys, salted_join
from shelfstream.operators.words import explode_words
from shelfstream.scratch import materialize

# HyperLogLog with 2^14 registers: 16 KiB per sketch and a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000
# Pre-merge per-task sketches into this many groups so that no single task has to merge them all.
_MERGE_GROUPS = 256


def _distinct_sketch(column: str, alias: str) -> Column:
    # Hash the values first because HLL sketches ignore empty strings.
    return F.expr(f"hll_sketch_agg(xxhash64({column}), {_HLL_BITS}) AS {alias}")


def _distinct_estimate(sketch_column: str, alias: str) -> Column:
    return F.expr(f"hll_sketch_estimate(hll_union_agg({sketch_column})) AS {alias}")


def branch_sketches(holdings: DataFrame) -> DataFrame:
    """Build HLL sketches of the ISBNs in typed holdings, per (branch, category) and (branch, publication year)."""
    dimensions = "stack(2, 'categorie', categorie, 'annee', string(year(date_publication))) AS (dimension, label)"
    return (
        holdings.filter("isbn IS NOT NULL")
        .selectExpr("bibliotheque", "isbn", dimensions)
        .groupBy("bibliotheque", "dimension", "label")
        .agg(_distinct_sketch("isbn", "isbns"))
    )


def estimate_distinct_books(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ISBNs by category, year, branch and overall, using only `branch_sketches` output."""
    # Every holding is in exactly one category sketch, so these roll up to branch and overall totals.
    rollups = sketches.filter("dimension = 'categorie'").selectExpr(
        "stack(2, 'bibliotheque', bibliotheque, 'total', NULL) AS (dimension, label)",
        "isbns",
    )
    all_sketches = sketches.drop("bibliotheque").unionByName(rollups)
    return all_sketches.groupBy("dimension", "label").agg(
        _distinct_estimate("isbns", "n_isbns")
    )


def active_readers(movements: DataFrame, window_days: int = 30) -> DataFrame:
    """Count loans and estimate distinct readers and books over the trailing `window_days` ending on each day."""
    daily_sketches = materialize(
        reader_loans(movements)
        .groupBy(F.expr("date(logged_at) AS day"))
        .agg(
            F.expr("count(*) AS n"),
            _distinct_sketch("login", "readers"),
            _distinct_sketch("isbn", "isbns"),
        )
    )
    window_totals = (
        daily_sketches.withColumn(
            "end_date", F.expr(f"explode(sequence(day, day + {window_days - 1}))")
        )
        .groupBy("end_date")
        .agg(
            F.expr("sum(n) AS n_loans"),
            _distinct_estimate("readers", "n_readers"),
            _distinct_estimate("isbns", "n_isbns"),
        )
    )
    date_spine = daily_sketches.selectExpr(
        "explode(sequence(min(day), max(day))) AS end_date"
    )
    return date_spine.join(window_totals, "end_date", "left").fillna(0)


def duration_quantiles(books: DataFrame, movements: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of loan duration in seconds, per category."""
    hot_isbns = find_hot_keys(movements, ["isbn"])
    return (
        salted_join(
            compute_loan_durations(movements),
            books.selectExpr("isbn", "categorie"),
            ["isbn"],
            hot=hot_isbns,
        )
        .groupBy("categorie")
        .agg(
            F.expr("count(*) AS n_durations"),
            F.expr(
                f"percentile_approx(seconds, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS at"
            ),
        )
        .selectExpr(
            "categorie", "n_durations", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
        )
    )


def frequent_words(
    lines: DataFrame, share: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Find every word with a relative frequency of at least `share`, in one pass with bounded memory.

    Estimates are off by at most `error` times the total count, so no word below `share - 2 * error` is returned.
    """
    if not 0 < 2 * error < share:
        raise ValueError("error must be positive and less than half of share")
    max_words = math.ceil(1 / (share - 2 * error))
    # A Misra-Gries sketch with m slots and a load factor of 0.75 has an error of at most 3.5 / m.
    max_tracked = max(max_words, math.ceil(0.75 * 3.5 / error))
    top_words_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {max_words}) AS words"
    return (
        explode_words(lines, "line")
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {max_tracked}) AS sketch"),
            F.expr("count(*) AS n"),
        )
        # Group by a constant because a global sketch combine fails on empty input.
        .groupBy(F.lit(True))
        .agg(F.expr(top_words_expr), F.expr("sum(n) AS n_total"))
        .selectExpr("inline(words) AS (word, estimate)", "n_total")
        .filter(F.col("estimate") >= F.col("n_total") * (share - error))
    )
