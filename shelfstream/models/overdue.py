"""Predict the probability that a loan becomes overdue, using logistic regression on loan history.

To avoid target leakage, a loan's features use only loans that were due before its checkout date.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.operators.loans import LOAN_DAYS, loan_outcomes, reader_movements
from shelfstream.operators.skew import find_hot_keys, salted_join
from shelfstream.scratch import materialize

_HISTORY_KEYS = ("login", "isbn", "categorie")
# Smoothing pseudo-count: each key's history starts with this many loans at the training average.
_PRIOR_LOANS = 5


def predict_overdue(
    books: DataFrame,
    movements: DataFrame,
    train_before: date,
    score_from: date,
    score_before: date,
) -> DataFrame:
    """Return the predicted `risk` and actual `overdue` label for loans in [`score_from`, `score_before`)."""
    if score_from < train_before + timedelta(LOAN_DAYS):
        raise ValueError(
            f"Training loans are not all due until {LOAN_DAYS} days after train_before"
        )
    loans = _build_labelled_loans(books, movements, score_before)
    train_filter = f"day < DATE'{train_before}'"
    n_loans, n_overdue, mean_days_kept = (
        loans.filter(train_filter)
        .selectExpr("count(*)", "count_if(overdue)", "avg(days_kept)")
        .first()
    )
    base_rate = (n_overdue + 1) / (n_loans + 2)
    if 0 < n_overdue < n_loans:
        examples = _with_features(loans, base_rate, mean_days_kept).withColumn(
            "label", F.expr("double(overdue)")
        )
        model = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-5).fit(
            examples.filter(train_filter)
        )
        scored = model.transform(examples).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    else:
        scored = loans.withColumn("risk", F.lit(base_rate))
    predictions = scored.filter(f"day >= DATE'{score_from}'")
    return predictions.selectExpr("seq AS loan_seq", "login", "isbn", "overdue", "risk")


def _build_labelled_loans(
    books: DataFrame, movements: DataFrame, before: date
) -> DataFrame:
    loans = loan_outcomes(reader_movements(movements)).selectExpr(
        "seq",
        "login",
        "isbn",
        "date(logged_at) AS day",
        "NOT settled AS overdue",
        "greatest(datediff(date(least(returned_at, due_at)), date(logged_at)), 0) AS days_kept",
    )
    hot_isbns = find_hot_keys(movements, ["isbn"])
    categories = books.selectExpr("isbn", "categorie")
    categorized = salted_join(
        loans.filter(f"day < DATE'{before}'"), categories, ["isbn"], hot=hot_isbns
    )
    return materialize(categorized.fillna("", "categorie"))


def _with_features(
    loans: DataFrame, base_rate: float, mean_days_kept: float
) -> DataFrame:
    examples = loans
    for key in _HISTORY_KEYS:
        history = _historical_features(loans, key, base_rate, mean_days_kept)
        examples = salted_join(
            examples, history, [key, "day"], "inner", find_hot_keys(loans, [key, "day"])
        )
    features = (
        f"concat({', '.join(f'{key}_record' for key in _HISTORY_KEYS)}) AS features"
    )
    materialized = materialize(examples.selectExpr(*loans.columns, features))
    return materialized.withColumn("features", array_to_vector("features"))


def _historical_features(
    loans: DataFrame, key: str, base_rate: float, mean_days_kept: float
) -> DataFrame:
    """Compute the smoothed overdue log odds and mean days kept per `key`, as of the start of each day."""
    # Emit two rows per loan: a zero row to join on at checkout, and its outcome on the day after it is due.
    stack_expr = f"stack(2, day, 0, 0, 0, day + {LOAN_DAYS + 1}, 1, int(overdue), days_kept) AS (day, n, late, kept)"
    cumulative_window = f"OVER (PARTITION BY {key} ORDER BY day)"

    def smoothed_mean(column: str, prior: float) -> str:
        return f"(sum({column}) {cumulative_window} + {_PRIOR_LOANS * prior}D) / (sum(n) {cumulative_window} + {_PRIOR_LOANS})"

    return (
        loans.selectExpr(key, stack_expr)
        .groupBy(key, "day")
        .agg(*(F.sum(column).alias(column) for column in ("n", "late", "kept")))
        .selectExpr(
            key,
            "day",
            f"{smoothed_mean('late', base_rate)} AS rate",
            f"{smoothed_mean('kept', mean_days_kept)} AS kept",
        )
        .selectExpr(key, "day", f"array(ln(rate / (1 - rate)), kept) AS {key}_record")
    )
