"""Circulation reports. Loans are aggregated per book before joining the catalogue to avoid join skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.functions.casts import hour_start
from shelfstream.operators.loans import reader_loans, reader_movements
from shelfstream.operators.ordered import top_k
from shelfstream.operators.stock import with_deltas
from shelfstream.schemas import LOAN, RETURN

WEEK_DAYS = 7
VISIT_GAP = "30 minutes"


def _filter_loans(movements: DataFrame) -> DataFrame:
    return with_deltas(movements.filter(f"action = '{LOAN}' AND isbn IS NOT NULL"))


def turnover(books: DataFrame, movements: DataFrame) -> DataFrame:
    """Compute each book's loan totals and turnover (copies lent per copy owned)."""
    loan_totals = (
        _filter_loans(movements)
        .groupBy("isbn")
        .agg(
            F.expr("count(*) AS n_loans"),
            F.expr("sum(quantite) AS copies_lent"),
            F.expr("max(logged_at) AS last_loan_at"),
        )
    )
    return (
        books.selectExpr("isbn", "categorie", "stock_initial AS copies")
        .join(loan_totals, "isbn", "left")
        .fillna(0, ["n_loans", "copies_lent"])
        .withColumn("turnover", F.expr("IF(copies > 0, copies_lent / copies, NULL)"))
    )


def top_lent_authors(books: DataFrame, movements: DataFrame, k: int = 3) -> DataFrame:
    """Return the top `k` authors by copies lent per month and category, with their share of the total."""
    group_keys = ["month_start", "categorie"]
    per_author = (
        _filter_loans(movements)
        .filter("event_ts IS NOT NULL")
        .groupBy("isbn", F.expr("trunc(date(event_ts), 'month') AS month_start"))
        .agg(F.expr("sum(quantite) AS copies_lent"))
        .join(books.filter("auteur <> ''"), "isbn")
        .groupBy(*group_keys, "auteur")
        .agg(F.expr("sum(copies_lent) AS copies_lent"))
    )
    totals = per_author.groupBy(*group_keys).agg(F.expr("sum(copies_lent) AS total"))
    return (
        top_k(per_author, group_keys, ["copies_lent DESC", "auteur"], k)
        .join(totals, group_keys)
        .selectExpr(
            *group_keys,
            "rank_no",
            "auteur",
            "copies_lent",
            "copies_lent / total AS share",
        )
    )


def cohort_retention(movements: DataFrame) -> DataFrame:
    """Compute monthly reader retention, with cohorts defined by the month of the first loan."""
    return (
        reader_loans(movements)
        .groupBy("login")
        .agg(F.expr("collect_set(trunc(date(logged_at), 'month')) AS months"))
        .selectExpr("array_min(months) AS cohort_month", "explode(months) AS month")
        .groupBy(
            "cohort_month",
            F.expr("int(months_between(month, cohort_month)) AS months_since"),
        )
        .agg(F.expr("count(*) AS n_active"))
        .withColumn(
            "cohort_size", F.expr("max(n_active) OVER (PARTITION BY cohort_month)")
        )
        .selectExpr(
            "cohort_month",
            "months_since",
            "cohort_size",
            "n_active",
            "n_active / cohort_size AS retention",
        )
    )


def hourly_totals(books: DataFrame, movements: DataFrame) -> DataFrame:
    """Aggregate loans and returns by event-time hour and category. Unknown books have a null category."""
    measures = {
        "n_loans": "count_if(delta < 0)",
        "n_returns": "count_if(delta > 0)",
        "copies_out": "sum(greatest(-delta, 0))",
        "copies_in": "sum(greatest(delta, 0))",
    }
    return (
        with_deltas(
            movements.filter(
                f"action IN ('{LOAN}', '{RETURN}') AND event_ts IS NOT NULL"
            )
        )
        .groupBy("isbn", hour_start("event_ts").alias("hour_start"))
        .agg(*(F.expr(f"{measure} AS {name}") for name, measure in measures.items()))
        .join(books.selectExpr("isbn", "categorie"), "isbn", "left")
        .groupBy("hour_start", "categorie")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in measures))
    )


def daily_book_loans(movements: DataFrame) -> DataFrame:
    """Count loans per book and event date. Supports streaming DataFrames."""
    loans = _filter_loans(movements).filter("event_ts IS NOT NULL")
    return loans.groupBy(F.expr("date(event_ts) AS loan_date"), "isbn").agg(
        F.expr("count(*) AS n_loans")
    )


def covering_weeks(daily_loans: DataFrame) -> DataFrame:
    """Return `(window_start, loan_date)` for every day of each sliding week containing a date in `daily_loans`."""
    return (
        daily_loans.select("loan_date")
        .distinct()
        .selectExpr(
            f"explode(sequence(loan_date - {WEEK_DAYS - 1}, loan_date)) AS window_start"
        )
        .distinct()
        .selectExpr(
            "window_start",
            f"explode(sequence(window_start, window_start + {WEEK_DAYS - 1})) AS loan_date",
        )
    )


def most_borrowed(daily_loans: DataFrame, weeks: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` books by loan count in each window from `covering_weeks`."""
    windowed = daily_loans.join(weeks, "loan_date")
    totals = windowed.groupBy("window_start", "isbn").agg(
        F.expr("sum(n_loans) AS n_loans")
    )
    ranked = top_k(totals, ["window_start"], ["n_loans DESC", "isbn"], k)
    return ranked.selectExpr("window_start", "rank_no", "isbn", "n_loans")


def visit_slots(movements: DataFrame) -> DataFrame:
    """Aggregate each reader's movements into tumbling windows of `VISIT_GAP`. Supports streaming DataFrames.

    Movements in one window always belong to the same visit, so `sessionize_visits` needs only these aggregates.
    """
    return (
        reader_movements(movements)
        .groupBy("login", F.window("event_ts", VISIT_GAP))
        .agg(
            F.expr("min(event_ts) AS first_at"),
            F.expr("max(event_ts) AS last_at"),
            F.expr("count_if(is_loan) AS n_loans"),
            F.expr("count_if(NOT is_loan) AS n_returns"),
        )
        .selectExpr(
            "login",
            "window.start AS slot",
            "first_at",
            "last_at",
            "n_loans",
            "n_returns",
        )
    )


def sessionize_visits(slots: DataFrame) -> DataFrame:
    """Merge `visit_slots` at most `VISIT_GAP` apart into visits. Skew is bounded by 48 slots per login per day."""
    login_window = "OVER (PARTITION BY login ORDER BY slot)"
    is_same_visit = f"first_at <= lag(last_at) {login_window} + INTERVAL {VISIT_GAP}"
    return (
        slots.withColumn("opens_at", F.expr(f"IF({is_same_visit}, NULL, first_at)"))
        .withColumn("visit_start", F.expr(f"max(opens_at) {login_window}"))
        .groupBy("login", "visit_start")
        .agg(
            F.expr("max(last_at) AS visit_end"),
            F.expr("sum(n_loans) AS n_loans"),
            F.expr("sum(n_returns) AS n_returns"),
        )
    )
