"""Per-reader loan tracking: return matching, loan durations and outstanding loans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.operators.ordered import OrderedGroups, ordered_groups
from shelfstream.operators.skew import salted_join
from shelfstream.operators.stock import with_deltas
from shelfstream.schemas import LOAN, RETURN, SHARED_LOGIN
from shelfstream.scratch import materialize

LOAN_DAYS = 28

READER_BOOK_KEY = ["login", "isbn"]


def reader_movements(movements: DataFrame) -> DataFrame:
    """Select loans and returns with an ISBN and an identifiable reader, with `is_loan` and a valid `quantite`."""
    predicate = f"action IN ('{LOAN}', '{RETURN}') AND isbn IS NOT NULL AND login NOT IN ('', '{SHARED_LOGIN}')"
    return with_deltas(movements.filter(predicate)).withColumn(
        "is_loan", F.expr(f"action = '{LOAN}'")
    )


def reader_loans(movements: DataFrame) -> DataFrame:
    """Filter `reader_movements` to loans."""
    return reader_movements(movements).filter("is_loan")


def copy_spans(movements: DataFrame) -> OrderedGroups:
    """Number borrowed copies per reader and book, and assign each movement its span `(low, high]` of them.

    A loan opens the copies in its span, and a return closes those in its span in FIFO order.
    Any returned quantity beyond the outstanding copies is surplus and closes nothing.
    """
    return (
        ordered_groups(reader_movements(movements), READER_BOOK_KEY, ["seq"])
        .earlier(
            lent=("sum", "IF(is_loan, quantite, 0)"),
            returned=("sum", "IF(is_loan, 0, quantite)"),
        )
        .earlier(surplus=("max", "IF(is_loan, 0, returned + quantite - lent)"))
        .derive(
            low="IF(is_loan, lent, returned - greatest(surplus, 0))",
            high="IF(is_loan, low + quantite, least(low + quantite, lent))",
        )
    )


def _materialize_spans(spans: OrderedGroups) -> DataFrame:
    columns = (*READER_BOOK_KEY, "seq", "logged_at", "is_loan", "low", "high")
    return materialize(spans.rows.filter("high > low").selectExpr(*columns))


def match_returns(movements: DataFrame) -> DataFrame:
    """Match returns to loans in FIFO order, producing one row per matched loan-return pair.

    When sorted by `low`, a span can start an overlap only with the latest span of the opposite type.
    There are therefore at most as many pairs as movements, and no join of loans to returns is needed.
    """
    spans = copy_spans(movements)
    span_expr = "struct(low, high, seq, logged_at)"
    return (
        ordered_groups(
            _materialize_spans(spans), READER_BOOK_KEY, ["low", "seq"], spans.hot
        )
        .earlier(
            opened=("max", f"IF(is_loan, {span_expr}, NULL)"),
            closed=("max", f"IF(is_loan, NULL, {span_expr})"),
        )
        .derive(
            opened=f"IF(is_loan, {span_expr}, opened)",
            closed=f"IF(is_loan, closed, {span_expr})",
        )
        .rows.selectExpr(
            "opened.seq AS loan_seq",
            "closed.seq AS return_seq",
            *READER_BOOK_KEY,
            "least(opened.high, closed.high) - low AS copies",
            "datediff(date(closed.logged_at), date(opened.logged_at)) AS days_kept",
        )
        .filter("return_seq IS NOT NULL AND copies > 0")
    )


def outstanding_loans(movements: DataFrame, books: DataFrame) -> DataFrame:
    """Return the outstanding copy count and oldest open loan per reader and book, as of the end of the log."""
    spans = copy_spans(movements)
    spans_df = _materialize_spans(spans)
    returned_counts = (
        spans_df.filter("NOT is_loan")
        .groupBy(*READER_BOOK_KEY)
        .agg(F.expr("max(high) AS n_closed"))
    )
    outstanding = materialize(
        salted_join(
            spans_df.filter("is_loan"), returned_counts, READER_BOOK_KEY, hot=spans.hot
        )
        .withColumn("n_open", F.expr("high - greatest(low, n_closed)"))
        .filter("n_open > 0")
        .groupBy(*READER_BOOK_KEY)
        .agg(
            F.expr("sum(n_open) AS copies_out"),
            F.expr("min(seq) AS oldest_seq"),
            F.expr("min_by(logged_at, seq) AS out_since"),
        )
    )
    with_titles = salted_join(outstanding, books.selectExpr("isbn", "titre"), ["isbn"])
    return with_titles.selectExpr(
        *READER_BOOK_KEY, "titre", "copies_out", "oldest_seq", "out_since"
    )


def compute_loan_durations(movements: DataFrame) -> DataFrame:
    """Compute the duration in whole `seconds` of each loan whose next movement for that reader and book is a return."""
    return (
        ordered_groups(reader_movements(movements), READER_BOOK_KEY, ["seq"])
        .earlier(previous=("max", "struct(seq, is_loan, logged_at)"))
        .rows.filter("previous.is_loan AND NOT is_loan")
        .selectExpr(
            "seq",
            "isbn",
            "bigint(floor(CAST(logged_at - previous.logged_at AS DECIMAL(20, 6)))) AS seconds",
        )
    )


def loan_outcomes(circulation: DataFrame) -> DataFrame:
    """Select the loans from `reader_movements` output, adding `due_at`, `returned_at` and a `settled` flag.

    A loan is settled if a return for the same reader and book appears later in the log and is
    timestamped at or before `due_at`.
    """
    return (
        ordered_groups(circulation, READER_BOOK_KEY, ["-1 - seq"])
        .earlier(returned_at=("min", "IF(is_loan, NULL, logged_at)"))
        .derive(
            due_at=f"logged_at + INTERVAL {LOAN_DAYS} DAYS",
            settled="(returned_at <= due_at) IS TRUE",
        )
        .rows.filter("is_loan")
    )
