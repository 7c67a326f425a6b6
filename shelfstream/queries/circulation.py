"""Circulation queries: reader activity, borrowing patterns and loan durations."""

from pyspark.sql import DataFrame, SparkSession

from shelfstream.operators import affinity, circulation, estimates, loans
from shelfstream.queries.warehouse import Warehouse
from shelfstream.streaming import circulation as live


def loan_return_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match returns to loans in FIFO order and compute the loan durations."""
    return loans.match_returns(Warehouse(spark, folder).table("movements"))


def open_loans(spark: SparkSession, folder: str) -> DataFrame:
    """List the loans outstanding at the end of the log, with reader, book and start time."""
    data = Warehouse(spark, folder)
    return loans.outstanding_loans(data.table("movements"), data.books())


def book_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each book's loans with its copy count, to identify high-demand and unborrowed books."""
    data = Warehouse(spark, folder)
    return circulation.turnover(data.books(), data.table("movements"))


def top_borrowed_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three authors by copies lent, per month and category."""
    data = Warehouse(spark, folder)
    return circulation.top_lent_authors(data.books(), data.table("movements"))


def reader_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly reader retention by first-loan cohort."""
    return circulation.cohort_retention(Warehouse(spark, folder).table("movements"))


def co_borrowed_books(spark: SparkSession, folder: str) -> DataFrame:
    """For each book, find the ten books most often borrowed by the same readers."""
    return affinity.top_co_borrowed_books(Warehouse(spark, folder).table("movements"))


def frequent_book_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets of two or three books borrowed together."""
    return affinity.find_frequent_itemsets(Warehouse(spark, folder).table("movements"))


def book_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PageRank over the graph of readers' book-to-book transitions."""
    return affinity.book_page_rank(Warehouse(spark, folder).table("movements"))


def approx_active_readers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct readers and books for each day over a trailing 30-day window."""
    return estimates.active_readers(Warehouse(spark, folder).table("movements"))


def approx_loan_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of loan duration per category."""
    data = Warehouse(spark, folder)
    return estimates.duration_quantiles(data.books(), data.table("movements"))


def stream_hourly_circulation(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate streamed loans and returns by hour and category, including late-arriving rows."""
    data = Warehouse(spark, folder)
    return data.replay(
        "movements", "seq", live.start_hourly_totals, data.path("catalogue")
    )


def stream_trending_books(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten most borrowed books in each one-week sliding window of the movement stream."""
    return Warehouse(spark, folder).replay("movements", "seq", live.start_weekly_charts)


def stream_drop_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the movement stream by dropping producer resends."""
    return Warehouse(spark, folder).replay("movements", "seq", live.start_resend_filter)


def stream_reader_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each reader's streamed loans and returns into visits."""
    return Warehouse(spark, folder).replay("movements", "seq", live.start_visits)


def stream_overdue_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Emit a reminder for each streamed loan with no return within four weeks."""
    return Warehouse(spark, folder).replay(
        "movements", "logged_at", live.start_reminders
    )
