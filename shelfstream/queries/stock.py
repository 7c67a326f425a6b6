"""Queries for stock imports, replays, streaming updates and audits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.operators import stock_audit
from shelfstream.operators.stock import build_ledger, add_unknown_isbns
from shelfstream.operators.strict_stock import replay_strict
from shelfstream.plans import stock
from shelfstream.queries.warehouse import Warehouse
from shelfstream.sources.archives import append_to_inbox
from shelfstream.sources.snapshots import parse_snapshot_files, snapshot_stock
from shelfstream.streaming import availability, live_stock


def stock_snapshot_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Load the saved JSON snapshot files into a stock table, keeping the latest readable record per ISBN."""
    data = Warehouse(spark, folder)
    return stock.import_snapshot(spark, data.snapshot_folder(), data.scratch())


def stock_snapshot_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Export the opening stock table to ISBN-keyed JSON and read it back."""
    data = Warehouse(spark, folder)
    return stock.export_snapshot(spark, data.path("opening_stock"), data.scratch())


def stock_register_unknown(spark: SparkSession, folder: str) -> DataFrame:
    """Return the opening stock, adding zero counters for ISBNs that appear only in the movement log."""
    data = Warehouse(spark, folder)
    return add_unknown_isbns(data.table("opening_stock"), data.table("movements"))


def stock_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each book's running stock balance after every movement."""
    data = Warehouse(spark, folder)
    return build_ledger(data.table("opening_stock"), data.table("movements"))


def stock_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the stock from the opening stock and the full movement log."""
    data = Warehouse(spark, folder)
    return stock.rebuild_stock(
        spark, data.path("opening_stock"), data.path("movements"), data.scratch()
    )


def strict_stock_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the stock, rejecting any loan that exceeds the available copies."""
    data = Warehouse(spark, folder)
    return replay_strict(data.table("opening_stock"), data.table("movements"))


def movement_log_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the movement log into one equivalent summary per ISBN."""
    data = Warehouse(spark, folder)
    return stock.compact_log(spark, data.path("movements"), data.scratch()).drop(
        "n_loans", "n_returns"
    )


def stock_rebase(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the catalogue totals into the stock, preserving outstanding loans."""
    data = Warehouse(spark, folder)
    return stock.rebase_stock(
        spark, data.path("opening_stock"), data.path("catalogue"), data.scratch()
    )


def stock_monthly_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the movement log into the stock table month by month, and return the change history."""
    data = Warehouse(spark, folder)
    return stock.merge_months(
        spark, data.path("opening_stock"), data.path("movements"), data.scratch()
    )


def live_stock_consumer(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the streamed topic to the saved JSON snapshot and return the resulting stock."""
    data = Warehouse(spark, folder)
    current = data.replay(
        "topic_messages", "seq", live_stock.start_from_snapshot, data.snapshot_folder()
    )
    return current.selectExpr("isbn", "stock_initial", "stock_actuel")


def live_stock_restart(
    spark: SparkSession, folder: str, stop_on: date = date(2026, 2, 15)
) -> DataFrame:
    """Return the live stock when the job stops at the start of `stop_on`, and after it restarts and catches up."""
    data = Warehouse(spark, folder)
    messages = data.table("topic_messages")
    topic = data.scratch("topic")
    output = data.scratch()
    last_seq = (
        messages.filter(f"logged_at < TIMESTAMP_NTZ'{stop_on}'")
        .selectExpr("max(seq)")
        .first()[0]
    )
    before_stop = F.lit(False) if last_seq is None else F.col("seq") <= last_seq

    def run_stock_job(batch: DataFrame) -> DataFrame:
        append_to_inbox(batch, topic)
        return live_stock.start_from_table(
            spark, topic, data.path("opening_stock"), output
        ).wait()

    at_stop = run_stock_job(messages.filter(before_stop)).selectExpr(
        "isbn", "stock_actuel AS stock_at_stop"
    )
    at_end = run_stock_job(messages.filter(~before_stop)).selectExpr(
        "isbn", "stock_actuel", "total_messages AS n_messages"
    )
    return at_stop.join(at_end, "isbn", "right")


def stream_stock_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the movement log and emit an alert whenever a book goes out of stock or is back in stock."""
    data = Warehouse(spark, folder)
    return data.replay(
        "movements", "seq", availability.start_stock_alerts, data.path("opening_stock")
    )


def stream_category_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard of available books and copies per category at the end of the movement stream."""
    data = Warehouse(spark, folder)
    inputs = data.path("catalogue"), data.path("opening_stock")
    return data.replay(
        "movements", "seq", availability.start_category_dashboard, *inputs
    )


def stock_snapshot_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find differences between the saved snapshot and a replay of the movement log."""
    data = Warehouse(spark, folder)
    snapshot = snapshot_stock(parse_snapshot_files(data.table("stock_files")))
    return stock_audit.find_snapshot_drift(
        data.table("opening_stock"), data.table("movements"), snapshot
    )


def resend_stock_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Find books whose stock is incorrect because producers resent movements."""
    data = Warehouse(spark, folder)
    return stock_audit.find_resend_drift(
        data.table("opening_stock"), data.table("movements")
    )


def canonical_stock_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the stock by canonical ISBN, treating all variants as one book."""
    data = Warehouse(spark, folder)
    return stock_audit.replay_by_canonical_isbn(
        data.table("opening_stock"), data.table("movements")
    )


def peak_copies_out(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each book's peak concurrent copies on loan with the copies owned."""
    data = Warehouse(spark, folder)
    return stock_audit.compute_peak_demand(data.books(), data.table("movements"))


def stock_overdraft_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find books with loans that exceed their stock, or returns that raise it above the copies owned."""
    data = Warehouse(spark, folder)
    return stock_audit.summarize_overdrafts(
        data.table("opening_stock"), data.table("movements")
    )


def stockout_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Find the periods in which each book was out of stock."""
    data = Warehouse(spark, folder)
    return stock_audit.find_stockouts(
        data.table("opening_stock"), data.table("movements")
    )


def daily_stock_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Compute closing stock and available books per category for every day of the movement log."""
    data = Warehouse(spark, folder)
    return stock_audit.compute_daily_category_stock(
        data.books(), data.table("opening_stock"), data.table("movements")
    )


def stale_admission_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each borrow request gets the same decision from the opening snapshot as from the actual stock."""
    data = Warehouse(spark, folder)
    requests = data.table("desk_requests")
    return stock_audit.audit_stale_admissions(
        requests, data.table("opening_stock"), data.table("movements")
    )
