"""Maintain the live stock table by applying loans and returns from the topic as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from shelfstream import schemas
from shelfstream.operators.events import dead_letters
from shelfstream.operators.stock import (
    SEQ_ORDER_CHECK_EXPR,
    apply_summaries,
    summarize_movements,
)
from shelfstream.sources.snapshots import load_snapshot, write_snapshot
from shelfstream.sources.stored import BatchLog, KeyedTable
from shelfstream.streaming.messages import DEAD_LETTERS_SCHEMA, consume
from shelfstream.streaming.runner import RunningJob


def get_live_stock_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the live stock table under `output`, which includes message, loan and return counts per book.

    `applied_seq` is the `seq` of a book's latest message, and `unreliable` flags stock that ever overflowed 64 bits.
    """
    tracking_fields = "total_messages bigint, total_loans bigint, total_returns bigint, applied_seq bigint, unreliable boolean"
    return KeyedTable(
        spark, f"{output}/stock", f"{schemas.STOCK_SCHEMA}, {tracking_fields}", ["isbn"]
    )


def seed_stock(stock: KeyedTable, opening: DataFrame) -> None:
    """Initialize a new table from `get_live_stock_table` with a copy of the opening stock."""
    tracking_defaults = (
        "0 AS total_messages",
        "0 AS total_loans",
        "0 AS total_returns",
        "NULL AS applied_seq",
    )
    stock_levels = opening.select("isbn", "stock_initial", "stock_actuel").fillna(0)
    stock.initialize(
        stock_levels.selectExpr("*", *tracking_defaults, "FALSE AS unreliable")
    )


def apply_messages(
    stock: KeyedTable,
    decoded: DataFrame,
    step_id: int,
    are_repairs: bool = False,
    before: DataFrame | None = None,
) -> None:
    """Apply messages to the stock and upsert the result. Raises on an out-of-order message unless `are_repairs` is set.

    If the affected books' stock has already been read for this step, pass it as `before`.
    """
    if before is None:
        before = stock.read(before=step_id, matching=decoded.select("isbn"))
    updates = apply_summaries(before, summarize_movements(decoded)).selectExpr(
        "isbn",
        "ifnull(stock_initial, 0) AS stock_initial",
        "stock_actuel",
        "ifnull(total_messages, 0) + n_movements AS total_messages",
        "ifnull(total_loans, 0) + n_loans AS total_loans",
        "ifnull(total_returns, 0) + n_returns AS total_returns",
        "applied_seq" if are_repairs else f"{SEQ_ORDER_CHECK_EXPR} AS applied_seq",
        "overflowed OR unreliable IS TRUE AS unreliable",
    )
    stock.upsert(updates, step_id)


def start_from_table(
    spark: SparkSession, topic: str, opening: str, output: str, every: str | None = None
) -> RunningJob:
    """Maintain the stock from the topic. The `opening` table is read only on the first run."""
    stock = get_live_stock_table(spark, output)
    if stock.version is None:
        seed_stock(stock, spark.read.parquet(opening))
    return _start_stock_consumer(spark, topic, stock, output, every)


def start_from_snapshot(
    spark: SparkSession,
    topic: str,
    snapshot: str,
    output: str,
    every: str | None = None,
) -> RunningJob:
    """Maintain the stock from the topic, bootstrapping from a JSON snapshot and writing a new one on stop."""
    stock = get_live_stock_table(spark, output)
    if stock.version is None:
        seed_stock(stock, load_snapshot(spark, snapshot, f"{output}/unreadable_files"))

    def save_snapshot() -> DataFrame:
        current_stock = stock.read()
        write_snapshot(current_stock, f"{output}/snapshot")
        return current_stock

    return RunningJob(
        _start_stock_consumer(spark, topic, stock, output, every).queries, save_snapshot
    )


def _start_stock_consumer(
    spark: SparkSession, topic: str, stock: KeyedTable, output: str, every: str | None
) -> RunningJob:
    dead_letter_log = BatchLog(spark, f"{output}/dead_letters", DEAD_LETTERS_SCHEMA)

    def process_messages(decoded: DataFrame, step_id: int) -> None:
        dead_letter_log.append(dead_letters(decoded), step_id)
        apply_messages(stock, decoded, step_id)

    return consume(spark, topic, process_messages, output, every, stock.read)
