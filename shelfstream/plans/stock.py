"""Batch stock maintenance jobs: import, export, rebuild and merge."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream import schemas
from shelfstream.operators.catalogue import consolidate_holdings
from shelfstream.operators.stock import (
    apply_summaries,
    compute_rebase_upserts,
    replay,
    summarize_movements,
)
from shelfstream.scratch import (
    cached,
    materialize,
    release_scratch_tables,
    short_lived_scratch,
)
from shelfstream.sources.reports import write_table
from shelfstream.sources.snapshots import load_snapshot, read_snapshot, write_snapshot
from shelfstream.sources.stored import BatchLog, KeyedTable

_MONTHLY_CHANGES_SCHEMA = "month_start date, isbn string, n_movements bigint, stock_before bigint, stock_after bigint"

# A merge version is yyyymm followed by a revision: the movement count, or _FINAL_REVISION if the month is closed.
# The stock table is written last, so its version marks where to resume.
_MAX_REVISIONS = 10**13
_FINAL_REVISION = _MAX_REVISIONS - 1


def import_snapshot(spark: SparkSession, snapshot: str, output: str) -> DataFrame:
    """Load a directory of ISBN-keyed JSON files into a stock table, and record the unreadable files."""
    with short_lived_scratch(spark):
        return write_table(
            load_snapshot(spark, snapshot, f"{output}/unreadable_files"),
            f"{output}/stock",
        )


def export_snapshot(spark: SparkSession, stock: str, snapshot: str) -> DataFrame:
    """Overwrite a directory of ISBN-keyed JSON files from a stock table, and read the result back."""
    write_snapshot(spark.read.parquet(stock), snapshot)
    return read_snapshot(spark, snapshot).drop("file_name")


def rebuild_stock(
    spark: SparkSession, opening: str, movements: str, output: str
) -> DataFrame:
    """Replay the full movement log onto the opening stock and write the result to a separate table."""
    return write_table(
        replay(spark.read.parquet(opening), spark.read.parquet(movements)), output
    )


def compact_log(spark: SparkSession, movements: str, output: str) -> DataFrame:
    """Write one summary per ISBN that can rebuild the stock from any opening value, so the log can expire."""
    bigint_casts = {name: F.col(name).cast("bigint") for name in ("net", "least_stock")}
    return write_table(
        summarize_movements(spark.read.parquet(movements)).withColumns(bigint_casts),
        output,
    )


def rebase_stock(
    spark: SparkSession, opening: str, catalogue: str, stock: str
) -> DataFrame:
    """Upsert the latest catalogue totals into the stock table, initializing it from `opening` if it is new."""
    table = KeyedTable(spark, stock, f"{schemas.STOCK_SCHEMA}, change string", ["isbn"])
    if table.version is None:
        table.initialize(
            spark.read.parquet(opening)
            .fillna(0)
            .withColumn("change", F.lit("unchanged"))
        )
    table.upsert(
        compute_rebase_upserts(
            table.read(), consolidate_holdings(spark.read.parquet(catalogue))
        ),
        table.version + 1,
    )
    return table.read()


def merge_months(
    spark: SparkSession,
    opening: str,
    movements: str,
    output: str,
    today: date | None = None,
) -> DataFrame:
    """Incrementally merge the movement log into the stock table by month, and return the change history.

    A month is closed once the log contains a later month or `today` is past its end. If `today` is set, only closed
    months are merged. An open month is merged again from its starting stock whenever a run finds new movements in it.
    """
    stock = KeyedTable(spark, f"{output}/stock", schemas.STOCK_SCHEMA, ["isbn"])
    history = BatchLog(spark, f"{output}/history", _MONTHLY_CHANGES_SCHEMA)
    if stock.version is None:
        stock.initialize(spark.read.parquet(opening).fillna(0))

    log = spark.read.parquet(movements).withColumn(
        "month_start", F.expr("trunc(date(logged_at), 'month')")
    )
    if stock.version != KeyedTable.INITIAL:
        yyyymm, revision = divmod(stock.version, _MAX_REVISIONS)
        resume_at = f"TIMESTAMP_NTZ'{date(*divmod(yyyymm, 100), 1)}' + INTERVAL {int(revision == _FINAL_REVISION)} MONTH"
        log = log.filter(f"logged_at >= {resume_at}")
    if today:
        log = log.filter(f"logged_at < TIMESTAMP_NTZ'{today.replace(day=1)}'")

    # Monthly summaries do not depend on the stock, so all of them can be computed in one pass over the log.
    summaries = materialize(
        summarize_movements(log, ["isbn", "month_start"]).sortWithinPartitions(
            "month_start"
        )
    )
    monthly_counts = dict(summaries.groupBy("month_start").sum("n_movements").collect())
    for month, n_movements in sorted(monthly_counts.items()):
        base_version = (month.year * 100 + month.month) * _MAX_REVISIONS
        version = base_version + (
            _FINAL_REVISION if today or month < max(monthly_counts) else n_movements
        )
        month_summaries = summaries.filter(f"month_start = DATE'{month}'")
        with cached(
            apply_summaries(stock.read(before=base_version), month_summaries)
        ) as merged:
            history.append(
                merged.withColumn("stock_after", F.col("stock_actuel")), version
            )
            stock.upsert(merged.fillna(0, "stock_initial"), version)
    release_scratch_tables(summaries)
    latest_versions = {
        version // _MAX_REVISIONS: version for version in sorted(history.batches)
    }
    return history.read_batches(latest_versions.values()).drop("batch")
