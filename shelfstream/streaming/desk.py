"""Streaming jobs that accept or reject loan desk requests, with three levels of stock freshness.

`start_desk_to_stock` checks against the opening stock, `start_desk_loop` against the latest committed stock, and
`start_live_admission` against the exact stock after all preceding requests.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream import schemas
from shelfstream.operators.catalogue import consolidate_holdings
from shelfstream.operators.desk import (
    decisions_to_messages,
    decide_against_snapshot,
    decide_sequentially,
    filter_desk_requests,
    available_stock,
)
from shelfstream.scratch import materialize
from shelfstream.sources.stored import BatchLog, KeyedTable
from shelfstream.sources.topics import Publisher, read_parquet_stream
from shelfstream.streaming.live_stock import (
    get_live_stock_table,
    seed_stock,
    start_from_table,
)
from shelfstream.streaming.runner import RunningJob, chain_jobs, start_cached_batches

_DECISION_FIELDS = "request_id bigint, route string, isbn string, status string"
_EVENT_FIELDS = "action string, login string, quantite int, event_ts timestamp_ntz"


def start_desk_to_stock(
    spark: SparkSession,
    requests: str,
    catalogue: str,
    opening: str,
    output: str,
    every: str | None = None,
) -> RunningJob:
    """Check requests against the opening stock, publish the accepted ones and apply them to the live stock."""
    return _start_with_stock(
        spark, requests, catalogue, opening, output, every, lambda _: KeyedTable.INITIAL
    )


def start_desk_loop(
    spark: SparkSession,
    requests: str,
    catalogue: str,
    opening: str,
    output: str,
    every: str | None = None,
) -> RunningJob:
    """Run the desk and live stock jobs together, checking each batch against the latest committed stock.

    The job returns the decisions, each with the `stock_version` it was based on; -1 is the opening stock.
    """
    job = _start_with_stock(
        spark, requests, catalogue, opening, output, every, lambda stock: stock.version
    )
    return RunningJob(
        job.queries, lambda: _get_snapshot_decision_log(spark, output).read()
    )


def _get_snapshot_decision_log(spark: SparkSession, output: str) -> BatchLog:
    return BatchLog(
        spark,
        f"{output}/desk/decisions",
        f"{_DECISION_FIELDS}, {_EVENT_FIELDS}, stock_version bigint",
    )


def _start_with_stock(
    spark: SparkSession,
    requests: str,
    catalogue: str,
    opening: str,
    output: str,
    every: str | None,
    select_version: Callable[[KeyedTable], int],
) -> RunningJob:
    topic = f"{output}/topic"
    live_path = f"{output}/live"
    seed_stock(get_live_stock_table(spark, live_path), spark.read.parquet(opening))
    books = materialize(
        consolidate_holdings(spark.read.parquet(catalogue)).select("isbn")
    )
    decisions = _get_snapshot_decision_log(spark, output)
    publisher = Publisher(spark, topic, f"{output}/desk/outbox")

    def process_requests(batch_df: DataFrame, batch_id: int) -> None:
        stock = get_live_stock_table(spark, live_path)
        version = select_version(stock)
        isbns = filter_desk_requests(batch_df).select("isbn").distinct()
        snapshot = available_stock(
            books.join(isbns, "isbn", "semi"),
            stock.read(before=version + 1, matching=isbns),
        )
        decisions.append(
            decide_against_snapshot(batch_df, snapshot).withColumn(
                "stock_version", F.lit(version)
            ),
            batch_id,
        )
        # Publish from the persisted decisions, because a retried batch might see a newer stock version.
        publisher.publish(
            decisions_to_messages(decisions.read_batches([batch_id])), batch_id
        )

    stream = read_parquet_stream(spark, requests, schemas.DESK_REQUESTS_SCHEMA)
    desk_job = start_cached_batches(
        stream, process_requests, f"{output}/desk", every, decisions.read
    )
    return chain_jobs(
        desk_job,
        lambda: start_from_table(spark, topic, opening, live_path, every),
        every,
    )


def start_live_admission(
    spark: SparkSession,
    requests: str,
    catalogue: str,
    opening: str,
    output: str,
    every: str | None = None,
) -> RunningJob:
    """Process requests sequentially, updating the stock after each accepted one so no copy is lent twice."""
    stock = KeyedTable(
        spark, f"{output}/stock", "isbn string, stock_actuel bigint", ["isbn"]
    )
    decisions = BatchLog(
        spark, f"{output}/decisions", f"{_DECISION_FIELDS}, stock_actuel bigint"
    )
    if stock.version is None:
        stock.initialize(
            available_stock(
                consolidate_holdings(spark.read.parquet(catalogue)),
                spark.read.parquet(opening),
            )
        )

    def process_requests(batch_df: DataFrame, batch_id: int) -> None:
        prior_stock = stock.read(
            before=batch_id, matching=filter_desk_requests(batch_df).select("isbn")
        )
        decisions.append(decide_sequentially(batch_df, prior_stock), batch_id)
        accepted = decisions.read_batches([batch_id]).filter("status = 'accepted'")
        latest_stock = F.expr("max_by(stock_actuel, request_id) AS stock_actuel")
        stock.upsert(accepted.groupBy("isbn").agg(latest_stock), batch_id)

    stream = read_parquet_stream(spark, requests, schemas.DESK_REQUESTS_SCHEMA)
    return start_cached_batches(stream, process_requests, output, every, decisions.read)
