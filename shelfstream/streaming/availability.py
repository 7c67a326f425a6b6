"""Streaming jobs that track book availability from a directory of movements appended in `seq` order."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream import schemas
from shelfstream.operators.catalogue import consolidate_holdings
from shelfstream.operators.serving import answer_as_of, book_view
from shelfstream.operators.stock import (
    SEQ_ORDER_CHECK_EXPR,
    apply_summaries,
    find_availability_changes,
    build_stock_history,
    summarize_movements,
)
from shelfstream.scratch import cached
from shelfstream.sources.files import Location
from shelfstream.sources.reports import write_table
from shelfstream.sources.stored import BatchLog, KeyedTable
from shelfstream.sources.topics import read_parquet_stream
from shelfstream.streaming.runner import BatchHandler, RunningJob, start_cached_batches

_ALERTS_SCHEMA = "seq bigint, isbn string, logged_at timestamp_ntz, alert string, stock_actuel bigint"
_LEDGER_SCHEMA = "seq bigint, isbn string, logged_at timestamp_ntz, stock_actuel bigint"
_CATEGORY_STOCK_SCHEMA = (
    "isbn string, categorie string, stock_actuel bigint, applied_seq bigint"
)
_DASHBOARD_SCHEMA = (
    "categorie string, n_books bigint, n_available bigint, copies_on_shelf bigint"
)


def start_stock_alerts(
    spark: SparkSession,
    movements: str,
    opening: str,
    output: str,
    every: str | None = None,
) -> RunningJob:
    """Append an alert for each movement that takes a book out of stock or brings it back in stock."""
    alerts = BatchLog(spark, f"{output}/alerts", _ALERTS_SCHEMA)

    def append_alerts(history: DataFrame, batch_id: int) -> None:
        alerts.append(find_availability_changes(history), batch_id)

    return _start_stock_history_job(
        spark, movements, opening, append_alerts, output, every, alerts.read
    )


def start_book_serving(
    spark: SparkSession,
    movements: str,
    requests: str,
    catalogue: str,
    opening: str,
    output: str,
    every: str | None = None,
) -> RunningJob:
    """Maintain stock for the serving layer. The job returns a response per request, using stock as of request time.

    While it runs, `find_book` and `list_books` can query `<output>/books`, with `output` passed as `live`.
    """
    books_path = f"{output}/books"
    ledger = BatchLog(spark, f"{output}/ledger", _LEDGER_SCHEMA)
    if not Location(spark, books_path).exists():
        write_table(
            book_view(
                consolidate_holdings(spark.read.parquet(catalogue)),
                spark.read.parquet(opening),
            ),
            books_path,
        )

    def build_responses() -> DataFrame:
        return answer_as_of(
            spark.read.parquet(requests), spark.read.parquet(books_path), ledger.read()
        )

    return _start_stock_history_job(
        spark, movements, opening, ledger.append, output, every, build_responses
    )


def _start_stock_history_job(
    spark: SparkSession,
    movements: str,
    opening: str,
    handle: BatchHandler,
    output: str,
    every: str | None,
    finish: Callable[[], DataFrame],
) -> RunningJob:
    """Maintain `<output>/stock` and call `handle` per batch with the stock before and after each movement."""
    stock = KeyedTable(
        spark,
        f"{output}/stock",
        f"{schemas.STOCK_SCHEMA}, applied_seq bigint",
        ["isbn"],
    )
    if stock.version is None:
        stock.initialize(
            spark.read.parquet(opening).withColumn("applied_seq", F.lit(None))
        )

    def update_stock(batch_df: DataFrame, batch_id: int) -> None:
        prior_stock = stock.read(before=batch_id, matching=batch_df.select("isbn"))
        history_cols = (
            "seq",
            "isbn",
            "logged_at",
            "stock_initial",
            "stock_before",
            "stock_actuel",
        )
        with cached(prior_stock), cached(
            build_stock_history(prior_stock, batch_df).rows.selectExpr(*history_cols)
        ) as history:
            latest_stock = history.groupBy("isbn", "stock_initial").agg(
                F.expr("max_by(stock_actuel, seq) AS stock_actuel"),
                F.expr("min(seq) AS first_seq"),
                F.expr("max(seq) AS last_seq"),
            )
            updates = latest_stock.join(
                prior_stock.select("isbn", "applied_seq"), "isbn", "left"
            )
            stock.upsert(
                updates.withColumn("applied_seq", F.expr(SEQ_ORDER_CHECK_EXPR)),
                batch_id,
            )
            handle(history, batch_id)

    stream = read_parquet_stream(spark, movements, schemas.MOVEMENTS_SCHEMA).drop(
        "login", "event_ts"
    )
    return start_cached_batches(stream, update_stock, output, every, finish)


def start_category_dashboard(
    spark: SparkSession,
    movements: str,
    catalogue: str,
    opening: str,
    output: str,
    every: str | None = None,
) -> RunningJob:
    """Incrementally maintain per-category counts of books, available books and copies on the shelf."""
    stock = KeyedTable(spark, f"{output}/stock", _CATEGORY_STOCK_SCHEMA, ["isbn"])
    dashboard = KeyedTable(
        spark, f"{output}/dashboard", _DASHBOARD_SCHEMA, ["categorie"]
    )
    if dashboard.version is None:
        view = book_view(
            consolidate_holdings(spark.read.parquet(catalogue)),
            spark.read.parquet(opening),
        )
        stock.initialize(view.withColumn("applied_seq", F.lit(None)))
        agg_exprs = ("count(*)", "count_if(stock_actuel > 0)", "sum(stock_actuel)")
        dashboard.initialize(_aggregate_by_category(stock.read(), *agg_exprs))

    def update_dashboard(batch_df: DataFrame, batch_id: int) -> None:
        prior_stock = stock.read(before=batch_id, matching=batch_df.select("isbn"))
        with cached(
            apply_summaries(prior_stock, summarize_movements(batch_df), "inner")
        ) as updates:
            stock.upsert(
                updates.withColumn("applied_seq", F.expr(SEQ_ORDER_CHECK_EXPR)),
                batch_id,
            )
            available_delta = "count_if(stock_actuel > 0) - count_if(stock_before > 0)"
            dashboard.add(
                _aggregate_by_category(
                    updates, "0", available_delta, "sum(stock_actuel - stock_before)"
                ),
                batch_id,
            )

    stream = read_parquet_stream(spark, movements, schemas.MOVEMENTS_SCHEMA).drop(
        "login", "event_ts", "logged_at"
    )
    return start_cached_batches(stream, update_dashboard, output, every, dashboard.read)


def _aggregate_by_category(
    books: DataFrame, n_books: str, n_available: str, copies_on_shelf: str
) -> DataFrame:
    return books.groupBy("categorie").agg(
        F.expr(f"{n_books} AS n_books"),
        F.expr(f"{n_available} AS n_available"),
        F.expr(f"{copies_on_shelf} AS copies_on_shelf"),
    )
