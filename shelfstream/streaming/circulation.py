"""Streaming jobs that track circulation from a directory of movements.

No job sets a watermark, because a movement must count toward its hour, week or visit however late it arrives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream import schemas
from shelfstream.operators import circulation
from shelfstream.operators.catalogue import consolidate_holdings
from shelfstream.operators.loans import (
    LOAN_DAYS,
    READER_BOOK_KEY,
    loan_outcomes,
    reader_movements,
)
from shelfstream.operators.stock import first_sendings
from shelfstream.scratch import cached, materialize
from shelfstream.sources.stored import BatchLog, KeyedTable
from shelfstream.sources.topics import read_parquet_stream
from shelfstream.streaming.runner import RunningJob, start_cached_batches

_COUNT_FIELDS = "n_loans bigint, n_returns bigint"
_HOURLY_COUNTS_SCHEMA = f"hour_start timestamp_ntz, categorie string, {_COUNT_FIELDS}, copies_out bigint, copies_in bigint"
_DAILY_LOANS_SCHEMA = "loan_date date, isbn string, n_loans bigint"
_RANKINGS_SCHEMA = "window_start date, rank_no int, isbn string, n_loans bigint"
_SLOTS_SCHEMA = f"login string, slot timestamp_ntz, first_at timestamp_ntz, last_at timestamp_ntz, {_COUNT_FIELDS}"
_VISIT_FIELDS = f"visit_start timestamp_ntz, visit_end timestamp_ntz, {_COUNT_FIELDS}"
_REMINDERS_SCHEMA = "loan_seq bigint, login string, isbn string, due_at timestamp_ntz"
_READER_MOVEMENT_SCHEMA = (
    "login string, isbn string, seq bigint, logged_at timestamp_ntz, is_loan boolean"
)


def _read_movement_stream(spark: SparkSession, movements: str) -> DataFrame:
    return read_parquet_stream(spark, movements, schemas.MOVEMENTS_SCHEMA)


def start_hourly_totals(
    spark: SparkSession,
    movements: str,
    catalogue: str,
    output: str,
    every: str | None = None,
) -> RunningJob:
    """Maintain loan and return totals per hour and category, updating past hours when late movements arrive."""
    books = materialize(
        consolidate_holdings(spark.read.parquet(catalogue)).select("isbn", "categorie")
    )
    hourly_totals = KeyedTable(
        spark, f"{output}/hours", _HOURLY_COUNTS_SCHEMA, ["hour_start", "categorie"]
    )

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        with cached(circulation.hourly_totals(books, batch_df)) as batch_totals:
            hourly_totals.add(batch_totals, batch_id)

    stream = _read_movement_stream(spark, movements).drop("seq", "login", "logged_at")
    return start_cached_batches(
        stream, update_totals, output, every, hourly_totals.read
    )


def start_weekly_charts(
    spark: SparkSession, movements: str, output: str, every: str | None = None
) -> RunningJob:
    """Maintain the ten most borrowed books per sliding week, re-ranking only the windows a batch affects."""
    daily_loans = KeyedTable(
        spark, f"{output}/daily_loans", _DAILY_LOANS_SCHEMA, ["loan_date", "isbn"]
    )
    rankings = KeyedTable(
        spark, f"{output}/charts", _RANKINGS_SCHEMA, ["window_start", "rank_no"]
    )

    def update_rankings(updates: DataFrame, batch_id: int) -> None:
        daily_loans.upsert(updates, batch_id)
        weeks = materialize(circulation.covering_weeks(updates))
        rankings.upsert(
            circulation.most_borrowed(
                daily_loans.read(matching=weeks.select("loan_date")), weeks
            ),
            batch_id,
        )

    counts = circulation.daily_book_loans(_read_movement_stream(spark, movements))
    return start_cached_batches(counts, update_rankings, output, every, rankings.read)


def start_visits(
    spark: SparkSession, movements: str, output: str, every: str | None = None
) -> RunningJob:
    """Sessionize each reader's activity into visits, recomputing only the readers a batch affects.

    Visits are built from half-hour activity slots. A late movement updates only one slot, even if it merges two visits.
    """
    slots = KeyedTable(spark, f"{output}/slots", _SLOTS_SCHEMA, ["login", "slot"])
    visits = KeyedTable(
        spark,
        f"{output}/visits",
        f"login string, visits array<struct<{_VISIT_FIELDS}>>",
        ["login"],
    )

    def update_visits(updates: DataFrame, batch_id: int) -> None:
        slots.upsert(updates, batch_id)
        sessions = circulation.sessionize_visits(
            slots.read(matching=updates.select("login"))
        )
        visits.upsert(
            sessions.groupBy("login").agg(
                F.collect_list(F.struct(*sessions.columns[1:])).alias("visits")
            ),
            batch_id,
        )

    counts = circulation.visit_slots(_read_movement_stream(spark, movements))
    return start_cached_batches(
        counts,
        update_visits,
        output,
        every,
        lambda: visits.read().selectExpr("login", "inline(visits)"),
    )


def start_resend_filter(
    spark: SparkSession, movements: str, output: str, every: str | None = None
) -> RunningJob:
    """Deduplicate resent movements, appending only first occurrences. Movements must arrive in `seq` order."""
    movement_log = BatchLog(spark, f"{output}/movements", schemas.MOVEMENTS_SCHEMA)

    def append_new_movements(batch_df: DataFrame, batch_id: int) -> None:
        # A duplicate in a later batch makes the state store re-emit the original row, so filter those out.
        movement_log.append(batch_df.filter("first_batch = last_batch"), batch_id)

    timestamped = _read_movement_stream(spark, movements).withColumn(
        "batch_time", F.current_timestamp()
    )
    deduplicated = first_sendings(
        timestamped,
        F.expr("min(batch_time) AS first_batch"),
        F.expr("max(batch_time) AS last_batch"),
    )
    return start_cached_batches(
        deduplicated, append_new_movements, output, every, movement_log.read
    )


def start_reminders(
    spark: SparkSession, movements: str, output: str, every: str | None = None
) -> RunningJob:
    """Append a reminder for each loan still outstanding when the latest `logged_at` passes its due time.

    Loans are written once, partitioned by due date, and read only once that date is reached. Movements must arrive
    in `logged_at` order, so any stored return is on time, and only the latest per reader and book is retained.
    """
    reminders = BatchLog(spark, f"{output}/reminders", _REMINDERS_SCHEMA)
    pending_loans = BatchLog(
        spark,
        f"{output}/waiting",
        f"{_READER_MOVEMENT_SCHEMA}, due_day date",
        ["due_day"],
    )
    last_returns = KeyedTable(
        spark, f"{output}/last_returns", _READER_MOVEMENT_SCHEMA, READER_BOOK_KEY
    )
    high_water_marks = BatchLog(spark, f"{output}/clock", "logged_at timestamp_ntz")

    def append_reminders(batch_df: DataFrame, batch_id: int) -> None:
        timestamps = high_water_marks.read_batches(
            [high_water_marks.last_batch(before=batch_id)]
        ).union(batch_df.selectExpr("logged_at", "NULL"))
        time_bounds = timestamps.selectExpr(
            "string(max(logged_at) FILTER (WHERE batch IS NOT NULL))",
            "string(max(logged_at))",
        )
        prior_ts, current_ts = (
            F.lit(ts).cast("timestamp_ntz") for ts in time_bounds.first()
        )
        due_at = F.expr(f"logged_at + INTERVAL {LOAN_DAYS} DAYS")
        incoming = (
            reader_movements(batch_df)
            .withColumn("due_day", due_at.cast("date"))
            .select(*pending_loans.columns)
        )
        due_loans = pending_loans.read().filter(
            F.col("due_day").between(prior_ts.cast("date"), current_ts.cast("date"))
        )
        candidates = incoming.union(due_loans.filter(due_at >= prior_ts)).filter(
            ~F.col("is_loan") | (due_at < current_ts)
        )
        prior_returns = last_returns.read(
            before=batch_id, matching=candidates.select(*READER_BOOK_KEY)
        )
        with cached(candidates.drop("due_day").unionByName(prior_returns)) as history:
            reminders.append(
                loan_outcomes(history)
                .filter("NOT settled")
                .withColumnRenamed("seq", "loan_seq"),
                batch_id,
            )
            latest_aggs = (
                F.expr("max(seq) AS seq"),
                F.expr("max_by(logged_at, seq) AS logged_at"),
            )
            last_returns.upsert(
                history.filter("NOT is_loan")
                .groupBy(*READER_BOOK_KEY, "is_loan")
                .agg(*latest_aggs),
                batch_id,
            )
        pending_loans.append(
            incoming.filter(F.col("is_loan") & (due_at >= current_ts)).hint(
                "rebalance", "due_day"
            ),
            batch_id,
        )
        high_water_marks.append(
            spark.range(0, 1, 1, 1).select(current_ts.alias("logged_at")), batch_id
        )

    return start_cached_batches(
        _read_movement_stream(spark, movements).drop("event_ts"),
        append_reminders,
        output,
        every,
        reminders.read,
    )
