"""Maintain the stock from a multi-partition topic, where a message may be duplicated at different offsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream import schemas
from shelfstream.operators.events import dead_letters, decode, mark_repeats
from shelfstream.operators.ordered import ordered_groups
from shelfstream.operators.stock import build_message_ledger
from shelfstream.scratch import cached, materialize, release_scratch_tables
from shelfstream.sources.stored import BatchLog, KeyedTable
from shelfstream.sources.topics import compute_record_seq, read_parquet_stream
from shelfstream.streaming.live_stock import (
    apply_messages,
    get_live_stock_table,
    seed_stock,
)
from shelfstream.streaming.messages import DEAD_LETTERS_SCHEMA
from shelfstream.streaming.runner import RunningJob, start_cached_batches

_OUTCOMES_SCHEMA = "partition_no int, record_offset bigint, message_id bigint, isbn string, outcome string, stock_actuel bigint"


def to_records(messages: DataFrame, n_partitions: int = 7) -> DataFrame:
    """Convert messages to records for a new topic, keyed by ISBN; the publisher's `seq` becomes the `message_id`.

    A book's partition is the sum of its ISBN's code points modulo `n_partitions`. Offsets follow `logged_at` order.
    """
    code_points = r"transform(regexp_extract_all(ifnull(isbn, ''), '(?s).', 0), char -> bigint(ascii(char)))"
    partition_expr = f"int(aggregate({code_points}, 0L, (total, point) -> total + point) % {n_partitions}) AS partition_no"
    keyed = materialize(
        decode(messages).selectExpr(
            partition_expr,
            "seq AS message_id",
            "isbn AS msg_key",
            "msg_value",
            "logged_at",
        )
    )
    records = materialize(
        ordered_groups(keyed, ["partition_no"], ["logged_at", "message_id"])
        .earlier(record_offset=("sum", "1"))
        .rows
    )
    release_scratch_tables(keyed)
    return records


def start_partitioned_stock(
    spark: SparkSession, topic: str, opening: str, output: str, every: str | None = None
) -> RunningJob:
    """Maintain the stock from a directory of records. The job returns each outcome: applied, skipped or repeat.

    Records must arrive in offset order within each partition; partitions may interleave arbitrarily.
    """
    stock = get_live_stock_table(spark, output)
    offsets = KeyedTable(
        spark,
        f"{output}/positions",
        "partition_no int, next_offset bigint",
        ["partition_no"],
    )
    outcomes = BatchLog(spark, f"{output}/outcomes", _OUTCOMES_SCHEMA)
    dead_letter_log = BatchLog(spark, f"{output}/dead_letters", DEAD_LETTERS_SCHEMA)
    seq = compute_record_seq("partition_no", "record_offset")
    if stock.version is None:
        seed_stock(stock, spark.read.parquet(opening))

    def process_batch(records: DataFrame, batch_id: int) -> None:
        # The offsets table has one row per partition, so it is small enough to broadcast.
        with_offsets = records.join(
            F.broadcast(offsets.read(before=batch_id)), "partition_no", "left"
        )
        unprocessed = with_offsets.filter(
            "record_offset >= ifnull(next_offset, 0)"
        ).withColumn("seq", seq)
        in_id_range = F.col("message_id").between(
            *records.selectExpr("min(message_id)", "max(message_id)").first()
        )
        prior_outcomes = outcomes.read().filter(in_id_range).withColumn("seq", seq)
        # Duplicate detection scans its input several times, so drop identical rows and prune payloads first.
        with (
            cached(_drop_payloads(decode(unprocessed.distinct()))) as decoded,
            cached(mark_repeats(decoded, prior_outcomes, ["message_id"])) as flagged,
        ):
            write_batch(flagged, batch_id)

    def write_batch(flagged: DataFrame, batch_id: int) -> None:
        deduplicated = flagged.filter("NOT repeated")
        dead_letter_log.append(
            dead_letters(deduplicated.filter("isbn IS NULL")), batch_id
        )
        with cached(
            stock.read(before=batch_id, matching=deduplicated.select("isbn"))
        ) as prior_stock:
            ledger = build_message_ledger(prior_stock, deduplicated).drop("isbn")
            outcome = F.expr(
                "CASE WHEN repeated THEN 'repeat' WHEN isbn IS NULL THEN 'skipped' ELSE 'applied' END"
            )
            outcomes.append(
                flagged.join(ledger, "seq", "left").withColumn("outcome", outcome),
                batch_id,
            )
            apply_messages(stock, deduplicated, batch_id, before=prior_stock)
        next_offsets = flagged.groupBy("partition_no").agg(
            F.expr("max(record_offset) + 1 AS next_offset")
        )
        offsets.upsert(next_offsets, batch_id)

    return start_cached_batches(
        read_parquet_stream(spark, topic, schemas.RECORDS_SCHEMA),
        process_batch,
        output,
        every,
        outcomes.read,
    )


def _drop_payloads(decoded: DataFrame) -> DataFrame:
    """Select the position and movement columns. Only records without an ISBN retain raw fields, for dead-lettering."""
    raw_field_exprs = (
        f"IF(isbn IS NULL, {name}, NULL) AS {name}"
        for name in ("msg_key", "msg_value", "logged_at")
    )
    return decoded.selectExpr(
        "partition_no",
        "record_offset",
        "message_id",
        "seq",
        "isbn",
        "action",
        "quantite",
        "reason",
        *raw_field_exprs,
    )
