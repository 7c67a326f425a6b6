"""Consume the message topic, deduplicating and decoding messages and tolerating malformed payloads."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.operators.events import dead_letters, decode, mark_repeats
from shelfstream.scratch import cached, new_scratch_path
from shelfstream.sources.stored import BatchLog
from shelfstream.sources.topics import stream_topic
from shelfstream.streaming.runner import (
    BatchHandler,
    RunningJob,
    start_uncached_batches,
)

# A backlog is processed in separately committed steps of roughly this many messages.
STEP_MESSAGES = "spark.shelfstream.stepMessages"
DEFAULT_STEP_MESSAGES = 100_000_000

DEAD_LETTERS_SCHEMA = (
    "seq bigint, raw string, reason string, msg_key string, logged_at timestamp_ntz"
)

_DEDUP_KEYS = ("publisher", "message_id")
_COMMIT_LOG_SCHEMA = "seq bigint, publisher string, message_id bigint, highest bigint"
_DECODED_FIELDS = (
    "seq bigint, isbn string, action string, login string, quantite bigint, delta bigint, "
    "event_ts timestamp_ntz"
)
_RAW_MESSAGE_FIELDS = (
    "msg_key string, msg_value string, logged_at timestamp_ntz, log_date date"
)


class CommitLog:
    """Tracks the messages a job has consumed, by step. A step's entries are written last and mark it as complete."""

    def __init__(self, spark: SparkSession, output: str):
        self._log = BatchLog(spark, f"{output}/receipts", _COMMIT_LOG_SCHEMA)
        latest_entries = (
            self._log.read_batches([step_id]).first()
            for step_id in sorted(self._log.batches, reverse=True)
        )
        self._highest = next((entry.highest for entry in latest_entries if entry), None)

    @property
    def next_step(self) -> int:
        return max(self._log.batches, default=-1) + 1

    def unseen(
        self, messages: DataFrame, min_seq: int, max_seq: int
    ) -> DataFrame | None:
        """Return the uncommitted rows of `messages`, which span `min_seq` to `max_seq`, or None if there are none.

        Messages are almost always above the highest committed `seq`, in which case the log is not read.
        """
        if self._highest is None or min_seq > self._highest:
            return messages
        uncommitted = messages.join(
            self._log.read().filter(F.col("seq").between(min_seq, max_seq)),
            "seq",
            "anti",
        )
        return None if uncommitted.isEmpty() else uncommitted

    def first_sendings(self, messages: DataFrame) -> DataFrame:
        """Drop duplicate messages that their publisher already sent under a different `seq`."""
        min_id, max_id = messages.selectExpr(
            "min(message_id)", "max(message_id)"
        ).first()
        committed = self._log.read().filter(F.col("message_id").between(min_id, max_id))
        return (
            mark_repeats(messages, committed, _DEDUP_KEYS)
            .filter("NOT repeated")
            .drop("repeated")
        )

    def close_step(self, messages: DataFrame, max_seq: int | None = None) -> None:
        """Commit `next_step` by logging its messages, whose highest `seq` is `max_seq`."""
        self._highest = max({self._highest, max_seq} - {None}, default=None)
        missing_cols = {
            name: F.lit(None) for name in _DEDUP_KEYS if name not in messages.columns
        }
        self._log.append(
            messages.withColumns(missing_cols | {"highest": F.lit(self._highest)}),
            self.next_step,
        )


def consume(
    spark: SparkSession,
    topic: str,
    handle: BatchHandler,
    output: str,
    every: str | None,
    finish: Callable[[], DataFrame],
    keep_values: bool = False,
) -> RunningJob:
    """Call `handle` with each step's decoded messages and step ID, skipping messages already processed.

    Unless `keep_values` is set, only dead letters retain their `msg_value`, to avoid shuffling payloads.
    """
    commit_log = CommitLog(spark, output)

    def process_batch(backlog: DataFrame, _: int) -> None:
        for messages, min_seq, max_seq in _split_into_steps(backlog):
            if (uncommitted := commit_log.unseen(messages, min_seq, max_seq)) is None:
                continue
            has_dedup_keys = _DEDUP_KEYS[0] in uncommitted.columns
            decoded = decode(
                commit_log.first_sendings(uncommitted)
                if has_dedup_keys
                else uncommitted
            )
            if not keep_values:
                decoded = decoded.withColumn(
                    "msg_value", F.expr("IF(reason IS NULL, NULL, msg_value)")
                )
            with cached(decoded.distinct()) as deduplicated:
                handle(deduplicated, commit_log.next_step)
                commit_log.close_step(
                    uncommitted if has_dedup_keys else deduplicated, max_seq
                )

    return start_uncached_batches(
        stream_topic(spark, topic), process_batch, output, every, finish
    )


def _split_into_steps(backlog: DataFrame) -> Iterator[tuple[DataFrame, int, int]]:
    """Yield consecutive `seq` ranges as `(messages, min_seq, max_seq)`. The split is deterministic across retries."""
    spark = backlog.sparkSession
    n_messages, min_seq, max_seq = backlog.selectExpr(
        "count(*)", "min(seq)", "max(seq)"
    ).first()
    n_steps = -(
        -n_messages // int(spark.conf.get(STEP_MESSAGES, str(DEFAULT_STEP_MESSAGES)))
    )
    if n_steps == 1:
        yield backlog, min_seq, max_seq
    elif n_steps > 1:
        # Stage the backlog once, partitioned by step, to avoid a full scan for every step.
        with_step = backlog.withColumn(
            "step",
            F.expr(f"(seq - {min_seq}L) DIV {(max_seq - min_seq) // n_steps + 1}L"),
        )
        with_step.write.partitionBy("step").parquet(
            staging_path := new_scratch_path(spark, "backlog")
        )
        staged = spark.read.schema(with_step.schema).parquet(staging_path)
        for step_id, step_min_seq, step_max_seq in sorted(
            staged.groupBy("step").agg(F.min("seq"), F.max("seq")).collect()
        ):
            yield staged.filter(F.col("step") == step_id).drop(
                "step"
            ), step_min_seq, step_max_seq


def start_decoding(
    spark: SparkSession, topic: str, output: str, every: str | None = None
) -> RunningJob:
    """Append the topic's messages as typed movements, with a normalized quantity and a signed stock delta."""
    movements = BatchLog(spark, f"{output}/movements", _DECODED_FIELDS)

    def append_movements(decoded: DataFrame, step_id: int) -> None:
        movements.append(decoded.filter("isbn IS NOT NULL"), step_id)

    return consume(spark, topic, append_movements, output, every, movements.read)


def start_dead_letters(
    spark: SparkSession, topic: str, output: str, every: str | None = None
) -> RunningJob:
    """Append messages that cannot be applied to the stock to the dead-letter log, with the reason."""
    dead_letter_log = BatchLog(spark, f"{output}/dead_letters", DEAD_LETTERS_SCHEMA)

    def append_dead_letters(decoded: DataFrame, step_id: int) -> None:
        dead_letter_log.append(dead_letters(decoded), step_id)

    return consume(
        spark, topic, append_dead_letters, output, every, dead_letter_log.read
    )


def start_archive(
    spark: SparkSession, topic: str, output: str, every: str | None = None
) -> RunningJob:
    """Archive the topic to a durable table partitioned by date. The job returns one manifest row per day."""
    archive = BatchLog(
        spark,
        f"{output}/archive",
        f"{_DECODED_FIELDS}, {_RAW_MESSAGE_FIELDS}",
        ["log_date"],
    )
    quarantine = BatchLog(
        spark,
        f"{output}/set_aside",
        f"seq bigint, reason string, {_RAW_MESSAGE_FIELDS}",
    )

    def archive_messages(decoded: DataFrame, step_id: int) -> None:
        with_date = decoded.withColumn("log_date", F.to_date("logged_at"))
        # Range partitioning keeps the file count per day low while still spreading a busy day over many tasks.
        archive.append(
            with_date.filter("isbn IS NOT NULL").repartitionByRange("log_date", "seq"),
            step_id,
        )
        quarantine.append(with_date.filter("isbn IS NULL"), step_id)

    def build_manifest() -> DataFrame:
        return (
            archive.read()
            .unionByName(quarantine.read(), allowMissingColumns=True)
            .groupBy("log_date")
            .agg(
                F.expr("count(isbn) AS n_archived"),
                F.expr("count(reason) AS n_set_aside"),
                F.expr("count(DISTINCT isbn) AS n_isbns"),
                F.expr("min(seq) AS first_seq"),
                F.expr("max(seq) AS last_seq"),
            )
        )

    return consume(
        spark, topic, archive_messages, output, every, build_manifest, keep_values=True
    )
