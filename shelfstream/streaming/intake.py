"""Validate client-submitted events, publish them to the topic and apply them to the stock."""

from pyspark.sql import DataFrame, SparkSession

from shelfstream import schemas
from shelfstream.functions.casts import stamp
from shelfstream.operators.events import accepted_messages, validate_submissions
from shelfstream.sources.stored import BatchLog
from shelfstream.sources.topics import Publisher, read_parquet_stream
from shelfstream.streaming.live_stock import start_from_table
from shelfstream.streaming.runner import RunningJob, chain_jobs, start_cached_batches


def start_intake(
    spark: SparkSession,
    submissions: str,
    topic: str,
    output: str,
    every: str | None = None,
) -> RunningJob:
    """Publish valid submissions to the topic and store rejected ones. The job returns each submission's outcome."""
    rejections = BatchLog(
        spark,
        f"{output}/rejections",
        f"{schemas.SUBMISSIONS_SCHEMA}, status string, fields string",
    )
    publisher = Publisher(spark, topic, f"{output}/outbox")

    def route_submissions(batch_df: DataFrame, batch_id: int) -> None:
        rejections.append(batch_df.filter("status <> 'accepted'"), batch_id)
        publisher.publish(accepted_messages(batch_df), batch_id)

    def read_outcomes() -> DataFrame:
        published = (
            publisher.sent.read()
            .withColumn("stamp", stamp("logged_at"))
            .selectExpr(
                "seq AS submission_id",
                "'accepted' AS status",
                "msg_key",
                "stamp",
                "msg_value",
            )
        )
        rejected = rejections.read().selectExpr("submission_id", "status", "fields")
        return rejected.unionByName(published, allowMissingColumns=True)

    validated = validate_submissions(
        read_parquet_stream(spark, submissions, schemas.SUBMISSIONS_SCHEMA)
    )
    return start_cached_batches(
        validated, route_submissions, output, every, read_outcomes
    )


def start_intake_to_stock(
    spark: SparkSession,
    submissions: str,
    opening: str,
    output: str,
    every: str | None = None,
) -> RunningJob:
    """Validate and publish submissions, then apply the published messages to the live stock."""
    topic = f"{output}/topic"
    intake_job = start_intake(spark, submissions, topic, f"{output}/intake", every)
    return chain_jobs(
        intake_job,
        lambda: start_from_table(spark, topic, opening, f"{output}/live", every),
        every,
    )
