"""Queries for event submissions and the message topic."""

from pyspark.sql import DataFrame, SparkSession

from shelfstream.operators.events import (
    accepted_messages,
    daily_health_metrics,
    validate_submissions,
)
from shelfstream.plans.redrive import redrive
from shelfstream.queries.warehouse import Warehouse
from shelfstream.sources.archives import append_to_inbox
from shelfstream.streaming import intake, live_stock, messages


def event_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each submission's validation status and invalid fields, without publishing anything."""
    validated = validate_submissions(Warehouse(spark, folder).table("submissions"))
    return validated.selectExpr("submission_id", "status", "fields")


def event_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Convert valid submissions to timestamped, keyed messages, in batch mode for backfills."""
    return accepted_messages(
        validate_submissions(Warehouse(spark, folder).table("submissions"))
    )


def event_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published message or rejection reason for each streamed submission."""
    data = Warehouse(spark, folder)
    return data.replay(
        "submissions", "submission_id", intake.start_intake, data.scratch("topic")
    )


def submissions_to_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Validate, publish and apply the streamed submissions, and return the resulting stock."""
    data = Warehouse(spark, folder)
    opening = data.path("opening_stock")
    stock = data.replay(
        "submissions", "submission_id", intake.start_intake_to_stock, opening
    )
    return stock.selectExpr(
        "isbn", "stock_initial", "stock_actuel", "total_messages AS n_events"
    )


def event_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the streamed topic into typed movements, deduplicating messages."""
    return Warehouse(spark, folder).replay(
        "topic_messages", "seq", messages.start_decoding
    )


def event_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the streamed messages that the stock job cannot apply, with the failure reason."""
    dead_letters = Warehouse(spark, folder).replay(
        "topic_messages", "seq", messages.start_dead_letters
    )
    return dead_letters.select("seq", "raw", "reason")


def dead_letter_redrive(spark: SparkSession, folder: str) -> DataFrame:
    """Redrive the stock job's dead letters and return each with its repair, if any, and the resulting stock."""
    data = Warehouse(spark, folder)
    topic = data.scratch("topic")
    live = data.scratch()
    append_to_inbox(data.table("topic_messages"), topic)
    live_stock.start_from_table(spark, topic, data.path("opening_stock"), live).wait()
    return redrive(spark, live, data.path("opening_stock"))


def stream_topic_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the streamed topic by day, and return a summary of each day."""
    return Warehouse(spark, folder).replay(
        "topic_messages", "seq", messages.start_archive
    )


def topic_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count the topic's redelivered, invalid, incorrectly keyed and late messages per day."""
    return daily_health_metrics(Warehouse(spark, folder).table("topic_messages"))
