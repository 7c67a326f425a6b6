"""Read and write message topics as `(seq, msg_key, msg_value, logged_at)` rows.

A topic is either `kafka://<servers>/<name>?<connector options>`, which requires Spark's Kafka connector,
or a Parquet directory to which a single publisher appends messages in `seq` order.

Kafka delivery is at-least-once: a publisher that fails mid-batch retries, and the duplicates get new offsets.
Each record therefore carries the publisher's name and message ID, which consumers use to deduplicate.
"""

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream import schemas
from shelfstream.sources.files import Location, create_file_stream_reader
from shelfstream.sources.stored import BatchLog

_KAFKA_PREFIX = "kafka://"
_MAX_PARTITIONS = 2**16


def read_parquet_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the Parquet files under `path` as a stream. Each micro-batch includes all new files."""
    return create_file_stream_reader(spark).schema(schema).parquet(path)


def stream_topic(spark: SparkSession, topic: str) -> DataFrame:
    """Read a topic as a stream, starting from the earliest message."""
    if not topic.startswith(_KAFKA_PREFIX):
        return read_parquet_stream(spark, topic, schemas.MESSAGES_SCHEMA)
    reader = spark.readStream.format("kafka").options(
        **build_kafka_options(topic, "subscribe")
    )
    return from_kafka_records(
        reader.options(startingOffsets="earliest", includeHeaders=True).load()
    )


def build_kafka_options(topic: str, topic_option: str) -> dict[str, str]:
    """Parse a `kafka://` URL into connector options, with the topic name under the `topic_option` key."""
    url = urlsplit(topic)
    options = {"kafka.bootstrap.servers": url.netloc, topic_option: url.path.strip("/")}
    return options | dict(parse_qsl(url.query))


def compute_record_seq(partition_col: str, offset_col: str) -> Column:
    """Derive a record's `seq` from its partition and offset, as offsets are only unique within a partition."""
    return (F.col(offset_col) * _MAX_PARTITIONS + F.col(partition_col)).alias("seq")


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, extracting the `publisher` and `message_id` headers if present."""
    header_template = (
        "string(get(filter(headers, header -> header.key = '{}'), 0).value)"
    )
    return records.withColumn(
        "seq", compute_record_seq("partition", "offset")
    ).selectExpr(
        "seq",
        "string(key) AS msg_key",
        "string(value) AS msg_value",
        "convert_timezone('UTC', timestamp) AS logged_at",
        f"ifnull({header_template.format('publisher')}, '') AS publisher",
        f"try_cast({header_template.format('message_id')} AS BIGINT) AS message_id",
    )


def to_kafka_records(messages: DataFrame, publisher: str) -> DataFrame:
    """Convert a batch of messages to Kafka records. Each key goes to a single task to preserve per-key ordering."""
    header_values = {
        "publisher": F.lit(publisher),
        "message_id": F.col("seq").cast("string"),
    }
    headers = F.array(
        *(F.struct(F.lit(key), value) for key, value in header_values.items())
    )
    ordered = messages.repartition("msg_key").sortWithinPartitions("seq")
    with_headers = ordered.withColumn(
        "headers", headers.cast("array<struct<key string, value binary>>")
    )
    return with_headers.selectExpr("msg_key AS key", "msg_value AS value", "headers")


class Publisher:
    """Publishes batches of messages to a topic, skipping batches that are already committed.

    Writes to a directory topic are atomic per batch. `outbox` is the publisher's own directory: it logs
    the batches sent to Kafka, and its URI identifies the publisher in the record headers.
    """

    def __init__(self, spark: SparkSession, topic: str, outbox: str):
        self._kafka = (
            build_kafka_options(topic, "topic")
            if topic.startswith(_KAFKA_PREFIX)
            else None
        )
        log_path = outbox if self._kafka else topic
        self.sent = BatchLog(spark, log_path, schemas.MESSAGES_SCHEMA)
        if self.sent.batches and not Location(spark, outbox).exists():
            raise FileExistsError(f"Another job already publishes to {topic}")
        self._name = Location(spark, outbox).uri()
        for path in (outbox, log_path):
            Location(spark, path).make_folder()

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Publish a batch unless it is already committed."""
        if self._kafka and batch_id not in self.sent.batches:
            to_kafka_records(messages, self._name).write.format("kafka").options(
                **self._kafka
            ).save()
        self.sent.append(messages, batch_id)
