"""Start, chain and stop streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfstream.scratch import cached, short_lived_scratch
from shelfstream.sources.files import Location

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class RunningJob:
    """A job's streaming queries and the callback that finalizes it and returns its result after they terminate."""

    queries: Sequence[StreamingQuery]
    finish: Callable[[], DataFrame]

    def wait(self, until: Callable[[], bool] = lambda: False) -> DataFrame:
        """Block until the job terminates or `until()` is true, then call `stop`. If any query fails, stop them all."""
        try:
            while not (
                any(query.awaitTermination(1) for query in self.queries) or until()
            ):
                pass
        except Exception:
            self._halt()
            raise
        return self.stop()

    def catch_up(self) -> None:
        """Block until a long-running job has processed all available input."""
        for query in self.queries:
            # Call twice: the first call may return after a source poll that started before the latest data arrived.
            query.processAllAvailable()
            query.processAllAvailable()

    def stop(self) -> DataFrame:
        """Stop the job immediately and return its persisted result. An incomplete batch is reprocessed on restart."""
        self._halt()
        return self.finish()

    def _halt(self) -> None:
        for query in self.queries:
            query.stop()


class RestartedJob:
    """Runs a job several times, returning only the last run's result. The job's `finish` must not persist anything."""

    def __init__(self, start: Callable[..., RunningJob]):
        self._start = start

    def start(self, spark: SparkSession, *locations: str) -> RunningJob:
        """Start the job's next run, which returns an empty DataFrame when it ends."""
        self._latest = self._start(spark, *locations)
        return RunningJob(self._latest.queries, lambda: spark.range(0))

    def finish(self) -> DataFrame:
        """Return the result of the latest run, which must have terminated."""
        return self._latest.finish()


def start_cached_batches(
    stream: DataFrame,
    handle: BatchHandler,
    output: str,
    every: str | None,
    finish: Callable[[], DataFrame],
) -> RunningJob:
    """Cache each non-empty micro-batch of new or updated rows and pass it to `handle` with its batch ID."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # count() evaluates every partition, which a stateful query requires in order to commit its state.
        with cached(batch_df):
            if batch_df.count():
                handle(batch_df, batch_id)

    return start_uncached_batches(stream, process_batch, output, every, finish)


def start_uncached_batches(
    stream: DataFrame,
    handle: BatchHandler,
    output: str,
    every: str | None,
    finish: Callable[[], DataFrame],
) -> RunningJob:
    """Pass each micro-batch to `handle` without caching, then delete any scratch tables the handler created."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(batch_df.sparkSession):
            handle(batch_df, batch_id)

    checkpoint = _get_checkpoint_path(stream.sparkSession, output)
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return RunningJob([writer.start(checkpointLocation=checkpoint)], finish)


def _get_checkpoint_path(spark: SparkSession, output: str) -> str:
    """Return the job's checkpoint directory, creating it on the first run.

    Raises if it is missing on a later run, because batch IDs would reset and new batches be mistaken for retries.
    """
    path = f"{output}/checkpoint"
    checkpoint = Location(spark, path)
    started_marker = Location(spark, f"{output}/_started")
    if not started_marker.exists():
        checkpoint.make_folder()
        started_marker.make_folder()
    elif not checkpoint.exists():
        raise FileNotFoundError(
            f"{path} is gone; restore it or start the job on a new output"
        )
    return path


def chain_jobs(
    upstream: RunningJob, start_downstream: Callable[[], RunningJob], every: str | None
) -> RunningJob:
    """Start a job that consumes the output of `upstream`: concurrently if `every` is set, otherwise after it ends."""
    if not every:
        upstream.wait()
        return start_downstream()
    try:
        downstream = start_downstream()
    except Exception:
        upstream.stop()
        raise
    return RunningJob([*upstream.queries, *downstream.queries], downstream.finish)
