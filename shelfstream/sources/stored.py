"""Parquet tables that incremental jobs write batch by batch.

Each batch is written to a hidden staging directory and committed atomically with a rename.
Batches that already exist are skipped, so retries are idempotent. Committed data is never
modified or deleted. Each table assumes a single writer.
"""

import uuid
from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfstream.session import get_shuffle_partitions
from shelfstream.sources.files import Location

# Number of buckets for a new keyed table. Defaults to one per 16 shuffle partitions.
KEY_BUCKETS = "spark.shelfstream.keyBuckets"

_BUCKET_COLUMN = "key_bucket"
_VERSION_KINDS = ("full", "changes")


class BatchLog:
    """An append-only table partitioned by batch ID. Also readable with `spark.read.parquet(folder)`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(schema)
        self._partition_by = partition_by
        self.columns = self._schema.fieldNames()

    @cached_property
    def batches(self) -> set[int]:
        """Committed batch IDs, cached on first access and updated by appends through this instance."""
        names = Location(self._spark, self._folder).names()
        return {
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        }

    def last_batch(self, before: int | None = None) -> int | None:
        """Return the highest batch ID, or the highest below `before` if given."""
        return max(
            (
                batch_id
                for batch_id in self.batches
                if before is None or batch_id < before
            ),
            default=None,
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Project `df` to the table schema and write it as one batch, unless `batch_id` already exists."""
        if batch_id in self.batches:
            return
        staging_dir = f"{self._folder}/.writing-{uuid.uuid4().hex}"
        df.selectExpr(*self.columns).to(self._schema).write.partitionBy(
            *self._partition_by
        ).parquet(staging_dir)
        Location(self._spark, staging_dir).rename(
            Location(self._spark, self._path(batch_id))
        )
        self.batches.add(batch_id)

    def read(self) -> DataFrame:
        """Read all rows in the table."""
        return self._scan([self._folder] if self.batches else []).drop("batch")

    def read_batches(self, batch_ids: Iterable[int | None]) -> DataFrame:
        """Read the given batches with their ID in a `batch` column, skipping any that do not exist."""
        return self._scan(
            [self._path(batch_id) for batch_id in batch_ids if batch_id in self.batches]
        )

    def _path(self, batch_id: int) -> str:
        return f"{self._folder}/batch={batch_id}"

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = StructType(list(self._schema)).add("batch", "long")
        if not paths:
            # `limit(0)` tells the optimizer that the relation is empty, so it can eliminate joins with it.
            return self._spark.range(0).drop("id").to(schema).limit(0)
        reader = self._spark.read.schema(schema).option("basePath", self._folder)
        return reader.parquet(*paths).to(schema)


class KeyedTable:
    """A merge-on-read table with one row per key, updated by versioned upserts.

    An upsert writes only the changed rows, and a read returns the latest row for each key. Every
    `compact_every` upserts, the table is compacted into a full snapshot, capping the change sets a read opens.
    Rows are bucketed by a hash of the first key column, so key lookups scan only the matching buckets.
    """

    INITIAL = -1

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 16,
    ):
        # The bucket count is encoded in the directory names, so it is fixed at the first write.
        existing_counts = [
            name.partition("-")[2] or 1
            for name in Location(spark, folder).names()
            if name.startswith(_VERSION_KINDS)
        ]
        configured_count = spark.conf.get(
            KEY_BUCKETS, str(get_shuffle_partitions(spark) // 16)
        )
        self._n_buckets = int(
            existing_counts[0] if existing_counts else configured_count
        )
        suffix, log_args = "", (schema,)
        if self._n_buckets > 1:
            suffix, log_args = f"-{self._n_buckets}", (
                f"{schema}, {_BUCKET_COLUMN} int",
                [_BUCKET_COLUMN],
            )
        self._copies, self._changes = (
            BatchLog(spark, f"{folder}/{kind}{suffix}", *log_args)
            for kind in _VERSION_KINDS
        )
        self._keys = list(keys)
        self._values = [
            name
            for name in self._changes.columns
            if name not in (*keys, _BUCKET_COLUMN)
        ]
        self._compact_every = compact_every

    @property
    def version(self) -> int | None:
        """The latest upsert's batch ID, `INITIAL` after only the initial load, or None if nothing was written."""
        return max(self._copies.batches | self._changes.batches, default=None)

    @property
    def upserts(self) -> set[int]:
        """The batch IDs of all upserts."""
        return self._changes.batches

    def initialize(self, df: DataFrame) -> None:
        """Write the initial snapshot. Does nothing if the table already exists."""
        if self.version is None:
            self._copies.append(self._in_buckets(df), self.INITIAL)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. Keys must be unique within `df`."""
        self._changes.append(self._in_buckets(df), batch_id)
        if (
            len(self._changes_between(self._copies.last_batch(), batch_id + 1))
            >= self._compact_every
        ):
            self._copies.append(
                self._in_buckets(self.read(before=batch_id + 1)), batch_id
            )

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Increment the stored values for each key by the values in `df`."""
        existing_df = self.read(before=batch_id, matching=df.select(*self._keys))
        combined_df = existing_df.unionByName(df.select(*existing_df.columns))
        self.upsert(
            combined_df.groupBy(*self._keys).agg(
                *(F.sum(c).alias(c) for c in self._values)
            ),
            batch_id,
        )

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to batch `before`.

        `matching` holds values of one or more key columns; other keys are filtered out before the shuffle.
        """
        snapshot_id = self._copies.last_batch(before)
        change_ids = self._changes_between(snapshot_id, before)
        df = self._copies.read_batches([snapshot_id]).unionByName(
            self._changes.read_batches(change_ids)
        )
        if matching is not None:
            if self._n_buckets > 1 and self._keys[0] in matching.columns:
                bucket_ids = [
                    bucket_id
                    for (bucket_id,) in matching.select(self._bucket())
                    .distinct()
                    .collect()
                ]
                df = df.filter(F.col(_BUCKET_COLUMN).isin(bucket_ids))
            join_condition = " AND ".join(
                f"stored.{key} <=> wanted.{key}" for key in matching.columns
            )
            df = df.alias("stored").join(
                matching.distinct().alias("wanted"), F.expr(join_condition), "semi"
            )
        if len(change_ids) + (snapshot_id is not None) > 1:
            row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(self._keys)} ORDER BY batch DESC)"
            df = df.withColumn("age", F.expr(row_number_expr)).filter("age = 1")
        return df.drop("batch", "age", _BUCKET_COLUMN)

    def _bucket(self) -> Column:
        return F.expr(
            f"int(pmod(xxhash64(string({self._keys[0]})), {self._n_buckets}))"
        )

    def _in_buckets(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(_BUCKET_COLUMN, self._bucket()).hint(
                "rebalance", _BUCKET_COLUMN
            )
            if self._n_buckets > 1
            else df
        )

    def _changes_between(self, after: int | None, before: int | None) -> list[int]:
        return [
            batch_id
            for batch_id in self._changes.batches
            if (after is None or batch_id > after)
            and (before is None or batch_id < before)
        ]
