"""Skew handling for joins and fan-outs where one key holds a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and nothing
downstream requires the join's partitioning. Most joins here are against an aggregate, so they detect
hot keys explicitly. The choice of hot keys affects only partitioning, never the result.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.session import get_shuffle_partitions
from shelfstream.sizes import estimate_size_bytes, is_auto_broadcastable

# Keys with fewer rows than this threshold are never split.
HOT_KEY_ROWS_CONF = "spark.shelfstream.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# A row's partition number within its key: 0 for regular keys, 1 and up for hot keys.
PARTITION_COLUMN = "_part"

_SAMPLES_PER_HOT_KEY = 100
_BYTES_PER_ROW = 100
_NUMBERS_PER_ROW = 10_000


def n_skew_partitions(spark: SparkSession) -> int:
    """Return the number of partitions for hot keys: several per task, so that hashing distributes them evenly."""
    return 4 * get_shuffle_partitions(spark)


@dataclass(frozen=True)
class HotKeys:
    """Estimated row counts, by key hash, for the keys that are too large for one task."""

    sizes: Mapping[int, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.sizes)

    @property
    def n_rows(self) -> int:
        return sum(self.sizes.values())

    def include(self, keys: Sequence[str]) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        return _key_hash_in(keys, self.sizes)

    def parts(self, spark: SparkSession, keys: Sequence[str]) -> Column:
        """Return the partition count for a row's key, or 0 if not hot. Hot keys share `n_skew_partitions` by size."""
        max_partitions = n_skew_partitions(spark)
        n_rows = self.n_rows
        buckets = defaultdict(list)
        for key_hash, size in self.sizes.items():
            # Round up to a power of two to limit the number of IN lists each row is checked against.
            buckets[
                min(
                    max_partitions,
                    max(2, 1 << ((max_partitions * size - 1) // n_rows).bit_length()),
                )
            ].append(key_hash)
        return F.coalesce(
            *(
                F.when(_key_hash_in(keys, hashes), count)
                for count, hashes in buckets.items()
            ),
            F.lit(0),
        )

    def replicate(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add `PARTITION_COLUMN` to `df`, replicating each hot key's rows once per partition of that key."""
        with_counts = df.withColumn(PARTITION_COLUMN, self.parts(df.sparkSession, keys))
        return with_counts.withColumn(
            PARTITION_COLUMN,
            F.expr(
                f"explode(sequence(least({PARTITION_COLUMN}, 1), {PARTITION_COLUMN}))"
            ),
        )


def _key_hash_in(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    return F.expr(f"{_key_hash(keys)} IN ({', '.join(map(str, hashes))})")


def _key_hash(keys: Sequence[str]) -> str:
    # Cast to string so that both sides of a join hash equally even if one key is int and the other bigint.
    return f"xxhash64({', '.join(f'string({key})' for key in keys)})"


def find_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    expand: Callable[[DataFrame], DataFrame] = lambda sample: sample,
) -> HotKeys:
    """Estimate from a sample which keys hold more than 1/`n_skew_partitions` of the rows.

    Fewer than `n_skew_partitions` keys can qualify. Inputs that fit in one task, such as a small
    micro-batch, are not sampled. If the keyed rows are expensive to compute, pass their source as
    `rows` and the transformation as `expand`.
    """
    spark = rows.sparkSession
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))
    if estimate_size_bytes(rows) < min_rows * _BYTES_PER_ROW:
        return HotKeys()
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    counts = (
        expand(rows.sample(fraction, seed=0)).groupBy(F.expr(_key_hash(keys))).count()
    )
    threshold = counts.selectExpr(
        f"greatest(sum(count) / {n_skew_partitions(spark)}, {min_rows * fraction})"
    ).scalar()
    hot_counts = counts.filter(F.col("count") > threshold).collect()
    return HotKeys({key_hash: int(count / fraction) for key_hash, count in hot_counts})


def get_hot_keys_from_counts(
    counts: DataFrame, keys: Sequence[str], count_col: str
) -> HotKeys:
    """Return up to `n_skew_partitions` of the largest hot keys from existing per-key counts, without sampling."""
    spark = counts.sparkSession
    hot_counts = counts.filter(
        F.col(count_col)
        > int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))
    )
    largest = (
        hot_counts.selectExpr(_key_hash(keys), count_col)
        .orderBy(F.desc(count_col))
        .limit(n_skew_partitions(spark))
    )
    return HotKeys(dict(largest.collect()))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `rows` to `lookup` (left, inner, semi or anti), salting the keys that are hot in `rows`.

    Salting is skipped if `lookup` is within the session's broadcast threshold, since `rows` is then not
    shuffled. The salt is a hash of the whole row, so it is deterministic across task retries; exact
    duplicates share a salt and should be pre-aggregated. Pass `hot` when the hot keys are already known.
    """
    if is_auto_broadcastable(lookup):
        hot = HotKeys()
    elif hot is None:
        hot = find_hot_keys(rows, keys)
    if not hot:
        return rows.join(lookup, list(keys), how)
    salt = F.pmod(F.hash(*rows.columns), hot.parts(rows.sparkSession, keys)) + 1
    salted = rows.withColumn(
        PARTITION_COLUMN, F.when(hot.include(keys), salt).otherwise(0)
    )
    return salted.join(
        hot.replicate(lookup, keys), [*keys, PARTITION_COLUMN], how
    ).drop(PARTITION_COLUMN)


def explode_range(
    rows: DataFrame, start_expr: str, end_expr: str, name: str
) -> DataFrame:
    """Emit one row per integer from `start_expr` to `end_expr` inclusive, distributing long ranges across tasks."""
    chunks = rows.filter(f"{start_expr} <= {end_expr}").selectExpr(
        "*",
        f"explode(sequence(bigint({start_expr}), bigint({end_expr}), {_NUMBERS_PER_ROW})) AS _chunk",
    )
    explode_expr = f"explode(sequence(_chunk, least(_chunk + {_NUMBERS_PER_ROW - 1}, {end_expr}))) AS {name}"
    return chunks.repartition(get_shuffle_partitions(rows.sparkSession)).selectExpr(
        *rows.columns, explode_expr
    )
