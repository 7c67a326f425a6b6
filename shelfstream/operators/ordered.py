"""Skew-tolerant running aggregates, row numbering and top-k per group.

A window processes each group in a single task, and one bestseller can account for a third of a log.
Hot groups are therefore split into range partitions. Each range is windowed separately and then
combined with the aggregates of the preceding ranges: a parallel prefix scan (Blelloch, "Prefix sums
and their applications", 1990). Other groups are not split, and without hot keys the plan is a plain window.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfstream.operators.skew import (
    PARTITION_COLUMN,
    HotKeys,
    find_hot_keys,
    n_skew_partitions,
)
from shelfstream.scratch import materialize

_SAMPLES_PER_PARTITION = 20

# SQL templates that merge the aggregate of preceding partitions with the running aggregate of the current one.
_COMBINE = {
    "sum": "ifnull({}, 0) + {}",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null `keys`, each group in ascending `order`. Build with `ordered_groups`."""

    parts: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    hot: HotKeys

    @property
    def rows(self) -> DataFrame:
        """The rows with all derived columns, without the internal partition column."""
        return self.parts.drop(PARTITION_COLUMN)

    @property
    def hot_parts(self) -> DataFrame:
        """The rows of the groups that were split. Filtering by key allows predicate pushdown."""
        return (
            self.parts.filter(self.hot.include(self.keys)) if self.keys else self.parts
        )

    def part_by_part(self) -> "OrderedGroups":
        """Treat each range partition as its own group, for callers that merge the partial results themselves."""
        return replace(self, keys=self._task_keys, hot=HotKeys())

    def sorted_parts(self) -> DataFrame:
        """Repartition and sort for a streaming pass, so each range is contiguous and ordered in one Spark partition."""
        return self.parts.repartition(*self._task_keys).sortWithinPartitions(
            *self._task_keys, *map(F.expr, self.order)
        )

    def attach(self, lookup_df: DataFrame) -> "OrderedGroups":
        """Left-join a lookup table with one row per key, reusing the window shuffle."""
        if self.hot:
            lookup_df = self.hot.replicate(lookup_df, self.keys)
        return replace(self, parts=self.parts.join(lookup_df, self._task_keys, "left"))

    def derive(self, **expressions: str) -> "OrderedGroups":
        """Add columns from SQL expressions, each of which may reference the columns added before it."""
        df = self.parts
        for name, expression in expressions.items():
            df = df.withColumn(name, F.expr(expression))
        return replace(self, parts=df)

    def earlier(self, **aggregates: tuple[str, str]) -> "OrderedGroups":
        """Add running aggregates over the preceding rows of each group, given as `name=(function, SQL expression)`.

        The current row is excluded. Supports `sum` (0 for the first row), `min` and `max` (null for the first row).
        """
        window_cols = {
            name: _aggregate_preceding(*spec, self._task_keys, self.order)
            for name, spec in aggregates.items()
        }
        windowed = self.parts.withColumns(window_cols)
        if not self._is_split:
            return replace(self, parts=windowed)
        combined_cols = {
            name: F.expr(_COMBINE[agg_func].format(f"_carried_{name}", name))
            for name, (agg_func, _) in aggregates.items()
        }
        # Materialize so that each chained aggregate does not double the plan. Global row numbering
        # (no keys) has only one aggregate, so it skips this.
        prefix_aggregates = (
            materialize(self._carried(aggregates))
            if self.keys
            else self._carried(aggregates)
        )
        joined = windowed.join(prefix_aggregates, self._task_keys, "left")
        return replace(
            self, parts=joined.withColumns(combined_cols).selectExpr(*windowed.columns)
        )

    def _carried(self, aggregates: dict[str, tuple[str, str]]) -> DataFrame:
        """For each range partition of a hot group, compute the aggregates over all preceding partitions."""
        partition_aggregates = self.hot_parts.groupBy(*self._task_keys).agg(
            *(
                F.expr(f"{agg_func}({value_expr}) AS {name}")
                for name, (agg_func, value_expr) in aggregates.items()
            )
        )
        prefix_cols = (
            _aggregate_preceding(agg_func, name, self.keys, [PARTITION_COLUMN]).alias(
                f"_carried_{name}"
            )
            for name, (agg_func, _) in aggregates.items()
        )
        return partition_aggregates.select(*self._task_keys, *prefix_cols)

    @property
    def _is_split(self) -> bool:
        return bool(self.hot) or not self.keys

    @property
    def _task_keys(self) -> list[str]:
        return [*self.keys, PARTITION_COLUMN] if self._is_split else list(self.keys)


def ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    hot_keys: HotKeys | None = None,
) -> OrderedGroups:
    """Group `df` by `keys` and order each group by the SQL expressions `order`, range-partitioning hot groups."""
    hot_keys = find_hot_keys(df, keys) if hot_keys is None else hot_keys
    if not hot_keys:
        return OrderedGroups(
            df.withColumn(PARTITION_COLUMN, F.lit(0)), keys, order, hot_keys
        )
    # Coalesce adjacent ranges for keys with a small share of the hot rows.
    partition_id = F.ceil(
        F.col(PARTITION_COLUMN).cast("long")
        * hot_keys.parts(df.sparkSession, keys)
        / n_skew_partitions(df.sparkSession)
    )
    partitioned = _with_range_partitions(
        df, hot_keys.include(keys), order, hot_keys.n_rows
    ).withColumn(PARTITION_COLUMN, partition_id.cast("int"))
    return OrderedGroups(partitioned, keys, order, hot_keys)


def with_row_number(df: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Add a 1-based global row number in a total `order`. `df` is scanned several times, so materialize it first."""
    partitioned = _with_range_partitions(df, F.lit(True), order, df.count())
    global_group = OrderedGroups(partitioned, [], order, HotKeys())
    return (
        global_group.earlier(**{output_col: ("sum", "1")})
        .derive(**{output_col: f"{output_col} + 1"})
        .rows
    )


def top_k(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `rank_no`.

    Spark applies the window group limit in each task before the shuffle, so large groups need no splitting.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)})"
    return df.withColumn("rank_no", F.expr(rank_expr)).filter(f"rank_no <= {k}")


def _aggregate_preceding(
    agg_func: str, value_expr: str, keys: Sequence[str], order: Sequence[str]
) -> Column:
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    window_expr = f"{agg_func}({value_expr}) OVER ({partition_clause} ORDER BY {', '.join(order)} {frame})"
    return F.expr(f"ifnull({window_expr}, 0)" if agg_func == "sum" else window_expr)


def _with_range_partitions(
    df: DataFrame, should_split: Column, order: Sequence[str], n_rows: int
) -> DataFrame:
    """Assign the roughly `n_rows` rows matching `should_split` to balanced ranges, numbered from 1 by `order`.

    Range boundaries are quantiles of a small sample. They are embedded in the plan as a literal to stay
    consistent across stages and task retries. Each row's partition is found by binary search.
    """
    n_partitions = n_skew_partitions(df.sparkSession)
    sort_key = F.expr(
        f"struct({', '.join(f'{term} AS by_{index}' for index, term in enumerate(order))})"
    )
    fraction = min(1.0, _SAMPLES_PER_PARTITION * n_partitions / max(n_rows, 1))
    sample = (
        df.filter(should_split)
        .sample(fraction, seed=0)
        .select(sort_key.alias("position"))
    )
    quantiles = f"filter(sorted, (cut, index) -> index > 0 AND index % ceil(size(sorted) / {n_partitions}) = 0)"
    sorted_sample = sample.selectExpr("sort_array(collect_list(position)) AS sorted")
    boundaries_json = sorted_sample.selectExpr(f"to_json({quantiles})").first()[0]
    boundaries = F.sort_array(
        F.from_json(
            F.lit(boundaries_json), ArrayType(sample.schema["position"].dataType)
        )
    )

    partitioned = df.withColumns(
        {
            PARTITION_COLUMN: should_split.cast("int"),
            "_at": F.when(should_split, sort_key),
            "_cuts": boundaries,
        }
    )
    for power in reversed(range((n_partitions - 1).bit_length())):
        search_step = f"{PARTITION_COLUMN} + IF(get(_cuts, {PARTITION_COLUMN} + {2**power - 2}) <= _at, {2**power}, 0)"
        partitioned = partitioned.withColumn(PARTITION_COLUMN, F.expr(search_step))
    return partitioned.drop("_at", "_cuts")
