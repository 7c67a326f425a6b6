"""Co-occurrence counts: the number of groups two items share, such as the readers of two books.

Pair generation is quadratic in group size, so the largest groups are excluded from it. Each item
records its membership of those groups in a bitmask, which completes the counts of pairs generated
from other groups. A prefix filter also excludes each item from its own largest groups. Items below
the minimum support are pruned first, and the remaining members of each group are split into tiles
to bound the work per row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.operators.ordered import top_k
from shelfstream.operators.skew import salted_join
from shelfstream.scratch import materialize, release_scratch_tables
from shelfstream.session import get_shuffle_partitions

# Maximum number of groups tracked by bitmask instead of paired. The mask is the low bits of an item's 64-bit code.
MASK_BITS = 8

_TILE_SIZE = 256


def tiled_pairs(memberships: DataFrame, tile_size: int = _TILE_SIZE) -> DataFrame:
    """Generate item pairs `(a, b)` with `a < b`, once per shared group, from distinct `(group, item)` rows."""
    group_sizes = memberships.groupBy("group").count().filter("count > 1")
    tiles = (
        salted_join(
            memberships,
            group_sizes.selectExpr("group", f"ceil(count / {tile_size}) AS n_tiles"),
            ["group"],
            "inner",
        )
        .groupBy("group", "n_tiles", F.expr("pmod(xxhash64(item), n_tiles) AS tile"))
        .agg(F.expr("sort_array(collect_list(item)) AS items"))
    )
    # Replicate each tile across its row and column in the lower triangle of the group's tile matrix.
    tile_pairs = (
        tiles.withColumn("other", F.expr("explode(sequence(0, n_tiles - 1))"))
        .selectExpr(
            "group",
            "greatest(tile, other) AS row",
            "least(tile, other) AS col",
            "tile",
            "items",
        )
        .repartition(
            get_shuffle_partitions(memberships.sparkSession), "group", "row", "col"
        )
        .groupBy("group", "row", "col")
        .agg(F.expr("max_by(items, tile) AS xs"), F.expr("min_by(items, tile) AS ys"))
    )
    return (
        tile_pairs.selectExpr("row = col AS same_tile", "ys", "explode(xs) AS x")
        .selectExpr("same_tile", "x", "explode(ys) AS y")
        .filter("x < y OR NOT same_tile")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
    )


def count_co_occurrences(
    memberships: DataFrame, min_support: int, n_unpaired: int
) -> tuple[DataFrame, DataFrame]:
    """Return the items and the item pairs that occur in at least `min_support` groups.

    `memberships` must hold materialized, distinct `(group, item)` rows. The first result has `item`,
    `n_groups` and `mask`, a membership bitmask for the `n_unpaired` largest groups. The second has two
    such structs, `a` and `b`, and their exact `n_common`. Pairs that co-occur only in those largest
    groups are omitted, so the result is complete when `n_unpaired < min_support`.
    """
    largest_groups = materialize(
        memberships.groupBy("group")
        .count()
        .orderBy(F.desc("count"), "group")
        .limit(min(n_unpaired, MASK_BITS))
        .selectExpr("posexplode(collect_list(group)) AS (bit, group)")
    )
    with_bits = memberships.join(F.broadcast(largest_groups), "group", "left")
    frequent_items = materialize(
        with_bits.groupBy("item")
        .agg(
            F.expr("count(*) AS n_groups"),
            F.expr("ifnull(bit_or(shiftleft(1, bit)), 0) AS mask"),
        )
        .filter(f"n_groups >= {min_support}")
        .withColumn(
            "code",
            F.expr(f"shiftleft(monotonically_increasing_id(), {MASK_BITS}) + mask"),
        )
    )
    unmasked = with_bits.filter("bit IS NULL").drop("bit")
    encoded = materialize(
        salted_join(unmasked, frequent_items, ["item"], "inner").selectExpr(
            "group", "code AS item"
        )
    )
    excluded = materialize(_largest_groups_per_item(encoded, min_support - 1))
    pair_counts = (
        tiled_pairs(encoded.join(excluded, ["group", "item"], "anti"))
        .groupBy("a", "b")
        .count()
    )
    if not excluded.isEmpty():
        pair_counts = _add_unpaired_group_counts(
            materialize(pair_counts), excluded, encoded
        )
    support_expr = f"count + bit_count(a & b & {2**MASK_BITS - 1}) AS n_common"
    pairs = materialize(
        pair_counts.selectExpr("a AS code_a", "b AS code_b", support_expr).filter(
            f"n_common >= {min_support}"
        )
    )
    release_scratch_tables(largest_groups, encoded, excluded)
    for side in "ab":
        item_lookup = frequent_items.selectExpr(
            f"code AS code_{side}", f"struct(item, n_groups, mask) AS {side}"
        )
        pairs = salted_join(pairs, item_lookup, [f"code_{side}"], "inner")
    return frequent_items.drop("code"), pairs.select("a", "b", "n_common")


def _largest_groups_per_item(encoded: DataFrame, n_groups: int) -> DataFrame:
    """Return the large-group memberships that the prefix filter excludes from pair generation.

    Each item skips up to `n_groups` of its largest groups, counting those in its bitmask. If two items
    share more than `n_groups` groups, both remain in the smallest, so the pair is still generated.
    """
    large_groups = encoded.groupBy("group").count().filter(f"count > {_TILE_SIZE}")
    ranked = top_k(
        encoded.join(large_groups, "group"), ["item"], ["count DESC", "group"], n_groups
    )
    return ranked.filter(
        f"rank_no + bit_count(item & {2**MASK_BITS - 1}) <= {n_groups}"
    ).select("group", "item")


def _add_unpaired_group_counts(
    pair_counts: DataFrame, excluded: DataFrame, encoded: DataFrame
) -> DataFrame:
    """Add to each pair's `count` the shared groups that the prefix filter excluded for either item."""
    directed_pairs = pair_counts.selectExpr(
        "a", "b", "stack(2, a, b, b, a) AS (item, other)"
    )
    shared_groups = salted_join(directed_pairs, excluded, ["item"], "inner").join(
        encoded.toDF("group", "other"), ["group", "other"], "semi"
    )
    missing_counts = (
        shared_groups.select("a", "b", "group").distinct().selectExpr("a", "b", "1L")
    )
    return (
        pair_counts.union(missing_counts)
        .groupBy("a", "b")
        .agg(F.sum("count").alias("count"))
    )
