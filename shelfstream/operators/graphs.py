"""Iterative graph algorithms. Intermediate state is materialized to limit recomputation after executor loss."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.operators.skew import find_hot_keys, salted_join
from shelfstream.scratch import cached, materialize, release_scratch_tables
from shelfstream.session import get_shuffle_partitions

_POOL_NODE = -1
_CHECKPOINT_INTERVAL = 5


def build_star_edges(memberships: DataFrame) -> DataFrame:
    """Build edges `(a, b)` from each `node` to the smallest node that matches it on all other columns.

    This connects each group with one edge per node instead of one per pair.
    """
    key_cols = [name for name in memberships.columns if name != "node"]
    shared_keys = memberships.groupBy(*key_cols).count().filter("count > 1")
    hot_keys = find_hot_keys(memberships, key_cols)
    linked_nodes = materialize(
        salted_join(memberships, shared_keys, key_cols, "semi", hot_keys)
    )
    hubs = linked_nodes.groupBy(*key_cols).agg(F.expr("min(node) AS b"))
    return salted_join(linked_nodes, hubs, key_cols, "inner", hot_keys).selectExpr(
        "node AS a", "b"
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for every node with an edge `(a, b)` to another node.

    Each component is identified by one of its nodes. Every iteration contracts each node into the
    lowest-hash node of its neighbourhood, using a new hash each time. The graph shrinks by a constant
    factor per iteration regardless of its diameter (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020).
    """
    symmetric_edges = input_edges.filter("a <> b").selectExpr(
        "inline(array((a, b), (b AS a, a AS b)))"
    )
    edges = materialize(symmetric_edges.distinct())
    contractions = []
    while not edges.isEmpty():
        ranked_a, ranked_b = (
            f"(xxhash64({endpoint}, {len(contractions)}) AS rank, {endpoint} AS node)"
            for endpoint in "ab"
        )
        parents = materialize(
            edges.groupBy("a").agg(
                F.expr(f"least({ranked_a}, min({ranked_b})).node AS b")
            )
        )
        hot_keys = find_hot_keys(edges, ["a"])
        relabelled = salted_join(
            edges, parents.toDF("a", "new_a"), ["a"], "inner", hot_keys
        )
        relabelled = salted_join(
            relabelled, parents.toDF("b", "new_b"), ["b"], "inner", hot_keys
        )
        contracted = materialize(
            relabelled.filter("new_a <> new_b")
            .selectExpr("new_a AS a", "new_b AS b")
            .distinct()
        )
        release_scratch_tables(edges)
        edges = contracted
        contractions.append(parents)

    components = contractions.pop() if contractions else edges
    for parents in reversed(contractions):
        resolved = salted_join(parents, components.toDF("b", "later"), ["b"])
        components = resolved.selectExpr("a", "ifnull(later, b) AS b")
    return components.toDF("node", "component")


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int,
    damping: float,
    links_per_lane: int = 50_000,
) -> DataFrame:
    """Compute weighted PageRank `(node, score)` from materialized edges `(node, target, weight)`.

    Dangling nodes distribute their score across all nodes. Edges are shuffled once and cached, so each
    iteration shuffles only scores. The edges of a high-degree node are salted across several buckets
    (`lane`), and its score is replicated to each bucket.
    """
    outgoing_totals = edges.groupBy("node").agg(
        F.expr("sum(weight) AS total"), F.expr("count(*) AS n_links")
    )
    node_index = materialize(
        nodes.join(outgoing_totals, "node", "left").selectExpr(
            "node",
            "monotonically_increasing_id() AS id",
            f"ifnull(n_links, 0) DIV {links_per_lane} + 1 AS n_lanes",
            "total",
            f"IF(total IS NULL, 1, 1 - {damping}D) AS pooled",
        )
    )
    n_nodes = max(node_index.count(), 1)
    pool_exprs = (f"{_POOL_NODE} AS id", f"{n_nodes // links_per_lane + 1} AS n_lanes")
    scores = node_index.selectExpr("id", "n_lanes", f"1 / {n_nodes} AS score").union(
        node_index.selectExpr(*pool_exprs, f"sum(pooled) / {n_nodes}")
    )
    transitions = _transition_weights(
        node_index, edges, pool_exprs, n_nodes
    ).repartition(get_shuffle_partitions(edges.sparkSession), "id", "lane")
    checkpoints = []
    with cached(transitions):
        for iteration in range(1, iterations + 1):
            scores = (
                scores.selectExpr(
                    "id", "explode(sequence(0, n_lanes - 1)) AS lane", "score"
                )
                .hint("shuffle_hash")
                .join(transitions, ["id", "lane"])
                .groupBy(F.expr("target_id AS id"), F.expr("target_lanes AS n_lanes"))
                .agg(F.expr("sum(score * share) AS score"))
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = materialize(scores)
                checkpoints.append(scores)
    release_scratch_tables(*checkpoints[:-1])
    return node_index.join(scores, "id").select("node", "score")


def _transition_weights(
    node_index: DataFrame, edges: DataFrame, pool_exprs: Sequence[str], n_nodes: int
) -> DataFrame:
    """Build the transition matrix: the `share` of its score that each node sends to each target per iteration.

    Teleportation and dangling-node mass is redistributed through a virtual pool node. The fraction of
    a node's incoming score that is destined for the pool is routed there in the same iteration, so the
    pool never lags and no iteration has to wait for a global sum.
    """
    targets = node_index.selectExpr(
        "node AS target",
        "id AS target_id",
        "n_lanes AS target_lanes",
        "pooled AS leaves",
    )
    normalized_edges = salted_join(edges, node_index, ["node"], "inner").selectExpr(
        "id", "n_lanes", "target", "(1 - pooled) * weight / total AS share"
    )
    node_transitions = materialize(
        salted_join(
            normalized_edges,
            targets,
            ["target"],
            "inner",
            find_hot_keys(edges, ["target"]),
        )
        .unionByName(targets.selectExpr("*", *pool_exprs, f"1 / {n_nodes} AS share"))
        .selectExpr(
            "id",
            "pmod(xxhash64(target), n_lanes) AS lane",
            "target_id",
            "target_lanes",
            "share",
            "leaves",
        )
    )
    pool_transitions = node_transitions.groupBy("id", "lane").agg(
        F.expr("sum(share * leaves) AS share")
    )
    return node_transitions.drop("leaves").union(
        pool_transitions.selectExpr("id", "lane", *pool_exprs, "share")
    )
