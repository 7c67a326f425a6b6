"""Detect communities of readers and books by optimizing bipartite modularity (Barber, 2007).

Modularity compares the loans within communities with the number expected by chance, so a bestseller that
everyone borrows does not link its readers. Each reader starts in a singleton community. Each iteration
assigns books to their best community, merges small communities into larger ones, and then reassigns
readers (following Liu and Murata, 2010). The number of communities is not fixed in advance.

Nodes are stored as rows with adjacency lists, so relabelling a side takes one shuffle and no join with the loans.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.operators.loans import READER_BOOK_KEY, reader_loans
from shelfstream.operators.skew import find_hot_keys, salted_join
from shelfstream.scratch import materialize, release_scratch_tables

# Pickle this module's functions by value so that workers do not need to import this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Upper bound on floating-point differences caused by summation order.
_TOLERANCE = 1e-12

_EDGES_PER_TASK = 100_000
_MAX_EDGES_PER_TASK = 600_000

_LABELS_SCHEMA = (
    "node bigint, n_loans bigint, community bigint, neighbours array<bigint>, loans array<bigint>, "
    "partners array<bigint>, partner_loans array<bigint>"
)
_PROPOSALS_SCHEMA = "task int, " + ", ".join(
    f"{name} array<bigint>" for name in ("node", "loans", "other", "target", "volume")
)


def find_communities(movements: DataFrame) -> DataFrame:
    """Return one row per reader and per book. Each `community` is identified by the ISBN of its most borrowed book.

    Iterates until modularity stops improving, and returns the best labelling found.
    """
    graph = _LoanGraph(movements)
    modularity = -1.0
    best_labels = ()
    readers = graph.readers_alone
    while True:
        books = graph.choose("isbn", readers, graph.unmerged(readers))
        flows = graph.flows(books)
        previous_modularity = modularity
        modularity = graph.modularity(flows)
        if modularity <= previous_modularity + _TOLERANCE:
            release_scratch_tables(flows)
            graph.forget(readers, books)
            break
        merged = graph.merge(flows)
        release_scratch_tables(flows)
        graph.forget(*best_labels)
        best_labels = (readers, books)
        readers = graph.choose("login", books, merged)

    readers, books = map(graph.named, READER_BOOK_KEY, best_labels)
    members = readers.selectExpr(
        "'reader' AS kind", "login AS member", "n_loans", "community"
    ).union(books.selectExpr("'book'", "isbn", "n_loans", "community"))
    community_stats = members.groupBy("community").agg(
        F.expr(
            "min_by(member, (-n_loans, member)) FILTER (WHERE kind = 'book') AS name"
        ),
        F.expr("count_if(kind = 'reader') AS n_readers"),
        F.expr("count_if(kind = 'book') AS n_books"),
    )
    with_stats = salted_join(members, community_stats, ["community"], "inner")
    return with_stats.selectExpr(
        "kind", "member", "n_loans", "name AS community", "n_readers", "n_books"
    )


class _LoanGraph:
    """A bipartite graph of readers and books, with integer node ids and edges weighted by loan count.

    A labelling of either side holds each `node`'s `community`, `neighbours` and edge weights (`loans`). A hot
    node has a negative id, and its edges are split across several rows. A targets table
    `(community, target, volume)` maps each community to its new label and that side's loan count under that label.
    """

    def __init__(self, movements: DataFrame):
        counts = materialize(
            reader_loans(movements)
            .groupBy(*READER_BOOK_KEY)
            .agg(F.expr("count(*) AS loans"))
        )
        n_edges, n_loans = counts.selectExpr("count(*)", "sum(loans)").first()
        self._n_loans = n_loans or 1
        self._total = f"{self._n_loans}D"
        self._hot = {side: find_hot_keys(counts, [side]) for side in READER_BOOK_KEY}
        n_cores = movements.sparkSession.sparkContext.defaultParallelism
        self._n_tasks = max(
            min(n_cores, n_edges // _EDGES_PER_TASK + 2),
            n_edges // _MAX_EDGES_PER_TASK + 1,
        )

        self._nodes, edges = {}, counts
        for side, hot_keys in reversed(self._hot.items()):
            sign = F.when(hot_keys.include([side]), -1).otherwise(1) if hot_keys else 1
            degrees = counts.groupBy(side).agg(F.expr("sum(loans) AS n_loans"))
            nodes = materialize(
                degrees.withColumn("node", (F.monotonically_increasing_id() + 1) * sign)
            )
            edges = salted_join(
                edges,
                nodes.selectExpr(side, f"node AS {side}_node"),
                [side],
                "inner",
                hot_keys,
            )
            self._nodes[side] = nodes
        task_sql = f"int(pmod(IF(login_node < 0, isbn_node, login_node), {self._n_tasks})) AS task"
        proposals = edges.selectExpr(
            task_sql,
            "login_node",
            "loans",
            "isbn_node",
            "xxhash64(login) AS own",
            "0L AS volume",
        )
        self.readers_alone = self._label(proposals)
        self._stored = {self.readers_alone: self.readers_alone}
        release_scratch_tables(counts)

    def unmerged(self, labels: DataFrame) -> DataFrame:
        """Return a targets table that maps each community to itself."""
        volumes = labels.groupBy("community").agg(F.expr("sum(n_loans) AS volume"))
        return materialize(
            volumes.selectExpr("community", "community AS target", "volume")
        )

    def choose(self, side: str, neighbours: DataFrame, targets: DataFrame) -> DataFrame:
        """Label each node of `side` with the target that has the highest modularity gain. Releases `targets`."""
        edges = salted_join(
            neighbours.select("node", "community", "neighbours", "loans"),
            targets,
            ["community"],
            "inner",
        )
        labels = stored = self._label(
            edges.mapInArrow(
                partial(_propose_labels, n_tasks=self._n_tasks), _PROPOSALS_SCHEMA
            )
        )
        if self._hot[side]:
            labels = stored.withColumn(
                "community", self._settle_hot_nodes(side, stored, targets)
            )
        self._stored[labels] = stored
        release_scratch_tables(targets)
        return labels

    def _label(self, proposals: DataFrame) -> DataFrame:
        """Select labels from `proposals`, whose columns are lists or scalars in `_PROPOSALS_SCHEMA` order."""
        by_task = proposals.repartitionById(self._n_tasks, "task")
        return materialize(
            by_task.mapInArrow(
                partial(_select_best_labels, total=self._n_loans), _LABELS_SCHEMA
            )
        )

    def _settle_hot_nodes(
        self, side: str, labels: DataFrame, targets: DataFrame
    ) -> Column:
        """Return each row's community, aggregating all rows of a hot node. Fewer than `n_skew_partitions` nodes are hot."""
        hot_labels = (
            labels.where("node < 0")
            .selectExpr(
                "node", "inline(arrays_zip(partners, partner_loans)) AS (target, loans)"
            )
            .groupBy("node", "target")
            .agg(F.expr("sum(loans) AS loans"))
            .join(targets.where("community = target"), "target")
            .join(F.broadcast(self._nodes[side].where("node < 0")), "node")
            .groupBy("node")
            .agg(
                F.expr(
                    f"max((loans - n_loans / {self._total} * volume, target)).target"
                )
            )
        )
        map_entries = ", ".join(
            f"{node}L, {community}L" for node, community in hot_labels.collect()
        )
        return F.expr(f"IF(node < 0, map({map_entries})[node], community)")

    def flows(self, books: DataFrame) -> DataFrame:
        """For communities `a` and `b`, count loans of b's books to a's readers (`took`) and the reverse (`gave`)."""
        return materialize(
            books.selectExpr(
                "inline(arrays_zip(partners, partner_loans)) AS (a, loans)",
                "community AS b",
            )
            .groupBy("a", "b")
            .agg(F.expr("sum(loans) AS loans"))
            .selectExpr(
                "stack(2, a, b, loans, 0L, b, a, 0L, loans) AS (a, b, took, gave)"
            )
            .groupBy("a", "b")
            .agg(F.expr("sum(took) AS took"), F.expr("sum(gave) AS gave"))
        )

    def modularity(self, flows: DataFrame) -> float:
        contribution_sql = f"sum(IF(a = b, took, 0)) - sum(took) / {self._total} * sum(gave) AS above_chance"
        contributions = flows.groupBy("a").agg(F.expr(contribution_sql))
        return (
            contributions.selectExpr(f"sum(above_chance) / {self._total}").first()[0]
            or 0.0
        )

    def merge(self, flows: DataFrame) -> DataFrame:
        """Return targets merging each community's books into its best neighbour, if that is larger and proposes no merge."""
        volumes = flows.groupBy("a").agg(
            F.expr("(sum(took) AS took, sum(gave) AS gave) AS volume")
        )
        hot_keys = find_hot_keys(flows, ["a"])
        pairs = salted_join(
            flows.where("a <> b"), volumes.toDF("a", "of_a"), ["a"], "inner", hot_keys
        )
        pairs = salted_join(
            pairs, volumes.toDF("b", "of_b"), ["b"], "inner", hot_keys
        ).selectExpr(
            "a",
            "b",
            f"took + gave - of_a.took / {self._total} * of_b.gave - of_b.took / {self._total} * of_a.gave AS gain",
            "sign(of_b.took + of_b.gave - of_a.took - of_a.gave) + IF(b > a, 0.5, 0) > 0 AS is_larger",
        )
        merge_candidates = materialize(
            pairs.where("gain > 0")
            .groupBy("a")
            .agg(F.expr("max((gain, b, is_larger)) AS best"))
            .where("best.is_larger")
            .selectExpr("a AS community", "best.b AS target")
        )
        accepted_merges = merge_candidates.join(
            merge_candidates.selectExpr("community AS target"), "target", "anti"
        )
        targets = volumes.selectExpr("a AS community", "volume.gave").join(
            accepted_merges, "community", "left"
        )
        targets = targets.withColumn("target", F.expr("ifnull(target, community)"))
        merged = materialize(
            targets.selectExpr(
                "community", "target", "sum(gave) OVER (PARTITION BY target) AS volume"
            )
        )
        release_scratch_tables(merge_candidates)
        return merged

    def named(self, side: str, labels: DataFrame) -> DataFrame:
        """Map node ids back to their natural keys, returning `(login or isbn, n_loans, community)`."""
        return materialize(
            self._nodes[side]
            .join(labels.select("node", "community").distinct(), "node")
            .drop("node")
        )

    def forget(self, *labellings: DataFrame) -> None:
        release_scratch_tables(*map(self._stored.pop, labellings))


def _to_list_array(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(starts, len(values)), values)


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_values, prepend=-1))


def _propose_labels(
    batches: Iterator[pa.RecordBatch], n_tasks: int
) -> Iterator[pa.RecordBatch]:
    """Propagate each node's target label to its neighbours, packing each batch into one row per destination task."""
    for batch in batches:
        nodes, loans = (
            batch[name].flatten().to_numpy() for name in ("neighbours", "loans")
        )
        senders = pc.list_parent_indices(batch["neighbours"]).to_numpy()
        tasks = (
            np.where(nodes < 0, batch["node"].to_numpy()[senders], nodes) % n_tasks
        ).astype(np.int32)
        order = np.argsort(tasks, kind="stable")
        starts, senders = _run_starts(tasks[order]), senders[order]
        sender_columns = (
            batch[name].to_numpy()[senders] for name in ("node", "target", "volume")
        )
        list_columns = (
            _to_list_array(values, starts)
            for values in (nodes[order], loans[order], *sender_columns)
        )
        yield pa.record_batch(
            [tasks[order[starts]], *list_columns],
            ["task", "node", "loans", "other", "target", "volume"],
        )


def _select_best_labels(
    batches: Iterator[pa.RecordBatch], total: int
) -> Iterator[pa.RecordBatch]:
    """Sum each node's loans by target and select the one with the highest modularity gain. Ties go to the highest id."""
    if not (batch_list := list(batches)):
        return
    node, loans, neighbour, target, volume = (
        (
            pc.list_flatten(column) if pa.types.is_list(column.type) else column
        ).to_numpy()
        for column in pa.Table.from_batches(batch_list).columns[1:]
    )
    (node_codes, nodes), (target_codes, targets) = pd.factorize(node), pd.factorize(
        target, sort=True
    )
    order = np.argsort(pair_keys := node_codes * len(targets) + target_codes)
    pair_starts = _run_starts(pair_keys[order])
    loans = loans[order]

    pair_rows = order[pair_starts]
    pair_loans = np.add.reduceat(loans, pair_starts)
    starts = _run_starts(pair_nodes := node_codes[pair_rows])
    n_loans = np.add.reduceat(pair_loans, starts)
    gain = pair_loans - n_loans[pair_nodes] / total * volume[pair_rows]
    is_best = gain == np.maximum.reduceat(gain, starts)[pair_nodes]
    yield pa.record_batch(
        {
            "node": nodes,
            "n_loans": n_loans,
            "community": targets[
                np.maximum.reduceat(
                    np.where(is_best, target_codes[pair_rows], -1), starts
                )
            ],
            "neighbours": _to_list_array(neighbour[order], pair_starts[starts]),
            "loans": _to_list_array(loans, pair_starts[starts]),
            "partners": _to_list_array(target[pair_rows], starts),
            "partner_loans": _to_list_array(pair_loans, starts),
        }
    )
