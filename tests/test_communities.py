"""Tests that a community detection pass shuffles each edge once and assigns each hot reader or book a single label."""

import random
import re
from collections import Counter, defaultdict
from unittest.mock import patch

from shelfstream import schemas
from shelfstream.models import communities
from tests.support import table, collect_tuples


def make_loan_graph(spark, loans):
    rows = [(seq, isbn, "pret", login) for seq, (login, isbn) in enumerate(loans)]
    return communities._LoanGraph(table(spark, schemas.MOVEMENTS_SCHEMA, rows))


def reference_best_communities(edges, labels):
    """Return the best community for each destination node in `edges`, given the source nodes' `labels`."""
    volumes = Counter(labels[src] for src, _ in edges)
    neighbour_label_counts = defaultdict(Counter)
    for src, dst in edges:
        neighbour_label_counts[dst][labels[src]] += 1
    return {
        dst: max(
            (n - counts.total() / len(edges) * volumes[label], label)
            for label, n in counts.items()
        )[1]
        for dst, counts in neighbour_label_counts.items()
    }


def test_label_updates_match_reference_implementation(spark, either_layout):
    rng = random.Random(0)
    logins = [f"r{n}" for n in range(30)] + ["glutton"] * 30
    isbns = [f"b{n}" for n in range(30)] + ["hit"] * 30
    loans = [(rng.choice(logins), rng.choice(isbns)) for _ in range(200)]
    graph = make_loan_graph(spark, loans)
    labels = graph.readers_alone
    expected = dict(collect_tuples(graph.named("login", labels), "login", "community"))
    for side, edges in (
        ("isbn", loans),
        ("login", [loan[::-1] for loan in loans]),
        ("isbn", loans),
    ):
        labels = graph.choose(side, labels, graph.unmerged(labels))
        expected = reference_best_communities(edges, expected)
        assert collect_tuples(graph.named(side, labels), side, "community") == sorted(
            expected.items()
        )


def test_hot_book_edges_are_distributed_across_tasks(spark, split_hot_keys):
    graph = make_loan_graph(spark, [(f"r{i}", "hit") for i in range(100)])
    books = graph.choose(
        "isbn", graph.readers_alone, graph.unmerged(graph.readers_alone)
    )
    [(n_edges, max_edges_per_row, n_labels)] = collect_tuples(
        books, "sum(size(loans))", "max(size(loans))", "count(DISTINCT community)"
    )
    assert (n_edges, n_labels) == (100, 1) and max_edges_per_row < 60


def test_label_update_uses_one_shuffle_and_no_sort(spark):
    graph = make_loan_graph(spark, [("ana", "a"), ("bo", "a"), ("bo", "b")])
    targets = graph.unmerged(graph.readers_alone)
    with patch.object(
        communities, "materialize", wraps=communities.materialize
    ) as materialize_spy:
        graph.choose("isbn", graph.readers_alone, targets)
    plan = (
        materialize_spy.call_args.args[0]
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert materialize_spy.call_count == len(re.findall(r"\bExchange", plan)) == 1
    assert "Sort" not in plan
