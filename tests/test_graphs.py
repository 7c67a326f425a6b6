import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations, pairwise

import numpy as np

from shelfstream import schemas
from shelfstream.operators.affinity import top_co_borrowed_books, find_frequent_itemsets
from shelfstream.operators.graphs import connected_components, page_rank
from shelfstream.operators.identity import cluster_author_names
from shelfstream.operators.pairs import tiled_pairs
from tests.support import assert_same_rows, table, collect_tuples


def make_loan_log(spark, pairs):
    """Build a movement log with one loan per `(login, isbn)` pair, all on the same day."""
    day = datetime(2025, 1, 1)
    rows = [
        (seq, isbn, "pret", login, 1, day, day)
        for seq, (login, isbn) in enumerate(pairs)
    ]
    return table(spark, schemas.MOVEMENTS_SCHEMA, rows)


def test_tiled_pairs_emits_each_pair_once_per_group(spark):
    groups = {"large": range(40), "small": range(3), "single": [7]}
    members = table(
        spark,
        "group string, item int",
        [(g, item) for g, items in groups.items() for item in items],
    )
    expected = [pair for items in groups.values() for pair in combinations(items, 2)]
    assert_same_rows(tiled_pairs(members, tile_size=3), expected)


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    edges = [
        *pairwise(range(300)),
        *((1000, leaf) for leaf in range(1001, 1100)),
        (2000, 2000),
    ]
    members = defaultdict(set)
    for node, component in connected_components(
        table(spark, "a int, b int", edges)
    ).collect():
        members[component].add(node)
    assert sorted(members.values(), key=min) == [
        set(range(300)),
        set(range(1000, 1100)),
    ]


def test_page_rank_matches_power_iteration_with_salted_edges(spark):
    weights = np.random.default_rng(0).integers(0, 4, (12, 12))
    weights[9:] = 0
    edges = [(int(a), int(b), int(weights[a, b])) for a, b in zip(*weights.nonzero())]
    transition_matrix = np.vstack(
        [weights[:9] / weights[:9].sum(axis=1, keepdims=True), np.full((3, 12), 1 / 12)]
    )
    scores = np.full(12, 1 / 12)
    for _ in range(7):
        scores = 0.2 / 12 + 0.8 * scores @ transition_matrix
    edges = table(spark, "node bigint, target bigint, weight bigint", edges)
    ranks = page_rank(
        spark.range(12).toDF("node"), edges, iterations=7, damping=0.8, links_per_lane=3
    )
    assert_same_rows(ranks, enumerate(scores.tolist()))


def test_author_clustering_matches_single_code_point_edits_but_not_transpositions(
    spark,
):
    names = ["Anne Roy", "Anne Roy", "ROY, Anna", "Roy An🙂a", "Anne Ryo"]
    clusters = cluster_author_names(
        table(spark, "auteur string", [(name,) for name in names])
    )
    assert dict(collect_tuples(clusters, "auteur", "canonical")) == dict.fromkeys(
        names, "Anne Roy"
    ) | {"Anne Ryo": "Anne Ryo"}


def test_co_borrow_counts_include_heavy_readers_without_pair_explosion(spark):
    # Generating every book pair for these three readers would produce over a billion rows.
    isbns = [f"{i:05}" for i in range(30_000)]
    loans = [(login, isbn) for login in "abc" for isbn in isbns]
    loans += [(f"light{i}", isbn) for i in range(20) for isbn in ("20000", "25000")]
    top_books = top_co_borrowed_books(make_loan_log(spark, loans), k=3).filter(
        "isbn IN ('00001', '20000')"
    )
    assert collect_tuples(top_books, "isbn", "rank_no", "other_isbn", "n_common") == [
        *[("00001", 1, "00000", 3), ("00001", 2, "00002", 3), ("00001", 3, "00003", 3)],
        *[
            ("20000", 1, "25000", 23),
            ("20000", 2, "00000", 3),
            ("20000", 3, "00001", 3),
        ],
    ]


def test_co_borrow_counts_are_exact_with_fifty_heavy_readers(spark):
    rng = np.random.default_rng(0)
    interactions = np.vstack(
        [rng.random((50, 1500)) < 0.22, rng.random((40, 1500)) < 0.01]
    )
    cooccurrence = interactions.T.astype(float) @ interactions - np.diag(
        interactions.sum(axis=0)
    )
    expected = [
        (f"{book:04}", rank, f"{other:04}", int(cooccurrence[book, other]))
        for book in range(1500)
        for rank, other in enumerate(
            np.argsort(-cooccurrence[book], kind="stable")[:3], start=1
        )
        if cooccurrence[book, other] >= 6
    ]
    log = make_loan_log(
        spark,
        [
            (f"reader{reader}", f"{book:04}")
            for reader, book in np.argwhere(interactions)
        ],
    )
    assert (
        collect_tuples(
            top_co_borrowed_books(log, k=3, least_readers=6),
            "isbn",
            "rank_no",
            "other_isbn",
            "n_common",
        )
        == expected
    )


def test_frequent_itemsets_include_large_basket_without_pair_explosion(spark):
    rng = random.Random(0)
    baskets = [sorted(rng.sample("abcdefgh", rng.randrange(1, 6))) for _ in range(25)]
    large_basket = [*"abcdefgh", *map(str, range(30_000))]
    loans = [
        (f"reader{i}", isbn)
        for i, books in enumerate([*baskets, large_basket])
        for isbn in books
    ]
    counts = Counter(
        itemset
        for basket in baskets
        for size in (2, 3)
        for itemset in combinations(basket, size)
    )
    expected = [
        (*itemset, None)[:3] + (count + 1,)
        for itemset, count in counts.items()
        if count >= 2
    ]
    assert_same_rows(
        find_frequent_itemsets(make_loan_log(spark, loans)).drop("lift"), expected
    )
