"""Book affinity metrics based on co-borrowing and borrowing order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.operators.graphs import page_rank
from shelfstream.operators.loans import reader_loans
from shelfstream.operators.ordered import ordered_groups, top_k
from shelfstream.operators.pairs import MASK_BITS, count_co_occurrences
from shelfstream.operators.skew import salted_join
from shelfstream.scratch import materialize


def top_co_borrowed_books(
    movements: DataFrame, k: int = 10, least_readers: int = 2
) -> DataFrame:
    """Return the exact top `k` co-borrowed books for each book, ranked by readers in common.

    Books that share only the most active readers are matched by bitmask, without enumerating pairs.
    Such matches tie within a mask and ties break on ISBN, so only each mask's lowest ISBNs are candidates.
    """
    reader_books = materialize(
        reader_loans(movements).selectExpr("login AS group", "isbn AS item").distinct()
    )
    books, pairs = count_co_occurrences(reader_books, least_readers, MASK_BITS)
    rank_order = ["n_common DESC", "b"]
    symmetric_pairs = pairs.selectExpr(
        "inline(array((a, b), (b AS a, a AS b)))", "n_common"
    )

    masked_books = books.filter(f"bit_count(mask) >= {least_readers}")
    mask_candidates = top_k(masked_books, ["mask"], ["item"], k + 1).selectExpr(
        "struct(item, n_groups, mask) AS b",
        f"explode(sequence(0, {2**MASK_BITS - 1})) AS mask",
    )
    overlaps = mask_candidates.withColumn(
        "n_common", F.expr("bit_count(mask & b.mask)")
    )
    top_per_mask = top_k(
        overlaps.filter(f"n_common >= {least_readers}"), ["mask"], rank_order, k + 1
    )
    # Small enough to broadcast: at most k + 1 rows for each of the 2 ** MASK_BITS masks.
    mask_matches = masked_books.join(F.broadcast(top_per_mask), "mask").filter(
        "item <> b.item"
    )

    candidates = (
        top_k(symmetric_pairs, ["a"], rank_order, k)
        .drop("rank_no")
        .unionByName(
            mask_matches.selectExpr(
                "struct(item, n_groups, mask) AS a", "b", "n_common"
            )
        )
        .repartition("a")
        .groupBy("a", "b")
        .agg(F.expr("max(n_common) AS n_common"))
    )
    return top_k(candidates, ["a"], rank_order, k).selectExpr(
        "a.item AS isbn",
        "rank_no",
        "b.item AS other_isbn",
        "n_common",
        "n_common / sqrt(double(a.n_groups) * b.n_groups) AS cosine",
    )


def find_frequent_itemsets(movements: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find book pairs and triples in at least `min_baskets` baskets (one reader's loans on one day).

    A triple is counted only if its three pairs are frequent (Agrawal and Srikant's Apriori, 1994), and
    only in the baskets that contain its least frequent book.
    """
    loans = reader_loans(movements).selectExpr(
        "(login, date(logged_at) AS day) AS group", "isbn AS item"
    )
    baskets = materialize(loans.distinct())
    _, pairs = count_co_occurrences(baskets, min_baskets, n_unpaired=min_baskets - 1)

    a_is_rarer = "(a.n_groups, a.item) < (b.n_groups, b.item)"
    edges = materialize(
        pairs.selectExpr(f"IF({a_is_rarer}, a, b) AS a", f"IF({a_is_rarer}, b, a) AS b")
    )
    paths = salted_join(edges, edges.toDF("b", "c"), ["b"], "inner")
    candidates = materialize(paths.join(edges.toDF("a", "c"), ["a", "c"]))
    matches = salted_join(
        baskets, candidates.withColumn("item", F.expr("a.item")), ["item"], "inner"
    )
    for column in "bc":
        matches = matches.withColumn("item", F.expr(f"{column}.item")).join(
            baskets, ["group", "item"], "semi"
        )
    triples = matches.groupBy("a", "b", "c").count().filter(f"count >= {min_baskets}")

    return (
        pairs.selectExpr("sort_array(array(a, b)) AS books", "n_common AS n_baskets")
        .union(triples.selectExpr("sort_array(array(a, b, c))", "count"))
        .withColumn("total", baskets.selectExpr("count(DISTINCT group)").scalar())
        .selectExpr(
            *(
                f"get(books, {index}).item AS isbn_{suffix}"
                for index, suffix in enumerate("abc")
            ),
            "n_baskets",
            "aggregate(books, n_baskets / total, (lift, book) -> lift * total / book.n_groups) AS lift",
        )
    )


def book_page_rank(
    movements: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of each borrowed book, with edges between a reader's consecutive loans."""
    transitions = materialize(
        ordered_groups(reader_loans(movements), ["login"], ["seq"])
        .earlier(previous=("max", "struct(seq, isbn)"))
        .rows.groupBy(F.expr("previous.isbn AS node"), F.expr("isbn AS target"))
        .agg(F.expr("count(*) AS weight"))
    )
    books = transitions.selectExpr("target AS node").distinct()
    return page_rank(
        books, transitions.filter("node <> target"), iterations, damping
    ).toDF("isbn", "score")
