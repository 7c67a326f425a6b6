"""Entity resolution for ISBN formats and typos, editions of a work, and author name variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.functions.isbn import compact_isbn, isbn10_to_isbn13, isbn_status
from shelfstream.functions.text import folded, name_form, trimmed
from shelfstream.operators.catalogue import clean_holdings
from shelfstream.operators.graphs import connected_components, build_star_edges
from shelfstream.operators.holdings import author_totals
from shelfstream.operators.skew import salted_join
from shelfstream.scratch import materialize
from shelfstream.session import get_shuffle_partitions

_EDIT_KEY = ["key_high", "key_low"]


def _with_edit_keys(df: DataFrame, text_col: str, swaps: bool = False) -> DataFrame:
    """Explode each row into one row per blocking key of `text_col`. Strings within one edit share a key.

    A key is the string with a wildcard substituted or inserted at one position. With `swaps`, extra
    keys sort two adjacent characters to match transpositions. Keys are stored as 128-bit hashes, so
    longer strings produce more keys but the key size stays fixed.
    """
    bigram = f"substr({text_col}, place + 1, 2)"
    swap_marker = f"IF(width = 2, concat('~', least({bigram}, reverse({bigram}))), '')"
    hash_args = f"place, left({text_col}, place), {swap_marker}, substr({text_col}, place + width + 1)"
    return (
        df.repartition(get_shuffle_partitions(df.sparkSession))
        .selectExpr("*", f"explode(sequence(0, {2 if swaps else 1})) AS width")
        .filter(f"width <= length({text_col})")
        .selectExpr("*", f"explode(sequence(0, length({text_col}) - width)) AS place")
        .selectExpr(
            *df.columns,
            f"xxhash64({hash_args}) AS key_high",
            f"xxhash64(1, {hash_args}) AS key_low",
        )
    )


def with_canonical_isbn(df: DataFrame) -> DataFrame:
    """Add the validation `status` of each row's ISBN and, if valid, its ISBN-13 form as `canonical`."""
    digits, status = F.col("digits"), F.col("status")
    canonical = F.when(status == "isbn13", digits).when(
        status == "isbn10", isbn10_to_isbn13(digits)
    )
    validated = df.withColumn("digits", compact_isbn("isbn")).withColumn(
        "status", isbn_status(digits)
    )
    return validated.withColumn("canonical", canonical).drop("digits")


def isbn_spellings(catalogue: DataFrame, movements: DataFrame) -> DataFrame:
    """Return each distinct raw ISBN in the catalogue or movement log, with its validation status and ISBN-13."""
    isbn_counts = (
        catalogue.selectExpr("isbn", "TRUE AS is_holding")
        .union(movements.selectExpr("isbn", "FALSE"))
        .filter("isbn IS NOT NULL")
        .groupBy("isbn")
        .agg(
            F.expr("count_if(is_holding) AS n_holdings"),
            F.expr("count_if(NOT is_holding) AS n_movements"),
        )
    )
    return with_canonical_isbn(isbn_counts).selectExpr(
        "isbn", "status", "canonical", "n_holdings", "n_movements"
    )


def suggest_isbns(books: DataFrame, movements: DataFrame) -> DataFrame:
    """Suggest the closest catalogue ISBN for each logged ISBN with no match in `books`.

    Candidates are at most one edit away, ignoring separators. ISBNs that share a blocking key differ
    in a single character, so block size is bounded by the alphabet size.
    """
    catalogue_isbns = materialize(
        books.filter("isbn <> ''").select("isbn", compact_isbn("isbn").alias("known"))
    )
    unmatched_isbns = materialize(
        movements.filter("isbn IS NOT NULL")
        .groupBy("isbn")
        .agg(F.expr("count(*) AS n_movements"))
        .join(catalogue_isbns, "isbn", "anti")
        .withColumn("typed", compact_isbn("isbn"))
    )
    known_isbns = catalogue_isbns.groupBy("known").agg(
        F.expr("count(*) AS n_books"), F.expr("min(isbn) AS lowest")
    )
    best_matches = (
        _with_edit_keys(unmatched_isbns.select("typed").distinct(), "typed", swaps=True)
        # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast this table.
        .hint("merge")
        .join(_with_edit_keys(known_isbns, "known", swaps=True), _EDIT_KEY)
        .drop(*_EDIT_KEY)
        .distinct()
        .groupBy("typed", F.expr("IF(typed = known, 0, 1) AS distance"))
        .agg(
            F.expr("sum(n_books) AS n_candidates"), F.expr("min(lowest) AS suggestion")
        )
        .groupBy("typed")
        .agg(F.expr("min(struct(distance, n_candidates, suggestion)) AS best"))
    )
    suggestions = unmatched_isbns.join(best_matches, "typed", "left").selectExpr(
        "isbn", "n_movements", "best.*"
    )
    return suggestions.fillna(0, "n_candidates")


def _with_cluster_aggregates(
    nodes: DataFrame, memberships: DataFrame, *agg_exprs: str
) -> DataFrame:
    """Cluster `node` values by the keys they share in `memberships`, and add per-cluster aggregates."""
    components = connected_components(build_star_edges(memberships))
    clustered = materialize(
        nodes.join(components, "node", "left").withColumn(
            "component", F.expr("ifnull(component, node)")
        )
    )
    return salted_join(
        clustered,
        clustered.groupBy("component").agg(*map(F.expr, agg_exprs)),
        ["component"],
        "inner",
    )


def cluster_works(catalogue: DataFrame) -> DataFrame:
    """Cluster ISBNs into works, linking two ISBNs if any of their holdings share a normalized title and author."""
    title, author = folded("titre"), folded("auteur")
    match_key = F.when((title != "") & (author != ""), F.concat_ws("\n", title, author))
    isbn_keys = materialize(
        catalogue.filter("isbn RLIKE '[0-9]'")
        .select(trimmed("isbn").alias("node"), match_key.alias("key"))
        .distinct()
    )
    clustered = _with_cluster_aggregates(
        isbn_keys.select("node").distinct(),
        isbn_keys.filter("key IS NOT NULL"),
        "min(node) AS work_isbn",
        "count(*) AS n_isbns",
    )
    return clustered.selectExpr("node AS isbn", "work_isbn", "n_isbns")


def cluster_author_names(catalogue: DataFrame) -> DataFrame:
    """Cluster author names linked transitively by single-character edits, ignoring case, commas and word order."""
    names = materialize(
        catalogue.groupBy(trimmed("auteur").alias("node"))
        .agg(F.expr("count(*) AS n_holdings"))
        .filter("node <> ''")
        .withColumn("form", name_form("node"))
    )
    edit_keys = materialize(
        _with_edit_keys(names, "form").selectExpr("node", *_EDIT_KEY)
    )
    clustered = _with_cluster_aggregates(
        names.drop("form"),
        edit_keys,
        "min_by(node, (-n_holdings, node)) AS canonical",
        "count(*) AS n_spellings",
    )
    return clustered.selectExpr(
        "node AS auteur", "n_holdings", "canonical", "n_spellings"
    )


def totals_by_canonical_author(catalogue: DataFrame) -> DataFrame:
    """Sum copies per canonical author from `cluster_author_names`. The total is null if no count can be parsed."""
    totals_by_spelling = author_totals(clean_holdings(catalogue))
    return (
        cluster_author_names(catalogue)
        .join(totals_by_spelling, "auteur", "left")
        .groupBy(F.expr("canonical AS auteur"), "n_spellings")
        .agg(F.expr("sum(total_exemplaires) AS total_exemplaires"))
    )
