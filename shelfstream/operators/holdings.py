"""Aggregate reports on library holdings. Inputs come from `catalogue.typed_holdings` unless noted.

A total is null when none of its counts could be parsed. Null grouping keys form their own group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.operators.catalogue import clean_holdings
from shelfstream.scratch import materialize

TOP_AUTHORS = 3


def category_totals(holdings: DataFrame) -> DataFrame:
    """Count distinct ISBNs and total copies per category."""
    return holdings.groupBy("categorie").agg(
        F.expr("count(DISTINCT isbn) AS nb_titres_distincts"),
        F.expr("sum(nb_exemplaires) AS total_exemplaires"),
    )


def author_totals(holdings: DataFrame) -> DataFrame:
    """Sum copies per author name, treating each spelling separately."""
    return holdings.groupBy("auteur").agg(
        F.expr("sum(nb_exemplaires) AS total_exemplaires")
    )


def author_sort_order() -> list[Column]:
    """Return the author sort order: copies descending, then name ascending, with nulls last."""
    return [F.desc_nulls_last("total_exemplaires"), F.asc_nulls_last("auteur")]


def top_authors(holdings: DataFrame, k: int = TOP_AUTHORS) -> DataFrame:
    """Return the `k` authors with the most copies."""
    return author_totals(holdings).orderBy(*author_sort_order()).limit(k)


def year_totals(holdings: DataFrame) -> DataFrame:
    """Count distinct ISBNs per publication year."""
    year = F.expr("year(date_publication) AS annee")
    return holdings.groupBy(year).agg(
        F.expr("count(DISTINCT isbn) AS nb_livres_distincts")
    )


def opening_stock(holdings: DataFrame) -> DataFrame:
    """Return the initial stock per ISBN, with all copies available."""
    return (
        holdings.filter("isbn IS NOT NULL")
        .groupBy("isbn")
        .agg(
            F.expr("sum(nb_exemplaires) AS stock_initial"),
            F.expr("sum(nb_exemplaires) AS stock_actuel"),
        )
    )


def cube(holdings: DataFrame) -> DataFrame:
    """Count distinct ISBNs and total copies by branch, category and year, including all subtotals.

    `rolled_up` is the grouping ID, a bitmask of the rolled-up dimensions: branch (4), category (2), year (1).
    """
    dimensions = ("bibliotheque", "categorie", "annee")
    return (
        holdings.withColumn("annee", F.year("date_publication"))
        .cube(*dimensions)
        .agg(
            F.expr("int(grouping_id()) AS rolled_up"),
            F.expr("count(DISTINCT isbn) AS n_isbns"),
            F.expr("sum(nb_exemplaires) AS copies"),
        )
        .selectExpr("rolled_up", *dimensions, "n_isbns", "copies")
    )


def branch_overlap(catalogue: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of the collections of each pair of branches that share a book.

    Takes the raw, string-typed catalogue. To avoid a self-join on ISBN, books are counted per distinct
    set of branches, and each set contributes its count to every branch pair it contains. Set size is
    bounded by the number of branches, and pair counts are partially aggregated before the shuffle.
    """
    branch_sets = materialize(
        clean_holdings(catalogue)
        .filter("isbn <> '' AND bibliotheque <> '' AND nb_exemplaires > 0")
        .groupBy("isbn")
        .agg(F.expr("sort_array(collect_set(bibliotheque)) AS branches"))
        .groupBy("branches")
        .agg(F.expr("count(*) AS n_isbns"))
    )
    branch_sizes = (
        branch_sets.selectExpr("explode(branches) AS branch", "n_isbns")
        .groupBy("branch")
        .sum("n_isbns")
    )
    overlap_counts = (
        branch_sets.selectExpr("*", "posexplode(branches) AS (place, branch_b)")
        .selectExpr(
            "explode(slice(branches, 1, place)) AS branch_a", "branch_b", "n_isbns"
        )
        .groupBy("branch_a", "branch_b")
        .agg(F.expr("sum(n_isbns) AS n_common"))
    )
    jaccard = "n_common / (n_a + n_b - n_common) AS jaccard"
    return (
        overlap_counts.join(branch_sizes.toDF("branch_a", "n_a"), "branch_a")
        .join(branch_sizes.toDF("branch_b", "n_b"), "branch_b")
        .selectExpr("branch_a", "branch_b", "n_a", "n_b", "n_common", jaccard)
    )
