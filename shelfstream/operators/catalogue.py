"""Parse the raw catalogue, where each row is a holding (copies of a book at a branch) stored as strings.

Reports use `typed_holdings`, which casts without trimming and sets unparseable values to null. The desk
uses `clean_holdings`, which trims strings and rejects rows without a valid copy count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.functions.casts import as_date, as_int, as_text
from shelfstream.functions.evaluation import evaluate_once
from shelfstream.functions.text import trimmed
from shelfstream.schemas import BOOK_ATTRIBUTES, CATALOGUE_COLUMNS, CATALOGUE_TYPES

# Sort key for the records of a delivery that has not been landed yet.
FILE_ORDER = "struct(file_name, line_no)"

_PARSERS = {"string": as_text, "date": as_date, "int": as_int}


def typed_holdings(catalogue: DataFrame) -> DataFrame:
    """Cast holdings to the declared schema without trimming; empty and unparseable values become null."""
    return catalogue.withColumns(
        {name: _PARSERS[dtype](name) for name, dtype in CATALOGUE_TYPES.items()}
    )


def trimmed_holdings(catalogue: DataFrame) -> DataFrame:
    """Trim every catalogue column and replace nulls with empty strings."""
    return catalogue.withColumns({name: trimmed(name) for name in CATALOGUE_COLUMNS})


def clean_holdings(catalogue: DataFrame, strict: bool = False) -> DataFrame:
    """Trim holdings and cast the copy count to int. Invalid rows are dropped, or fail the job if `strict`."""
    copies = as_int("nb_exemplaires")
    if strict:
        error_message = F.concat(
            F.lit("Unreadable number of copies: "),
            F.to_json(F.struct(*catalogue.columns)),
        )
        copies = F.coalesce(copies, F.raise_error(error_message))
    return (
        trimmed_holdings(catalogue)
        .withColumn("nb_exemplaires", copies)
        .filter("nb_exemplaires IS NOT NULL")
    )


def rejected_holdings(catalogue: DataFrame) -> DataFrame:
    """Return the rows that `clean_holdings` drops, unchanged."""
    return catalogue.filter(as_int(trimmed("nb_exemplaires")).isNull())


def consolidate_holdings(catalogue: DataFrame, order_by: str = "row_seq") -> DataFrame:
    """Return one row per ISBN in `clean_holdings`, with its first holding's attributes and its total copies.

    `first_seq` is the value of the SQL expression `order_by` for that first holding.
    """
    holdings = catalogue.select(
        trimmed("isbn").alias("isbn"),
        *BOOK_ATTRIBUTES,
        evaluate_once(as_int(trimmed("nb_exemplaires"))).alias("stock_initial"),
        F.expr("1 AS n_holdings"),
        F.expr(f"{order_by} AS first_seq"),
    )
    # Aggregate first to avoid trimming attribute values that would be discarded.
    books = combine_books(holdings.filter("stock_initial IS NOT NULL"))
    return books.withColumns({name: trimmed(name) for name in BOOK_ATTRIBUTES})


def combine_books(books: DataFrame) -> DataFrame:
    """Merge partial `consolidate_holdings` results over disjoint holdings into one row per ISBN."""
    return books.groupBy("isbn").agg(
        # Aggregate each attribute separately so that column pruning can skip unused ones.
        *(F.expr(f"min_by({name}, first_seq) AS {name}") for name in BOOK_ATTRIBUTES),
        F.expr("sum(stock_initial) AS stock_initial"),
        F.expr("sum(n_holdings) AS n_holdings"),
        F.expr("min(first_seq) AS first_seq"),
    )


def holdings_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the (ISBN, branch) pairs that were added, removed or changed copy count between two catalogues."""

    def select_copies(catalogue: DataFrame, alias: str) -> DataFrame:
        return clean_holdings(catalogue).selectExpr(
            "isbn", "bibliotheque", f"nb_exemplaires AS {alias}"
        )

    change_type = """CASE WHEN old_copies IS NULL THEN 'added' WHEN new_copies IS NULL THEN 'removed'
                     ELSE 'recounted' END AS change"""
    return (
        select_copies(old, "old_copies")
        .unionByName(select_copies(new, "new_copies"), allowMissingColumns=True)
        .groupBy("isbn", "bibliotheque")
        .agg(
            F.expr("sum(old_copies) AS old_copies"),
            F.expr("sum(new_copies) AS new_copies"),
        )
        .filter("old_copies IS DISTINCT FROM new_copies")
        .selectExpr("isbn", "bibliotheque", change_type, "old_copies", "new_copies")
    )


def compute_book_upserts(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return the upserts that sync the `target` books with the full snapshot in `source`.

    `change` holds a book's latest change type: `inserted`, `updated`, `withdrawn` (a soft delete), or
    `unchanged`. Up-to-date books produce no row, so reapplying a delivery is idempotent.
    """
    value_columns = (*BOOK_ATTRIBUTES, "stock_initial")
    change_type = """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'withdrawn'
                     WHEN old = new THEN 'unchanged' ELSE 'updated' END AS change"""
    return (
        target.select(
            "isbn",
            _pack_struct(value_columns, "old"),
            F.expr("change = 'withdrawn' AS was_withdrawn"),
        )
        .join(source.select("isbn", _pack_struct(value_columns, "new")), "isbn", "full")
        .filter("IF(was_withdrawn, new IS NOT NULL, old IS DISTINCT FROM new)")
        .selectExpr("isbn", "ifnull(new, old) AS book", change_type)
        .selectExpr("isbn", "book.*", "change")
    )


def _pack_struct(columns: Sequence[str], alias: str) -> Column:
    return F.expr(f"struct({', '.join(columns)}) AS {alias}")
