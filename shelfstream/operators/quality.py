"""Data quality checks for the raw catalogue.

Checks report problems without dropping rows. Values are trimmed before validation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.functions.casts import as_bigint, as_date_with_format
from shelfstream.functions.text import trimmed
from shelfstream.operators.catalogue import trimmed_holdings
from shelfstream.operators.skew import get_hot_keys_from_counts, salted_join
from shelfstream.schemas import BOOK_ATTRIBUTES, CATALOGUE_COLUMNS

# Accepted date formats, in order of precedence.
ISO_DATE_FORMATS = ("yyyy-MM-dd",)
COMMON_DATE_FORMATS = (
    *ISO_DATE_FORMATS,
    "yyyy/MM/dd",
    "MM/dd/yyyy",
    "dd/MM/yyyy",
    "yyyy-MM",
    "yyyy",
)


def _with_error_flags(
    holdings: DataFrame, date_formats: Sequence[str] = ISO_DATE_FORMATS
) -> DataFrame:
    """Add `bad_date` and `bad_copies` flags to trimmed holdings. The date is optional; the copy count is required."""
    date_text = F.col("date_publication")
    parsed_date = F.coalesce(
        *(as_date_with_format(date_text, date_format) for date_format in date_formats)
    )
    return holdings.withColumns(
        {
            "bad_date": (date_text != "") & parsed_date.isNull(),
            "bad_copies": as_bigint("nb_exemplaires").isNull(),
        }
    )


def verdict(df: DataFrame, error_condition: str) -> DataFrame:
    """Return one summary row `(n_rows, n_bad, ok)`, where `ok` means no row matches the SQL `error_condition`."""
    return df.selectExpr(
        "count(*) AS n_rows",
        f"count_if({error_condition}) AS n_bad",
        f"count_if({error_condition}) = 0 AS ok",
    )


def date_verdict(catalogue: DataFrame, extra_formats: Sequence[str] = ()) -> DataFrame:
    """Check that every date is empty or valid in yyyy-MM-dd or `extra_formats`. Return one row `(n_rows, n_bad, ok)`."""
    return verdict(
        _with_error_flags(
            trimmed_holdings(catalogue), (*ISO_DATE_FORMATS, *extra_formats)
        ),
        "bad_date",
    )


def parse_dates(
    catalogue: DataFrame, date_formats: Sequence[str] = COMMON_DATE_FORMATS
) -> DataFrame:
    """Add the trimmed `date_text`, its parse `status`, the first `matched_format` and the resulting `published_on`.

    A value is `ambiguous` if matching formats parse it to different dates, e.g. 01/02/2003.
    """
    parse_attempts = (
        F.struct(
            F.lit(date_format).alias("format"),
            as_date_with_format(F.col("date_text"), date_format).alias("day"),
        )
        for date_format in date_formats
    )
    status = """CASE WHEN date_text = '' THEN 'blank' WHEN size(fits) = 0 THEN 'unreadable'
                     WHEN size(array_distinct(fits.day)) > 1 THEN 'ambiguous' ELSE 'readable' END"""
    first_match = F.get("fits", 0)
    return (
        catalogue.withColumn("date_text", trimmed("date_publication"))
        .withColumn(
            "fits",
            F.filter(
                F.array(*parse_attempts), lambda attempt: F.isnotnull(attempt.day)
            ),
        )
        .withColumns(
            {
                "status": F.expr(status),
                "matched_format": first_match.format,
                "published_on": first_match.day,
            }
        )
        .drop("fits")
    )


def check_copies(catalogue: DataFrame) -> DataFrame:
    """Check that every copy count is an integer. Return one row `(n_rows, n_bad, ok)`."""
    return verdict(_with_error_flags(trimmed_holdings(catalogue)), "bad_copies")


def count_rows_by_isbn(
    catalogue: DataFrame, date_formats: Sequence[str] = ISO_DATE_FORMATS
) -> DataFrame:
    """Count total rows (`n_rows`), invalid dates (`dates`) and invalid copy counts (`copies`) per trimmed ISBN."""
    return (
        _with_error_flags(trimmed_holdings(catalogue), date_formats)
        .groupBy("isbn")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count_if(bad_date) AS dates"),
            F.expr("count_if(bad_copies) AS copies"),
        )
    )


def run_quality_checks(
    catalogue: DataFrame,
    date_formats: Sequence[str] = ISO_DATE_FORMATS,
    isbn_counts: DataFrame | None = None,
) -> DataFrame:
    """Run the `duplicate_isbn`, `dates` and `copies` checks in a single pass.

    If provided, `isbn_counts` from `count_rows_by_isbn` is used instead of scanning the catalogue.
    """
    if isbn_counts is None:
        isbn_counts = count_rows_by_isbn(catalogue, date_formats)
    totals = isbn_counts.selectExpr(
        "sum(n_rows) AS n_rows",
        "sum(n_rows) FILTER (WHERE n_rows > 1) AS duplicate_isbn",
        "sum(dates) AS dates",
        "sum(copies) AS copies",
    )
    checks = totals.fillna(0).unpivot("n_rows", None, "check_name", "n_bad")
    return checks.selectExpr("check_name", "n_rows", "n_bad", "n_bad = 0 AS ok")


def find_duplicate_isbn_rows(
    catalogue: DataFrame, isbn_counts: DataFrame | None = None
) -> DataFrame:
    """Return all rows with a duplicate trimmed ISBN (`isbn_key`), with its occurrence count as `n_same`.

    Pass materialized `isbn_counts` from `count_rows_by_isbn` to avoid recounting the catalogue and
    sampling it for hot keys.
    """
    keyed = catalogue.withColumn("isbn_key", trimmed("isbn"))
    if isbn_counts is None:
        counts = keyed.groupBy("isbn_key").agg(F.expr("count(*) AS n_same"))
        hot_keys = None
    else:
        counts = isbn_counts.selectExpr("isbn AS isbn_key", "n_rows AS n_same")
        hot_keys = get_hot_keys_from_counts(counts, ["isbn_key"], "n_same")
    return salted_join(
        keyed, counts.filter("n_same > 1"), ["isbn_key"], "inner", hot_keys
    ).selectExpr(*keyed.columns, "n_same")


def find_attribute_conflicts(catalogue: DataFrame) -> DataFrame:
    """Find attributes with conflicting values across a book's holdings, with the first and most frequent value."""
    return (
        trimmed_holdings(catalogue)
        .filter("isbn <> ''")
        .unpivot(["isbn", "row_seq"], list(BOOK_ATTRIBUTES), "field", "value")
        .filter("value <> ''")
        .groupBy("isbn", "field", "value")
        .agg(F.expr("count(*) AS n_rows"), F.expr("min(row_seq) AS first_seq"))
        .groupBy("isbn", "field")
        .agg(
            F.expr("count(*) AS n_values"),
            F.expr("min_by(value, first_seq) AS first_value"),
            F.expr("min_by(value, struct(-n_rows, first_seq)) AS commonest_value"),
            F.expr("max(n_rows) AS n_commonest"),
        )
        .filter("n_values > 1")
    )


def count_errors_by_branch(catalogue: DataFrame) -> DataFrame:
    """Count missing values, unparseable values and duplicate rows per branch."""
    error_conditions = {
        "n_no_isbn": "isbn = ''",
        "n_no_title": "titre = ''",
        "n_no_author": "auteur = ''",
        "n_bad_dates": "bad_date",
        "n_bad_copies": "bad_copies",
    }
    distinct_rows = (
        trimmed_holdings(catalogue)
        .groupBy(*CATALOGUE_COLUMNS)
        .agg(F.expr("count(*) AS times"))
    )
    return (
        _with_error_flags(distinct_rows)
        .groupBy("bibliotheque")
        .agg(
            F.expr("sum(times) AS n_rows"),
            *(
                F.expr(f"sum(IF({condition}, times, 0)) AS {name}")
                for name, condition in error_conditions.items()
            ),
            F.expr("sum(times - 1) AS n_repeats"),
        )
    )
