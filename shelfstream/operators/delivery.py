"""Parse the numbered lines of a delivery, `(file_name, line_no, line)`, into catalogue records.

Line 1 of each file is its header. Every other non-empty line is a record.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.functions.casts import as_bigint, as_date, as_double
from shelfstream.functions.csv_fields import field_at, split_fields, unescape_field
from shelfstream.functions.evaluation import evaluate_once
from shelfstream.functions.text import trimmed
from shelfstream.operators.catalogue import typed_holdings
from shelfstream.operators.skew import salted_join
from shelfstream.schemas import CATALOGUE_COLUMNS
from shelfstream.scratch import materialize
from shelfstream.sizes import broadcast_if_small

_IS_RECORD = "line_no <> 1 AND line <> ''"


def _parse_headers(lines: DataFrame) -> DataFrame:
    return lines.filter("line_no = 1 AND line <> ''").select(
        "file_name", split_fields("line").alias("names")
    )


def _column_positions(lines: DataFrame) -> DataFrame:
    """Find each catalogue column's header index per file: null if missing, the last occurrence if duplicated."""
    position_exprs = (
        f"int(size(names) - nullif(array_position(reverse(names), '{name}'), 0))"
        for name in CATALOGUE_COLUMNS
    )
    return _parse_headers(lines).selectExpr(
        "file_name", f"array({', '.join(position_exprs)}) AS positions"
    )


def bind_by_position(lines: DataFrame) -> DataFrame:
    """Replace `line` with the declared schema's columns, mapping fields by position and ignoring the header."""
    split_lines = lines.withColumn("fields", evaluate_once(split_fields("line")))
    columns = {
        name: field_at("fields", index) for index, name in enumerate(CATALOGUE_COLUMNS)
    }
    return typed_holdings(split_lines.withColumns(columns).drop("line", "fields"))


def records_by_position(lines: DataFrame) -> DataFrame:
    """Parse records into the declared schema, mapping fields by position."""
    return bind_by_position(lines.filter(_IS_RECORD).select("line"))


def with_positions(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the record lines with the column `positions` from their file's header in `headers`."""
    return salted_join(
        lines.filter(_IS_RECORD),
        broadcast_if_small(materialize(_column_positions(headers))),
        ["file_name"],
    )


def records_by_name(lines: DataFrame) -> DataFrame:
    """Parse records into string columns by header name; missing fields become empty strings.

    Reading the headers takes an extra scan of `lines`, unless `with_positions` has already been applied.
    """
    records = (
        lines if "positions" in lines.columns else with_positions(lines, headers=lines)
    )
    columns = {
        name: field_at("fields", F.expr(f"positions[{index}]"))
        for index, name in enumerate(CATALOGUE_COLUMNS)
    }
    return (
        records.withColumn("fields", evaluate_once(split_fields("line")))
        .withColumns(columns)
        .drop("line", "fields", "positions")
    )


def count_lines_by_file(lines: DataFrame) -> DataFrame:
    """Compute `n_lines` and `n_records` per file. Line 1 is counted in a separate row, with its text in `header`."""
    return lines.groupBy(
        "file_name", F.expr("IF(line_no = 1, line, NULL) AS header")
    ).agg(F.expr("count(*) AS n_lines"), F.expr(f"count_if({_IS_RECORD}) AS n_records"))


def header_lines(line_counts: DataFrame) -> DataFrame:
    """Reconstruct each file's header line from `count_lines_by_file` output, preserving duplicates."""
    explode_headers = "explode(array_repeat(header, int(n_lines))) AS line"
    return line_counts.filter("header IS NOT NULL").selectExpr(
        "file_name", "1 AS line_no", explode_headers
    )


def file_summaries(line_counts: DataFrame) -> DataFrame:
    """Sum `count_lines_by_file` output per file and flag whether the header has every catalogue column."""
    has_all_columns = (
        F.size(F.array_except(F.lit(list(CATALOGUE_COLUMNS)), split_fields("header")))
        == 0
    )
    return line_counts.groupBy("file_name").agg(
        F.expr("sum(n_lines) AS n_lines"),
        F.expr("sum(n_records) AS n_records"),
        F.bool_or(F.isnotnull("header") & has_all_columns).alias("header_ok"),
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits every value per file and column, and count present and missing values."""
    values = (
        lines.filter(_IS_RECORD)
        .select(
            "file_name", F.posexplode(split_fields("line")).alias("position", "field")
        )
        .withColumn("value", trimmed("field"))
    )
    type_counts = values.groupBy("file_name", "position").agg(
        F.expr("count(*) AS n_fields"),
        F.expr("count_if(value <> '') AS n_values"),
        F.count(as_bigint("value")).alias("n_integers"),
        F.count(as_double("value")).alias("n_numbers"),
        F.count(as_date("value")).alias("n_dates"),
    )
    return (
        _parse_headers(lines)
        .selectExpr("file_name", "posexplode(names) AS (position, name)")
        .withColumn("column_name", unescape_field("name"))
        .join(type_counts, ["file_name", "position"], "left")
        # Every record has a first field, so the largest `n_fields` equals the record count.
        .withColumn("n_records", F.expr("max(n_fields) OVER (PARTITION BY file_name)"))
        .fillna(0, ["n_values", "n_records"])
        .selectExpr(
            "file_name",
            "position + 1 AS column_no",
            "column_name",
            """CASE n_values WHEN 0 THEN 'string' WHEN n_integers THEN 'bigint' WHEN n_numbers THEN 'double'
                             WHEN n_dates THEN 'date' ELSE 'string' END AS inferred_type""",
            "n_values",
            "n_records - n_values AS n_missing",
        )
    )
