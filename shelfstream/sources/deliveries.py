"""Read a delivery of CSV files as numbered lines `(file_name, line_no, line, row_seq)`.

Spark's CSV reader applies one header to all files and does not track record positions. Here each file
has its own header and a book's first record takes precedence, so the files are read as text, split by
split, and fields are mapped to columns later (see `operators.delivery`). Line numbers are derived from
a table of per-split offsets, which avoids sorting the lines.

A file may arrive in chunks, each stored under `file=<name>/first_line=<number>/`.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from shelfstream.scratch import materialize
from shelfstream.sizes import broadcast_if_small
from shelfstream.sources.files import Location, file_name, list_input_files

_CHUNK_FIRST_LINE_EXPR = (
    "ifnull(try_cast(regexp_extract(uri, '/first_line=([0-9]+)/[^/]+$') AS BIGINT), 1)"
)


def read_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under `folder` as numbered lines. Raises if Spark would skip a file as hidden."""
    return number_lines(_scan_all(spark, folder), folder)


def read_records(
    spark: SparkSession, folder: str, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return parsed records, excluding headers and empty lines. `parse` must preserve all columns except `line`.

    Use this when line numbers are not needed: it materializes only the parsed columns, not the raw lines.
    """
    position_exprs = (
        "IF(split = 0 AND first_line = 1, uri, NULL) AS opens",
        "monotonically_increasing_id() AS nth_line",
    )
    lines_df = _scan_all(spark, folder).withColumn(
        "first_line", F.expr(_CHUNK_FIRST_LINE_EXPR)
    )
    parsed_df = materialize(
        parse(lines_df.selectExpr(*position_exprs, "line = '' AS is_empty", "line"))
    )
    headers_df = (
        parsed_df.filter("opens IS NOT NULL")
        .groupBy("opens")
        .agg(F.expr("min(nth_line) AS nth_line"))
    )
    header_ids_df = broadcast_if_small(materialize(headers_df.drop("opens")))
    records_df = parsed_df.filter("NOT is_empty").join(
        header_ids_df, "nth_line", "anti"
    )
    return records_df.drop("opens", "nth_line", "is_empty")


def list_delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `file_name` of every file under `folder`, including empty files."""
    files_df = list_input_files(scan_lines(spark.read, folder))
    return files_df.select(
        file_name(spark, folder, "uri").alias("file_name")
    ).distinct()


def _scan_all(spark: SparkSession, folder: str) -> DataFrame:
    if hidden_paths := Location(spark, folder).hidden_paths():
        raise OSError(
            f"Names that begin with _ or . cannot be read; rename or remove {', '.join(hidden_paths)}"
        )
    return scan_lines(spark.read, folder)


def scan_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read lines from the files under `folder`, with their source file URI and split offset."""
    return reader.text(folder, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS split",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
    )


def number_lines(scan_df: DataFrame, folder: str) -> DataFrame:
    """Add file names, line numbers and record numbers to the unmodified output of `scan_lines`.

    `row_seq` is a 1-based record number ordered by file name and line; it is null for headers and empty lines.
    """
    # Assign two ID sequences, one for all lines and one for non-empty lines. Materialize them because
    # another scan may use different split boundaries.
    lines_df = materialize(
        scan_df.selectExpr(
            "*",
            "monotonically_increasing_id() AS nth_line",
            "IF(line = '', NULL, monotonically_increasing_id()) AS nth_text",
        )
    )
    offsets_df = broadcast_if_small(
        materialize(_compute_split_offsets(lines_df, folder))
    )
    return lines_df.join(offsets_df, ["uri", "split"]).selectExpr(
        "file_name",
        "nth_line + line_shift AS line_no",
        "line",
        "IF(nth_line + line_shift = 1, NULL, nth_text + row_shift) AS row_seq",
    )


def _compute_split_offsets(lines_df: DataFrame, folder: str) -> DataFrame:
    """Return each split's file name and the offsets that convert its IDs to line and record numbers.

    The final window runs in a single partition, but has only one row per input split of the scan.
    """
    preceding_lines_expr = (
        "sum(n_lines) OVER (PARTITION BY uri ORDER BY split) - n_lines"
    )
    return (
        lines_df.groupBy("uri", "split")
        .agg(
            F.expr("min(nth_line) AS first_line"),
            F.expr("count(nth_line) AS n_lines"),
            F.expr("min(nth_text) AS first_text"),
            F.expr("count(nth_text) AS n_texts"),
            F.expr("min_by(nth_text IS NOT NULL, nth_line) AS starts_with_text"),
        )
        .withColumn("file_name", file_name(lines_df.sparkSession, folder, "uri"))
        .withColumn(
            "line_no", F.expr(f"{_CHUNK_FIRST_LINE_EXPR} + {preceding_lines_expr}")
        )
        .withColumn(
            "n_records", F.expr("n_texts - int(line_no = 1 AND starts_with_text)")
        )
        .selectExpr(
            "uri",
            "split",
            "file_name",
            "line_no - first_line AS line_shift",
            "sum(n_records) OVER (ORDER BY file_name, line_no) - (first_text + n_texts - 1) AS row_shift",
        )
    )
