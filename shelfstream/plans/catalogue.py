"""Batch jobs that ingest, validate, clean and publish the catalogue."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream import schemas
from shelfstream.operators import estimates, quality
from shelfstream.operators.catalogue import (
    FILE_ORDER,
    compute_book_upserts,
    clean_holdings,
    consolidate_holdings,
    rejected_holdings,
    typed_holdings,
)
from shelfstream.operators.delivery import (
    file_summaries,
    header_lines,
    count_lines_by_file,
    records_by_name,
    with_positions,
)
from shelfstream.operators.serving import book_view
from shelfstream.scratch import materialize, short_lived_scratch
from shelfstream.sources.deliveries import list_delivered_files, read_delivery
from shelfstream.sources.files import replacing
from shelfstream.sources.reports import write_table
from shelfstream.sources.snapshots import load_snapshot
from shelfstream.sources.stored import KeyedTable


class LandingError(RuntimeError):
    """Raised when the landed table's record counts do not match the delivery."""


def ingest(spark: SparkSession, delivery: str, landed: str) -> DataFrame:
    """Overwrite the landed catalogue from a directory of CSV files, and return one manifest row per file."""
    return land_delivery(
        read_delivery(spark, delivery), list_delivered_files(spark, delivery), landed
    )


def land_delivery(lines: DataFrame, files: DataFrame, landed: str) -> DataFrame:
    """Write every record as untrimmed text, with its file name, line number and `row_seq` in the delivery.

    The existing table is replaced only after the staged output has been read back and its counts reconciled.
    """
    spark = lines.sparkSession
    columns = ("row_seq", *schemas.CATALOGUE_COLUMNS, "file_name", "line_no")
    line_counts = materialize(count_lines_by_file(lines))
    numbered_lines = with_positions(lines, header_lines(line_counts))
    records = (
        records_by_name(numbered_lines)
        .selectExpr(*columns)
        .sortWithinPartitions("row_seq")
    )
    with replacing(spark, landed) as staging_path:
        records.write.parquet(staging_path)
        return reconcile_counts(
            line_counts, files, spark.read.schema(records.schema).parquet(staging_path)
        )


def reconcile_counts(
    line_counts: DataFrame, files: DataFrame, landed: DataFrame
) -> DataFrame:
    """Return one manifest row per file. Raise `LandingError` if a landed count differs from `count_lines_by_file`."""
    landed_counts = landed.groupBy("file_name").agg(
        F.expr("count(*) AS n_landed"),
        F.expr("count(DISTINCT nullif(isbn, '')) AS n_isbns"),
    )
    file_counts = files.join(file_summaries(line_counts), "file_name", "left").join(
        landed_counts, "file_name", "full"
    )
    manifest = materialize(file_counts.fillna(0).fillna(False))
    if mismatch := manifest.filter("n_landed <> n_records").first():
        raise LandingError(
            f"{mismatch.file_name} has {mismatch.n_records} records but {mismatch.n_landed} landed"
        )
    return manifest.selectExpr(
        "file_name", "n_lines", "n_landed", "n_isbns", "header_ok"
    )


def verify(
    spark: SparkSession,
    catalogue: str,
    output: str,
    date_formats: Sequence[str] = quality.ISO_DATE_FORMATS,
) -> DataFrame:
    """Check the landed catalogue for duplicate ISBNs, unparseable dates and non-integer counts."""
    holdings = spark.read.parquet(catalogue)
    with short_lived_scratch(spark):
        isbn_counts = materialize(quality.count_rows_by_isbn(holdings, date_formats))
        write_table(
            quality.find_duplicate_isbn_rows(holdings, isbn_counts),
            f"{output}/repeated_isbns",
        )
        return write_table(
            quality.run_quality_checks(holdings, date_formats, isbn_counts),
            f"{output}/verdicts",
        )


def normalize_dates(
    spark: SparkSession,
    catalogue: str,
    output: str,
    date_formats: Sequence[str] = quality.COMMON_DATE_FORMATS,
) -> DataFrame:
    """Write the catalogue with parsed publication dates alongside the raw text, plus the date validation result."""
    parsed = write_table(
        quality.parse_dates(spark.read.parquet(catalogue), date_formats),
        f"{output}/catalogue",
    )
    write_table(quality.verdict(parsed, "status = 'unreadable'"), f"{output}/verdict")
    return parsed


def clean(
    spark: SparkSession, catalogue: str, output: str, strict: bool = False
) -> DataFrame:
    """Write the trimmed, typed holdings and quarantine rejected rows. With `strict`, rejected rows fail the job."""
    holdings = spark.read.parquet(catalogue)
    write_table(rejected_holdings(holdings), f"{output}/rejected")
    columns = ("row_seq", "isbn", *schemas.BOOK_ATTRIBUTES, "nb_exemplaires")
    return write_table(
        clean_holdings(holdings, strict).selectExpr(*columns), f"{output}/holdings"
    )


def publish_books(
    spark: SparkSession, catalogue: str, snapshot: str, output: str
) -> DataFrame:
    """Overwrite the books serving table with the catalogue consolidated by ISBN and stock from a JSON directory."""
    holdings = spark.read.parquet(catalogue)
    write_table(rejected_holdings(holdings), f"{output}/rejected")
    with short_lived_scratch(spark):
        stock = load_snapshot(spark, snapshot, f"{output}/unreadable_files")
        return write_table(
            book_view(consolidate_holdings(holdings), stock), f"{output}/books"
        )


def merge_delivery(
    spark: SparkSession, catalogue: str, delivery: str, books: str
) -> DataFrame:
    """Upsert a full delivery into the books table, initializing it from `catalogue` if it does not exist."""
    table = KeyedTable(spark, books, f"{schemas.BOOKS_SCHEMA}, change string", ["isbn"])
    if table.version is None:
        table.initialize(
            consolidate_holdings(spark.read.parquet(catalogue)).withColumn(
                "change", F.lit("unchanged")
            )
        )
    with short_lived_scratch(spark):
        incoming_books = consolidate_holdings(
            records_by_name(read_delivery(spark, delivery)), FILE_ORDER
        )
        table.upsert(
            compute_book_upserts(table.read(), incoming_books), table.version + 1
        )
    return table.read()


def sketch_branches(spark: SparkSession, catalogue: str, sketches: str) -> DataFrame:
    """Write compact sketches of each branch's ISBNs, and estimate distinct book counts from the sketches alone."""
    stored_sketches = write_table(
        estimates.branch_sketches(typed_holdings(spark.read.parquet(catalogue))),
        sketches,
    )
    return estimates.estimate_distinct_books(stored_sketches)
