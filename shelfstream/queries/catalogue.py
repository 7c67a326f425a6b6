"""Queries for reading, ingesting, validating and merging the catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.operators import delivery, identity, quality
from shelfstream.operators.catalogue import holdings_diff
from shelfstream.operators.near_duplicates import find_similar_books
from shelfstream.plans import catalogue
from shelfstream.queries.warehouse import Warehouse
from shelfstream.schemas import CATALOGUE_COLUMNS
from shelfstream.sources.archives import restore_delivery, split_by_size
from shelfstream.sources.deliveries import read_delivery, read_records
from shelfstream.streaming.files import start_books


def catalogue_scan_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the delivered CSV records with the fixed report schema; a malformed value nulls only its own field."""
    return read_records(
        spark, Warehouse(spark, folder).delivery_folder(), delivery.bind_by_position
    )


def catalogue_scan_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Read the delivered CSV records as strings, mapping columns by header and numbering rows in file order."""
    lines = read_delivery(spark, Warehouse(spark, folder).delivery_folder())
    return delivery.records_by_name(lines).selectExpr(
        "row_seq", "file_name", *CATALOGUE_COLUMNS
    )


def catalogue_scan_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the column types of each delivered file, to show which columns are affected by dirty values."""
    return delivery.infer_column_types(
        Warehouse(spark, folder).table("catalogue_lines")
    )


def catalogue_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the delivery into a table, verify that every record was loaded, and return one row per file."""
    data = Warehouse(spark, folder)
    return catalogue.ingest(spark, data.delivery_folder(), data.scratch())


def catalogue_verify(spark: SparkSession, folder: str) -> DataFrame:
    """Run the duplicate ISBN, date and copy count checks, and store the duplicate rows alongside the results."""
    data = Warehouse(spark, folder)
    return catalogue.verify(spark, data.path("catalogue"), data.scratch())


def check_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Run only the date check, which reads one column and needs no shuffle."""
    return quality.date_verdict(Warehouse(spark, folder).table("catalogue"))


def catalogue_date_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each row's publication date with the first matching format, or report why it cannot be parsed."""
    data = Warehouse(spark, folder)
    normalized = catalogue.normalize_dates(
        spark, data.path("catalogue"), data.scratch()
    )
    return normalized.select(
        "row_seq", "date_text", "status", "matched_format", "published_on"
    )


def check_copies_integer(spark: SparkSession, folder: str) -> DataFrame:
    """Run only the copy count check, which reads one column and needs no shuffle."""
    return quality.check_copies(Warehouse(spark, folder).table("catalogue"))


def duplicate_isbns(spark: SparkSession, folder: str) -> DataFrame:
    """Return every catalogue row whose ISBN occurs more than once."""
    return quality.find_duplicate_isbn_rows(Warehouse(spark, folder).table("catalogue"))


def catalogue_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find books whose holdings have conflicting titles, authors, categories or dates."""
    return quality.find_attribute_conflicts(Warehouse(spark, folder).table("catalogue"))


def catalogue_quality_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Count catalogue data quality errors per branch."""
    return quality.count_errors_by_branch(Warehouse(spark, folder).table("catalogue"))


def catalogue_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Trim catalogue values and cast copy counts to integers, quarantining rows without a valid count."""
    data = Warehouse(spark, folder)
    return catalogue.clean(spark, data.path("catalogue"), data.scratch())


def catalogue_consolidate(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per book, with the attributes of its first holding and its total copy count."""
    return Warehouse(spark, folder).books()


def catalogue_delivery_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the new delivery against each branch's current holdings."""
    data = Warehouse(spark, folder)
    return holdings_diff(
        data.table("catalogue"), delivery.records_by_name(data.table("catalogue_lines"))
    )


def catalogue_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the books table after upserting the new delivery; withdrawn books are kept."""
    data = Warehouse(spark, folder)
    return catalogue.merge_delivery(
        spark, data.path("catalogue"), data.delivery_folder(), data.scratch()
    )


def stream_catalogue_books(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the delivery's files in arbitrary order and return the resulting books table."""
    data = Warehouse(spark, folder)
    inbox = data.scratch("delivery")
    output = data.scratch()
    lines = data.table("catalogue_lines").withColumn("arrival", F.hash("file_name"))
    for batch in split_by_size(lines, "arrival"):
        restore_delivery(batch, inbox)
        books = start_books(spark, inbox, output).wait()
    return books


def isbn_canonical_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Map every ISBN variant to its canonical ISBN-13, to expose stock split across several keys."""
    data = Warehouse(spark, folder)
    return identity.isbn_spellings(data.table("catalogue"), data.table("movements"))


def unknown_isbn_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the most likely book for each ISBN in the movement log that is missing from the catalogue."""
    data = Warehouse(spark, folder)
    return identity.suggest_isbns(data.books(), data.table("movements"))


def work_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster ISBNs that are editions of the same work, linked transitively by shared titles and authors."""
    return identity.cluster_works(Warehouse(spark, folder).table("catalogue"))


def author_name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the variants of each author's name, using the most frequent as the canonical name."""
    return identity.cluster_author_names(Warehouse(spark, folder).table("catalogue"))


def near_duplicate_books(spark: SparkSession, folder: str) -> DataFrame:
    """Find books with different ISBNs but nearly identical titles and authors."""
    return find_similar_books(Warehouse(spark, folder).books())
