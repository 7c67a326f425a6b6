"""Incremental file ingestion for the books and word count tables. Files may arrive in any order."""

from pyspark.sql import DataFrame, SparkSession

from shelfstream import schemas
from shelfstream.operators.catalogue import (
    FILE_ORDER,
    combine_books,
    consolidate_holdings,
    rejected_holdings,
)
from shelfstream.operators.delivery import records_by_name
from shelfstream.operators.words import count_words
from shelfstream.scratch import cached
from shelfstream.sources.deliveries import number_lines, scan_lines
from shelfstream.sources.files import create_file_stream_reader
from shelfstream.sources.stored import BatchLog, KeyedTable
from shelfstream.sources.topics import read_parquet_stream
from shelfstream.streaming.runner import RunningJob, start_cached_batches

_BOOKS_SCHEMA = f"{schemas.BOOKS_SCHEMA}, n_holdings bigint, first_seq struct<file_name: string, line_no: bigint>"
_RECORDS_SCHEMA = f"file_name string, line_no bigint, {schemas.RAW_CATALOGUE_SCHEMA}"


def start_books(
    spark: SparkSession, delivery: str, output: str, every: str | None = None
) -> RunningJob:
    """Maintain the books table from a landing directory that receives complete CSV files."""
    books = KeyedTable(spark, f"{output}/books", _BOOKS_SCHEMA, ["isbn"])
    rejected = BatchLog(spark, f"{output}/rejected", _RECORDS_SCHEMA)

    def upsert_books(batch_df: DataFrame, batch_id: int) -> None:
        with cached(records_by_name(number_lines(batch_df, delivery))) as records:
            rejected.append(rejected_holdings(records), batch_id)
            incoming = consolidate_holdings(records, FILE_ORDER)
            existing = books.read(before=batch_id, matching=incoming.select("isbn"))
            books.upsert(combine_books(existing.unionByName(incoming)), batch_id)

    def read_books() -> DataFrame:
        return books.read().selectExpr(
            "* EXCEPT (first_seq)", "first_seq.file_name AS first_file"
        )

    return start_cached_batches(
        scan_lines(create_file_stream_reader(spark), delivery),
        upsert_books,
        output,
        every,
        read_books,
    )


def start_word_counts(
    spark: SparkSession, documents: str, output: str, every: str | None = None
) -> RunningJob:
    """Maintain word counts per language from a directory of `(lang, text)` Parquet files."""
    totals = KeyedTable(
        spark,
        f"{output}/counts",
        "lang string, word string, count bigint",
        ["word", "lang"],
    )
    counts = count_words(
        read_parquet_stream(spark, documents, schemas.DOCUMENTS_SCHEMA),
        "text",
        ["lang"],
    )
    return start_cached_batches(counts, totals.upsert, output, every, totals.read)
