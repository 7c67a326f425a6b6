"""Schemas and reader for text corpus tables, each stored as `<name>.parquet` in the corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfstream.sources.tables import get_table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(spark: SparkSession, corpus: str, table_name: str) -> DataFrame:
    """Read a corpus table using its schema from `CORPUS_SCHEMAS`."""
    return spark.read.schema(CORPUS_SCHEMAS[table_name]).parquet(
        get_table_path(corpus, table_name)
    )
