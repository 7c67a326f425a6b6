"""Word counts over text files, documents and titles."""

from pyspark.sql import DataFrame, SparkSession

from shelfstream.operators.estimates import frequent_words
from shelfstream.operators.words import get_top_title_words
from shelfstream.plans.words import count_folder
from shelfstream.queries.warehouse import Warehouse
from shelfstream.streaming.files import start_word_counts


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in the text files, write the counts as TSV and read them back."""
    warehouse = Warehouse(spark, folder)
    return count_folder(spark, warehouse.text_folder(), warehouse.scratch())


def stream_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all documents as a stream and return the final word counts per language."""
    return Warehouse(spark, folder).replay("documents", "doc_id", start_word_counts)


def approx_frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    """Find words that make up at least 0.1% of all occurrences, without counting every word."""
    return frequent_words(Warehouse(spark, folder).table("text_lines"))


def category_title_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most frequent title words per category."""
    return get_top_title_words(Warehouse(spark, folder).books())
