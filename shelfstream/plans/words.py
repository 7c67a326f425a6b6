"""Word count job for a directory of text files."""

from pyspark.sql import DataFrame, SparkSession

from shelfstream.operators.words import count_words
from shelfstream.sources.texts import read_text, read_word_counts, write_word_counts


def count_folder(spark: SparkSession, texts: str, output: str) -> DataFrame:
    """Count words across all files in a directory, write the counts as TSV, and read them back."""
    write_word_counts(count_words(read_text(spark, texts)), output)
    return read_word_counts(spark, output)
