"""Corpus pipeline stages. Each takes `(spark, docs, corpus)`, and all except packing preserve the input columns.

Null and empty texts pass every filter, except that texts with no words are treated as duplicates of each other.
Duplicate rows are preserved until near-duplicate removal. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.llm import (
    decontamination,
    line_dedup,
    packing,
    queries,
    simhash,
    toxicity,
)
from shelfstream.llm.columns import has_word, unique_column_name
from shelfstream.llm.tables import read_corpus


def drop_toxic(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    return docs.filter(
        toxicity.toxicity_column(docs, queries.toxicity_model(spark, corpus)).score
        < queries.TOXICITY_THRESHOLD
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Deduplicate lines, keeping first occurrences, and update `n_chars`. Drop documents that lose all their words."""
    report_col = unique_column_name(docs, "removed_lines")
    is_modified = F.size(report_col) > 0
    deduped = line_dedup.dedup_lines(docs, report=report_col).filter(
        ~is_modified | has_word(F.col("text"))
    )
    return deduped.withColumn(
        "n_chars", F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    ).drop(report_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, corpus: str
) -> DataFrame:
    """Keep the document with the lowest `doc_id` in each near-duplicate group."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_DISTANCE
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Drop documents that contain an item from the corpus's benchmark table."""
    report_col = unique_column_name(docs, "matches")
    annotated = decontamination.find_contamination(
        docs, read_corpus(spark, corpus, "benchmark"), report=report_col
    )
    return annotated.filter(F.size(report_col) == 0).drop(report_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Tokenize documents and pack the resulting pieces, with their token `ids`, into training sequences."""
    return packing.pack_pieces(
        queries.document_pieces(docs), queries.SEQUENCE_LENGTH
    ).selectExpr("* EXCEPT (ids)", "ids")
