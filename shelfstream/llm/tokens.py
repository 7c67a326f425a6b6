"""Compute token counts and token IDs for full texts with a compiled tokenizer. No shuffle is required."""

import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.llm.columns import let
from shelfstream.llm.tasks import make_text_udf
from shelfstream.llm.tokenizer import CompiledTokenizer, check_supported

BYTES_PER_ID = 4


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to `filename` in `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace the `n_tokens` column with the token count of the full `text`.

    No BOS or EOS token is added, and a special token appearing in the text counts as one token. Null or empty text
    has 0 tokens. Rows are counted independently, so duplicates are preserved and empty input produces empty output.
    """
    token_count = _apply_tokenizer(
        docs.sparkSession, tokenizer_file, CompiledTokenizer.count, "bigint"
    )
    return docs.withColumn("n_tokens", token_count)


def token_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each row, append `eos_token_id`, and split the result into pieces of up to `max_length` tokens.

    Returns `(doc_id, piece, start, length, ids)`, where `ids` holds little-endian uint32 values and `start` is
    the piece's token offset within the document. Null or empty text yields one piece containing only `eos_token_id`.
    """

    def encode(tokenizer: CompiledTokenizer, texts: list[str]) -> list[bytes]:
        ids, offsets = tokenizer.encode(texts)
        ids, eos_bytes = ids.astype("<u4"), eos_token_id.to_bytes(
            BYTES_PER_ID, "little"
        )
        return [
            ids[start:end].tobytes() + eos_bytes
            for start, end in pairwise(offsets.tolist())
        ]

    def split_into_pieces(ids: Column) -> Column:
        piece_bytes = max_length * BYTES_PER_ID
        starts = F.sequence(F.lit(1), F.length(ids), F.lit(piece_bytes))
        return F.transform(starts, lambda start: F.substring(ids, start, piece_bytes))

    encoded = docs.select(
        "doc_id",
        _apply_tokenizer(docs.sparkSession, tokenizer_file, encode, "binary").alias(
            "all_ids"
        ),
    )
    return encoded.select(
        "doc_id",
        F.posexplode(let(F.col("all_ids"), split_into_pieces)).alias("piece", "ids"),
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {max_length}L AS start",
        f"length(ids) DIV {BYTES_PER_ID} AS length",
        "ids",
    )


def _apply_tokenizer(
    spark: SparkSession,
    tokenizer_file: str,
    func: Callable[[CompiledTokenizer, list[str]], np.ndarray | list],
    return_type: str,
) -> Column:
    """Apply `func` to the `text` column. The tokenizer file is broadcast and compiled once per Python worker."""
    source = Path(tokenizer_file).read_text("utf-8")
    check_supported(json.loads(source))
    broadcast_source = spark.sparkContext.broadcast(source)

    def tokenize(texts: pa.Array) -> np.ndarray | list:
        return func(_worker_tokenizer(broadcast_source.value), texts.to_pylist())

    return make_text_udf(spark, tokenize, return_type)(F.make_valid_utf8("text"))


@lru_cache(1)
def _worker_tokenizer(source: str) -> CompiledTokenizer:
    return CompiledTokenizer(source)
