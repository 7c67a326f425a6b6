"""Queries that run each operator on its full input table in a corpus directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.llm import (
    decontamination,
    line_dedup,
    packing,
    quality,
    simhash,
    tokens,
    toxicity,
    url_reputation,
    warc,
)
from shelfstream.llm.tables import read_corpus
from shelfstream.llm.url_reputation import UrlRule
from shelfstream.scratch import new_scratch_path

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 0
SEQUENCE_LENGTH = 2048
TOXICITY_THRESHOLD = 0.3
SHINGLE_WORDS, MAX_DISTANCE = 4, 4
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

# DuckDB reference queries that the tests compare results against. They omit model-derived columns.
URL_VERDICTS_SQL = r"""
WITH rules(verdict, site, prefix) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1) AS authority,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(authority, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, host, path, arg_max(site || prefix, length(site || prefix)) AS rule,
       arg_max(verdict, length(site || prefix)) AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
GROUP BY ALL
"""
REVISITS_SQL = """
SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
       nullif(max(page_id) OVER (PARTITION BY coalesce(html, '')), page_id) AS refers_to
FROM pages
"""


def toxicity_model(spark: SparkSession, corpus: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the corpus labels, holding out a deterministic 25% for evaluation."""
    train_labels = read_corpus(spark, corpus, "labels").filter(~_is_held_out())
    return toxicity.fit_toxicity(read_corpus(spark, corpus, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's toxicity score and the passages that drive it."""
    scored = toxicity.score_toxicity(
        read_corpus(spark, corpus, "documents"), toxicity_model(spark, corpus)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "passages",
    )


def benchmark_contamination(spark: SparkSession, corpus: str) -> DataFrame:
    """Flag documents that contain benchmark items, and list the matched items and their positions."""
    with_matches = decontamination.find_contamination(
        read_corpus(spark, corpus, "documents"), read_corpus(spark, corpus, "benchmark")
    )
    return with_matches.selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "size(matches) AS n_items",
        "matches",
    )


def url_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Decide whether to keep each page using URL rules, falling back to its host's junk and spam rate."""
    pages = read_corpus(spark, corpus, "pages")
    reputations = url_reputation.host_reputations(url_reputation.label_pages(pages))
    classified = url_reputation.classify_urls(
        pages.select("page_id", "url"), reputations, URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_low"
    )


def quality_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's quality metrics and the rules it fails."""
    base_rules = F.lit([rule.name for rule in quality.BASE_THRESHOLDS])
    return quality.apply_quality_rules(read_corpus(spark, corpus, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        *("kept", "failed_rules", "n_stop_words", "n_lines"),
    )


def document_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize `docs` and split the token ids into pieces that fit a training sequence, each with a checksum."""
    pieces = tokens.token_pieces(
        docs, tokens.tokenizer_path(TOKENIZER), SEQUENCE_LENGTH, END_OF_DOCUMENT
    )
    return pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32", "ids")


def packed_pieces(spark: SparkSession, corpus: str) -> DataFrame:
    """Assign every document piece a training sequence and offset using best-fit packing."""
    return packing.pack_pieces(
        document_pieces(read_corpus(spark, corpus, "documents")).drop("ids"),
        SEQUENCE_LENGTH,
    )


def near_duplicate_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_corpus(spark, corpus, "documents"), SHINGLE_WORDS, MAX_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_counts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the training sequence length."""
    with_counts = tokens.count_tokens(
        read_corpus(spark, corpus, "documents"), tokens.tokenizer_path(TOKENIZER)
    )
    return with_counts.selectExpr(
        "doc_id",
        "ifnull(octet_length(text), 0L) AS n_bytes",
        "n_tokens",
        f"n_tokens > {SEQUENCE_LENGTH} AS over_limit",
    )


def deduplicated_lines(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's text with duplicate lines removed, and the earlier line each removed line matched."""
    deduped = line_dedup.dedup_lines(read_corpus(spark, corpus, "documents"))
    return deduped.selectExpr(
        "doc_id", "text", "size(removed_lines) AS n_removed", "removed_lines"
    )


def warc_round_trip(spark: SparkSession, corpus: str) -> DataFrame:
    """Write all pages to WARC files with payload deduplication, then read them back and return the record metadata."""
    warc_dir = new_scratch_path(spark, "warc")
    warc.write_warc(read_corpus(spark, corpus, "pages"), warc_dir)
    pages = warc.extract_pages(warc.read_warc(spark, warc_dir))
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
