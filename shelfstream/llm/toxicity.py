"""Detect toxic passages and use them to score documents.

Each word is scored by its log-odds of appearing in toxic versus clean text. A text's maximal-scoring segments
are its candidate passages, regardless of length or density. In n clean words, the number of segments scoring
at least S is approximately Poisson with mean K n exp(-lambda S) (Karlin and Altschul, 1990). K and lambda are
fitted on clean holdout documents. Passage significance is therefore adjusted for text length, so long
documents neither dilute toxic passages nor accumulate false positives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.columns import let, unique_column_name
from shelfstream.llm.segments import maximal_segments
from shelfstream.llm.tasks import iter_chunks, make_text_udf
from shelfstream.llm.words import HashTable, Words
from shelfstream.operators.skew import salted_join
from shelfstream.scratch import materialize, release_scratch_tables

_STEM_BYTES = 5
_PRIOR_COUNT = 1
# Cap on the document count a word contributes to its stem, so that no single word dominates the stem's score.
_MAX_WORD_SCORE = 3
# Minimum toxic-to-clean odds ratio for a word to be scored. Lower ratios usually reflect topic or language.
_MIN_ODDS = 8
# For a vocabulary of V words, about V ** (1 - _STRICTNESS) are false positives. Calibration compensates for them.
_STRICTNESS = 0.7
_SKETCH_SIZE, _SKETCH_WORDS = 9, 5
_CALIBRATION_ONE_IN = 4


@dataclass(frozen=True)
class Lexicon:
    """Log-odds lookup by word hash, falling back to the stem hash and then to `background`."""

    words: HashTable
    stems: HashTable
    background: float

    def segments(self, texts: pa.Array) -> list[tuple[int, list[tuple]]]:
        """Return each text's word count and its maximal-scoring segments as `(start, end, log_odds)`."""
        words = Words.without_punctuation(texts)
        scores = np.zeros(len(words.starts))
        for table, hashes in (
            (self.stems, words.hashes(_STEM_BYTES)),
            (self.words, words.hashes()),
        ):
            np.put(scores, *table.find(hashes))
        positions = np.flatnonzero(scores)
        scored_words = list(zip(positions.tolist(), scores[positions].tolist()))
        text_ranges = pairwise(np.searchsorted(positions, words.first).tolist())
        segments_by_text = [
            maximal_segments(scored_words[start:end], self.background)
            for start, end in text_ranges
        ]
        word_spans = np.array(
            [segment[:2] for segments in segments_by_text for segment in segments],
            np.int64,
        ).reshape(-1, 2)
        char_spans = zip(*words.characters(*word_spans.T))
        return [
            (n, [(*next(char_spans), score) for *_, score in segments])
            for n, segments in zip(words.counts, segments_by_text)
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and its calibration parameters.

    `log_rate` and `decay` are the Karlin-Altschul parameters ln K and lambda. `intercept` and `slope` are the
    logistic regression coefficients that map a document's evidence to its log-odds of being toxic.
    """

    lexicon: Lexicon
    log_rate: float
    decay: float
    intercept: float
    slope: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 100_000,
    max_lexicon_size: int = 100_000,
) -> ToxicityModel:
    """Train a toxicity model on the `text` of documents labelled 0 or 1 in `labels` `(doc_id, toxic)`.

    Conflicting labels resolve to 1. If there are more than `max_training_rows` labels, a deterministic
    pseudo-random sample is used. The model keeps up to `max_lexicon_size` of the most significant words, with
    the same limit for stems. A model trained without toxic examples classifies no text as toxic.
    """
    valid_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("max(toxic) = 1 AS toxic"))
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id")).limit(max_training_rows)
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sketch = make_text_udf(docs.sparkSession, _minhash_sketches, "array<bigint>")(
        F.col("text")
    )
    sketched_docs = materialize(labelled_docs.withColumn("sketch", sketch))
    weights = materialize(_near_duplicate_weights(sketched_docs))
    examples = sketched_docs.join(F.broadcast(weights), "doc_id").select(
        "text", "toxic", "weight", "held_back"
    )
    counts = materialize(
        examples.mapInArrow(
            _weighted_doc_frequencies,
            "word bigint, stem bigint, toxic boolean, weight double, held_back boolean",
        )
        .groupBy("word", "stem")
        .agg(
            F.expr("sum(weight) AS n"),
            F.expr("sum(IF(toxic, weight, 0)) AS n_toxic"),
            F.expr("sum(IF(held_back, 0, weight)) AS n_seen"),
            F.expr("sum(IF(toxic AND NOT held_back, weight, 0)) AS n_toxic_seen"),
        )
    )
    train_lexicon = _fit_lexicon(
        counts.selectExpr("word", "stem", "n_seen AS n", "n_toxic_seen AS n_toxic"),
        max_lexicon_size,
    )
    calibration = _calibrate(examples.filter("held_back"), train_lexicon)
    model = ToxicityModel(_fit_lexicon(counts, max_lexicon_size), *calibration)
    release_scratch_tables(sketched_docs, weights, counts)
    return model


def toxicity_column(
    docs: DataFrame, model: ToxicityModel, max_e_value: float = 0.05
) -> Column:
    """Return a struct column with the toxicity `score` (0 to 1) and significant `passages` of the full `text`.

    Each passage has zero-based `start` and `end` code point offsets, its `log_odds`, and an `e_value`: the
    expected number of passages scoring at least as high in clean text of the same length. Null and empty
    texts get no passages and the minimum score.
    """

    def score_document(segmented: Column) -> Column:
        def with_e_value(segment: Column) -> Column:
            return segment.withField("e_value", F.exp(-neg_log_e_value(segment)))

        def neg_log_e_value(segment: Column) -> Column:
            return (
                model.decay * segment.log_odds
                - model.log_rate
                - F.log(segmented.n_words)
            )

        # Compute the sum statistic over segments with an E-value below 1.
        zero = F.lit(0.0)
        evidence = F.aggregate(
            segmented.segments,
            zero,
            lambda acc, segment: acc + F.greatest(zero, neg_log_e_value(segment)),
        )
        score = 1 / (1 + F.exp(-model.intercept - model.slope * evidence))
        passages = F.filter(
            F.transform(segmented.segments, with_e_value),
            lambda passage: passage.e_value <= max_e_value,
        )
        return F.struct(score.alias("score"), passages.alias("passages"))

    return let(_score_segments(docs, model.lexicon), score_document)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the `score` and `passages` columns using `toxicity_column`.

    Only `text` is read, and it is never truncated. Duplicate rows are preserved. Empty input produces empty output.
    """
    struct_col = unique_column_name(docs, "toxicity")
    scored_docs = docs.withColumn(struct_col, toxicity_column(docs, model))
    return scored_docs.withColumns(
        {field: F.col(struct_col)[field] for field in ("score", "passages")}
    ).drop(struct_col)


def _score_segments(docs: DataFrame, lexicon: Lexicon) -> Column:
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)
    return_type = "struct<n_words bigint, segments array<struct<start bigint, end bigint, log_odds double>>>"
    return make_text_udf(
        docs.sparkSession,
        lambda texts: broadcast_lexicon.value.segments(texts),
        return_type,
    )(F.col("text"))


def _minhash_sketches(texts: pa.Array) -> list[np.ndarray]:
    """Return a bottom-k MinHash sketch of each text's shingles. Near-duplicates share most of these hashes."""
    words = Words.without_punctuation(texts)
    hashes = words.shingle_hashes(_SKETCH_WORDS).view(np.int64)
    hashes_by_text = (
        hashes[start : max(start, end - _SKETCH_WORDS + 1)]
        for start, end in pairwise(words.first.tolist())
    )
    return [np.sort(text_hashes)[:_SKETCH_SIZE] for text_hashes in hashes_by_text]


def _near_duplicate_weights(sketched_docs: DataFrame) -> DataFrame:
    """Assign sample weights and a holdout flag, returning `(doc_id, weight, held_back)`.

    Near-duplicates share the weight of one document. Otherwise, every word in a heavily duplicated text would
    appear significant.
    """
    minhashes = sketched_docs.selectExpr(
        "doc_id",
        "explode(IF(size(sketch) = 0, array(doc_id), array_distinct(sketch))) AS mark",
    )
    return (
        salted_join(minhashes, minhashes.groupBy("mark").count(), ["mark"])
        .groupBy("doc_id")
        .agg(
            F.expr("1 / median(count) AS weight"),
            F.expr(f"pmod(min(mark), {_CALIBRATION_ONE_IN}) = 0 AS held_back"),
        )
    )


def _weighted_doc_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the weighted document frequency of each word, partially aggregated per chunk."""
    for batch in batches:
        for examples in iter_chunks(
            batch, pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        ):
            words = Words.without_punctuation(
                examples["text"].fill_null("").cast(pa.large_string())
            )
            occurrences = {
                "example": np.repeat(np.arange(len(examples)), words.counts),
                "word": words.hashes().view(np.int64),
                "stem": words.hashes(_STEM_BYTES).view(np.int64),
            }
            doc_words = (
                pa.table(occurrences)
                .group_by(list(occurrences), use_threads=False)
                .aggregate([])
            )
            for name in ("toxic", "weight", "held_back"):
                doc_words = doc_words.append_column(
                    name, examples[name].take(doc_words["example"])
                )
            by_word = doc_words.group_by(
                ["word", "stem", "toxic", "held_back"], use_threads=False
            )
            totals = by_word.aggregate([("weight", "sum")])
            totals = totals.rename_columns({"weight_sum": "weight"})
            yield from totals.select(
                ["word", "stem", "toxic", "weight", "held_back"]
            ).to_batches()


def _fit_lexicon(counts: DataFrame, max_lexicon_size: int) -> Lexicon:
    """Fit log-odds with Dirichlet smoothing: stems use the global toxic rate as their prior, words their stem's."""
    counts = counts.filter("n > 0")
    vocab_size, n_toxic, n_clean = counts.selectExpr(
        "count(*)", "sum(n_toxic)", "sum(n - n_toxic)"
    ).first()
    if not n_toxic or not n_clean:
        empty_table = HashTable(np.zeros(0, np.uint64), np.zeros(0))
        return Lexicon(empty_table, empty_table, 0.0)
    base_rate = F.lit(n_toxic / (n_toxic + n_clean))
    toxic_rate = (F.col("n_toxic") + _PRIOR_COUNT * F.col("prior")) / (
        F.col("n") + _PRIOR_COUNT
    )
    log_odds = F.log(toxic_rate / (1 - toxic_rate) * n_clean / n_toxic)
    score = F.when(log_odds >= math.log(_MIN_ODDS), log_odds).otherwise(0.0)
    log_likelihood_ratio = F.expr(
        "ifnull(n_toxic * ln(n_toxic / n / prior), 0) + ifnull((n - n_toxic) * ln((1 - n_toxic / n) / (1 - prior)), 0)"
    )

    def select_most_significant(entries: DataFrame, key: str) -> DataFrame:
        top_entries = entries.orderBy(log_likelihood_ratio.desc(), key).limit(
            max_lexicon_size
        )
        return top_entries.select(
            key, toxic_rate.alias("share"), score.alias("score"), "n", "n_toxic"
        )

    capped_sums = (
        F.expr(f"sum({name} * least(1, {_MAX_WORD_SCORE} / n)) AS {name}")
        for name in ("n", "n_toxic")
    )
    stem_stats = counts.groupBy("stem").agg(*capped_sums).withColumn("prior", base_rate)
    stems = materialize(
        select_most_significant(
            stem_stats.filter(
                (score > 0) & (log_likelihood_ratio > math.log(vocab_size))
            ),
            "stem",
        )
    )
    word_stats = counts.join(
        F.broadcast(stems.selectExpr("stem", "share AS stem_share")), "stem", "left"
    )
    is_significant = (score > 0) & (
        log_likelihood_ratio > _STRICTNESS * math.log(vocab_size)
    )
    word_stats = word_stats.withColumn("prior", F.coalesce("stem_share", base_rate))
    candidates = word_stats.filter(is_significant | F.isnotnull("stem_share"))
    word_rows = select_most_significant(candidates, "word").toArrow()
    stem_rows = stems.toArrow()
    release_scratch_tables(stems)

    n_scored, n_scored_toxic = (
        word_rows[name].to_numpy() @ (word_rows["score"].to_numpy() > 0)
        for name in ("n", "n_toxic")
    )
    p_unscored_toxic = 1 - n_scored_toxic / (n_toxic + _PRIOR_COUNT)
    p_unscored_clean = 1 - (n_scored - n_scored_toxic) / (n_clean + _PRIOR_COUNT)
    tables = (
        HashTable(rows[0].to_numpy().view(np.uint64), rows["score"].to_numpy())
        for rows in (word_rows, stem_rows)
    )
    return Lexicon(*tables, min(math.log(p_unscored_toxic / p_unscored_clean), 0))


def _calibrate(holdout: DataFrame, lexicon: Lexicon) -> tuple[float, ...]:
    """Estimate `(log_rate, decay, intercept, slope)` from the segment scores of examples held out from the lexicon."""
    scored = holdout.select(
        "toxic", "weight", _score_segments(holdout, lexicon).alias("found")
    )
    rows = scored.selectExpr(
        "toxic", "weight", "greatest(found.n_words, 1)", "found.segments.log_odds"
    ).toArrow()
    is_toxic, weights, n_words = (column.to_numpy() for column in rows.columns[:3])
    scores = pc.list_flatten(rows[3]).to_numpy()
    doc_idx = pc.list_parent_indices(rows[3]).to_numpy()

    # Model clean segment scores as a shifted exponential. One pseudo-observation keeps the estimates finite.
    clean_weights = weights * ~is_toxic
    n_clean = clean_weights[doc_idx].sum()
    mean = clean_weights[doc_idx] @ scores / n_clean if n_clean else 0.0
    decay = 1 / max(
        1.0,
        math.sqrt(
            (clean_weights[doc_idx] @ (scores - mean) ** 2 + math.log(_MIN_ODDS) ** 2)
            / (n_clean + 1)
        ),
    )
    log_rate = math.log((n_clean + 1) / (clean_weights @ n_words + 1)) + max(
        0.0, decay * mean - 1
    )

    evidence = np.bincount(
        doc_idx,
        np.maximum(0, decay * scores - log_rate - np.log(n_words[doc_idx])),
        len(is_toxic),
    )
    return tuple(
        map(float, (log_rate, decay, *_fit_logistic(evidence, is_toxic, weights)))
    )


def _fit_logistic(
    evidence: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit a weighted logistic regression with damped Newton steps and return `(intercept, slope)`.

    The Gaussian prior assumes that toxicity is rare and that the evidence needs no rescaling (slope 1).
    """
    features = np.c_[np.ones(len(evidence)), evidence]
    prior_mean = np.array([math.log(0.01), 1.0])
    prior_precision = np.diag([0.1, 1.0])
    coefs = np.zeros(2)
    for _ in range(100):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        gradient = features.T @ (weights * (probs - is_toxic)) + prior_precision @ (
            coefs - prior_mean
        )
        coefs -= (
            np.linalg.solve(
                features.T * (weights * probs * (1 - probs)) @ features
                + prior_precision,
                gradient,
            )
            / 2
        )
    return coefs[0], max(coefs[1], 0.0)
