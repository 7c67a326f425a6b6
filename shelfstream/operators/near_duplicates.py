"""Near-duplicate book detection using the Jaccard similarity of title and author character trigrams.

Books with identical trigram sets are deduplicated into one text before comparison. Texts become
candidate pairs when a band of their MinHash signatures matches (Broder, 1997), and the exact
similarity is then computed for each candidate pair.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.functions.text import folded
from shelfstream.operators.pairs import tiled_pairs
from shelfstream.operators.skew import salted_join
from shelfstream.scratch import materialize, release_scratch_tables
from shelfstream.session import get_shuffle_partitions

# Bands are sized so that each text collides with about one unrelated text of this similarity per band.
_UNRELATED_SIMILARITY = 0.25


def choose_lsh_params(
    n_texts: int, threshold: float, miss_rate: float
) -> tuple[int, int]:
    """Return `(n_bands, band_size)` for a false negative rate of at most `miss_rate` at `threshold` similarity.

    Band size grows logarithmically with `n_texts`, which keeps false positives linear in catalogue size.
    """
    band_size = max(
        2, math.ceil(math.log(max(n_texts, 1)) / -math.log(_UNRELATED_SIMILARITY))
    )
    collision_prob = threshold**band_size
    return (
        math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
        if collision_prob < 1
        else 1
    ), band_size


def find_similar_books(
    books: DataFrame,
    threshold: float = 0.8,
    miss_rate: float = 0.001,
    crowded: int = 200,
) -> DataFrame:
    """Find pairs of books with at least `threshold` similarity. Pairs with similarity 1 are never missed.

    Buckets with more than `crowded` texts (e.g. from a prolific author or a common title) are split
    without reducing recall.
    """
    n_partitions = get_shuffle_partitions(books.sparkSession)
    trigrams_expr = (
        "transform(regexp_extract_all(text, '(?s)(?=(...)).'), gram -> xxhash64(gram))"
    )
    book_trigrams = materialize(
        books.filter("isbn <> '' AND titre <> ''")
        .select("isbn", folded(F.concat_ws(" ", "titre", "auteur")).alias("text"))
        .filter("length(text) >= 3")
        .repartition(n_partitions, "isbn")
        .selectExpr("isbn", f"sort_array(array_distinct({trigrams_expr})) AS grams")
        .withColumn("digest", F.expr("unhex(md5(string(grams)))"))
    )
    texts = materialize(
        book_trigrams.dropDuplicates(["digest"]).selectExpr(
            "monotonically_increasing_id() AS item", "digest", "grams"
        )
    )
    buckets = _shared_buckets(
        texts, *choose_lsh_params(texts.count(), threshold, miss_rate)
    )
    candidates = (
        tiled_pairs(_split_large_buckets(buckets, texts, threshold, crowded))
        .repartition(n_partitions, "a", "b")
        .distinct()
    )
    similar_texts = materialize(
        candidates.join(texts.toDF("a", "digest_a", "grams_a"), "a")
        .join(texts.toDF("b", "digest_b", "grams_b"), "b")
        .withColumn("n_both", F.expr("size(array_intersect(grams_a, grams_b))"))
        .selectExpr(
            "digest_a",
            "digest_b",
            "n_both / (size(grams_a) + size(grams_b) - n_both) AS similarity",
        )
        .filter(F.col("similarity") >= threshold)
    )

    # Expand digests back to ISBNs. No rows are filtered after this, so fan-out is bounded by the output size.
    isbn_digests = book_trigrams.select("digest", "isbn")
    similar_pairs = salted_join(
        isbn_digests.toDF("digest_a", "x"), similar_texts, ["digest_a"], "inner"
    )
    similar_pairs = salted_join(
        isbn_digests.toDF("digest_b", "y"), similar_pairs, ["digest_b"], "inner"
    )
    exact_pairs = tiled_pairs(isbn_digests.toDF("group", "item")).selectExpr(
        "a", "b", "1D"
    )
    return similar_pairs.selectExpr(
        "least(x, y) AS isbn_a", "greatest(x, y) AS isbn_b", "similarity"
    ).union(exact_pairs)


def _shared_buckets(texts: DataFrame, n_bands: int, band_size: int) -> DataFrame:
    """Return `(group, item, count)` rows (band hash, text ID, bucket size) for LSH buckets with multiple texts."""

    def compute_band_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        odd_multipliers = (
            np.random.default_rng(0).integers(
                2**64, size=(n_bands, band_size), dtype=np.uint64
            )
            | 1
        )
        for batch in batches:
            hashes = batch["grams"].flatten().to_numpy().view(np.uint64)
            sizes = batch["grams"].value_lengths().to_numpy()
            offsets = np.cumsum(sizes) - sizes
            for band in odd_multipliers:
                band_hashes = sum(
                    np.minimum.reduceat(hashes * multiplier, offsets)
                    for multiplier in band
                )
                yield pa.record_batch(
                    {"group": band_hashes.view(np.int64), "item": batch["item"]}
                )

    buckets = materialize(
        texts.select("item", "grams").mapInArrow(
            compute_band_hashes, "group bigint, item bigint"
        )
    )
    shared = materialize(
        salted_join(
            buckets,
            buckets.groupBy("group").count().filter("count > 1"),
            ["group"],
            "inner",
        )
    )
    release_scratch_tables(buckets)
    return shared


def _split_large_buckets(
    buckets: DataFrame, texts: DataFrame, threshold: float, crowded: int
) -> DataFrame:
    """Split buckets with more than `crowded` texts by each text's rarest trigrams.

    Similar texts differ in at most a fraction `1 - threshold` of their trigrams. If that allows `d`
    differences, they must share one of their `d + 1` rarest trigrams (the prefix filter of Chaudhuri,
    Ganti and Kaushik, 2006). The frequent trigrams that inflated the bucket fall outside this prefix.
    """
    large_buckets = buckets.filter(f"count > {crowded}").drop("count")
    small_buckets = buckets.filter(f"count <= {crowded}").drop("count")
    if large_buckets.isEmpty():
        return small_buckets
    trigrams = materialize(
        texts.join(large_buckets, "item", "semi").selectExpr(
            "item", "size(grams) AS n_grams", "explode(grams) AS gram"
        )
    )
    prefix_trigrams = (
        salted_join(trigrams, trigrams.groupBy("gram").count(), ["gram"], "inner")
        .withColumn(
            "n_rarer",
            F.expr("row_number() OVER (PARTITION BY item ORDER BY count, gram) - 1"),
        )
        .filter(F.expr("(n_grams - n_rarer) / n_grams") >= threshold)
    )
    return small_buckets.union(
        materialize(
            large_buckets.join(prefix_trigrams, "item").selectExpr(
                "xxhash64(group, gram) AS group", "item"
            )
        )
    )
