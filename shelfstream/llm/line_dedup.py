"""Exact and near-duplicate line removal across a corpus, using only built-in Spark functions.

Each line is treated as a set of words and compared by Jaccard similarity in an exact similarity join with prefix,
positional and length filters (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008).

In a large corpus even a rare word occurs in thousands of lines, so a single prefix word is a poor join key.
Instead, words are hashed into m classes ("lanes") and the prefix is extended by m words. Similar lines then share
m + 1 prefix words, two of which must fall in the same lane, and that pair is the join key (Wang et al.,
"Local similarity search for unstructured text", 2016). A bitmap filter (Sandes et al., 2020) then
prunes most false positives before verification. None of the filters produce false negatives.
"""

from fractions import Fraction
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstream.functions.evaluation import evaluate_once
from shelfstream.llm.columns import has_word, let, unique_column_name, split_words
from shelfstream.llm.tasks import short_lived_shuffles
from shelfstream.operators.skew import find_hot_keys, salted_join
from shelfstream.scratch import materialize, release_scratch_tables
from shelfstream.sizes import estimate_size_bytes

# Lines are considered identical if their 128-bit digests match.
_DIGEST = ["first_hash", "second_hash"]
_RARITY_BUCKETS = 2**16
_HASH_BITS = 56
_POSITION_MASK = 2**32 - 1
_STEPS = 256
_LARGE_BUCKET_SIZE = 16
_MAX_BROADCAST_BYTES = 2**23
# Disable dictionary encoding and statistics: hashes overflow the dictionary and are never filtered by range.
_HASH_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
    "parquet.compression.codec.zstd.level": "1",
}


def dedup_lines(
    docs: DataFrame, threshold: float = 0.8, report: str = "removed_lines"
) -> DataFrame:
    """Remove the lines found by `repeated_lines` from `text` and list them, in order, in the `report` column.

    Other lines and columns are unchanged, except that an existing `report` column is replaced. Null text stays null,
    and text with all of its lines removed becomes empty. Lines are compared in full regardless of length. Duplicate
    rows get the same result, and empty input produces empty output.
    """
    key_col = unique_column_name(docs, "doc")
    dups_col = unique_column_name(docs, "repeats")
    details = F.struct("line_no", "match_doc_id", "match_line_no", "similarity")
    dups = (
        repeated_lines(docs, threshold)
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set(details)))
    )
    joined = docs.withColumn(key_col, _document_key()).join(
        dups.toDF(key_col, dups_col).hint("shuffle_hash"), key_col, "left"
    )
    deduped = let(
        F.split("text", "\n"),
        lambda lines: F.concat_ws("\n", _remove_lines(lines, F.col(dups_col).line_no)),
    )
    text = F.when(F.isnull(dups_col), F.col("text")).otherwise(deduped)
    updated_cols = {"text": text, report: F.coalesce(dups_col, F.array())}
    return joined.withColumns(updated_cols).drop(*{key_col, dups_col} - {report})


def repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return `(doc, line_no, match_doc_id, match_line_no, similarity)` for each line that matches an earlier line.

    Lines are split on `\\n`, numbered from 0 and ordered by `doc_id`, nulls first. Word comparison is sensitive to
    case and punctuation. `threshold` is inclusive, and the matched line may itself be a duplicate. Lines without
    words never match. `doc` combines `doc_id` with a hash of the text. Rows that agree on both count as one
    document, whose exact duplicates are listed once per row. Different texts with the same id are ordered by
    that hash.
    """
    min_similarity = Fraction(str(threshold))
    if not 0.5 < min_similarity <= 1:
        raise ValueError("The threshold must be above 0.5 and at most 1")
    lines = (
        docs.select(_document_key().alias("doc"), "text")
        .select("doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .filter(has_word(F.col("line")))
        .select(F.struct("doc", "line_no").alias("place"), "line")
        .withColumns({name: F.xxhash64(F.lit(name), "line") for name in _DIGEST})
    )
    with short_lived_shuffles(docs.sparkSession):
        token_sets = materialize(
            _distinct_token_sets(lines), "zstd", _HASH_PARQUET_OPTIONS
        )
        matches = _find_earlier_matches(token_sets, min_similarity).unionByName(
            _find_exact_duplicates(lines, token_sets)
        )
        duplicates = materialize(
            matches.selectExpr(
                "place.*",
                "match.doc.doc_id AS match_doc_id",
                "match.line_no AS match_line_no",
                "similarity",
            )
        )
    release_scratch_tables(token_sets)
    return duplicates


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _remove_lines(lines: Column, line_numbers: Column) -> Column:
    """Drop the elements of `lines` at the sorted `line_numbers`, in time linear in the size of both arrays."""
    lower_bounds = F.array_prepend(line_numbers, -1)
    upper_bounds = F.array_append(line_numbers, F.size(lines))
    return F.flatten(
        F.zip_with(
            lower_bounds,
            upper_bounds,
            lambda low, high: F.slice(lines, low + 2, high - low - 1),
        )
    )


def _distinct_token_sets(lines: DataFrame) -> DataFrame:
    """Return one row per distinct line, with an `id`, its first occurrence (`place`) and its word hashes."""

    def hash_word(word: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(word), 64 - _HASH_BITS)

    # Fast path: most lines contain no whitespace other than spaces, and a single-character split is twice as fast.
    line = F.col("line")
    has_other_whitespace = reduce(or_, map(line.contains, "\t\v\f\r"))
    words = F.when(has_other_whitespace, split_words(line)).otherwise(
        F.split(line, " ")
    )
    hashes = F.array_remove(F.transform(words, hash_word), hash_word(F.lit("")))
    return (
        lines.groupBy(*_DIGEST)
        .agg(
            F.min("place").alias("place"),
            F.count("*").alias("n_copies"),
            F.first("line").alias("line"),
        )
        .select(*_DIGEST, "place", "n_copies", F.array_distinct(hashes).alias("tokens"))
        .selectExpr("*", "size(tokens) AS size", "monotonically_increasing_id() AS id")
    )


def _find_exact_duplicates(lines: DataFrame, token_sets: DataFrame) -> DataFrame:
    """Return `(place, match, similarity)` for each exact duplicate, where `match` is the line's first occurrence."""
    first_occurrences = token_sets.filter("n_copies > 1").selectExpr(
        *_DIGEST, "place AS match"
    )
    duplicates = lines.join(first_occurrences.hint("shuffle_hash"), _DIGEST).filter(
        "place <> match"
    )
    return duplicates.selectExpr("place", "match", "1D AS similarity")


def _build_token_bitmaps(token_sets: DataFrame) -> DataFrame:
    """Build a 128-bit XOR bitmap per `id`. The Hamming distance is a lower bound on the number of differing tokens."""
    xor_template = (
        "bit_xor(IF(token & 64 = {}, shiftleft(1L, int(token & 63)), 0)) AS {}"
    )
    tokens = token_sets.selectExpr("id", "explode(tokens) AS token")
    return tokens.groupBy("id").agg(
        F.expr(xor_template.format(0, "low_bits")),
        F.expr(xor_template.format(64, "high_bits")),
    )


def _frequency_levels(token_sets: DataFrame) -> Column:
    """Return the log-scaled frequency of each token hash bucket, counted over distinct lines.

    The join is exact under any global token ordering, so a fixed-size lookup table can replace the full
    vocabulary, and tokens can be sorted without a join.
    """
    tokens = token_sets.select(F.explode("tokens").alias("token"))
    counts = (
        tokens.groupBy(F.expr(f"token & {_RARITY_BUCKETS - 1} AS bucket"))
        .count()
        .coalesce(1)
        .toArrow()
    )
    levels = np.zeros(_RARITY_BUCKETS, int)
    levels[counts["bucket"].to_numpy()] = 2 * np.log2(counts["count"].to_numpy())
    return F.from_json(F.lit(str(levels.tolist())), "array<bigint>")


def _build_prefix_signatures(
    token_sets: DataFrame, levels: Column, min_similarity: Fraction
) -> DataFrame:
    """Return `(signature, entry)` for each pair of same-lane tokens in a line's prefix.

    The lane count depends on the `band` of the larger line: its size rounded down to a power of two.
    A line just below the next band also emits signatures for that band. This step produces the most rows in the job,
    so `entry` packs two values: the line's `id`, and the fraction of its tokens that cannot overlap with another line
    if this is their first shared signature, rounded down to units of 1 / `_STEPS`.
    """

    def frequency_sort_key(token: Column) -> Column:
        level = levels[token.bitwiseAND(_RARITY_BUCKETS - 1)]
        return _as_non_nullable(F.shiftleft(level, _HASH_BITS).bitwiseOR(token))

    def lane_sort_key(token: Column, position: Column) -> Column:
        return _as_non_nullable(
            F.shiftleft(token % F.col("lanes"), 32).bitwiseOR(position)
        )

    p, q = min_similarity.as_integer_ratio()
    current_band = f"(floor_size AS band, ({p}L * size + {q - 1}) DIV {q} AS overlap)"
    next_band = f"(2 * floor_size AS band, ({p}L * (size + 2 * floor_size) + {p + q - 1}) DIV {p + q} AS overlap)"
    is_lane_boundary = (
        f"i -> ifnull((get(by_lane, i) ^ get(by_lane, i - 1)) > {_POSITION_MASK}, TRUE)"
    )
    return (
        token_sets.select(
            "id",
            "size",
            F.sort_array(F.transform("tokens", frequency_sort_key)).alias("rarest"),
        )
        .selectExpr("*", "shiftleft(1, length(bin(size)) - 1) AS floor_size")
        .selectExpr(
            "id", "size", "rarest", f"inline(array({current_band}, {next_band}))"
        )
        .filter("overlap <= size")
        .selectExpr("*", f"greatest(1, {q - p}L * band DIV {q}) AS lanes")
        .selectExpr(
            "*",
            "IF(size = 1, rarest || rarest, slice(rarest, 1, int(size - overlap + lanes + 1))) AS prefix",
        )
        .withColumn("by_lane", F.sort_array(F.transform("prefix", lane_sort_key)))
        .withColumn(
            "lane_starts",
            evaluate_once(
                F.expr(f"filter(sequence(0, size(prefix)), {is_lane_boundary})")
            ),
        )
        .selectExpr("*", "posexplode_outer(lane_starts) AS (lane, lane_start)")
        .filter("get(lane_starts, lane + 1) - lane_start > 1")
        .selectExpr(
            "*",
            "explode(sequence(lane_start + 1, lane_starts[lane + 1] - 1)) AS second",
        )
        .selectExpr(
            "*", "explode(slice(by_lane, lane_start + 1, second - lane_start)) AS first"
        )
        .selectExpr("*", f"by_lane[second] & {_POSITION_MASK} AS position")
        .selectExpr(
            f"xxhash64(band, prefix[first & {_POSITION_MASK}], prefix[position]) AS signature",
            f"id * {_STEPS} + greatest(position - lanes, 0) * {_STEPS} DIV size AS entry",
        )
    )


def _as_non_nullable(value: Column) -> Column:
    """Make `value` non-nullable, since Spark only uses a primitive sort for arrays with non-nullable elements."""
    return F.coalesce(value, F.lit(0))


def _shared_signatures(token_sets: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Return signatures shared by two or more lines. Hot keys are known to be shared and are salted to avoid skew."""
    levels = _frequency_levels(token_sets)
    hot_keys = find_hot_keys(
        token_sets,
        ["signature"],
        lambda sample: _build_prefix_signatures(sample, levels, min_similarity),
    )
    is_hot = F.lit(False)
    salted_key = F.col("signature")
    if hot_keys:
        is_hot = hot_keys.include(["signature"])
        salted_key = salted_key.bitwiseXOR(
            F.pmod(
                F.hash("entry"),
                hot_keys.parts(token_sets.sparkSession, ["signature"]) + 1,
            )
        )
    # The smaller of two similar lines can have at most this fraction of its tokens unmatched.
    could_be_smaller = F.col("entry") % _STEPS <= int(
        _STEPS * (1 - min_similarity) / (1 + min_similarity)
    )
    window = Window.partitionBy(salted_key)
    counts = {
        "n_lines": F.count("*").over(window),
        "n_smaller": F.count_if(could_be_smaller).over(window),
    }
    with_counts = (
        _build_prefix_signatures(token_sets, levels, min_similarity)
        .repartition(salted_key)
        .withColumns(counts)
    )
    shared = with_counts.filter(is_hot | F.expr("n_lines > 1 AND n_smaller > 0"))
    return shared.withColumn(
        "crowded", is_hot | (F.col("n_lines") > _LARGE_BUCKET_SIZE)
    ).selectExpr(
        "signature",
        f"entry DIV {_STEPS} AS id",
        f"entry % {_STEPS} AS unmatched",
        "crowded",
    )


def _find_earlier_matches(token_sets: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Return `(place, match, similarity)` for each token set that is similar to an earlier one, located at `match`.

    Each line needs only one match, so lines in large signature buckets are first compared with just the earliest line.
    This resolves large near-duplicate clusters in linear time. Only unmatched lines are compared with all earlier ones.
    """
    shared = materialize(_shared_signatures(token_sets, min_similarity))
    # Entries hold only primitive values, so their line order is approximate. Verification enforces the exact order.
    metadata = token_sets.selectExpr(
        "id",
        f"ifnull(place.doc.doc_id, {-(2**63)}L) AS doc_id",
        "place.line_no",
        "size",
    )
    entries = materialize(
        shared.join(metadata.join(_build_token_bitmaps(token_sets), "id"), "id")
        .withColumn("reach", F.expr(f"size - size * unmatched DIV {_STEPS}"))
        .drop("unmatched")
    )
    release_scratch_tables(shared)
    large_buckets = entries.filter("crowded")
    first = F.min(
        F.struct("doc_id", "line_no", "id", "size", "reach", "low_bits", "high_bits")
    )
    earliest = materialize(
        large_buckets.groupBy("signature")
        .agg(first.alias("first"))
        .select("signature", "first.*")
    )
    initial_matches = _verify_candidates(
        _candidates(large_buckets, earliest, min_similarity), token_sets, min_similarity
    )
    unmatched = entries.join(_ids_to_join(initial_matches), "id", "anti")
    remaining_matches = _verify_candidates(
        _candidates(unmatched, entries, min_similarity), token_sets, min_similarity
    )
    release_scratch_tables(entries, earliest)
    return initial_matches.union(remaining_matches).drop("id")


def _candidates(
    probes: DataFrame, index: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return the distinct `(id, other_id)` candidate pairs that share a signature and pass all filters."""
    p, q = min_similarity.as_integer_ratio()
    hamming_distance = (
        "bit_count(a.low_bits ^ b.low_bits) + bit_count(a.high_bits ^ b.high_bits)"
    )
    filters = {
        "order": "b.doc_id <= a.doc_id AND b.id <> a.id",
        "bitmap": f"{p + q}L * ({hamming_distance}) <= {q - p}L * (a.size + b.size)",
        "length": f"{q}L * least(a.size, b.size) >= {p}L * greatest(a.size, b.size)",
        "position": f"{p + q}L * least(a.reach, b.reach) >= {p}L * (a.size + b.size)",
    }
    pairs = (
        probes.alias("a")
        .join(index.alias("b"), "signature")
        .filter(" AND ".join(filters.values()))
    )
    return pairs.selectExpr("a.id", "b.id AS other_id").distinct()


def _verify_candidates(
    candidates: DataFrame, token_sets: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return each `id` with its `place` and the earliest candidate that meets the similarity threshold."""
    pairs = materialize(candidates)
    candidate_ids = materialize(
        pairs.selectExpr("explode(array(id, other_id)) AS id").distinct()
    )
    tokens = materialize(
        token_sets.join(_ids_to_join(candidate_ids), "id", "semi").select(
            "id", "place", "tokens"
        )
    )
    p, q = min_similarity.as_integer_ratio()
    matches = materialize(
        salted_join(
            pairs,
            tokens.toDF("other_id", "match", "other_tokens"),
            ["other_id"],
            "inner",
        )
        .join(tokens, "id")
        .filter("match < place")
        .withColumn(
            "overlap",
            evaluate_once(F.size(F.array_intersect("tokens", "other_tokens"))),
        )
        .withColumn(
            "similarity",
            F.expr("overlap / (size(tokens) + size(other_tokens) - overlap)"),
        )
        .filter(f"{p + q}L * overlap >= {p}L * (size(tokens) + size(other_tokens))")
        .groupBy("id")
        .agg(F.expr("min((place, match, similarity)) AS best"))
        .select("id", "best.*")
    )
    release_scratch_tables(pairs, candidate_ids, tokens)
    return matches


def _ids_to_join(df: DataFrame) -> DataFrame:
    """Select a materialized table's ids, hinting broadcast if small, else shuffle hash. Neither sorts the wide side."""
    return df.select("id").hint(
        "broadcast"
        if estimate_size_bytes(df) <= _MAX_BROADCAST_BYTES
        else "shuffle_hash"
    )
