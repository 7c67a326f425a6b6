import random
import zlib
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfstream.llm import queries
from shelfstream.llm.packing import assemble_sequences, pack_pieces
from shelfstream.llm.tables import read_corpus
from shelfstream.llm.tokens import tokenizer_path
from tests.support import setting, table, collect_tuples


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_bin = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(best_bin) if best_bin < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def count_sequences(packed_df, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in collect_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


@pytest.mark.parametrize(
    "draw_length",
    [
        lambda rng: min(256, 1 + int(rng.lognormvariate(4.3, 1))),
        lambda rng: rng.choice([1, 130, rng.randint(1, 256)]),
    ],
    ids=["like documents", "two hot lengths"],
)
def test_partitioned_packing_is_within_one_percent_of_best_fit_decreasing(
    spark, draw_length
):
    rng = random.Random(0)
    rows = [(piece_id, draw_length(rng)) for piece_id in range(3000)]
    with (
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.shuffle.partitions", "5"),
    ):
        packed_df = pack_pieces(table(spark, "id int, length int", rows), 256)
    assert collect_tuples(packed_df, "id", "length") == rows
    assert count_sequences(packed_df, 256) <= 1.01 * best_fit_decreasing(
        [length for _, length in rows], 256
    )


def test_packs_sample_into_near_minimum_sequence_count(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.001")
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER))
    expected = []
    for doc_id, text in collect_tuples(
        read_corpus(spark, corpus_dir, "documents"), "doc_id", "text"
    ):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        pieces = np.split(ids, range(2048, len(ids), 2048))
        expected += [
            (doc_id, n, 2048 * n, len(piece), zlib.crc32(piece))
            for n, piece in enumerate(pieces)
        ]
    packed_df = queries.packed_pieces(spark, corpus_dir)
    assert collect_tuples(packed_df.drop("sequence_id", "offset")) == expected
    assert (
        count_sequences(packed_df, 2048)
        <= sum(piece[3] for piece in expected) // 2048 + 2
    )


def test_packs_duplicate_rows_and_assembles_in_order(spark):
    rows = [
        (None, 3, b"aaa", "old", "own"),
        (None, 3, b"aaa", "old", "own"),
        (1, 1, b"b"),
        (2, 4, b"cccc"),
    ]
    packed_df = pack_pieces(
        table(
            spark,
            "doc_id int, length int, ids binary, offset string, piece_key string",
            rows,
        ),
        4,
    )
    assert collect_tuples(packed_df, "count(piece_key)") == [(2,)]
    sequences = {
        bytes(row.ids): (row.doc_ids, row.offsets)
        for row in assemble_sequences(packed_df).collect()
    }
    assert sequences == {
        b"aaa": ([None], [0]),
        b"aaab": ([None, 1], [0, 3]),
        b"cccc": ([2], [0]),
    }


@pytest.mark.parametrize("length", [None, 0, 5])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length"):
        pack_pieces(table(spark, "length int", [(2,), (length,)]), 4)
