import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfstream.llm import queries, transducer
from shelfstream.llm.tables import read_corpus
from shelfstream.llm.tokenizer import CompiledTokenizer
from shelfstream.llm.tokens import count_tokens, token_pieces, tokenizer_path
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, make_docs, prose
from tests.support import table, collect_tuples

# Contractions, composed and decomposed letters, Unicode spaces and digits, and special tokens.
EDGE_CASE_FRAGMENTS = [
    *"'stmdrevl!1²İΣ中😂>한 \n\xa0\x1c\x85\x00",
    "'re",
    "'ll",
    "\u0301",
    "\u0338",
    "\u1100",
    "\u1161",
    "\ufeff",
]
EDGE_CASE_FRAGMENTS += [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "a" * 127,
]


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(queries.TOKENIZER)


@pytest.fixture(scope="module")
def encode(path):
    reference_tokenizer = Tokenizer.from_file(path)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def assert_encodes(path, encode):
    with open(path, encoding="utf-8") as file:
        compiled = CompiledTokenizer(file.read())

    def assert_matches_reference(texts):
        ids, offsets = compiled.encode(texts)
        expected = [encode(text) for text in texts]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected
        assert compiled.count(texts).tolist() == list(map(len, expected))

    return assert_matches_reference


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=30
        ).map("".join),
        max_size=6,
    )
)
def test_encoding_matches_reference_for_arbitrary_text(assert_encodes, texts):
    assert_encodes(texts)


def test_encoding_matches_reference_for_words_spanning_many_chunks(assert_encodes):
    assert_encodes(
        [
            "a" * 50_001,
            "x" + "!" * 9003,
            "ha" * 8000,
            "😂" * 999,
            prose(0, 3000).replace(" ", ""),
        ]
    )


def test_state_maps_compose_even_if_states_never_converge(monkeypatch):
    monkeypatch.setattr(transducer, "_MAX_TABLE_CELLS", 0)
    adder = transducer.Transducer(
        0, lambda total, n: ((total + n) % 7, (total + n) // 7, total), 5
    )
    for size in (1, transducer.CHUNK_SIZE, 5000):
        symbols = np.random.default_rng(size).integers(5, size=size)
        run = adder.run(symbols)
        prefix_sums = np.cumsum(symbols) - symbols
        assert (
            run.emitted_before(np.arange(size)).tolist() == (prefix_sums // 7).tolist()
        )
        assert run.labels()[:size].tolist() == (prefix_sums % 7).tolist()


def test_sample_token_counts_match_reference(spark, data_dir, encode):
    corpus_dir = str(data_dir / "sf0.001")
    texts = collect_tuples(
        read_corpus(spark, corpus_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, len(text.encode()), len(encode(text)), len(encode(text)) > 2048)
        for doc_id, text in texts
    ]
    assert collect_tuples(queries.token_counts(spark, corpus_dir)) == expected


def test_count_tokens_handles_edge_cases_and_overwrites_conflicting_column(
    spark, path, encode
):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, prose(0, 250_000)]
    counts_df = count_tokens(
        table(
            spark,
            f"{DOCS_SCHEMA}, n_tokens string",
            [(None, text, "old") for text in texts],
        ),
        path,
    )
    assert collect_tuples(counts_df, "n_tokens") == sorted(
        (len(encode(text)),) for text in texts
    )
    assert count_tokens(make_docs(spark, []), path).isEmpty()


def test_splits_only_texts_exceeding_max_length(spark, path, encode):
    texts = [None, "a " * 7, "a " * 8, "a " * 15, prose(0, 20)]
    expected = [
        (
            doc_id,
            start // 8,
            start,
            len(ids[start : start + 8]),
            np.array(ids[start : start + 8], "<u4").tobytes(),
        )
        for doc_id, ids in enumerate(encode(text) + [9] for text in texts)
        for start in range(0, len(ids), 8)
    ]
    assert collect_tuples(token_pieces(make_docs(spark, texts), path, 8, 9)) == expected


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="can be compiled"):
        count_tokens(make_docs(spark, []), tokenizer_path("byte_bpe_50k.json"))
