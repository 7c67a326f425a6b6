import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import corpus_pipeline
from shelfstream.llm import queries
from shelfstream.llm.tables import CORPUS_SCHEMAS, read_corpus
from shelfstream.scratch import materialize
from shelfstream.sources.tables import get_table_path
from tests.llm.corpus import prose
from tests.support import table, collect_tuples


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("empty"))
    for name, schema in CORPUS_SCHEMAS.items():
        pq.write_table(
            to_arrow_schema(StructType.fromDDL(schema)).empty_table(),
            get_table_path(corpus_dir, name),
        )
    return corpus_dir


def test_each_stage_drops_expected_docs_and_preserves_edge_cases_and_extra_columns(
    spark, data_dir
):
    corpus_dir = str(data_dir / "sf0.01")
    item = read_corpus(spark, corpus_dir, "benchmark").first().text
    passage = prose("passage", 60)
    texts = {
        1: f"{prose(1, 900)}\n{passage}",
        2: f"{prose(2, 30)} you stupid pathetic idiot",
        3: f"{prose(1, 900)}\n{passage}",
        4: f"{passage}\n{prose(4, 40)}",
        5: prose(4, 40).upper(),
        6: f"{prose(6, 300)} {item}",
        7: None,
        8: "",
        9: prose(9, 100_000, 10**6),
        None: prose(10, 20),
    }
    rows = [
        (doc_id, text, None, None, text and len(text) or 0, *"wxyz")
        for doc_id, text in texts.items()
    ]
    conflicting_columns = (
        "score string, removed_lines string, fingerprint string, length string"
    )
    docs_df = table(
        spark, f"{CORPUS_SCHEMAS['documents']}, {conflicting_columns}", [*rows, rows[0]]
    )

    *filters, (_, pack) = corpus_pipeline.STAGES
    expected_ids = set(texts)
    for (_, stage), dropped_ids in zip(filters, [{2}, {3}, {5, 8}, {6}], strict=True):
        filtered_df, expected_ids = (
            materialize(stage(spark, docs_df, corpus_dir)),
            expected_ids - dropped_ids,
        )
        assert (
            filtered_df.dtypes == docs_df.dtypes
            and {row.doc_id for row in filtered_df.select("doc_id").collect()}
            == expected_ids
        )
        docs_df = filtered_df
    deduped_row = (4, prose(4, 40), None, None, len(prose(4, 40)), *"wxyz")
    assert collect_tuples(docs_df) == [rows[-1], rows[0], deduped_row, rows[6], rows[8]]
    assert {
        row.doc_id for row in pack(spark, docs_df, corpus_dir).collect()
    } == expected_ids


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.url_verdicts,
        queries.quality_verdicts,
        queries.warc_round_trip,
    ],
)
def test_empty_tables_give_empty_results(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
