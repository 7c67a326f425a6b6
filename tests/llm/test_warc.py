import base64
import hashlib

import pytest

from shelfstream.llm import queries
from shelfstream.llm.tables import CORPUS_SCHEMAS
from shelfstream.llm.warc import extract_pages, read_warc, write_warc
from tests.llm.corpus import run_duckdb_query, prose
from tests.support import assert_same_rows, table, collect_tuples, write_files


def record(block, length=None):
    return f"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: {length or len(block)}\r\n\r\n{block}\r\n\r\n"


def test_round_trip_preserves_pages_and_deduplicates_payloads(
    spark, tmp_path, either_layout
):
    archive = record("inner") * 40
    payloads = [
        None,
        "",
        "é😂\x00\r\n\r\n",
        archive,
        "WARC/1.1\r\n" * 300,
        record("", 10**12),
        prose(0, 50_000),
    ]
    rows = [
        (page_id, "https://example.org/\r\nWARC-Type: x", html, "x")
        for page_id, html in enumerate(payloads * 2, -3)
    ]
    rows += [rows[-1], (None, None, "")]
    write_warc(
        table(spark, f"{CORPUS_SCHEMAS['pages']}, payload string", rows).repartition(2),
        f"{tmp_path}/a b%41",
    )

    expected = []
    for page_id, _, html, *_ in rows:
        payload = (html or "").encode()
        canonical_id = max(
            other[0] for other in rows[:-1] if (other[2] or "") == (html or "")
        )
        record_fields = (
            ("revisit", canonical_id, None)
            if page_id is not None and page_id < canonical_id
            else ("response", None, payload)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *record_fields,
            )
        )
    pages_df = extract_pages(read_warc(spark, f"{tmp_path}/a b%41", split_bytes=700))
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert_same_rows(pages_df.select(*columns), expected)


def test_does_not_deduplicate_payloads_below_min_revisit_bytes(spark, tmp_path):
    rows = [
        (page_id, "https://example.org/", html)
        for page_id, html in enumerate(["abc", "abc", "éé", "éé"])
    ]
    write_warc(
        table(spark, CORPUS_SCHEMAS["pages"], rows),
        f"{tmp_path}/out",
        min_revisit_bytes=4,
    )
    pages_df = extract_pages(read_warc(spark, f"{tmp_path}/out"))
    assert collect_tuples(
        pages_df.filter("record_type <> 'response'"), "page_id", "url", "refers_to"
    ) == [(2, rows[2][1], 3)]


@pytest.mark.parametrize("split_bytes", [7, 10**6])
def test_ignores_embedded_records_and_reports_corruption(spark, tmp_path, split_bytes):
    # The embedded record ends at the same offset as its enclosing record, so it is followed by a real record.
    blocks = [record("inner").removesuffix("\r\n\r\n"), "", "plain"] * 3
    archive = "".join(map(record, blocks))
    files = {
        "whole": archive,
        "cut": archive + record("lost")[:-5],
        "foreign": "x" + archive,
        "empty": "",
    }
    warc_dir = write_files(tmp_path, files)
    offsets = [len("".join(map(record, blocks[:i]))) for i in range(len(blocks))]
    expected = [
        (name, *offset_and_block)
        for name in ("whole", "cut")
        for offset_and_block in zip(offsets, blocks)
    ]
    columns = ("substring_index(file, '/', -1)", "offset", "string(block)")
    records_df = read_warc(spark, warc_dir, split_bytes).selectExpr(*columns)
    assert_same_rows(
        records_df, [*expected, ("cut", len(archive), None), ("foreign", 0, None)]
    )


def test_sample_round_trip_matches_reference_sql(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    result_df = queries.warc_round_trip(spark, corpus_dir).select(
        "page_id", "payload_bytes", "refers_to"
    )
    assert_same_rows(result_df, run_duckdb_query(queries.REVISITS_SQL, corpus_dir))
