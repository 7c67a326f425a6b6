"""Write pages as uncompressed WARC 1.1 archives, and read such archives in splits.

A task that starts mid-file cannot distinguish a record's first line from the same bytes in a payload,
which may itself be an archive. Each task therefore emits all candidate records in its split, each with
the next offset implied by its header and block lengths. The real records are those reachable from
offset 0, which pointer jumping finds in O(log n) joins. Only offsets are shuffled.
"""

import re
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.llm.tasks import configure_workers
from shelfstream.operators.skew import salted_join
from shelfstream.scratch import materialize, release_scratch_tables
from shelfstream.session import get_shuffle_partitions

# Defined by the WARC 1.1 standard.
_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
_FIELDS = re.compile(rb"(?:(?:[\w-]+:|[ \t])[^\r\n]*\r\n)*\r\n")
_LENGTH = re.compile(rb"\nContent-Length:[ \t]*(\d{1,18})[ \t]*\r", re.IGNORECASE)
_RECORD_TERMINATOR = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_LOCATION_COLUMNS = ["file", "offset"]


def payload_digest(payload: Column) -> Column:
    """Return the SHA-1 digest of `payload` in uppercase base32."""
    digits = [
        F.lpad(F.conv(F.substring(F.sha1(payload), pos, 10), 16, 32), 8, "0")
        for pos in range(1, 40, 10)
    ]
    return F.translate(
        F.concat(*digits),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
) -> None:
    """Write one record per `(page_id, url, html)` row to a new directory, with one archive per task.

    Payloads of at least `min_revisit_bytes` are deduplicated: the highest `page_id` is stored, and lower ids become
    revisit records that refer to it. A null `html` or URL is written as empty. Duplicate rows produce duplicate
    records, and a row with a null id is always stored in full. Payloads are never truncated, other columns are
    ignored, and empty input produces a directory with no records.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    # SHA-1 collisions can be crafted, so the deduplication key includes a second hash.
    dedup_key = F.struct(
        F.sha1("payload").alias("sha1"), F.xxhash64("payload").alias("xxh64")
    )
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumn(
        "content", dedup_key
    )
    by_content = hashed.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals = materialize(
        by_content.agg(
            F.max("page_id").alias("original"), F.count("*").alias("n")
        ).filter("n > 1")
    )
    records = salted_join(hashed, originals, ["content"]).select(
        _format_record(fetched_at or datetime.now(timezone.utc))
    )
    records.write.text(output_dir, lineSep=_RECORD_TERMINATOR.decode())
    release_scratch_tables(originals)


def read_warc(
    spark: SparkSession, input_dir: str, split_bytes: int = 2**23
) -> DataFrame:
    """Read every record in `input_dir` as `(file, offset, header, block)`. PyArrow must also have access to the path.

    A truncated or corrupt file ends with a row that has the offset of the failure and a null header and block.
    """
    configure_workers(spark)
    files = (
        spark.read.format("binaryFile")
        .load(input_dir)
        .selectExpr("path AS file", "length AS size")
        .filter("size > 0")
    )
    splits = files.selectExpr(
        "*", f"explode(sequence(0, size - 1, {split_bytes})) AS start"
    )
    splits = splits.selectExpr("*", f"least(start + {split_bytes}, size) AS end")
    n_partitions = get_shuffle_partitions(spark)
    candidates = materialize(
        splits.repartition(n_partitions).mapInArrow(
            _find_candidates, "file string, offset bigint, successor bigint"
        )
    )
    valid_offsets = _find_reachable_offsets(
        candidates, files.selectExpr("file", "0L AS offset", "size")
    )
    byte_ranges = materialize(valid_offsets.join(candidates, _LOCATION_COLUMNS, "left"))
    release_scratch_tables(candidates)
    records = byte_ranges.repartition(n_partitions).mapInArrow(
        _read_record_ranges, "file string, offset bigint, header binary, block binary"
    )
    return records.withColumn("header", F.col("header").cast("string"))


def extract_pages(records: DataFrame) -> DataFrame:
    """Parse `read_warc` rows into `(page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload)`.

    Size and digest are computed from the payload. Revisit records have no payload, so their header values are used.
    A row marking a truncated or corrupt file has type `damaged`. Records from other writers have a null `page_id`.
    """

    def extract_field(
        name: str, pattern: str = "(.*)", column: str = "header"
    ) -> Column:
        return F.regexp_extract(column, rf"(?id)\n{name}:[ \t]*{pattern}\r", 1)

    def extract_page_id(name: str) -> Column:
        return extract_field(name, r"<urn:page:\w+:(-?\d+)>").try_cast("long")

    is_http = extract_field("Content-Type").startswith("application/http")
    http_header = F.when(
        is_http, F.regexp_extract(F.col("block").cast("string"), r"(?s)^.*?\r\n\r\n", 0)
    ).otherwise("")
    parsed = records.withColumns(
        {
            "http": http_header,
            "record_type": F.coalesce(extract_field("WARC-Type"), F.lit("damaged")),
        }
    )
    is_revisit = F.col("record_type") == "revisit"
    declared_bytes = extract_field("Content-Length", column="http").try_cast("long")
    declared_digest = extract_field("WARC-Payload-Digest", "sha1:(.*)")
    return parsed.withColumn(
        "payload", F.when(~is_revisit, F.substr("block", F.octet_length("http") + 1))
    ).select(
        extract_page_id("WARC-Record-ID").alias("page_id"),
        extract_field("WARC-Target-URI").alias("url"),
        "record_type",
        extract_page_id("WARC-Refers-To").alias("refers_to"),
        F.when(is_revisit, declared_bytes)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(payload_digest(F.col("payload")))
        .alias("payload_digest"),
        "payload",
    )


def _format_record(fetched_at: datetime) -> Column:
    """Serialize a row as a WARC record, excluding the record terminator."""

    def format_record_id(id_column: str) -> Column:
        return F.format_string(
            f"<urn:page:{fetched_at_utc:%Y%m%dT%H%M%S}:%s>", id_column
        )

    def format_header(first_line: str, fields: dict[str, Column]) -> Column:
        lines = (
            F.concat(F.lit(f"{name}: "), value.cast("string"))
            for name, value in fields.items()
        )
        return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))

    fetched_at_utc = fetched_at.astimezone(timezone.utc)
    is_revisit = F.col("page_id") < F.col("original")
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.length("payload"),
    }
    http_header = format_header("HTTP/1.1 200 OK", http_fields)
    body = F.when(is_revisit, "").otherwise(F.col("payload").cast("string"))
    url = F.coalesce("url", F.lit(""))
    for char in "\r\n\t ":
        url = F.replace(url, F.lit(char), F.lit(quote(char)))
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": format_record_id("page_id"),
        "WARC-Date": F.lit(f"{fetched_at_utc:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(
            F.lit("sha1:"), payload_digest(F.col("payload"))
        ),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, format_record_id("original")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + F.octet_length(body),
    }
    return F.concat(format_header("WARC/1.1", warc_fields), http_header, body)


class _Frame(NamedTuple):
    """Buffer offsets of a record's block start and end, and of the expected start of the next record."""

    block_start: int
    block_end: int
    successor: int


def _parse_frame(data: bytes, start: int) -> _Frame | None:
    """Parse the frame of the record at `start`, or return None if there is no well-formed header."""
    magic = _MAGIC.match(data, start)
    fields = magic and _FIELDS.match(data, magic.end())
    length = fields and _LENGTH.search(data, start, fields.end())
    if not length:
        return None
    block_end = fields.end() + int(length[1])
    return _Frame(fields.end(), block_end, block_end + len(_RECORD_TERMINATOR))


def _open(uri: str) -> pa.NativeFile:
    filesystem, path = pyarrow.fs.FileSystem.from_uri(quote(uri, safe="/:@"))
    return filesystem.open_input_file(path)


def _find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's candidate offsets and their successors, applying path compression within the split."""
    for split in (split for batch in batches for split in batch.to_pylist()):
        start, size = split["start"], split["end"] - split["start"]
        with _open(split["file"]) as file:
            file.seek(start)
            data = file.read(size)
            # Read ahead to the next blank line, so that any header starting in this split is complete.
            while data.find(_RECORD_TERMINATOR, size) < 0 and (
                chunk := file.read(max(2**16, len(data) - size))
            ):
                data += chunk
        successors = {}
        for offset in reversed(
            [magic.start() for magic in _MAGIC.finditer(data) if magic.start() < size]
        ):
            frame = _parse_frame(data, offset)
            if frame and start + frame.successor <= split["size"]:
                successors[start + offset] = successors.get(
                    start + frame.successor, start + frame.successor
                )
        if successors:
            files = [split["file"]] * len(successors)
            yield pa.record_batch(
                {
                    "file": files,
                    "offset": list(successors),
                    "successor": list(successors.values()),
                }
            )


def _find_reachable_offsets(candidates: DataFrame, starts: DataFrame) -> DataFrame:
    """Return every `(file, offset, size)` reachable from `starts`. Each iteration doubles coverage and jump length."""
    entry_points = (
        candidates.selectExpr("file", "successor AS offset")
        .union(starts.select(*_LOCATION_COLUMNS))
        .distinct()
    )
    jumps = materialize(candidates.join(entry_points, _LOCATION_COLUMNS, "semi"))
    reached = starts
    while True:
        successors = reached.join(jumps, _LOCATION_COLUMNS).selectExpr(
            "file", "successor AS offset", "size"
        )
        new_offsets = materialize(successors.filter("offset < size"))
        if new_offsets.isEmpty():
            release_scratch_tables(jumps, new_offsets)
            return reached
        reached = reached.union(new_offsets)
        second_hops = jumps.toDF("file", "middle", "successor")
        doubled_jumps = jumps.toDF("file", "offset", "middle").join(
            second_hops, ["file", "middle"]
        )
        previous_jumps = jumps
        jumps = materialize(doubled_jumps.drop("middle"))
        release_scratch_tables(previous_jumps)


def _read_record_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the records between each verified offset and its successor, a range of at most one split plus one record."""
    schema = pa.schema(
        {
            "file": pa.string(),
            "offset": pa.int64(),
            "header": pa.binary(),
            "block": pa.binary(),
        }
    )
    for byte_range in (
        byte_range for batch in batches for byte_range in batch.to_pylist()
    ):
        if byte_range["successor"] is None:
            yield pa.RecordBatch.from_pylist([byte_range], schema)
            continue
        with _open(byte_range["file"]) as file:
            data = file.read_at(
                byte_range["successor"] - byte_range["offset"], byte_range["offset"]
            )
        records, pos = [], 0
        while pos < len(data):
            frame = _parse_frame(data, pos)
            header = data[pos : frame.block_start]
            block = data[frame.block_start : frame.block_end]
            records.append(
                byte_range
                | {
                    "offset": byte_range["offset"] + pos,
                    "header": header,
                    "block": block,
                }
            )
            pos = frame.successor
        yield pa.RecordBatch.from_pylist(records, schema)
