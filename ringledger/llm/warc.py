"""Read WARC archives and reassemble their records into complete captures.

A long record is stored as a first segment and numbered continuation records, which may appear in
any order across files. Scan tasks only split files into records. Spark then groups the segments by
origin, validates their numbering and total length, and collects the blocks of valid groups in
order; unsegmented records skip that shuffle. Chunked transfer encoding is decoded last, because a
segment may end in the middle of a chunk's size line.
"""

import gzip
import io
import zlib
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    length,
    lit,
    nullif,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ringledger.llm import files
from ringledger.llm.tables import read_table
from ringledger.llm.warc_format import (
    compute_digest,
    extract_http_payload,
    read_records,
)
from ringledger.llm.warc_writer import write_archives
from ringledger.operators.columns import union_by_name
from ringledger.operators.joins import lookup_join
from ringledger.storage.scratch import materialize, scratch_folder

# Maps each capture metadata column to its WARC header field.
_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured": "warc-date",
    "content_type": "content-type",
    "stated_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "page_id": "page-id",
}
_SEGMENT_FIELDS = {
    "origin_id": "warc-segment-origin-id",
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_FIELDS = _HEADER_FIELDS | _SEGMENT_FIELDS
_HEADER_COLUMNS = ("path", *_HEADER_FIELDS)

_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(("path", *_FIELDS, "problem"), pa.string()) | {"block": pa.binary()}
)
_CAPTURE_SCHEMA = pa.schema(
    dict.fromkeys((*_HEADER_COLUMNS, "problem", "payload_digest"), pa.string())
    | {"payload": pa.binary()}
)
_BATCH_BYTES, _BATCH_ROWS = 8 << 20, 4096


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, binary_col: str
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get(binary_col, b""))
        if buffered_bytes >= _BATCH_BYTES or len(buffer) == _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _scan_file(path: str) -> Iterator[dict]:
    with io.BufferedReader(files.open_file(path), 1 << 20) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw) if raw.peek(2).startswith(b"\x1f\x8b") else raw
        )
        try:
            for fields, block in read_records(stream):
                yield dict(
                    zip(_FIELDS, map(fields.get, _FIELDS.values())),
                    path=path,
                    block=block,
                )
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            yield {"path": path, "problem": f"damaged file: {error}"}


def scan_records(archives: DataFrame) -> DataFrame:
    """Read raw records from the plain or gzip file URIs in ``path``, scanning each file once."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        return _to_record_batches(
            (row for path in paths for row in _scan_file(path)), _RECORD_SCHEMA, "block"
        )

    archive_paths = files.repartition_by_file(
        archives.select("path").dropna().distinct()
    )
    records = archive_paths.mapInArrow(scan, from_arrow_schema(_RECORD_SCHEMA))
    block_stats = {"block_bytes": length("block"), "block_hash": xxhash64("block")}
    return materialize(records.withColumns(block_stats))


def _first_segment_header() -> Column:
    return F.min(when(col("number") == 1, struct(*_HEADER_COLUMNS))).alias("head")


def _group_header_columns() -> list[Column]:
    """Return a segment group's header columns. The id is set even without the first segment."""
    origin = nullif("origin", lit("")).alias("record_id")
    return [
        origin if name == "record_id" else col(f"head.{name}")
        for name in _HEADER_COLUMNS
    ]


def _find_invalid_segment_groups(segments: DataFrame) -> DataFrame:
    """Return ``origin``, ``head`` and ``problem`` for invalid groups, without reading blocks."""
    segment_stats = segments.groupBy("origin", "number").agg(
        _first_segment_header(),
        F.max(col("total_length").try_cast("bigint")).alias("total_length"),
        F.max("block_bytes").alias("block_bytes"),
        (F.min("block_hash") == F.max("block_hash")).alias("agreed"),
    )
    valid_count = count_if(col("agreed") & (col("number") > 0))
    in_sequence = (valid_count == count("*")) & (valid_count == F.max("number"))
    problem = (
        when(~in_sequence, "missing or conflicting segments")
        .when(F.max("total_length").isNull(), "last segment missing")
        .when(F.sum("block_bytes") != F.max("total_length"), "wrong total length")
    )
    groups = segment_stats.groupBy("origin").agg(
        F.min("head").alias("head"), problem.alias("problem")
    )
    return groups.dropna(subset="problem")


def reassemble_segments(records: DataFrame) -> DataFrame:
    """Merge :func:`scan_records` output into logical records, with ``blocks`` or a ``problem``.

    Identical segments are deduplicated. Groups are validated before their blocks are collected,
    so a task holds at most one valid record, regardless of how many segments share an origin.
    """
    is_segment = coalesce("segment", "origin_id").isNotNull()
    unsegmented = records.where(~is_segment).select(
        *_HEADER_COLUMNS, array("block").alias("blocks"), "problem"
    )
    segments = records.where(is_segment).withColumns(
        {
            "origin": coalesce("origin_id", "record_id", lit("")),
            "number": col("segment").try_cast("int"),
        }
    )
    invalid = materialize(_find_invalid_segment_groups(segments))
    valid = lookup_join(segments, invalid.select("origin"), ["origin"], "left_anti")
    blocks = sort_array(collect_set(struct("number", "block")))["block"]
    merged = valid.groupBy("origin").agg(
        _first_segment_header(), blocks.alias("blocks")
    )
    header = _group_header_columns()
    return union_by_name(
        unsegmented,
        merged.select(*header, "blocks"),
        invalid.select(*header, "problem"),
    )


def _decode_payload(record: dict) -> dict:
    """Set a logical record's ``payload`` and ``payload_digest``, or its ``problem`` on failure."""
    block = b"".join(filter(None, record.pop("blocks") or ()))
    algorithm, _, expected = (record["stated_digest"] or "").upper().partition(":")
    expected = expected if algorithm == "SHA1" and len(expected) == 32 else None
    if record["problem"] or record["record_type"] == "revisit":
        return record | {"payload_digest": expected}
    try:
        is_http = (record["content_type"] or "").lower().startswith("application/http")
        payload = extract_http_payload(block) if is_http else block
    except ValueError as error:
        return record | {"problem": str(error)}
    if (digest := compute_digest(payload)) != expected and expected:
        return record | {"problem": "wrong payload digest"}
    return record | {"payload": payload, "payload_digest": digest}


def read_archives(archives: DataFrame) -> DataFrame:
    """Return the header, ``payload`` and digest of each logical record in the files in ``path``.

    Corrupt data never fails the job. A record with missing or conflicting segments, bad framing, or
    a length or digest mismatch has a ``problem`` and no payload. A truncated file yields the
    records before the error, plus one row describing it. A revisit has a digest but no payload;
    see :func:`resolve_revisits`.
    """

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoded = (
            _decode_payload(record) for batch in batches for record in batch.to_pylist()
        )
        return _to_record_batches(decoded, _CAPTURE_SCHEMA, "payload")

    captures = reassemble_segments(scan_records(archives)).mapInArrow(
        decode, from_arrow_schema(_CAPTURE_SCHEMA)
    )
    return captures.withColumn("page_id", col("page_id").try_cast("bigint")).drop(
        "stated_digest"
    )


def resolve_revisits(
    captures: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Add ``original``: a struct of ``columns`` from the record a revisit refers to, or null.

    ``captures`` is materialized first, so drop its payloads if they are not needed.
    """
    captures = materialize(captures)
    is_revisit = col("record_type").eqNullSafe("revisit")
    stored = captures.where(~is_revisit)
    revisits = captures.where(is_revisit)
    originals = (
        stored.select(
            col("record_id").alias("refers_to"), struct(*columns).alias("original")
        )
        .join(revisits.select("refers_to").distinct(), "refers_to", "left_semi")
        .groupBy("refers_to")
        .agg(F.min("original").alias("original"))
    )
    resolved = lookup_join(revisits, materialize(originals), ["refers_to"])
    return stored.unionByName(resolved, allowMissingColumns=True)


def archived_pages(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Archive all pages, read them back, and return each one's size, digest and record type."""
    folder = folder or scratch_folder(spark, "archives")
    captures = read_archives(write_archives(read_table(spark, source, "pages"), folder))
    metadata = captures.withColumn(
        "payload_bytes", length("payload").cast("bigint")
    ).drop("payload")
    return resolve_revisits(metadata, ["page_id", "payload_bytes"]).select(
        "page_id",
        coalesce("payload_bytes", "original.payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        col("original.page_id").alias("refers_to"),
    )
