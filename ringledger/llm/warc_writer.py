"""Write pages to gzip WARC archives, segmenting long records and storing duplicates as revisits."""

import gzip
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha2, struct

from ringledger.llm import files
from ringledger.llm.tables import broadcast_if_small, deduplicate_by_id
from ringledger.llm.warc_format import (
    HTTP_HEADER,
    compute_digest,
    encode_chunked,
    format_record,
)
from ringledger.operators.joins import lookup_join
from ringledger.storage.scratch import materialize

# The standard WARC profile for a revisit whose payload is identical to another record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="


@dataclass(frozen=True)
class WarcWriterSettings:
    """WARC writer options. Payloads under ``least_revisit_bytes`` are never deduplicated."""

    captured: str = "2023-04-01T00:00:00Z"
    least_revisit_bytes: int = 0
    chunk_bytes: int = 8 << 10
    segment_bytes: int = 16 << 10
    file_bytes: int = 128 << 20
    gzip_level: int = 3

    def record_id(self, page_id: int, digest: str, segment: int = 1) -> str:
        """Derive a deterministic id from the capture, so task retries and revisits reproduce it."""
        name = f"{self.captured}/{page_id}/{digest}/{segment}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page_id: int, url: str | None) -> str:
    return quote(url, _URI_PUNCTUATION) if url else f"urn:page:{page_id}"


def _build_page_records(page: dict, settings: WarcWriterSettings) -> Iterator[bytes]:
    page_id = page["page_id"]
    digest = compute_digest(page["payload"])
    record_id = settings.record_id(page_id, digest)
    capture = {
        "WARC-Date": settings.captured,
        "WARC-Target-URI": _target_uri(page_id, page["url"]),
    }
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        **capture,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if original := page["original"]:
        revisit = {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": settings.record_id(original["page_id"], digest),
            "WARC-Refers-To-Target-URI": _target_uri(**original),
            "WARC-Refers-To-Date": settings.captured,
        }
        yield format_record(fields | revisit, HTTP_HEADER)
        return

    block = HTTP_HEADER + encode_chunked(page["payload"], settings.chunk_bytes)
    starts = range(0, len(block), settings.segment_bytes)
    for segment_number, start in enumerate(starts, 1):
        if segment_number > 1:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": settings.record_id(page_id, digest, segment_number),
                **capture,
                "WARC-Segment-Origin-ID": record_id,
            }
        if len(starts) > 1:
            fields["WARC-Segment-Number"] = segment_number
            if segment_number == len(starts):
                fields["WARC-Segment-Total-Length"] = len(block)
        yield format_record(fields, block[start : start + settings.segment_bytes])


def _write_files(
    batches: Iterable[pa.RecordBatch], folder: str, settings: WarcWriterSettings
) -> Iterator[pa.RecordBatch]:
    gzip_members = (
        gzip.compress(record, settings.gzip_level, mtime=0)
        for batch in batches
        for page in batch.to_pylist()
        for record in _build_page_records(page, settings)
    )
    for first_member in gzip_members:
        name, sink = files.create_file(folder, "pages", "warc.gz")
        file_stats = {"name": name, "n_records": 0, "n_bytes": 0}
        with sink:
            for member in chain([first_member], gzip_members):
                file_stats["n_records"] += 1
                file_stats["n_bytes"] += sink.write(member)
                if file_stats["n_bytes"] >= settings.file_bytes:
                    break
        yield pa.RecordBatch.from_pylist([file_stats])


def _find_duplicate_payloads(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map each duplicate page to its ``original`` (lowest id), without shuffling payloads."""
    eligible = pages.filter(length("payload") >= min_bytes)
    digests = materialize(
        eligible.select("page_id", "url", sha2("payload", 256).alias("digest"))
    )
    groups = digests.groupBy("digest").agg(
        F.min(struct("page_id", "url")).alias("original"), count("*").alias("pages")
    )
    duplicate_groups = materialize(groups.filter(col("pages") > 1))
    members = lookup_join(digests.drop("url"), duplicate_groups, ["digest"], "inner")
    return materialize(
        members.filter("page_id != original.page_id").select("page_id", "original")
    )


def write_archives(
    pages: DataFrame, folder: str, settings: WarcWriterSettings = WarcWriterSettings()
) -> DataFrame:
    """Write one capture per page into a shared folder, and return the folder's manifest.

    Every record is its own gzip member, and a record's segments may continue in the next file.
    Among pages with identical payloads, the lowest id is the response and the rest are revisits.

    Null HTML becomes an empty payload. A null or empty URL becomes ``urn:page:<id>``, and invalid
    URI characters are percent-encoded. Pages are deduplicated with :func:`deduplicate_by_id`, and
    other columns are ignored. Empty input produces no archive files.
    """
    folder = files.prepare_folder(pages.sparkSession, folder)
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    pages = pages.select(col("page_id").cast("bigint"), "url", payload)
    pages = deduplicate_by_id(pages, "page_id", "payload")
    revisits = broadcast_if_small(
        _find_duplicate_payloads(pages, settings.least_revisit_bytes)
    )
    file_stats = pages.join(revisits, "page_id", "left").mapInArrow(
        lambda batches: _write_files(batches, folder, settings),
        "name string, n_records bigint, n_bytes bigint",
    )
    files.write_manifest(file_stats, folder)
    return files.read_manifest(pages.sparkSession, folder)
