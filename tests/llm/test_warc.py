"""Tests for WARC write/read round trips and for handcrafted out-of-order or corrupt records."""

import base64
import gzip
import hashlib
import io

import pytest
from pyspark.sql.functions import coalesce

from ringledger.llm.warc import archived_pages, read_archives, resolve_revisits
from ringledger.llm.warc_format import (
    decode_chunked,
    extract_http_payload,
    read_records,
)
from ringledger.llm.warc_writer import WarcWriterSettings, write_archives
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    generate_text,
    read_sample_columns,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
CHUNKED_HTTP_RESPONSE = (
    b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    b"5;note=1\r\nHello\r\nA\r\n, archive!\r\n0\r\nExpires: never\r\n\r\n"
)


def make_warc_record(block: bytes, *fields: str) -> bytes:
    header = "\r\n".join(["WARC/1.0", *fields, f"Content-Length: {len(block)}"])
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def make_response_record(record_id: str, block: bytes, *fields: str) -> bytes:
    base_fields = (
        "WARC-Type: response",
        f"WARC-Record-ID: {record_id}",
        "Content-Type: application/http",
    )
    return make_warc_record(block, *base_fields, *fields)


def make_segmented_records(
    record_id: str, total: int = len(CHUNKED_HTTP_RESPONSE)
) -> list[bytes]:
    """Split the HTTP response into twelve segments, enough to catch lexicographic sorting of segment numbers."""
    first_block, *remaining_blocks = (
        CHUNKED_HTTP_RESPONSE[offset : offset + 9]
        for offset in range(0, len(CHUNKED_HTTP_RESPONSE), 9)
    )
    records = [make_response_record(record_id, first_block, "WARC-Segment-Number: 1")]
    for segment_number, block in enumerate(remaining_blocks, 2):
        fields = [
            f"WARC-Segment-Origin-ID: {record_id}",
            f"warc-segment-number: {segment_number}",
        ]
        fields += [f"WARC-Segment-Total-Length: {total}"] * (
            segment_number > len(remaining_blocks)
        )
        records.append(make_warc_record(block, "WARC-Type: continuation", *fields))
    return records


@pytest.mark.parametrize(
    "body", [b"", b"5\r\nHello\r\n", b"9\r\nHello\r\n0\r\n\r\n", b"-1\r\n\r\n"]
)
def test_decode_chunked_rejects_invalid_framing(body):
    with pytest.raises(ValueError):
        decode_chunked(body)


@pytest.mark.parametrize("length", [10**13, 10**30])
def test_oversized_content_length_raises_without_preallocating(length):
    stream = io.BufferedReader(
        io.BytesIO(b"WARC/1.1\r\nContent-Length: %d\r\n\r\nHi" % length)
    )
    with pytest.raises(ValueError, match="cut off"):
        list(read_records(stream))


def test_parses_folded_headers_and_bare_line_feeds():
    message = (
        b"HTTP/1.1 200 OK\nTransfer-Encoding:\n\tchunked\n\n4\r\n\r\n\r\n\r\n0\r\n\r\n"
    )
    folded_record = make_warc_record(
        message, "WARC-Target-URI:", " http://a.example/", "Note: one", "\ttwo"
    )
    ((fields, block),) = read_records(io.BytesIO(folded_record))
    assert (fields["warc-target-uri"], fields["note"]) == (
        "http://a.example/",
        "one two",
    )
    assert extract_http_payload(block) == b"\r\n\r\n"


def test_conflicting_segments_report_one_error_per_origin_id(spark, tmp_path):
    def make_continuation_record(
        origin_id: str, segment_number: object, block: bytes
    ) -> bytes:
        return make_warc_record(
            block,
            f"WARC-Segment-Origin-ID: {origin_id}",
            f"WARC-Segment-Number: {segment_number}",
        )

    records = [
        *[
            segment
            for record_id in ("whole", "crowded", "unnumbered", "from 0")
            for segment in make_segmented_records(record_id)
        ],
        *[make_continuation_record("crowded", 2, b"%9d" % i) for i in range(3000)],
        make_continuation_record("unnumbered", "two", b""),
        make_continuation_record("from 0", 0, b""),
        make_warc_record(b"no id", "WARC-Segment-Number: 1"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    captures_df = read_archives(
        create_dataframe(spark, [(f"file:{tmp_path}/a.warc",)], "path string")
    )
    expected_conflict = (None, "missing or conflicting segments")
    assert_same_rows(
        captures_df.select("record_id", "payload", "problem"),
        [
            ("whole", b"Hello, archive!", None),
            *[
                (record_id, *expected_conflict)
                for record_id in ("crowded", "unnumbered", "from 0")
            ],
            (None, None, "last segment missing"),
        ],
    )


def test_reassembles_segments_and_reports_corrupt_records(spark, tmp_path):
    records = [
        *make_segmented_records("whole"),
        *make_segmented_records("sent twice") * 2,
        *make_segmented_records("gap")[:4],
        *make_segmented_records("gap")[5:],
        *make_segmented_records("headless")[1:],
        *make_segmented_records("unfinished")[:-1],
        *make_segmented_records("miscounted", total=7),
        make_response_record("misframed", CHUNKED_HTTP_RESPONSE.replace(b"5;", b"4;")),
        make_response_record(
            "altered", CHUNKED_HTTP_RESPONSE, f"WARC-Payload-Digest: sha1:{'A' * 32}"
        ),
        make_response_record("plain", b"HTTP/1.1 200 OK\r\n\r\n5\r\nHello"),
    ][::-1]
    (tmp_path / "a.warc").write_bytes(
        b"".join(records[::2])
        + make_response_record("cut", CHUNKED_HTTP_RESPONSE)[:-30]
    )
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    (tmp_path / "empty.warc").write_bytes(b"")
    paths = [(f"file:{path}",) for path in tmp_path.iterdir()]
    captures_df = read_archives(
        create_dataframe(spark, [*paths, *paths, (None,)], "path string")
    )
    assert_same_rows(
        captures_df.select("record_id", "payload", "problem"),
        [
            ("whole", b"Hello, archive!", None),
            ("sent twice", b"Hello, archive!", None),
            ("gap", None, "missing or conflicting segments"),
            ("headless", None, "missing or conflicting segments"),
            ("unfinished", None, "last segment missing"),
            ("miscounted", None, "wrong total length"),
            ("misframed", None, "broken chunk framing"),
            ("altered", None, "wrong payload digest"),
            ("plain", b"5\r\nHello", None),
            (None, None, "damaged file: the last record is cut off"),
        ],
    )


@pytest.mark.parametrize(
    "least_bytes, revisits", [(0, {1: 0, 20: 3, 21: 10}), (4, {21: 10})]
)
def test_round_trip_preserves_edge_case_pages(spark, tmp_path, least_bytes, revisits):
    long_text = generate_text(1, 5000)
    warc_like_text = (
        f"0\r\n\r\n{make_response_record('inner', CHUNKED_HTTP_RESPONSE).decode()}"
    )
    pages = dict(enumerate([*EDGE_CASE_TEXTS, long_text, warc_like_text])) | {
        20: "one",
        21: long_text,
    }
    urls = [None, "", "http://a.example/é b\r\nWARC-Type: revisit"]
    rows = [(page_id, urls[page_id % 3], html) for page_id, html in pages.items()]
    input_df = with_conflicting_columns(
        create_dataframe(spark, [*rows, *rows[:4], (None, "", "one")], PAGES_SCHEMA)
    )
    settings = WarcWriterSettings(
        least_revisit_bytes=least_bytes,
        chunk_bytes=50,
        segment_bytes=333,
        file_bytes=20_000,
    )
    captures_df = resolve_revisits(
        read_archives(write_archives(input_df, str(tmp_path), settings)),
        ["page_id", "payload"],
    )
    payload = coalesce("payload", "original.payload")
    record_types = dict.fromkeys(pages, "response") | dict.fromkeys(revisits, "revisit")
    assert_same_rows(
        captures_df.select("page_id", payload, "record_type", "original.page_id"),
        [
            (
                page_id,
                (html or "").encode(),
                record_types[page_id],
                revisits.get(page_id),
            )
            for page_id, html in pages.items()
        ],
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    manifest_df = write_archives(
        create_dataframe(spark, [], PAGES_SCHEMA), str(tmp_path)
    )
    assert resolve_revisits(read_archives(manifest_df)).collect() == []


def test_archived_pages_matches_reference_on_sample_data(spark, sample_feeds):
    expected, first_page_id_by_digest = [], {}
    for page_id, html in sorted(
        read_sample_columns(sample_feeds, "pages", "page_id", "html")
    ):
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        type_and_original_id = (
            ("revisit", first_page_id_by_digest[digest])
            if digest in first_page_id_by_digest
            else ("response", None)
        )
        expected.append((page_id, len(html.encode()), digest, *type_and_original_id))
        first_page_id_by_digest.setdefault(digest, page_id)
    assert_same_rows(archived_pages(spark, sample_feeds), expected)
