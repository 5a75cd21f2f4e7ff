"""Read CSV files, resolving columns by name from each file's header.

Spark's CSV reader matches columns by position across files, which misaligns them when exports
use different column orders.
"""

import csv
import io
import re
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, get

from ringledger.functions.filenames import FilePattern
from ringledger.sources.decoding import DecodeResult, Decoder, decode_files

_FIELD_SIZE_LIMIT = 2**31 - 1
# The csv module treats any CR as a record terminator. A CR outside a CRLF is therefore replaced
# with a sentinel that cannot occur in decoded UTF-8, and restored after parsing.
_LONE_CR = re.compile("\r(?!\n)")
_STAND_IN = "\ud800"


def csv_records(content: bytes) -> Iterator[tuple[list[str], list[str]]]:
    """Yield ``(header, fields)`` for each data record. Records end in LF or CRLF."""
    csv.field_size_limit(_FIELD_SIZE_LIMIT)
    stream = io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", newline="\n")
    parsed = filter(None, csv.reader(_LONE_CR.sub(_STAND_IN, line) for line in stream))
    records = (
        [field.replace(_STAND_IN, "\r") for field in record] for record in parsed
    )
    header = next(records, None)
    for fields in records:
        yield header, fields


_CSV_DECODER = Decoder(
    csv_records,
    "header array<string>, fields array<string>",
    (csv.Error, UnicodeDecodeError),
)


def read_csv_files(
    files: DataFrame, pattern: FilePattern, columns: Sequence[str]
) -> DecodeResult:
    """Read ``columns`` as strings, with null for any column missing from a file or record."""
    decoded = decode_files(files, pattern, _CSV_DECODER)
    projection = [
        get("fields", array_position("header", name) - 1).alias(name)
        for name in columns
    ]
    return DecodeResult(
        decoded.records.select("file_path", *projection), decoded.unreadable
    )
