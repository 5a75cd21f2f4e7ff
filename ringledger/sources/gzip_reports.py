"""Parse gzipped carrier reports into the ``carrier_rows`` schema."""

import gzip
import io
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, nullif, posexplode, split

from ringledger.functions.filenames import CARRIER_REPORTS, FilePattern
from ringledger.operators.columns import with_columns_no_pushdown
from ringledger.sources.decoding import DecodeResult, Decoder, decode_files
from ringledger.sources.schemas import CARRIER_CELLS

_BLOCK_BYTES = 4096


def line_blocks(content: bytes) -> Iterator[tuple[int, str]]:
    """Decompress a file into blocks of complete lines, each with its starting line number."""
    line_no = 1
    with gzip.open(io.BytesIO(content)) as stream:
        while block := stream.read(_BLOCK_BYTES) + stream.readline():
            yield line_no, block.decode().replace("\r\n", "\n").removesuffix("\n")
            line_no += block.count(b"\n")


_GZIP_TEXT_DECODER = Decoder(
    line_blocks,
    "first_line_no bigint, block string",
    (OSError, EOFError, zlib.error, UnicodeDecodeError),
)


def read_reports(
    files: DataFrame, pattern: FilePattern = CARRIER_REPORTS
) -> DecodeResult:
    """Split each line of the matching reports on tabs. Empty and missing cells are null."""
    decoded = decode_files(files, pattern, _GZIP_TEXT_DECODER)
    lines_df = decoded.records.select(
        "file_path",
        "first_line_no",
        posexplode(split("block", "\n")).alias("place", "line"),
    )
    parsed_df = with_columns_no_pushdown(lines_df, cells=split("line", "\t")).select(
        "file_path",
        (col("first_line_no") + col("place")).alias("line_no"),
        *[
            nullif(get("cells", position), lit("")).alias(name)
            for position, name in enumerate(CARRIER_CELLS)
        ],
    )
    return DecodeResult(parsed_df, decoded.unreadable)
