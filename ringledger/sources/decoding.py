"""Decode files on the executors.

Spark's built-in readers fail the job or return partial data on a truncated file, provide no line
numbers, and cannot open workbooks. Instead, a small Python decoder converts each file's bytes to
records, and all downstream steps (headers, casting, joins, deduplication) use native Spark.
"""

import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ringledger.functions.filenames import FilePattern
from ringledger.operators.joins import lookup_join
from ringledger.storage.scratch import materialize


@dataclass(frozen=True)
class Decoder:
    """A file decoder: ``records`` yields ``schema`` tuples and raises ``errors`` on corruption."""

    records: Callable[[bytes], Iterator[tuple]]
    schema: str
    errors: tuple[type[Exception], ...]
    records_per_batch: int = 4096


@dataclass(frozen=True)
class DecodeResult:
    """Records from readable files, plus the ``file_path`` and ``reason`` of unreadable files."""

    records: DataFrame
    unreadable: DataFrame


def _make_decode_udf(decoder: Decoder, schema: StructType) -> Callable:
    """Build a ``mapInArrow`` function whose only executor-side dependency is PyArrow."""
    cloudpickle.register_pickle_by_value(sys.modules[decoder.records.__module__])
    decode = decoder.records
    errors = decoder.errors
    batch_size = decoder.records_per_batch
    row_type = pa.struct(list(to_arrow_schema(schema)))

    def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for path, content in zip(
                batch["file_path"].to_pylist(), batch["file_bytes"]
            ):
                try:
                    if data := content.as_py():
                        yield from ((path, None, record) for record in decode(data))
                    else:
                        yield path, "empty file", None
                except errors as error:
                    yield path, f"{type(error).__name__}: {error}", None

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_rows(batches)
        while batch := list(islice(rows, batch_size)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch, row_type))

    return decode_partition


def decode_files(
    files: DataFrame, pattern: FilePattern, decoder: Decoder
) -> DecodeResult:
    """Decode each matching file once, discarding all records from any file that fails.

    Records are streamed in batches and materialized, so a large file is never held in memory in
    decoded form, and downstream work is partitioned independently of file boundaries.
    """
    matched_df = files.where(pattern.matches(col("file_path"))).select(
        "file_path", "file_bytes"
    )
    # Decoding costs far more than shuffling raw bytes, and files of one type tend to be clustered.
    num_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    matched_df = matched_df.repartition(num_partitions, "file_path")
    schema = StructType.fromDDL(
        f"file_path string, reason string, record struct<{decoder.schema}>"
    )
    decoded_df = materialize(
        matched_df.mapInArrow(_make_decode_udf(decoder, schema), schema)
    )
    unreadable_df = decoded_df.dropna(subset="reason").select("file_path", "reason")
    records_df = decoded_df.where(col("reason").isNull()).select(
        "file_path", "record.*"
    )
    valid_df = lookup_join(
        records_df, unreadable_df.select("file_path"), ["file_path"], "left_anti"
    )
    return DecodeResult(valid_df, unreadable_df)
