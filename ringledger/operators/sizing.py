"""DataFrame size estimation for choosing join strategies and partition counts."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, to_json
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

BROADCAST_BYTES = 64 << 20
ROWS_PER_TASK = 500_000

# Planner estimates count compressed bytes, so apply this safety factor before trusting them.
_COMPRESSION_ALLOWANCE = 64
_BYTES_PER_FIELD = 16


def _estimated_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate, which uses file sizes and does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        payload_bytes = octet_length(field.name)
    elif isinstance(field.dataType, AtomicType):
        payload_bytes = lit(0)
    else:
        payload_bytes = octet_length(to_json(field.name))
    return coalesce(payload_bytes, lit(0)).cast("bigint") + _BYTES_PER_FIELD


def is_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Return whether ``df`` fits in ``max_bytes``, scanning it unless its estimate is far lower."""
    if _estimated_bytes(df) * _COMPRESSION_ALLOWANCE < max_bytes:
        return True
    (measured_bytes,) = df.agg(F.sum(sum(map(_field_bytes, df.schema)))).first()
    return (measured_bytes or 0) < max_bytes


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return enough partitions to use all cores and limit each to roughly ``ROWS_PER_TASK``."""
    return max(ceil(row_count / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def repartition_by_row_count(
    df: DataFrame, row_count: int, *partition_cols: Column | str
) -> DataFrame:
    """Repartition using :func:`estimate_partition_count`, unless the rows fit in one task.

    Rows with equal ``partition_cols`` stay together, so each such group should be small. Scans are
    split by compressed size, so one task may get millions of highly compressible rows. Call this
    before an operation that buffers a whole partition, such as a sort.
    """
    if row_count <= ROWS_PER_TASK:
        return df
    return df.repartition(
        estimate_partition_count(df.sparkSession, row_count), *partition_cols
    )
