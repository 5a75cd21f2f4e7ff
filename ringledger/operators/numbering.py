"""Gapless row numbers without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    get,
    monotonically_increasing_id,
    shiftright,
)

from ringledger.storage.scratch import materialize_frame

# monotonically_increasing_id stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Sort by ``order_by``, which must be a total order, and prepend row numbers from ``start``.

    Rows are numbered within each range partition, then offset by the preceding partitions' sizes.
    The result is checkpointed and stays sorted, so writing it needs no second sort.
    """
    sorted_df = materialize_frame(
        df.orderBy(*order_by).withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = []
    for index in range(max(partition_sizes, default=0) + 1):
        offsets.append(f"{start - (index << _ROW_OFFSET_BITS)}L")
        start += partition_sizes.get(index, 0)
    row_number = col("_place") + get(expr(f"array({', '.join(offsets)})"), partition_id)
    return sorted_df.select(row_number.alias(output_col), *df.columns)
