"""Deduplication by key.

These functions use aggregates rather than ranking windows, so partial aggregation removes
duplicates map-side and even a heavily duplicated key shuffles one row per input partition.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
    measures: dict[str, Column],
) -> DataFrame:
    other_cols = [
        name for name in df.columns if name not in (*keys, *order_by, *measures)
    ]
    grouped = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *other_cols)).alias("_row"),
        *[measure.alias(name) for name, measure in measures.items()],
    )
    return grouped.select(*keys, "_row.*", *measures)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **measures: Column
) -> DataFrame:
    """Return each key's first row by ``order_by``, with ``measures`` aggregated per key."""
    return _select_row_per_key(df, keys, order_by, F.min, measures)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **measures: Column
) -> DataFrame:
    """Return each key's last row by ``order_by``, with ``measures`` aggregated per key."""
    return _select_row_per_key(df, keys, order_by, F.max, measures)
