"""Add group aggregates to every row while avoiding skewed window partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    isnotnull,
    struct,
    when,
    xxhash64,
)

from ringledger.operators.joins import null_safe_join

HOT_KEY_FRACTION = 0.0002


def frequent_values(df: DataFrame, min_fraction: float) -> DataFrame:
    """Return the values that may exceed ``min_fraction`` of a single-column DataFrame's rows.

    False positives are possible, but false negatives are not. There are at most
    ``1 / min_fraction`` values, so the result has a broadcast hint. Requires one scan and no
    shuffle of the values.
    """
    (name,) = df.columns
    frequent_items = df.stat.freqItems([name], min_fraction)
    return broadcast(
        frequent_items.select(explode(frequent_items.columns[0]).alias(name))
    )


def with_group_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    aggregate: Column,
    hot_fraction: float = HOT_KEY_FRACTION,
) -> DataFrame:
    """Add ``aggregate.over(Window.partitionBy(keys))`` as a column, in one shuffle of the rows.

    Groups with more than ``hot_fraction`` of the rows are pre-aggregated and their results are
    broadcast, so their rows need not be co-located. ``df`` must have distinct rows and is read
    three times.
    """
    hashed = df.withColumn("_group", xxhash64(*keys))
    hot_rows = hashed.join(
        frequent_values(hashed.select("_group"), hot_fraction), "_group", "left_semi"
    )
    hot_aggregates = hot_rows.groupBy(*keys).agg(
        struct(aggregate.alias("value")).alias("_hot")
    )
    is_hot = isnotnull("_hot")
    window = Window.partitionBy(*keys, when(is_hot, xxhash64(*df.columns)))
    value = when(is_hot, col("_hot.value")).otherwise(aggregate.over(window))
    joined = null_safe_join(df, broadcast(hot_aggregates), keys, "left")
    return joined.select(*df.columns, value.alias(output_col))
