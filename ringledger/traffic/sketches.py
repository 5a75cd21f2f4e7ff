"""Approximate call statistics from fixed-size sketches, mergeable across partitions and runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    percentile_approx,
)

from ringledger.functions.clock import truncate_to_month
from ringledger.loads.tables import Tables, TableSource
from ringledger.operators.groups import frequent_values
from ringledger.storage.warehouse import Target, Warehouse

CALLER_SKETCHES = "caller_sketches"

# 2^15 HyperLogLog registers: at most 32 KB per sketch, with a standard error of about 0.6%.
_SKETCH_BITS = 15
# The relative rank error of a percentile estimate is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
_PERCENTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def caller_sketches(calls: DataFrame) -> DataFrame:
    """Compute the call count and a HyperLogLog sketch of callers per account and month."""
    return (
        calls.dropna(subset="acct_af")
        .groupBy("acct_af", truncate_to_month("call_date").alias("call_month"))
        .agg(
            count("*").alias("call_count"),
            hll_sketch_agg("number_orig", _SKETCH_BITS).alias("callers"),
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up any subset of sketches to account-month, account and grand total levels."""
    merged = hll_union_agg("callers")
    # The estimate of an unmerged sketch depends on input order. Union each sketch with itself
    # to make the result deterministic across runs.
    estimate = hll_sketch_estimate(hll_union(merged, merged))
    rollup = sketches.rollup("acct_af", "call_month").agg(
        (2 - bit_count(grouping_id())).alias("detail_level"),
        F.sum("call_count").alias("call_count"),
        estimate.alias("approx_callers"),
    )
    return rollup.select(
        "detail_level", "acct_af", "call_month", "call_count", "approx_callers"
    )


def approx_caller_reach(
    spark: SparkSession, source: TableSource, warehouse: Target = None
) -> DataFrame:
    """Estimate distinct callers per month, per account and overall from stored sketches."""
    calls = Tables.open(spark, source).calls("acct_af", "call_date", "number_orig")
    sketches = Warehouse.open(spark, warehouse).store(
        CALLER_SKETCHES, caller_sketches(calls)
    )
    return roll_up_sketches(sketches)


def approx_duration_percentiles(spark: SparkSession, source: TableSource) -> DataFrame:
    """Estimate the p50, p90 and p99 call duration for each toll number."""
    calls = Tables.open(spark, source).calls("number_dial", "duration_seconds").dropna()
    estimates = percentile_approx(
        "duration_seconds", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return calls.groupBy("number_dial").agg(
        count("*").alias("call_count"),
        F.max("duration_seconds").alias("max_seconds"),
        *[estimates[index].alias(name) for index, name in enumerate(_PERCENTILES)],
    )


def approx_heavy_callers(
    spark: SparkSession, source: TableSource, *, share: float = 0.001
) -> DataFrame:
    """Find heavy hitters (auto-diallers, switchboards) that make at least ``share`` of all calls.

    A frequent-items sketch yields at most ``2 / share`` candidates, with no false negatives.
    Only the candidates are counted, so the long tail of callers is never shuffled.
    """
    tables = Tables.open(spark, source)
    (callers,) = tables.reusable(tables.calls("number_orig"))
    counts = (
        callers.join(frequent_values(callers, share / 2), "number_orig", "left_semi")
        .groupBy("number_orig")
        .agg(count("*").alias("approx_calls"))
        .withColumn("total_calls", callers.agg(count("*")).scalar())
    )
    return counts.filter(col("approx_calls") / col("total_calls") >= share)
