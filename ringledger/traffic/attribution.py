"""Attribute leads to calls and toll numbers, and report unmatched callers and leads.

Both sides are aggregated to one row per caller, or per caller and second, before joining, so
high-volume callers such as auto-diallers do not skew the join.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    lit,
    max_by,
    rank,
    struct,
    when,
)

from ringledger.billing.deliveries import lead_deliveries
from ringledger.functions.arrays import collect_distinct
from ringledger.functions.clock import (
    truncate_to_month,
    epoch_seconds_to_ntz,
    ntz_to_epoch_seconds,
)
from ringledger.loads.tables import Tables, TableSource
from ringledger.operators.columns import union_by_name, sum_or_zero
from ringledger.operators.joins import salted_join
from ringledger.operators.timeline import running_totals
from ringledger.storage.scratch import materialize
from ringledger.traffic.outcomes import CALLER_KEY, caller_calls

_CALLER_JOIN_KEY = ["acct_af", "number_orig"]


def _converted_callers(deliveries: DataFrame) -> DataFrame:
    """Return distinct account-caller pairs with a delivery, using the call table's column names."""
    return deliveries.select(*CALLER_KEY).dropna().distinct().toDF(*_CALLER_JOIN_KEY)


def unmatched_deliveries(spark: SparkSession, source: TableSource) -> DataFrame:
    """List the callers who have deliveries under an account that they never called."""
    tables = Tables.open(spark, source)
    delivery_stats = (
        lead_deliveries(spark, tables)
        .groupBy(*CALLER_KEY)
        .agg(
            count("*").alias("delivery_count"),
            F.min("lead_delivery_date").alias("first_delivery_date"),
            collect_distinct("practice_id").alias("practice_ids"),
            collect_distinct("delivery_code").alias("delivery_codes"),
        )
    )
    # Accounts come from the toll map, which bounds the size of each caller's collected set.
    called_accounts = (
        tables.callers()
        .groupBy(col("number_orig").alias("callerid"))
        .agg(collect_set("acct_af").alias("accounts_rung"))
    )
    is_matched = coalesce(array_contains("accounts_rung", col("af_acct")), lit(False))
    return (
        delivery_stats.join(called_accounts, "callerid", "left")
        .filter(~is_matched)
        .select(
            *delivery_stats.columns,
            col("accounts_rung").isNotNull().alias("has_other_calls"),
        )
    )


def missed_callers(spark: SparkSession, source: TableSource) -> DataFrame:
    """List the callers who called an account but never became a lead, for follow-up."""
    tables = Tables.open(spark, source)
    calls = tables.calls(
        *_CALLER_JOIN_KEY, "connected", "number_dial", "duration_seconds"
    )
    converted = (
        lead_deliveries(spark, tables).select(*CALLER_KEY).toDF(*_CALLER_JOIN_KEY)
    )
    last_call_order = struct("connected", -col("number_dial"))
    callers = (
        union_by_name(calls, converted.withColumn("is_lead", lit(True)))
        .dropna(subset="acct_af")
        .groupBy(*_CALLER_JOIN_KEY)
        .agg(
            count("is_lead").alias("delivery_count"),
            count("*").alias("call_count"),
            sum_or_zero("duration_seconds").alias("total_seconds"),
            F.min("connected").alias("first_call"),
            F.max("connected").alias("last_call"),
            max_by("number_dial", last_call_order).alias("last_toll"),
        )
    )
    return callers.filter(col("delivery_count") == 0).drop("delivery_count")


def toll_conversion(spark: SparkSession, source: TableSource) -> DataFrame:
    """Rank toll numbers each month by how many of their callers became leads."""
    tables = Tables.open(spark, source)
    toll_month_key = ["number_dial", "call_month", "acct_af"]
    callers = (
        tables.calls(*_CALLER_JOIN_KEY, "number_dial", "call_date")
        .withColumn("call_month", truncate_to_month("call_date"))
        .groupBy(*toll_month_key, "number_orig")
        .agg(count("*").alias("calls"))
    )
    converted = _converted_callers(lead_deliveries(spark, tables))
    toll_stats = (
        callers.join(
            converted.withColumn("is_lead", lit(True)), _CALLER_JOIN_KEY, "left"
        )
        .groupBy(*toll_month_key)
        .agg(
            F.sum("calls").alias("call_count"),
            count("*").alias("caller_count"),
            count("is_lead").alias("converted_callers"),
        )
    )
    rank_window = Window.partitionBy("call_month").orderBy(desc("converted_callers"))
    return toll_stats.withColumns(
        {
            "conversion_rate": col("converted_callers") / col("caller_count"),
            "month_rank": rank().over(rank_window),
        }
    )


def attribute_to_latest_calls(deliveries: DataFrame, calls: DataFrame) -> DataFrame:
    """As-of join each delivery to its caller's latest call at or before ``processed``.

    Calls and deliveries are unioned and aggregated per second, then the running call count and
    the latest call are carried forward. ``calls`` must have the ``caller_calls`` output schema.
    """
    timed_deliveries = deliveries.withColumn(
        "second", ntz_to_epoch_seconds(col("processed"))
    )
    join_key = [*CALLER_KEY, "second"]
    events = union_by_name(
        calls.select(
            *CALLER_KEY,
            ntz_to_epoch_seconds(col("call_time")).alias("second"),
            "number_dial",
        ),
        timed_deliveries.select(*join_key, lit(True).alias("is_delivery")),
    ).dropna(subset=join_key)
    per_second = materialize(
        events.groupBy(*join_key).agg(
            count_if(col("is_delivery").isNull()).alias("earlier_calls"),
            F.min("number_dial").alias("number_dial"),
            F.max("is_delivery").alias("is_delivery"),
        )
    )
    latest = when(col("earlier_calls") > 0, struct("second", "number_dial"))
    # Put the caller first because Spark sorts fastest when the leading key has high cardinality.
    caller_key = ["callerid", "af_acct"]
    cumulative = running_totals(
        per_second.withColumn("latest", latest),
        caller_key,
        "second",
        ["earlier_calls"],
        ["latest"],
    )
    attributions = cumulative.filter("is_delivery").select(
        *join_key, "earlier_calls", "latest"
    )
    return salted_join(timed_deliveries, attributions, join_key).select(
        *deliveries.columns,
        coalesce("earlier_calls", lit(0)).alias("earlier_calls"),
        epoch_seconds_to_ntz(col("latest.second")).alias("call_time"),
        "latest.number_dial",
        (col("second") - col("latest.second")).alias("lag_seconds"),
    )


def delivery_call_attribution(spark: SparkSession, source: TableSource) -> DataFrame:
    """Attribute each delivery to the caller's latest preceding call and its toll number."""
    tables = Tables.open(spark, source)
    (deliveries,) = tables.reusable(
        lead_deliveries(spark, tables).select(
            *CALLER_KEY, "practice_id", "delivery_code", "processed"
        )
    )
    return attribute_to_latest_calls(deliveries, caller_calls(tables))
