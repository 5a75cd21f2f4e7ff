"""Lead acquisition and retention reports.

Each report first aggregates deliveries by billing key, or by key and month, so a window partition
holds only one row per month or per delivery code.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from ringledger.billing.deliveries import BILLING_KEY, delivery_history, is_live
from ringledger.config import CUTOVER
from ringledger.functions.clock import truncate_to_month, calendar_months_between
from ringledger.loads.tables import TableSource
from ringledger.operators.columns import sum_or_zero


def _aggregate_lead_months(history: DataFrame, cutover: date) -> DataFrame:
    """Count deliveries by billing key and month, adding each key's overall first delivery date."""
    lead_months = history.groupBy(
        *BILLING_KEY, truncate_to_month("lead_delivery_date").alias("month")
    ).agg(
        count("*").alias("deliveries"),
        count_if(is_live(cutover)).alias("live_deliveries"),
        F.min("lead_delivery_date").alias("first_date"),
    )
    lead_window = Window.partitionBy(*BILLING_KEY)
    return lead_months.withColumn("first_date", F.min("first_date").over(lead_window))


def repeat_deliveries(
    spark: SparkSession, source: TableSource, *, cutover: date = CUTOVER
) -> DataFrame:
    """Split each practice's monthly deliveries into new leads and non-billable repeats.

    ``blocked_by_history`` counts live deliveries of leads first seen in the legacy records.
    """
    lead_months = _aggregate_lead_months(
        delivery_history(spark, source, cutover=cutover), cutover
    )
    new_leads = count_if(truncate_to_month("first_date") == col("month"))
    blocked_deliveries = when(col("first_date") < lit(cutover), col("live_deliveries"))
    return lead_months.groupBy("practice_id", col("month").alias("delivery_month")).agg(
        F.sum("deliveries").alias("delivery_count"),
        new_leads.alias("new_leads"),
        (F.sum("deliveries") - new_leads).alias("repeat_count"),
        sum_or_zero(blocked_deliveries).alias("blocked_by_history"),
    )


def lead_return_cohorts(
    spark: SparkSession, source: TableSource, *, cutover: date = CUTOVER
) -> DataFrame:
    """Compute the share of each monthly lead cohort that is delivered again in each later month.

    This shows how much history is needed to prevent double billing. Null caller ids are excluded.
    """
    history = delivery_history(spark, source, cutover=cutover).dropna(subset="callerid")
    cohort_activity = (
        _aggregate_lead_months(history, cutover)
        .groupBy(
            truncate_to_month("first_date").alias("cohort_month"),
            calendar_months_between("first_date", "month").alias("months_later"),
        )
        .agg(count("*").alias("active_leads"))
    )
    # Every lead is active in its first month, so the maximum monthly count is the cohort size.
    cohort_size = F.max("active_leads").over(Window.partitionBy("cohort_month"))
    return cohort_activity.withColumn("cohort_leads", cohort_size).withColumn(
        "active_share", col("active_leads") / col("cohort_leads")
    )


def lead_channel_mix(
    spark: SparkSession, source: TableSource, *, cutover: date = CUTOVER
) -> DataFrame:
    """Attribute each lead to its first-touch channel and count multi-channel leads."""
    code = col("delivery_code")
    processed = col("processed")
    # The isNull fields sort null timestamps and codes last.
    sort_key = struct(
        "lead_delivery_date", processed.isNull(), processed, code.isNull(), code
    )
    leads = (
        delivery_history(spark, source, cutover=cutover)
        .groupBy(*BILLING_KEY)
        .agg(
            F.min(sort_key)["delivery_code"].alias("first_code"),
            (F.min(code) != F.max(code)).alias("is_multi_channel"),
        )
    )
    channel_counts = leads.groupBy("af_acct", "first_code").agg(
        count("*").alias("lead_count"),
        count_if("is_multi_channel").alias("multi_channel_leads"),
    )
    account_total = F.sum("lead_count").over(Window.partitionBy("af_acct"))
    return channel_counts.withColumn("account_share", col("lead_count") / account_total)
