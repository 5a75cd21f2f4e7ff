"""Identify people and households by linking caller ids to callback numbers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    sort_array,
)

from ringledger.billing.deliveries import BILLING_KEY, delivery_history, lead_deliveries
from ringledger.billing.leads import FIRST_DATE_COLUMN
from ringledger.config import CUTOVER
from ringledger.functions.text import read_national_number
from ringledger.loads.tables import Tables, TableSource
from ringledger.operators.components import connected_components
from ringledger.operators.joins import lookup_join


def extract_phone_links(deliveries: DataFrame) -> DataFrame:
    """Return each delivery's caller id and callback number (``given``, null if invalid)."""
    return deliveries.select(
        "callerid", read_national_number(col("caller_phone")).alias("given")
    )


def caller_identity_groups(spark: SparkSession, source: TableSource) -> DataFrame:
    """Group transitively linked phone numbers into connected components."""
    tables = Tables.open(spark, source)
    (links,) = tables.reusable(extract_phone_links(lead_deliveries(spark, tables)))
    components = connected_components(links).toDF("phone_number", "group_id")
    group_sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    phone_numbers = links.select(explode(array(*links.columns)).alias("phone_number"))
    return (
        phone_numbers.dropna()
        .distinct()
        .join(
            lookup_join(components, group_sizes, ["group_id"]), "phone_number", "left"
        )
        .select(
            "phone_number",
            coalesce("group_id", "phone_number").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def billable_people(
    spark: SparkSession, source: TableSource, *, cutover: date = CUTOVER
) -> DataFrame:
    """Aggregate leads by linked-number group and count extra charges from billing by caller id."""
    tables = Tables.open(spark, source)
    links = extract_phone_links(lead_deliveries(spark, tables))
    components = connected_components(links).toDF("callerid", "group_id")
    leads = (
        delivery_history(spark, tables, cutover=cutover)
        .dropna(subset="callerid")
        .groupBy(*BILLING_KEY)
        .agg(
            F.min("lead_delivery_date").alias(FIRST_DATE_COLUMN),
            count("*").alias("deliveries"),
        )
    )
    return (
        leads.join(components, "callerid", "left")
        .groupBy(
            "af_acct", coalesce("group_id", "callerid").alias("group_id"), "practice_id"
        )
        .agg(
            sort_array(collect_list("callerid")).alias("callerids"),
            F.min(FIRST_DATE_COLUMN).alias(FIRST_DATE_COLUMN),
            F.sum("deliveries").alias("delivery_count"),
            (count("*") - 1).alias("extra_charges"),
        )
    )
