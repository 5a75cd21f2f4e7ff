"""Call outcome reports: calls joined to lead deliveries on caller and account.

The join has no time condition. A call matches all of its caller's deliveries, earlier or later.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, isnull

from ringledger.billing.deliveries import lead_deliveries
from ringledger.functions.arrays import collect_distinct
from ringledger.functions.clock import format_time_of_day, to_local_timestamp
from ringledger.loads.tables import Tables, TableSource
from ringledger.operators.columns import union_by_name
from ringledger.operators.joins import (
    flag_possible_matches,
    find_hot_keys,
    lookup_join,
    salted_full_join,
    salted_join,
)

# Join key between calls and deliveries.
CALLER_KEY = ("af_acct", "callerid")
# Sorting is faster with a high-cardinality leading key, and there are only a few accounts.
_NUMBER_FIRST_KEY = ["callerid", "af_acct"]

# Maps each array column in the summary to the delivery or practice column it collects.
SUMMARY_LISTS = {
    "deliveries": "delivery_code",
    "practice_ids": "practice_id",
    "clients": "af_practice",
    "client_lead_ids": "client_lead_id",
    "client_comp_name": "client_comp_name",
    "caller_phone_given": "caller_phone",
    "caller_name": "caller_name",
    "lead_delivery_dates": "lead_delivery_date",
    "processed": "processed",
    "af_dispos": "af_dispo",
    "af_logs": "af_logs",
}
# Column headers expected by consumers of the master report.
DISPLAY_LABELS = {
    "af_group": "AF Group",
    "connect_date": "Connect Date",
    "connect_time": "Connect Time",
    "caller_number": "Caller Number",
    "toll_dialed": "Toll Dialed",
    "deliveries": "Deliveries",
    "clients": "Clients",
    "caller_phone_given": "Caller Phone Number (Given)",
    "caller_name": "Caller Name",
    "af_logs": "af_logs_",
}


def with_caller_key(calls: DataFrame, timezone: str) -> DataFrame:
    """Rename the join key columns to match deliveries and add ``call_time`` in local time."""
    renamed = calls.withColumnsRenamed(
        {"acct_af": "af_acct", "number_orig": "callerid"}
    )
    return renamed.withColumn(
        "call_time", to_local_timestamp(col("connected"), timezone)
    )


def caller_calls(tables: Tables, *extra_columns: str) -> DataFrame:
    """Load each call's key, toll, time and extra columns, named as in :func:`with_caller_key`."""
    calls = tables.calls(
        "acct_af", "number_orig", "number_dial", "connected", *extra_columns
    )
    return with_caller_key(calls, tables.zone).drop("connected")


def _with_clients(deliveries: DataFrame, practices: DataFrame) -> DataFrame:
    clients = practices.select(
        "practice_id",
        "af_practice",
        col("lead_ref_id").alias("client_lead_id"),
        col("lead_company").alias("client_comp_name"),
    )
    return lookup_join(deliveries, clients, ["practice_id"])


def count_hot_callers(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find the hot caller keys in calls or deliveries, which both reports salt to reduce skew."""
    return find_hot_keys(
        caller_calls(tables), lead_deliveries(spark, tables), CALLER_KEY
    )


def _prepare_calls_and_deliveries(
    spark: SparkSession, tables: Tables
) -> list[DataFrame]:
    return tables.reusable(
        caller_calls(tables, "call_date", "state"),
        _with_clients(lead_deliveries(spark, tables), tables.practices()),
    )


def call_deliveries(
    spark: SparkSession, source: TableSource, *, ordered: bool = False
) -> DataFrame:
    """Return the full outer join of calls and deliveries on caller and account."""
    tables = Tables.open(spark, source)
    calls, deliveries = _prepare_calls_and_deliveries(spark, tables)
    call_key_columns = {"att_callerid": col("callerid"), "att_af_acct": col("af_acct")}
    joined = salted_full_join(
        calls.withColumns(call_key_columns),
        deliveries,
        _NUMBER_FIRST_KEY,
        spread_by=["call_time", "processed"],
        hot=tables.hot_callers(),
    ).select(
        "call_date",
        col("call_time").alias("att_connected"),
        "att_callerid",
        col("number_dial").alias("toll_af_acct"),
        "att_af_acct",
        col("state").alias("att_caller_state"),
        "practice_id",
        "af_practice",
        "client_lead_id",
        "client_comp_name",
        "lead_delivery_date",
        "caller_phone",
        "caller_name",
        "delivery_code",
        "processed",
        "af_dispo",
        "af_logs",
    )
    return joined.orderBy(asc_nulls_last("att_connected")) if ordered else joined


def _summary_lists() -> list[Column]:
    return [
        collect_distinct(column).alias(name) for name, column in SUMMARY_LISTS.items()
    ]


def _summarize_unmatched_deliveries(
    deliveries: DataFrame, calls: DataFrame
) -> DataFrame:
    """Aggregate deliveries with no matching call into one row, or no rows if there are none."""
    callers = flag_possible_matches(
        calls.select(_NUMBER_FIRST_KEY), deliveries, _NUMBER_FIRST_KEY, "_rang"
    )
    # Use an outer join because an anti join would be repeated for each delivery channel.
    joined = deliveries.join(
        callers.filter("_rang").distinct(), _NUMBER_FIRST_KEY, "left"
    )
    unmatched_summary = joined.filter(isnull("_rang")).agg(*_summary_lists())
    return unmatched_summary.filter(col("deliveries").isNotNull())


def call_summary(
    spark: SparkSession,
    source: TableSource,
    *,
    drop_unmatched: bool = False,
    labelled: bool = False,
) -> DataFrame:
    """Return one row per call, with all deliveries for that caller and account.

    Deliveries are pre-aggregated into arrays per caller to avoid join fan-out. Deliveries with no
    matching call are collected into one row with null keys. That row grows without bound: on
    large datasets, set ``drop_unmatched`` and use ``unmatched_deliveries`` instead.
    """
    tables = Tables.open(spark, source)
    calls, deliveries = _prepare_calls_and_deliveries(spark, tables)
    deliveries_by_caller = deliveries.groupBy(_NUMBER_FIRST_KEY).agg(*_summary_lists())
    summary = salted_join(
        calls,
        deliveries_by_caller,
        _NUMBER_FIRST_KEY,
        spread_by=["call_time"],
        hot=tables.hot_callers(),
        distinct_facts=True,
    )
    if not drop_unmatched:
        summary = union_by_name(
            summary, _summarize_unmatched_deliveries(deliveries, calls)
        )
    report = summary.select(
        col("af_acct").alias("af_group"),
        col("call_date").alias("connect_date"),
        format_time_of_day(col("call_time")).alias("connect_time"),
        col("callerid").alias("caller_number"),
        col("number_dial").alias("toll_dialed"),
        col("state").alias("att_caller_state"),
        *SUMMARY_LISTS,
    )
    return report.withColumnsRenamed(DISPLAY_LABELS) if labelled else report
