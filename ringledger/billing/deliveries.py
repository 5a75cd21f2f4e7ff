"""Deliveries: leads routed to a practice, from the live feeds and the legacy billing records."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ringledger.config import CUTOVER
from ringledger.functions.clock import to_local_timestamp
from ringledger.loads.tables import FeedTables, Tables, TableSource
from ringledger.operators.columns import union_by_name
from ringledger.operators.joins import lookup_join
from ringledger.sources.feeds import Feeds

# A client pays once per account, caller and practice, regardless of any later repeat contacts.
BILLING_KEY = ("af_acct", "callerid", "practice_id")
# Workbooks arrive per account, so tables with the billing key are hash-partitioned by account.
BILLING_PARTITION_EXPR = "pmod(xxhash64(af_acct), 64)"

# Delivery codes of the live channels: the answering service and the in-house web form.
MESSAGE_CODE = "AF"
FORM_CODE = "IH"


def message_eligibility_rules() -> dict[str, Column]:
    """Return the delivery eligibility predicates for messages, keyed by failure reason."""
    return {
        "no_practice": col("practice_id").isNotNull() & (col("practice_id") != 0),
        "no_caller": col("callerid").isNotNull(),
    }


def form_eligibility_rules() -> dict[str, Column]:
    """Return the delivery eligibility predicates for form leads, keyed by failure reason."""
    return {
        "no_practice": col("practice_id").isNotNull(),
        "no_name": col("lead_name").isNotNull(),
        "no_account": col("af_acct").isNotNull(),
        "no_caller": col("af_msg_id").isNotNull(),
    }


def extract_message_deliveries(
    messages: DataFrame, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Map eligible messages to the delivery schema, appending any ``keep`` columns."""
    return messages.filter(reduce(and_, message_eligibility_rules().values())).select(
        col("acct").alias("af_acct"),
        col("call_date").alias("lead_delivery_date"),
        "practice_id",
        "callerid",
        "caller_name",
        col("phone").alias("caller_phone"),
        col("connected").alias("processed"),
        col("history").alias("af_logs"),
        col("dispo").alias("af_dispo"),
        lit(MESSAGE_CODE).alias("delivery_code"),
        *keep,
    )


def extract_form_deliveries(
    forms: DataFrame, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Map eligible form leads to the delivery schema, appending any ``keep`` columns."""
    return forms.filter(reduce(and_, form_eligibility_rules().values())).select(
        "af_acct",
        "lead_delivery_date",
        "practice_id",
        col("af_msg_id").alias("callerid"),
        col("lead_name").alias("caller_name"),
        col("lead_phone").alias("caller_phone"),
        col("submitted").alias("processed"),
        lit(FORM_CODE).alias("delivery_code"),
        *keep,
    )


def union_live_deliveries(messages: DataFrame, forms: DataFrame) -> DataFrame:
    """Union message and form deliveries. Also supports streaming DataFrames."""
    return union_by_name(
        extract_message_deliveries(messages), extract_form_deliveries(forms)
    )


def extract_legacy_deliveries(legacy_records: DataFrame, zone: str) -> DataFrame:
    """Map legacy records to deliveries. They were already billed, so no eligibility rules apply."""
    missing_columns = ("af_dispo", "af_logs", "caller_phone")
    return legacy_records.select(
        "af_acct",
        "lead_delivery_date",
        col("af_prac_id").alias("practice_id"),
        "callerid",
        "caller_name",
        to_local_timestamp(col("processed"), zone).alias("processed"),
        "delivery_code",
        *[lit(None).cast("string").alias(name) for name in missing_columns],
    )


def is_live(cutover: date) -> Column:
    """Check whether a delivery is on or after the cutover. Null dates match neither side."""
    return col("lead_delivery_date") >= lit(cutover)


def union_at_cutover(legacy: DataFrame, live: DataFrame, cutover: date) -> DataFrame:
    """Union legacy deliveries before the cutover with live deliveries on or after it."""
    return union_by_name(
        legacy.filter(~is_live(cutover)), live.filter(is_live(cutover))
    )


def get_deliveries_with_arrival_time(feeds: Feeds) -> DataFrame:
    """Return live deliveries with ``arrived``, the time a message's workbook reached the data lake.

    ``arrived`` is null for form leads and for workbooks missing from ``lake_files``.
    """
    tables = FeedTables(feeds)
    arrivals = feeds.table("lake_files").select(
        "file_path", col("modified").alias("arrived")
    )
    messages = extract_message_deliveries(tables.messages(), keep=["file_path"])
    messages_with_arrival = lookup_join(messages, arrivals, ["file_path"]).drop(
        "file_path"
    )
    return union_by_name(messages_with_arrival, extract_form_deliveries(tables.forms()))


def lead_deliveries(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return all message and web form leads routed to a practice, in a common schema."""
    tables = Tables.open(spark, source)
    return union_live_deliveries(tables.messages(), tables.forms())


def delivery_history(
    spark: SparkSession,
    source: TableSource,
    *,
    cutover: date = CUTOVER,
    ordered: bool = False
) -> DataFrame:
    """Build the full delivery history: legacy records before the cutover, then the live feeds."""
    tables = Tables.open(spark, source)
    legacy = extract_legacy_deliveries(tables.prior(), tables.zone)
    history = union_at_cutover(legacy, lead_deliveries(spark, tables), cutover)
    return history.orderBy("lead_delivery_date") if ordered else history
