"""Streaming jobs that derive deliveries and newly billable leads from messages and forms."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ringledger.billing.deliveries import (
    BILLING_KEY,
    BILLING_PARTITION_EXPR,
    union_live_deliveries,
    is_live,
    extract_legacy_deliveries,
)
from ringledger.billing.leads import FIRST_DATE_COLUMN
from ringledger.config import CUTOVER
from ringledger.functions.arrays import collect_distinct, merge_distinct_arrays
from ringledger.loads.forms import clean_form_leads
from ringledger.loads.messages import clean_messages
from ringledger.loads.practices import build_label_map
from ringledger.loads.tables import Tables, TableSource
from ringledger.operators.joins import filter_new_keys
from ringledger.storage.keyed import KeyedTable
from ringledger.storage.scratch import materialized
from ringledger.storage.warehouse import Target, Warehouse
from ringledger.streaming.runner import Landing, MicroBatch, run_stream

STREAMED_DELIVERIES = "streamed_deliveries"
NEW_LEADS = "new_billable_leads"
_LAST_DATE = "last_lead_delivery_date"


def delivery_stream(
    spark: SparkSession, landing: Landing, practices: DataFrame
) -> DataFrame:
    """Union message and form deliveries into one stream, using the batch loads' cleaning logic."""
    messages = clean_messages(landing.stream(spark, "message_rows"))
    forms = clean_form_leads(
        landing.stream(spark, "form_leads"), build_label_map(practices)
    )
    return union_live_deliveries(messages, forms)


def stream_deliveries(
    spark: SparkSession, source: TableSource, landing: Landing, warehouse: Target = None
) -> DataFrame:
    """Stream incoming messages and form submissions into a single table of lead deliveries."""
    warehouse = Warehouse.open(spark, warehouse)
    table = warehouse.table(STREAMED_DELIVERIES)
    deliveries = delivery_stream(spark, landing, Tables.open(spark, source).practices())

    def write_batch(batch: MicroBatch) -> None:
        batch.append(table, batch.rows)

    run_stream(deliveries, STREAMED_DELIVERIES, landing, warehouse, write_batch)
    return table.read()


def _aggregate_deliveries(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy(*BILLING_KEY).agg(
        F.min("lead_delivery_date").alias(FIRST_DATE_COLUMN),
        F.max("lead_delivery_date").alias(_LAST_DATE),
        count("*").alias("delivery_count"),
        collect_distinct("delivery_code").alias("delivery_codes"),
    )


def _merge_aggregates(aggregates: DataFrame) -> DataFrame:
    return aggregates.groupBy(*BILLING_KEY).agg(
        F.min(FIRST_DATE_COLUMN).alias(FIRST_DATE_COLUMN),
        F.max(_LAST_DATE).alias(_LAST_DATE),
        F.sum("delivery_count").alias("delivery_count"),
        merge_distinct_arrays("delivery_codes").alias("delivery_codes"),
    )


def stream_billable_leads(
    spark: SparkSession,
    source: TableSource,
    landing: Landing,
    warehouse: Target = None,
    *,
    cutover: date = CUTOVER,
) -> DataFrame:
    """Maintain a table of newly billable leads, excluding those billed before the cutover."""
    tables = Tables.open(spark, source)
    warehouse = Warehouse.open(spark, warehouse)
    leads = KeyedTable(warehouse.table(NEW_LEADS), BILLING_KEY, BILLING_PARTITION_EXPR)
    legacy = extract_legacy_deliveries(tables.prior(), tables.zone).filter(
        ~is_live(cutover)
    )
    (already_billed,) = tables.reusable(legacy.select(*BILLING_KEY).distinct())

    def write_batch(batch: MicroBatch) -> None:
        with materialized(_aggregate_deliveries(batch.rows)) as incoming:
            updates = filter_new_keys(incoming, already_billed, BILLING_KEY)
            if leads.table.exists():
                updates = _merge_aggregates(
                    updates.unionByName(leads.rows_for(incoming))
                )
            batch.upsert(leads, updates)

    deliveries = delivery_stream(spark, landing, tables.practices()).filter(
        is_live(cutover)
    )
    projected = deliveries.select(*BILLING_KEY, "lead_delivery_date", "delivery_code")
    run_stream(projected, NEW_LEADS, landing, warehouse, write_batch)
    return leads.read()
