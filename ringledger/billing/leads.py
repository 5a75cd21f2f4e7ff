"""Billable leads, deduplicated so that clients are not charged twice for the same caller."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc

from ringledger.billing.deliveries import BILLING_KEY, delivery_history
from ringledger.config import CUTOVER
from ringledger.functions.arrays import collect_distinct, merge_distinct_arrays
from ringledger.loads.tables import Tables, TableSource
from ringledger.operators.joins import lookup_join
from ringledger.operators.numbering import add_global_row_number
from ringledger.storage.warehouse import Target, Warehouse

BILLING_REPORT = "billing_report"
FIRST_DATE_COLUMN = "first_lead_delivery_date"

# Maps each lead array column to the delivery column it aggregates.
LEAD_ARRAY_COLUMNS = {
    "caller_names": "caller_name",
    "caller_phones": "caller_phone",
    "lead_delivery_dates": "lead_delivery_date",
    "delivery_codes": "delivery_code",
    "processed": "processed",
    "af_dispos": "af_dispo",
    "af_logs": "af_logs",
}


def get_first_deliveries(history: DataFrame) -> DataFrame:
    """Return the first delivery date per billing key, for reports that need no array columns."""
    return history.groupBy(*BILLING_KEY).agg(
        F.min("lead_delivery_date").alias(FIRST_DATE_COLUMN)
    )


def aggregate_leads(history: DataFrame) -> DataFrame:
    """Aggregate by billing key into the first delivery date and arrays of distinct values."""
    return history.groupBy(*BILLING_KEY).agg(
        F.min("lead_delivery_date").alias(FIRST_DATE_COLUMN),
        *[
            collect_distinct(column).alias(name)
            for name, column in LEAD_ARRAY_COLUMNS.items()
        ],
    )


def merge_lead_aggregates(leads: DataFrame) -> DataFrame:
    """Merge :func:`aggregate_leads` results from multiple periods into one row per billing key."""
    return leads.groupBy(*BILLING_KEY).agg(
        F.min(FIRST_DATE_COLUMN).alias(FIRST_DATE_COLUMN),
        *[merge_distinct_arrays(name).alias(name) for name in LEAD_ARRAY_COLUMNS],
    )


def add_practice_names(leads: DataFrame, practices: DataFrame) -> DataFrame:
    """Join practice names onto aggregated leads. An id with two names produces two rows."""
    names = practices.select("practice_id", "af_practice").distinct()
    leading_columns = [
        FIRST_DATE_COLUMN,
        "af_acct",
        "callerid",
        "caller_names",
        "practice_id",
        "af_practice",
    ]
    return lookup_join(leads, names, ["practice_id"]).select(
        *leading_columns,
        *[name for name in LEAD_ARRAY_COLUMNS if name not in leading_columns],
    )


def get_practice_clients(practices: DataFrame) -> DataFrame:
    """Return the paying client's lead id and company for each practice row."""
    return practices.select(
        "practice_id",
        col("lead_ref_id").alias("client_lead_id"),
        col("lead_company").alias("client_company"),
    )


def report_sort_order() -> list[Column]:
    """Return a newest-first sort order, with tiebreakers for deterministic output."""
    tiebreakers = [asc_nulls_last(name) for name in (*BILLING_KEY, "af_practice")]
    return [desc(FIRST_DATE_COLUMN), *tiebreakers]


def billable_leads(
    spark: SparkSession,
    source: TableSource,
    *,
    cutover: date = CUTOVER,
    ordered: bool = False
) -> DataFrame:
    """Merge repeat contacts into one billable lead per account, caller and practice."""
    tables = Tables.open(spark, source)
    aggregated = aggregate_leads(delivery_history(spark, tables, cutover=cutover))
    leads = add_practice_names(aggregated, tables.practices())
    return leads.orderBy(*report_sort_order()) if ordered else leads


def client_billables(
    spark: SparkSession, source: TableSource, *, cutover: date = CUTOVER
) -> DataFrame:
    """Return billable leads with the client's lead id and company as the leading columns.

    Leads for unknown practices are dropped, and duplicate practice rows duplicate their leads.
    """
    tables = Tables.open(spark, source)
    leads = billable_leads(spark, tables, cutover=cutover)
    client_leads = lookup_join(
        leads, get_practice_clients(tables.practices()), ["practice_id"], "inner"
    )
    return client_leads.select("client_lead_id", "client_company", *leads.columns)


def export_billing_report(
    spark: SparkSession,
    source: TableSource,
    warehouse: Target = None,
    *,
    cutover: date = CUTOVER
) -> DataFrame:
    """Write the billable leads newest first with line numbers, and return the report's index.

    Reading the output files in filename order yields the rows in line number order.
    """
    lines = add_global_row_number(
        billable_leads(spark, source, cutover=cutover), report_sort_order(), "line_no"
    )
    report = Warehouse.open(spark, warehouse).store(BILLING_REPORT, lines)
    return report.select("line_no", FIRST_DATE_COLUMN, *BILLING_KEY, "af_practice")
