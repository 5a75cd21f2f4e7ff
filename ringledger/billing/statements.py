"""Monthly client statements."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ringledger.billing.deliveries import BILLING_KEY, delivery_history
from ringledger.billing.leads import (
    FIRST_DATE_COLUMN,
    get_first_deliveries,
    get_practice_clients,
)
from ringledger.config import CUTOVER
from ringledger.functions.clock import truncate_to_month
from ringledger.loads.tables import Tables, TableSource
from ringledger.operators.joins import lookup_join
from ringledger.storage.warehouse import Target, Warehouse

STATEMENT_LINES = "statement_lines"
_CLIENT = ("client_lead_id", "client_company")


def statement_lines(
    history: DataFrame, practices: DataFrame, cutover: date
) -> DataFrame:
    """Build one line per client and lead, excluding leads billed in the legacy system.

    Clients are deduplicated first, so duplicate or renamed practice rows add no extra lines.
    """
    new_leads = get_first_deliveries(history).filter(
        col(FIRST_DATE_COLUMN) >= lit(cutover)
    )
    lines = lookup_join(
        new_leads, get_practice_clients(practices).distinct(), ["practice_id"], "inner"
    )
    month = truncate_to_month(FIRST_DATE_COLUMN).alias("statement_month")
    return lines.select(*_CLIENT, month, FIRST_DATE_COLUMN, *BILLING_KEY)


def compute_statement_totals(lines: DataFrame) -> DataFrame:
    """Compute the new lead count and running total per client and month."""
    monthly_counts = lines.groupBy(*_CLIENT, "statement_month").agg(
        count("*").alias("new_leads")
    )
    cumulative_window = Window.partitionBy(*_CLIENT).orderBy("statement_month")
    return monthly_counts.withColumn(
        "leads_to_date", F.sum("new_leads").over(cumulative_window)
    )


def monthly_client_statements(
    spark: SparkSession,
    source: TableSource,
    warehouse: Target = None,
    *,
    cutover: date = CUTOVER,
    month: date | None = None,
) -> DataFrame:
    """Write client statement lines partitioned by month and return the monthly totals.

    With ``month``, only that partition is overwritten and the others are left unchanged.
    """
    tables = Tables.open(spark, source)
    history = delivery_history(spark, tables, cutover=cutover)
    lines = statement_lines(history, tables.practices(), cutover)
    target_table = Warehouse.open(spark, warehouse).table(STATEMENT_LINES)
    if month is None:
        target_table.replace(lines, by_month="statement_month")
    else:
        month_lines = lines.filter(col("statement_month") == lit(month.replace(day=1)))
        target_table.replace_months(month_lines, [month], by_month="statement_month")
    return compute_statement_totals(target_table.read())
