"""Validation, posting and reconciliation for the ledger of booked charges."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from ringledger.billing.deliveries import delivery_history
from ringledger.billing.leads import FIRST_DATE_COLUMN, get_first_deliveries
from ringledger.config import CUTOVER
from ringledger.functions.clock import timestamp_ntz_literal
from ringledger.operators.columns import conform_to_schema, union_by_name
from ringledger.operators.joins import filter_new_keys
from ringledger.operators.numbering import add_global_row_number
from ringledger.operators.validation import check_constraints, outside_domain
from ringledger.session import run_concurrently
from ringledger.sources.feeds import Feeds, Source
from ringledger.storage.warehouse import Table, Target, Warehouse

LEDGER = "billables"
QUARANTINE = "rejected_ledger_entries"
LEDGER_SCHEMA = """
    id bigint, entry_id bigint, client_callerid bigint, toll_dialed bigint, campaign_id bigint,
    practice_id bigint, names array<string>, lead_delivery_date timestamp_ntz,
    lead_delivery_code string"""

# Delivery codes that may be booked, and the columns that must be non-null.
ALLOWED_CODES = ("AF", "BB", "DT")
REQUIRED_COLUMNS = (
    "client_callerid",
    "toll_dialed",
    "campaign_id",
    "practice_id",
    "lead_delivery_date",
    "lead_delivery_code",
)
# Start dates of new posting periods.
PERIOD_STARTS = (date(2023, 2, 1),)


def ledger_rules(allowed_codes: Collection[str]) -> dict[str, Column]:
    """Return the violation predicate for each ledger rule, keyed by rule name."""
    rules = {f"not_null:{name}": col(name).isNull() for name in REQUIRED_COLUMNS}
    rules["domain:lead_delivery_code"] = outside_domain(
        col("lead_delivery_code"), allowed_codes
    )
    return rules


def _first_failed_rule(allowed_codes: Collection[str]) -> Column:
    rules = ledger_rules(allowed_codes)
    return coalesce(*[when(is_violated, name) for name, is_violated in rules.items()])


def _filter_new_entries(table: Table, entries: DataFrame) -> DataFrame:
    deduped = entries.dropDuplicates(["entry_id"])
    return (
        filter_new_keys(deduped, table.read(), ["entry_id"])
        if table.exists()
        else deduped
    )


def post_entries(
    warehouse: Warehouse,
    entries: DataFrame,
    allowed_codes: Collection[str] = ALLOWED_CODES,
) -> None:
    """Append new valid entries to the ledger and quarantine invalid ones.

    Ids continue from the highest stored id, ordered by batch date and entry id. Existing entries
    are skipped, so a run is idempotent and can be restarted at any point.
    """
    ledger = warehouse.table(LEDGER)
    quarantine = warehouse.table(QUARANTINE)
    checked = entries.withColumn("reason", _first_failed_rule(allowed_codes))

    def append_valid() -> None:
        last_id = ledger.read().agg(F.max("id")).first()[0] if ledger.exists() else None
        new_entries = _filter_new_entries(
            ledger, checked.filter(col("reason").isNull())
        )
        numbered = add_global_row_number(
            new_entries, ["batch_date", "entry_id"], "id", start=(last_id or 0) + 1
        )
        ledger.append(conform_to_schema(numbered, LEDGER_SCHEMA))

    def append_invalid() -> None:
        quarantine.append(
            _filter_new_entries(quarantine, checked.filter(col("reason").isNotNull()))
        )

    run_concurrently(warehouse.spark, append_valid, append_invalid)


def ledger_append(
    spark: SparkSession,
    source: Source,
    warehouse: Target = None,
    *,
    period_starts: Sequence[date] = PERIOD_STARTS,
    allowed_codes: Sequence[str] = ALLOWED_CODES,
    sweep: bool = True,
) -> DataFrame:
    """Post incoming charges to the ledger, one period at a time, and return the ledger.

    With ``sweep``, the open period is reprocessed at the end. This picks up entries that arrived
    during the run and otherwise adds no rows.
    """
    feeds = Feeds.open(spark, source)
    warehouse = Warehouse.open(spark, warehouse)
    period_filters, lower_bound = [], lit(True)
    for start in sorted(period_starts):
        period_filters.append(lower_bound & (col("batch_date") < lit(start)))
        lower_bound = col("batch_date") >= lit(start)
    period_filters += [lower_bound, lower_bound] if sweep else [lower_bound]
    for period_filter in period_filters:
        post_entries(
            warehouse,
            feeds.table("ledger_entries").filter(period_filter),
            allowed_codes,
        )
    return warehouse.read(LEDGER)


def ledger_constraint_report(
    spark: SparkSession, source: Source, *, allowed_codes: Sequence[str] = ALLOWED_CODES
) -> DataFrame:
    """Validate incoming entries against the ledger's rules and key constraint before posting."""
    entries = Feeds.open(spark, source).table("ledger_entries")
    return check_constraints(entries, ledger_rules(allowed_codes), "entry_id")


def ledger_reconciliation(
    spark: SparkSession,
    source: Source,
    *,
    cutover: date = CUTOVER,
    allowed_codes: Sequence[str] = ALLOWED_CODES,
) -> DataFrame:
    """Find caller and practice pairs whose booked charge count differs from the number due."""
    feeds = Feeds.open(spark, source)
    key_columns = ["callerid", "practice_id"]
    history = delivery_history(spark, feeds, cutover=cutover).dropna(subset=key_columns)
    is_due = (col(FIRST_DATE_COLUMN) >= lit(cutover)).alias("is_due")
    leads = get_first_deliveries(history).select(*key_columns, is_due)
    charges = (
        feeds.table("ledger_entries")
        .filter(_first_failed_rule(allowed_codes).isNull())
        .filter(col("lead_delivery_date") >= timestamp_ntz_literal(cutover))
        .select(col("client_callerid").alias("callerid"), "practice_id", "entry_id")
        .distinct()
    )
    charge_counts = (
        union_by_name(leads, charges)
        .groupBy(*key_columns)
        .agg(
            count_if("is_due").alias("due"),
            count("entry_id").alias("booked"),
            (count_if(~col("is_due")) > 0).alias("in_old_books"),
        )
    )
    finding = when(col("booked") < col("due"), "underbilled").otherwise("overbilled")
    return charge_counts.filter(col("booked") != col("due")).select(
        *key_columns, "due", "booked", finding.alias("finding"), "in_old_books"
    )
