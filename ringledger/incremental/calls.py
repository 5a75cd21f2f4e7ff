"""Update the call table incrementally without reprocessing loaded reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, min_by

from ringledger.incremental.batches import (
    digest,
    join_file_batches,
    monthly_batches,
    find_new_files,
)
from ringledger.loads.calls import (
    CALL_COLUMNS,
    CALL_KEY,
    LINE_KEY,
    QUARANTINE,
    deduplicate_call_lines,
    from_stored_calls,
    loaded_reports,
    materialize_parsed_lines,
    filter_rejected_lines,
    report_chunk_id,
    summarize_report_files,
    store_reports,
    to_stored_calls,
    filter_valid_lines,
)
from ringledger.loads.tolls import assign_account, toll_account_map
from ringledger.loads.vintages import CALLS, update_file_vintage
from ringledger.operators.joins import flag_possible_matches
from ringledger.plans.views import republish
from ringledger.session import run_concurrently
from ringledger.sources.feeds import Feeds, Source
from ringledger.storage.loaded_files import append_files_once
from ringledger.storage.scratch import materialize
from ringledger.storage.warehouse import (
    Table,
    Target,
    Warehouse,
    collect_distinct_dates,
)

ACCOUNT_CHANGES = "call_account_changes"

# Manifest note holding the checksum of the toll map that all stored calls are known to reflect.
_TOLL_MAP = "toll_map"


def _merge_lines(
    table: Table, lines: DataFrame, toll_map: DataFrame, batch_month: date | None
) -> None:
    call_dates = collect_distinct_dates(lines, "call_date")
    stored = flag_possible_matches(
        table.read(months=call_dates), lines, CALL_KEY, "is_rival"
    )
    incoming = lines.withColumn("first_batch", lit(batch_month).cast("date"))
    possible_duplicates = from_stored_calls(stored.filter("is_rival")).select(
        *incoming.columns
    )
    combined = incoming.withColumn("is_new", lit(True)).union(
        possible_duplicates.select("*", lit(False))
    )
    deduplicated = deduplicate_call_lines(
        combined, first_batch=min_by("first_batch", "is_new")
    )
    calls = assign_account(deduplicated, toll_map)
    merged = to_stored_calls(calls).unionByName(
        stored.filter("NOT is_rival").drop("is_rival")
    )
    table.replace_months(merged, call_dates, by_month="call_date")


def merge_reports(
    warehouse: Warehouse,
    report_rows: DataFrame,
    toll_map: DataFrame,
    batch_month: date | None,
    zone: str,
) -> None:
    """Merge complete report files into the call and quarantine tables, then mark them as loaded.

    Only months with calls in the batch are rewritten, and only stored calls that may be duplicated
    are shuffled. Each call keeps its first line overall and the batch that first loaded it, so the
    merge is idempotent.
    """
    files = materialize(summarize_report_files(report_rows))
    quarantine = warehouse.table(QUARANTINE)
    with materialize_parsed_lines(report_rows, zone, files) as parsed:
        run_concurrently(
            warehouse.spark,
            lambda: _merge_lines(
                warehouse.table(CALLS),
                filter_valid_lines(parsed),
                toll_map,
                batch_month,
            ),
            lambda: append_files_once(quarantine, filter_rejected_lines(parsed), files),
        )
    loaded_reports(warehouse).add(files)
    quarantine.compact_appends()


def catch_up_calls(spark: SparkSession, feeds: Feeds, warehouse: Warehouse) -> None:
    """Apply any toll map changes, merge reports not yet loaded, and update the vintage."""
    table = warehouse.table(CALLS)
    loaded_files = loaded_reports(warehouse)
    report_rows = feeds.table("carrier_rows")
    toll_map = materialize(toll_account_map(spark, feeds))
    initial_manifest = table.manifest()
    toll_checksum = digest(toll_map)
    if not loaded_files.are_known():
        store_reports(warehouse, report_rows.filter("false"), feeds)
    elif initial_manifest.notes.get(_TOLL_MAP) != toll_checksum:
        apply_toll_map(warehouse, toll_map)
    new_files = find_new_files(feeds, "carrier_rows", loaded_files)
    if not new_files.isEmpty():
        for month, batch in monthly_batches(
            join_file_batches(report_rows, new_files), report_chunk_id()
        ):
            merge_reports(warehouse, batch, toll_map, month, feeds.zone)
    if table.manifest().version > initial_manifest.version:
        table.note(**{_TOLL_MAP: toll_checksum})
    update_file_vintage(warehouse, CALLS, feeds)


def merge_new_reports(
    spark: SparkSession, source: Source, warehouse: Target = None
) -> DataFrame:
    """Merge new reports into the call table, producing the same calls as a full reload.

    Files are batched by UTC arrival month, with unlisted files last. The job can resume after an
    interruption or continue from any report load, whose calls have a null ``first_batch``. A table
    loaded from the database is rebuilt from scratch. Published views are refreshed at the end.
    """
    warehouse = Warehouse.open(spark, warehouse)
    catch_up_calls(spark, Feeds.open(spark, source), warehouse)
    republish(warehouse, CALLS)
    return from_stored_calls(warehouse.read(CALLS)).select(*CALL_COLUMNS, "first_batch")


def apply_toll_map(warehouse: Warehouse, toll_map: DataFrame) -> DataFrame:
    """Reassign stored calls to accounts using ``toll_map`` and return the calls that changed.

    Only affected months are rewritten. The changes are stored first, so a run interrupted between
    the two writes finds the same changes on retry. If nothing changed, neither table is rewritten.
    """
    table = warehouse.table(CALLS)
    existing = table.read().withColumnRenamed("acct_af", "old_acct")
    compared = assign_account(existing, toll_map).select(
        *LINE_KEY,
        "call_date",
        "number_dial",
        "old_acct",
        col("acct_af").alias("new_acct")
    )
    changes = compared.filter(~col("old_acct").eqNullSafe(col("new_acct")))
    affected_dates = collect_distinct_dates(changes, "call_date")
    if affected_dates or not warehouse.table(ACCOUNT_CHANGES).exists():
        changes = warehouse.store(ACCOUNT_CHANGES, changes)
    if affected_dates:
        stored = table.read(months=affected_dates)
        restated = assign_account(stored.drop("acct_af"), toll_map).select(
            *stored.columns
        )
        table.replace_months(
            restated,
            affected_dates,
            by_month="call_date",
            **{_TOLL_MAP: digest(toll_map)}
        )
    return changes


def restate_call_accounts(
    spark: SparkSession, source: Source, warehouse: str | Warehouse
) -> DataFrame:
    """Update stored calls and their views after a toll sheet change and return account changes."""
    warehouse = Warehouse.open(spark, warehouse)
    changes = apply_toll_map(warehouse, toll_account_map(spark, source))
    republish(warehouse, CALLS)
    return changes
