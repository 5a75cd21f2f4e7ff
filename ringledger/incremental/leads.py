"""Incremental updates to the billable leads table that avoid recomputing the full history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ringledger.billing.deliveries import (
    BILLING_KEY,
    BILLING_PARTITION_EXPR,
    extract_form_deliveries,
    is_live,
    extract_message_deliveries,
    extract_legacy_deliveries,
)
from ringledger.billing.leads import (
    merge_lead_aggregates,
    aggregate_leads,
    add_practice_names,
)
from ringledger.config import CUTOVER
from ringledger.functions.clock import is_in_dates, truncate_to_month
from ringledger.incremental.batches import (
    BATCH_COLUMN,
    digest,
    rows_checksum,
    join_file_batches,
    is_in_batch,
    monthly_batches,
    find_new_files,
)
from ringledger.loads.messages import clean_messages
from ringledger.loads.practices import build_label_map
from ringledger.loads.tables import FeedTables
from ringledger.operators.columns import union_by_name
from ringledger.sources.feeds import Feeds, Source
from ringledger.storage.keyed import KeyedTable
from ringledger.storage.loaded_files import LoadedFiles
from ringledger.storage.warehouse import Target, Warehouse

MERGED_LEADS = "merged_billable_leads"
MERGED_WORKBOOKS = "merged_lead_files"

_LIVE_INPUTS = ("message_rows", "form_leads")


def get_leads_table(warehouse: Warehouse) -> KeyedTable:
    """Return the merged billable leads table. It omits practice names because they can change."""
    return KeyedTable(
        warehouse.table(MERGED_LEADS), BILLING_KEY, BILLING_PARTITION_EXPR
    )


def merge_deliveries(leads_table: KeyedTable, deliveries: DataFrame, **notes) -> None:
    """Upsert a batch of deliveries into the leads table, writing only the affected keys.

    The merge uses a minimum and a set union, so it is idempotent and independent of batch order.
    """
    combined = aggregate_leads(deliveries).unionByName(leads_table.rows_for(deliveries))
    leads_table.upsert(merge_lead_aggregates(combined), **notes)


def _merge_backlog(
    feeds: Feeds, leads_table: KeyedTable, loaded_files: LoadedFiles, cutover: date
) -> None:
    """Merge unprocessed workbooks and any months of form leads whose checksum has changed."""
    forms = extract_form_deliveries(FeedTables(feeds).forms()).filter(is_live(cutover))
    forms = forms.withColumn(BATCH_COLUMN, truncate_to_month("lead_delivery_date"))
    checksums_df = forms.groupBy(col(BATCH_COLUMN).cast("string")).agg(
        rows_checksum(*forms.columns)
    )
    checksums = dict(checksums_df.collect())
    stored_checksums = leads_table.table.manifest().notes["form_months"]
    changed_months = [
        date.fromisoformat(month)
        for month, _ in checksums.items() - stored_checksums.items()
    ]

    new_files = find_new_files(feeds, "message_rows", loaded_files)
    if not changed_months and new_files.isEmpty():
        return
    messages = clean_messages(join_file_batches(feeds.table("message_rows"), new_files))
    backlog = union_by_name(
        extract_message_deliveries(messages, keep=[BATCH_COLUMN]).filter(
            is_live(cutover)
        ),
        forms.filter(is_in_dates(BATCH_COLUMN, changed_months)),
    )
    for month, batch in monthly_batches(backlog):
        stored_checksums[str(month)] = checksums.get(str(month))
        merge_deliveries(leads_table, batch, form_months=stored_checksums)
        loaded_files.add(new_files.filter(is_in_batch(month)))
    # Also mark workbooks from months with no deliveries as loaded.
    loaded_files.add(new_files)


def merge_billable_leads(
    spark: SparkSession,
    source: Source,
    warehouse: Target = None,
    *,
    cutover: date = CUTOVER
) -> DataFrame:
    """Initialize the leads table from legacy billing data, then merge live deliveries by month.

    Form leads are batched by submission month, and messages by the UTC month in which their
    workbook arrived. Subsequent runs clean only new workbooks, and skip both feeds if their files
    are unchanged. A merge cannot retract a delivery, so the table is fully rebuilt when the
    cutover date, time zone or form label mapping changes.
    """
    feeds = Feeds.open(spark, source)
    warehouse = Warehouse.open(spark, warehouse)
    tables = FeedTables(feeds)
    leads_table = get_leads_table(warehouse)
    loaded_files = LoadedFiles(leads_table.table, warehouse.table(MERGED_WORKBOOKS))
    settings = [
        cutover.isoformat(),
        feeds.zone,
        digest(build_label_map(tables.practices())),
    ]
    if (
        not loaded_files.are_known()
        or leads_table.table.manifest().notes["terms"] != settings
    ):
        legacy_deliveries = extract_legacy_deliveries(
            tables.prior(), feeds.zone
        ).filter(~is_live(cutover))
        with loaded_files.replacing(feeds.table("lake_files").filter("false")) as notes:
            initial_state = {"terms": settings, "form_months": {}, **notes}
            leads_table.upsert(
                aggregate_leads(legacy_deliveries), afresh=True, **initial_state
            )

    fingerprints = list(map(feeds.fingerprint, _LIVE_INPUTS))
    if (
        None in fingerprints
        or loaded_files.listing.manifest().notes.get("inputs") != fingerprints
    ):
        _merge_backlog(feeds, leads_table, loaded_files, cutover)
        loaded_files.listing.note(inputs=fingerprints)
    return add_practice_names(leads_table.read(), tables.practices())
