"""Unpack a directory of files into raw tables that any other job can use as its source."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, octet_length, when

from ringledger.functions import filenames
from ringledger.ingest import lookups
from ringledger.ingest.history import read_history_exports
from ringledger.ingest.messages import message_rows
from ringledger.operators.columns import union_by_name
from ringledger.session import run_concurrently
from ringledger.sources.feeds import Feeds, Source
from ringledger.sources.gzip_reports import read_reports
from ringledger.sources.json_lookups import read_column_documents, read_flat_objects
from ringledger.sources.workbooks import read_workbooks
from ringledger.storage.warehouse import Target, Warehouse

INVENTORY = "inbox_inventory"

# Destination table for each file type.
_DESTINATIONS = {
    "carrier_rows": filenames.CARRIER_REPORTS,
    "message_rows": filenames.MESSAGE_WORKBOOKS,
    "history_rows": filenames.HISTORY_EXPORTS,
    lookups.OFFICE_PRACTICES: filenames.CLIENT_WORKBOOKS,
    "office_practice_lookups": filenames.PRACTICE_LOOKUPS,
    "office_toll_lookups": filenames.TOLL_LOOKUPS,
}
_SHEETS = ("practice_sheet", "toll_sheet")


def list_inbox_files(inbox: DataFrame) -> DataFrame:
    """Return the inbox's file metadata in the ``lake_files`` schema."""
    return inbox.select(
        "file_path", "modified", octet_length("file_bytes").alias("size_bytes")
    )


def _parse_lookup_sheets(workbook_rows: DataFrame, path: str) -> dict[str, DataFrame]:
    rows = workbook_rows.filter(col("file_path") == path)
    practices = lookups.office_practices(rows).withColumnRenamed(
        "practice_id", "af_prac_id"
    )
    if practices.isEmpty():
        raise ValueError(
            f"the inbox has no client workbook {path!r} that lists a practice"
        )
    return dict(zip(_SHEETS, (practices, lookups.office_tolls(rows))))


def unpack_inbox(
    spark: SparkSession,
    source: Source,
    warehouse: Target = None,
    *,
    client_workbook: str | None = None,
) -> DataFrame:
    """Unpack the inbox into raw tables and build an inventory of all its files.

    The warehouse can then be used as the ``source`` of other jobs. Office workbooks and JSON
    lookups are stale, partial copies, so they are stored separately by file path. The current
    practice and toll sheets come from ``client_workbook`` (a path in the inbox) if given, and
    otherwise from the source, if present.

    Return one row per file with its destination table, row count and, if it has no rows, a reason.
    """
    feeds, warehouse = Feeds.open(spark, source), Warehouse.open(spark, warehouse)
    inbox = feeds.table("inbox_files")
    decoded = run_concurrently(
        spark,
        partial(read_reports, inbox),
        partial(read_workbooks, inbox, filenames.MESSAGE_WORKBOOKS),
        partial(read_history_exports, inbox),
        partial(lookups.read_client_workbooks, inbox),
        lambda: read_column_documents(inbox, filenames.PRACTICE_LOOKUPS)[0],
        partial(read_flat_objects, inbox, filenames.TOLL_LOOKUPS),
    )
    reports, messages, history, clients, cells, tolls = (
        result.records for result in decoded
    )
    tables = {
        "lake_files": list_inbox_files(inbox),
        "carrier_rows": reports,
        "message_rows": message_rows(messages),
        "history_rows": history,
        lookups.OFFICE_PRACTICES: lookups.office_practices(clients),
        lookups.OFFICE_TOLLS: lookups.office_tolls(clients),
        "office_practice_lookups": lookups.pivot_practice_cells(cells),
        "office_toll_lookups": lookups.parse_toll_entries(tolls),
    }
    if client_workbook:
        tables |= _parse_lookup_sheets(clients, client_workbook)
    else:
        tables |= {name: feeds.table(name) for name in _SHEETS if feeds.has(name)}

    def store_table(name: str) -> DataFrame:
        return warehouse.store(name, tables[name])

    stored = dict(
        zip(
            tables,
            run_concurrently(spark, *[partial(store_table, name) for name in tables]),
        )
    )
    path = col("file_path")
    is_row = lit(True).alias("is_row")
    file_records = union_by_name(
        stored["lake_files"].select(path),
        *[
            stored[name].select(path, is_row)
            for name in (*_DESTINATIONS, lookups.OFFICE_TOLLS)
        ],
        *[result.unreadable for result in decoded],
    )
    destination = coalesce(
        *[when(pattern.matches(path), name) for name, pattern in _DESTINATIONS.items()]
    )
    inventory = file_records.groupBy(path, destination.alias("row_table")).agg(
        count("is_row").alias("row_count"), F.max("reason").alias("reason")
    )
    unknown_type_reason = when(isnull("row_table"), "unknown kind of file")
    no_rows_reason = when(col("row_count") == 0, "no data rows")
    with_reasons = inventory.withColumn(
        "reason", coalesce("reason", unknown_type_reason, no_rows_reason)
    )
    return warehouse.store(INVENTORY, with_reasons)
