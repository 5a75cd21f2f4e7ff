"""Run the daily refresh directly from a folder of raw files and the exported JSON lookups."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ringledger.config import AS_OF, CUTOVER
from ringledger.ingest.carrier import ingest_carrier_files
from ringledger.ingest.history import ingest_history_csv
from ringledger.ingest.messages import ingest_message_workbooks
from ringledger.ingest.unpack import list_inbox_files
from ringledger.loads.forms import FORMS, load_form_leads
from ringledger.loads.history import PRIOR_BILLABLES
from ringledger.loads.practices import PRACTICES, load_practices
from ringledger.loads.vintages import CALLS, MESSAGES
from ringledger.plans.client_maps import (
    LOOKUP_FOLDER,
    with_client_maps,
    write_client_maps,
)
from ringledger.plans.refresh import LoadSpec, contents_by_account, refresh
from ringledger.sources.feeds import Feeds, Source
from ringledger.storage.filesystem import Location
from ringledger.storage.warehouse import Target, Warehouse

FILE_LOADS = (
    LoadSpec(PRIOR_BILLABLES, ingest_history_csv, ("inbox_files",), only_once=True),
    LoadSpec(PRACTICES, load_practices, ("practice_sheet",)),
    LoadSpec(CALLS, ingest_carrier_files, ("inbox_files", "toll_sheet")),
    LoadSpec(MESSAGES, ingest_message_workbooks, ("inbox_files",)),
    LoadSpec(FORMS, load_form_leads, ("form_leads", "practice_sheet")),
)


def refresh_from_files(
    spark: SparkSession,
    source: Source,
    warehouse: Target = None,
    *,
    lookups: str | None = None,
    cutover: date = CUTOVER,
    as_of: datetime = AS_OF,
    parallel: bool = True,
) -> DataFrame:
    """Refresh the tables and views from the inbox's reports and workbooks, and the JSON lookups.

    ``lookups`` is a folder containing the two files written by ``export_client_maps``. If omitted,
    they are first exported from the source sheets. The offices' copies in the inbox are ignored.
    Rerun after a failure to resume. Returns row counts for each table and view by account.
    """
    feeds = Feeds.open(spark, source)
    warehouse = Warehouse.open(spark, warehouse)
    folder = Location(spark, lookups) if lookups else warehouse.location / LOOKUP_FOLDER
    if not lookups:
        write_client_maps(feeds, folder)
    listing = list_inbox_files(feeds.table("inbox_files"))
    feeds = with_client_maps(feeds, folder).with_input("lake_files", listing)
    refresh(
        feeds, warehouse, FILE_LOADS, cutover=cutover, as_of=as_of, parallel=parallel
    )
    return contents_by_account(warehouse)
