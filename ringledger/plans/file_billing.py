"""End-to-end billing pipeline, from a folder of raw files to the client report."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ringledger.billing.leads import client_billables
from ringledger.config import CUTOVER
from ringledger.ingest.history import ingest_history_csv
from ringledger.ingest.messages import ingest_message_workbooks
from ringledger.loads.forms import load_form_leads
from ringledger.loads.practices import load_practices
from ringledger.loads.tables import StoredTables
from ringledger.session import run_concurrently
from ringledger.sources.feeds import Feeds, Source
from ringledger.storage.warehouse import Target, Warehouse

CLIENT_REPORT = "client_billables"


def billing_from_files(
    spark: SparkSession,
    source: Source,
    warehouse: Target = None,
    *,
    cutover: date = CUTOVER
) -> DataFrame:
    """Load workbooks, CSV exports, forms and practices, then write the client report."""
    feeds, warehouse = Feeds.open(spark, source), Warehouse.open(spark, warehouse)
    loaders = (
        ingest_message_workbooks,
        ingest_history_csv,
        load_form_leads,
        load_practices,
    )
    run_concurrently(
        spark, *[partial(loader, spark, feeds, warehouse) for loader in loaders]
    )
    tables = StoredTables(warehouse, zone=feeds.zone)
    return warehouse.store(
        CLIENT_REPORT, client_billables(spark, tables, cutover=cutover)
    )
