"""Ingest gzipped carrier reports into the call table."""

from pyspark.sql import DataFrame, SparkSession

from ringledger.loads.calls import store_reports
from ringledger.loads.vintages import CALLS, publish_file_vintage
from ringledger.session import run_concurrently
from ringledger.sources.feeds import Feeds, Source
from ringledger.sources.gzip_reports import read_reports
from ringledger.storage.warehouse import Target, Warehouse

QUARANTINE = "unreadable_carrier_reports"


def ingest_carrier_files(
    spark: SparkSession, source: Source, warehouse: Target = None
) -> DataFrame:
    """Load the call table from the inbox's gzip reports, quarantining malformed files and lines."""
    feeds, warehouse = Feeds.open(spark, source), Warehouse.open(spark, warehouse)
    inbox = feeds.table("inbox_files")
    reports = read_reports(inbox)
    calls, _ = run_concurrently(
        spark,
        lambda: store_reports(warehouse, reports.records, feeds),
        lambda: warehouse.table(QUARANTINE).replace(reports.unreadable),
    )
    publish_file_vintage(warehouse, CALLS, inbox, feeds.zone)
    return calls
