"""Discover each daily feed's files and publish its vintage (the "data as of" timestamp)."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from ringledger.functions.clock import to_local_timestamp, timestamp_ntz_literal
from ringledger.functions.filenames import (
    CARRIER_REPORTS,
    MESSAGE_WORKBOOKS,
    file_name,
    report_account,
    workbook_account,
)
from ringledger.sources.feeds import Feeds, Source
from ringledger.storage.warehouse import Target, Warehouse

# Each feed is named after its target table.
CALLS = "att_data"
MESSAGES = "af_message_data"
FEED_FILES = {CALLS: CARRIER_REPORTS, MESSAGES: MESSAGE_WORKBOOKS}
VINTAGE_TABLES = {CALLS: "att_vntge", MESSAGES: "af_message_vntge"}


def filter_feed_files(file_listing: DataFrame) -> DataFrame:
    """Return the files that belong to a feed, with the account parsed from each name, if any."""
    path = col("file_path")
    is_report = CARRIER_REPORTS.matches(path)
    return file_listing.filter(is_report | MESSAGE_WORKBOOKS.matches(path)).select(
        path,
        when(is_report, CALLS).otherwise(MESSAGES).alias("feed"),
        file_name(path).alias("file_name"),
        when(is_report, report_account(path))
        .otherwise(workbook_account(path))
        .alias("acct"),
        "modified",
        "size_bytes",
    )


def _latest_arrival_time(feed: str, zone: str) -> Column:
    max_modified = F.max(
        when(FEED_FILES[feed].matches(col("file_path")), col("modified"))
    )
    return to_local_timestamp(timestamp_seconds(unix_seconds(max_modified)), zone)


def file_vintage(file_listing: DataFrame, feed: str, zone: str) -> DataFrame:
    """Return a feed's latest file arrival time, in local time, as a single-value DataFrame."""
    return file_listing.agg(
        _latest_arrival_time(feed, zone).alias(VINTAGE_TABLES[feed])
    )


def publish_file_vintage(
    warehouse: Warehouse, feed: str, file_listing: DataFrame, zone: str
) -> None:
    """Store the vintage, so that it describes the loaded data even after more files arrive."""
    warehouse.table(VINTAGE_TABLES[feed]).replace(
        file_vintage(file_listing, feed, zone)
    )


def update_file_vintage(warehouse: Warehouse, feed: str, feeds: Feeds) -> None:
    """Store a feed's vintage only if it is missing or has changed."""
    table = warehouse.table(VINTAGE_TABLES[feed])
    vintage = file_vintage(feeds.table("lake_files"), feed, feeds.zone)
    if not table.exists() or table.read().first() != vintage.first():
        table.replace(vintage)


def publish_run_vintage(
    warehouse: Warehouse, table_name: str, run_time: datetime
) -> None:
    """Store a local run time as the vintage, for data queried rather than delivered as files."""
    vintage = warehouse.spark.range(1, numPartitions=1).select(
        timestamp_ntz_literal(run_time)
    )
    warehouse.table(table_name).replace(vintage.toDF(table_name))


def discover_feed_files(spark: SparkSession, source: Source) -> DataFrame:
    """List each feed's files in the data lake, with the account parsed from each file name."""
    return filter_feed_files(Feeds.open(spark, source).table("lake_files"))


def feed_vintages(
    spark: SparkSession, source: Source, warehouse: Target = None
) -> DataFrame:
    """Publish both feeds' vintages, and return them with each feed's file count."""
    feeds = Feeds.open(spark, source)
    warehouse = Warehouse.open(spark, warehouse)
    summary_exprs = [
        struct(
            lit(feed).alias("feed"),
            count_if(pattern.matches(col("file_path"))).alias("file_count"),
            _latest_arrival_time(feed, feeds.zone).alias("vintage"),
        )
        for feed, pattern in FEED_FILES.items()
    ]
    summary = feeds.table("lake_files").agg(array(*summary_exprs).alias("feeds"))
    vintages = warehouse.store("feed_vintages", summary.select(inline("feeds")))
    for feed, table_name in VINTAGE_TABLES.items():
        vintage = vintages.filter(col("feed") == feed).select(
            col("vintage").alias(table_name)
        )
        warehouse.table(table_name).replace(vintage)
    return vintages
