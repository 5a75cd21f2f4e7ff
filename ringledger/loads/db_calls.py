"""Legacy ingestion path for the call table: a lookback window over the operational database."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ringledger.functions.clock import to_instant, timestamp_ntz_literal
from ringledger.functions.text import read_number
from ringledger.loads.calls import from_stored_calls, store_calls
from ringledger.loads.tolls import assign_account, toll_account_map
from ringledger.loads.vintages import CALLS, VINTAGE_TABLES, publish_run_vintage
from ringledger.sources.feeds import Feeds, Source
from ringledger.storage.warehouse import Target, Warehouse

LOOKBACK_DAYS = 10
RUN_TIME = datetime(2023, 4, 1, 9)


def lookback_start(run_date: date, days: int) -> date:
    """Return the start date of the lookback window, which begins at midnight."""
    return run_date - timedelta(days=days)


def filter_connected_after(inbound_calls: DataFrame, start_date: date) -> DataFrame:
    """Keep calls strictly after midnight on ``start_date``, using predicate pushdown."""
    return inbound_calls.filter(col("connected") > timestamp_ntz_literal(start_date))


def clean_db_calls(inbound_calls: DataFrame, zone: str) -> DataFrame:
    """Parse the database rows. Duplicate calls with different ids are retained."""
    phone_columns = ("number_orig", "number_dial", "number_term")
    return inbound_calls.select(
        "id",
        to_instant(col("connected"), zone).alias("connected"),
        col("connected").cast("date").alias("call_date"),
        col("duration").alias("duration_seconds"),
        *[read_number(col(name)).alias(name) for name in phone_columns],
        "disconnect_code",
        "zip",
        "state",
        "created",
    )


def load_recent_db_calls(
    spark: SparkSession,
    source: Source,
    warehouse: Target = None,
    *,
    run_time: datetime = RUN_TIME,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Overwrite the call table with the database's calls in the lookback window.

    ``run_time`` is in local time and is published as the vintage. To read a SQL database,
    configure it as the feeds' ``inbound_calls`` input; only the lookback window is fetched.
    """
    feeds = Feeds.open(spark, source)
    warehouse = Warehouse.open(spark, warehouse)
    recent_calls = filter_connected_after(
        feeds.table("inbound_calls"), lookback_start(run_time.date(), days)
    )
    calls = assign_account(
        clean_db_calls(recent_calls, feeds.zone), toll_account_map(spark, feeds)
    )
    store_calls(warehouse, calls)
    publish_run_vintage(warehouse, VINTAGE_TABLES[CALLS], run_time)
    return from_stored_calls(warehouse.read(CALLS)).select(*calls.columns)
