"""Maintain a persistent call table from short lookback extracts of the database."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from ringledger.functions.clock import timestamp_ntz_literal
from ringledger.loads.db_calls import (
    LOOKBACK_DAYS,
    clean_db_calls,
    filter_connected_after,
    lookback_start,
)
from ringledger.loads.tolls import assign_account, toll_account_map
from ringledger.loads.vintages import publish_run_vintage
from ringledger.sources.feeds import Feeds, Source
from ringledger.storage.keyed import KeyedTable
from ringledger.storage.scratch import materialize
from ringledger.storage.warehouse import Target, Warehouse

DB_CALLS = "db_calls"
DB_VINTAGE = "db_calls_vntge"
RUN_TIMES = (datetime(2023, 3, 18), datetime(2023, 3, 25), datetime(2023, 4, 1))
# Ids increase over time, so a lookback window only touches the latest few partitions.
_IDS_PER_PART = 10_000_000
_STORED_COLUMNS = (
    "id",
    "connected",
    "call_date",
    "duration_seconds",
    "number_orig",
    "number_dial",
)


def get_db_calls_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of calls extracted from the database so far, keyed by id."""
    return KeyedTable(warehouse.table(DB_CALLS), ["id"], f"id DIV {_IDS_PER_PART}")


def upsert_extract(
    feeds: Feeds, warehouse: Warehouse, run_time: datetime, days: int
) -> None:
    """Extract the lookback window as of local ``run_time``, upsert it and publish its vintage."""
    recent_calls = filter_connected_after(
        feeds.table("inbound_calls"), lookback_start(run_time.date(), days)
    )
    snapshot = recent_calls.filter(col("created") < timestamp_ntz_literal(run_time))
    calls = clean_db_calls(snapshot, feeds.zone).select(*_STORED_COLUMNS)
    # Materialize so that the database is queried once and all downstream steps see the same rows.
    extract = materialize(assign_account(calls, toll_account_map(feeds.spark, feeds)))

    target = get_db_calls_table(warehouse)
    run_date = lit(run_time.date())
    if target.table.exists():
        existing = target.rows_for(extract).select("id", "first_run")
        updates = extract.join(existing, "id", "left")
        updates = updates.withColumn("first_run", coalesce("first_run", run_date))
    else:
        updates = extract.withColumn("first_run", run_date)
    target.upsert(
        updates.withColumn("last_run", run_date), run_time=run_time.isoformat()
    )
    publish_run_vintage(warehouse, DB_VINTAGE, run_time)


def upsert_db_lookback(
    spark: SparkSession,
    source: Source,
    warehouse: Target = None,
    *,
    run_times: Sequence[datetime] = RUN_TIMES,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Upsert one lookback extract per run time, keyed by call id, and return the full table.

    Run times before the stored watermark are skipped, so older data never overwrites newer data.
    """
    feeds = Feeds.open(spark, source)
    warehouse = Warehouse.open(spark, warehouse)
    target = get_db_calls_table(warehouse)
    watermark = target.table.manifest().notes.get("run_time", "")
    for run_time in sorted(run_times):
        if run_time.isoformat() >= watermark:
            upsert_extract(feeds, warehouse, run_time, days)
    return target.read()
