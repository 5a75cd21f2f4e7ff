"""Streaming call jobs: the call table from reports, and hourly aggregates from the database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ringledger.functions.clock import truncate_to_hour
from ringledger.functions.text import read_number
from ringledger.loads.calls import (
    CALL_KEY,
    deduplicate_call_lines,
    parse_lines,
    filter_rejected_lines,
    filter_valid_lines,
)
from ringledger.loads.tolls import assign_account, toll_account_map
from ringledger.operators.columns import sum_or_zero
from ringledger.operators.joins import filter_new_keys
from ringledger.session import run_concurrently
from ringledger.sources.feeds import Feeds, Source
from ringledger.storage.keyed import KeyedTable
from ringledger.storage.scratch import materialized
from ringledger.storage.warehouse import Target, Warehouse, collect_distinct_dates
from ringledger.streaming.runner import Landing, MicroBatch, run_stream

STREAMED_CALLS = "streamed_calls"
QUARANTINE = "rejected_streamed_calls"
HOURLY_CALLS = "hourly_calls"

_MONTH_OF_HOUR = "year(hour_start) * 100 + month(hour_start)"
_STREAMED_COLUMNS = (
    *CALL_KEY,
    "connected",
    "call_date",
    "acct_af",
    "number_term",
    "duration_seconds",
    "dispo_code",
    "state",
)


def stream_calls(
    spark: SparkSession, source: Source, landing: Landing, warehouse: Target = None
) -> DataFrame:
    """Load calls as reports land, deduplicating them however late a duplicate arrives."""
    feeds = Feeds.open(spark, source)
    warehouse = Warehouse.open(spark, warehouse)
    table = warehouse.table(STREAMED_CALLS)
    quarantine = warehouse.table(QUARANTINE)

    def append_new_calls(batch: MicroBatch, lines: DataFrame) -> None:
        calls = assign_account(
            deduplicate_call_lines(lines), toll_account_map(spark, feeds)
        )
        with materialized(calls.select(*_STREAMED_COLUMNS)) as incoming:
            existing = table.read_days(
                "call_date",
                collect_distinct_dates(incoming, "call_date"),
                like=incoming,
            )
            batch.append(
                table, filter_new_keys(incoming, existing, CALL_KEY), "call_date"
            )

    def write_batch(batch: MicroBatch) -> None:
        parsed = parse_lines(batch.rows, feeds.zone)
        run_concurrently(
            spark,
            lambda: append_new_calls(batch, filter_valid_lines(parsed)),
            lambda: batch.append(quarantine, filter_rejected_lines(parsed)),
        )

    run_stream(
        landing.stream(spark, "carrier_rows"),
        STREAMED_CALLS,
        landing,
        warehouse,
        write_batch,
    )
    return table.read()


def aggregate_hourly_calls(inbound: DataFrame, toll_map: DataFrame) -> DataFrame:
    """Aggregate call count and talk time per account and wall-clock hour."""
    calls = inbound.dropna(subset="connected").withColumn(
        "number_dial", read_number(col("number_dial"))
    )
    return (
        assign_account(calls, toll_map)
        .groupBy("acct_af", truncate_to_hour(col("connected")).alias("hour_start"))
        .agg(
            count("*").alias("call_count"),
            sum_or_zero("duration").alias("total_seconds"),
            F.max("created").alias("last_created"),
        )
    )


def stream_hourly_calls(
    spark: SparkSession, source: Source, landing: Landing, warehouse: Target = None
) -> DataFrame:
    """Monitor each account's calls per hour, so that a stalled feed or a spike shows immediately.

    Running aggregates are held in Spark state: one row per account and hour, regardless of volume.
    """
    warehouse = Warehouse.open(spark, warehouse)
    table = KeyedTable(
        warehouse.table(HOURLY_CALLS), ["acct_af", "hour_start"], _MONTH_OF_HOUR
    )
    inbound = landing.stream(spark, "inbound_calls")
    hourly_totals = aggregate_hourly_calls(inbound, toll_account_map(spark, source))

    def write_batch(batch: MicroBatch) -> None:
        # Write replayed batches too: upserting totals is idempotent, and Spark only updates its
        # state when the batch is consumed.
        table.upsert(batch.rows)

    run_stream(hourly_totals, HOURLY_CALLS, landing, warehouse, write_batch, "update")
    return table.read()
