"""Match leads to their originating calls when the two feeds arrive independently.

A stream-stream join would have to drop late rows or keep unbounded state. Instead, both sides are
stored in month partitions, and each batch is joined only to the other side's rows for nearby dates.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ringledger.billing.deliveries import extract_message_deliveries
from ringledger.config import MESSAGE_DELAY_SECONDS
from ringledger.functions.clock import SECONDS_PER_DAY
from ringledger.loads.calls import parse_lines, filter_valid_lines
from ringledger.loads.messages import MESSAGE_ROW_KEY, clean_messages
from ringledger.loads.tolls import assign_account, toll_account_map
from ringledger.operators.columns import union_by_name
from ringledger.operators.joins import filter_new_keys
from ringledger.operators.timeline import band_join
from ringledger.sources.feeds import Feeds, Source
from ringledger.storage.scratch import materialized
from ringledger.storage.warehouse import Target, Warehouse, collect_distinct_dates
from ringledger.streaming.runner import Landing, MicroBatch, run_stream
from ringledger.traffic.outcomes import CALLER_KEY, with_caller_key

MATCHES = "call_message_matches"
SEEN_EVENTS = "call_message_events"

# An event is a call, which has a toll number, or a lead, which has a workbook row.
_EVENT_KEY = (*CALLER_KEY, "moment", "number_dial", *MESSAGE_ROW_KEY)


def _build_events(report_rows: DataFrame, leads: DataFrame, feeds: Feeds) -> DataFrame:
    """Union calls and leads into one schema, dropping duplicates and rows with no account."""
    lines = filter_valid_lines(parse_lines(report_rows, feeds.zone))
    calls = with_caller_key(
        assign_account(lines, toll_account_map(feeds.spark, feeds)), feeds.zone
    )
    events = union_by_name(
        calls.select(*CALLER_KEY, col("call_time").alias("moment"), "number_dial"),
        leads.withColumnRenamed("processed", "moment"),
    )
    dated_events = events.dropna(subset="af_acct").withColumn(
        "day", col("moment").cast("date")
    )
    return dated_events.distinct()


def _match_events(
    call_events: DataFrame, lead_events: DataFrame, max_seconds: int
) -> DataFrame:
    calls = call_events.dropna(subset="number_dial").select(
        *CALLER_KEY, col("moment").alias("call_time"), "number_dial"
    )
    leads = lead_events.dropna(subset="row_no").select(
        *CALLER_KEY,
        col("moment").alias("message_time"),
        *MESSAGE_ROW_KEY,
        "practice_id",
    )
    return band_join(
        calls, leads, CALLER_KEY, "call_time", "message_time", max_seconds
    ).select(
        *MESSAGE_ROW_KEY,
        "call_time",
        "number_dial",
        col("af_acct").alias("acct"),
        "callerid",
        "practice_id",
        "message_time",
    )


def _candidate_dates(events: DataFrame, max_seconds: int) -> list[date]:
    """Return the dates that could contain a duplicate of, or a match for, any of these events."""
    margin_days = max_seconds // SECONDS_PER_DAY + 1
    ordinals = {
        day.toordinal() + offset
        for day in collect_distinct_dates(events, "day")
        for offset in range(-margin_days, margin_days + 1)
    }
    return [
        date.fromordinal(day) for day in ordinals if 1 <= day <= date.max.toordinal()
    ]


def stream_call_message_match(
    spark: SparkSession,
    source: Source,
    landing: Landing,
    warehouse: Target = None,
    *,
    max_seconds: int = MESSAGE_DELAY_SECONDS,
) -> DataFrame:
    """Match each answering-service lead to the calls that began up to ``max_seconds`` before it.

    Each match is written once, by the first batch in which both the call and lead are available.
    """
    feeds = Feeds.open(spark, source)
    warehouse = Warehouse.open(spark, warehouse)
    matches_table = warehouse.table(MATCHES)
    events_table = warehouse.table(SEEN_EVENTS)
    reports = landing.stream(spark, "carrier_rows")
    messages = clean_messages(landing.stream(spark, "message_rows"))
    leads = extract_message_deliveries(messages, keep=MESSAGE_ROW_KEY).select(
        *CALLER_KEY, "processed", *MESSAGE_ROW_KEY, "practice_id"
    )

    def write_batch(batch: MicroBatch) -> None:
        report_rows = batch.rows.dropna(subset="line_no").select(*reports.columns)
        lead_rows = batch.rows.dropna(subset="row_no").select(*leads.columns)
        with materialized(_build_events(report_rows, lead_rows, feeds)) as incoming:
            existing = events_table.read_days(
                "day", _candidate_dates(incoming, max_seconds), like=incoming
            )
            with materialized(
                filter_new_keys(incoming, existing, _EVENT_KEY)
            ) as new_events:
                matches = _match_events(
                    new_events, existing.union(new_events), max_seconds
                ).union(_match_events(existing, new_events, max_seconds))
                # Write matches first: a replay would treat already stored events as duplicates.
                batch.append(matches_table, matches)
                batch.append(events_table, new_events, by_month="day")

    run_stream(union_by_name(reports, leads), MATCHES, landing, warehouse, write_batch)
    return matches_table.read()
