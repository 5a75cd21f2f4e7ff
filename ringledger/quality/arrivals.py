"""Freshness, completeness and arrival latency checks for the daily reports."""

from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    dayofweek,
    desc,
    lead,
    lit,
    row_number,
    sqrt,
    when,
)

from ringledger.config import AS_OF
from ringledger.functions.clock import format_to_second, local_date, to_local_timestamp
from ringledger.loads.calls import (
    deduplicate_call_lines,
    parse_lines,
    filter_valid_lines,
)
from ringledger.loads.tables import Tables, TableSource
from ringledger.loads.tolls import assign_account, toll_account_map
from ringledger.loads.vintages import discover_feed_files
from ringledger.operators.joins import lookup_join
from ringledger.sources.feeds import Feeds, Source
from ringledger.traffic.volume import daily_calls

FRESHNESS_THRESHOLD_HOURS = 16
LATEST_FILE_COUNT = 5


def _in_zone(dt: datetime, zone: str) -> datetime:
    """Convert a datetime to ``zone``. Naive datetimes are assumed to be in that zone already."""
    tz = ZoneInfo(zone)
    return dt.astimezone(tz) if dt.tzinfo else dt.replace(tzinfo=tz)


def freshness_report(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    newest: int = LATEST_FILE_COUNT,
    fresh_hours: int = FRESHNESS_THRESHOLD_HOURS,
) -> DataFrame:
    """List each feed's latest files and flag those less than ``fresh_hours`` hours old."""
    feeds = Feeds.open(spark, source)
    freshness_cutoff = _in_zone(as_of, feeds.zone).astimezone(UTC) - timedelta(
        hours=fresh_hours
    )
    # Spark applies the rank limit before the shuffle, so each task shuffles only its latest files.
    recency_window = Window.partitionBy("feed").orderBy(desc("modified"), "file_path")
    return (
        discover_feed_files(spark, feeds)
        .withColumn("recency", row_number().over(recency_window))
        .filter(col("recency") <= newest)
        .select(
            "feed",
            "recency",
            "file_path",
            "file_name",
            format_to_second(to_local_timestamp(col("modified"), feeds.zone)).alias(
                "vintage"
            ),
            (col("modified") > lit(freshness_cutoff)).alias("is_fresh"),
        )
    )


def find_arrival_gaps(arrivals: DataFrame, last_day: date) -> DataFrame:
    """Find missing date ranges per ``feed`` and ``acct``, from first arrival to ``last_day``."""
    end_date = lit(last_day)
    arrival_days = arrivals.filter(col("day") <= end_date).distinct()
    next_arrival = lead("day").over(Window.partitionBy("feed", "acct").orderBy("day"))
    gaps = arrival_days.select(
        "feed",
        "acct",
        date_add("day", 1).alias("gap_start"),
        coalesce(date_sub(next_arrival, 1), end_date).alias("gap_end"),
    )
    return gaps.filter(col("gap_start") <= col("gap_end")).withColumns(
        {
            "gap_days": datediff("gap_end", "gap_start") + 1,
            "is_open": col("gap_end") == end_date,
        }
    )


def feed_gaps(
    spark: SparkSession, source: Source, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find the date ranges in which an account's daily report did not arrive."""
    feeds = Feeds.open(spark, source)
    files = discover_feed_files(spark, feeds).dropna(subset="acct")
    arrivals = files.select(
        "feed", "acct", local_date(col("modified"), feeds.zone).alias("day")
    )
    return find_arrival_gaps(arrivals, _in_zone(as_of, feeds.zone).date())


def late_call_arrivals(spark: SparkSession, source: Source) -> DataFrame:
    """Count calls by account and by days of lag until they first appear in a report.

    ``share_arrived`` is cumulative, so it can be used to set a lookback window or billing deadline.
    """
    feeds = Feeds.open(spark, source)
    arrival_date = local_date(col("modified"), feeds.zone).alias("arrived")
    file_arrivals = feeds.table("lake_files").select("file_path", arrival_date)
    dated_rows = lookup_join(
        feeds.table("carrier_rows"), file_arrivals, ["file_path"], "inner"
    )
    calls = deduplicate_call_lines(
        filter_valid_lines(parse_lines(dated_rows, feeds.zone)),
        arrived=F.min("arrived"),
    )
    lag_counts = (
        assign_account(calls, toll_account_map(spark, feeds))
        .groupBy("acct_af", datediff("arrived", "call_date").alias("lag_days"))
        .agg(count("*").alias("call_count"))
    )
    window = Window.partitionBy("acct_af")
    running_total = F.sum("call_count").over(window.orderBy("lag_days"))
    return lag_counts.withColumn(
        "share_arrived", running_total / F.sum("call_count").over(window)
    )


def short_report_days(
    spark: SparkSession,
    source: TableSource,
    *,
    weeks: int = 4,
    deviations: float = 3.0,
    through: date | None = None,
) -> DataFrame:
    """Find days when an account's call volume is far below its rolling average for that weekday.

    A report can arrive on time and still be truncated. A day is flagged when its count is more than
    ``deviations`` Poisson standard deviations below the mean of the preceding ``weeks`` weeks.
    ``through`` defaults to the feed's last day, so accounts that stopped reporting are detected.
    """
    calls = Tables.open(spark, source).calls("acct_af", "call_date")
    weekday_window = Window.partitionBy("acct_af", dayofweek("call_date")).orderBy(
        "call_date"
    )
    lookback = weekday_window.rowsBetween(-weeks, -1)
    baseline = when(
        count("*").over(lookback) == weeks, avg("call_count").over(lookback)
    )
    daily_counts = daily_calls(calls, through=through).withColumn(
        "usual_calls", baseline
    )
    shortfall = col("usual_calls") - col("call_count")
    return daily_counts.filter(shortfall > deviations * sqrt("usual_calls"))
