"""Call volume, peak concurrency and redial session metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    grouping_id,
    inline,
    isnull,
    lag,
    lit,
    map_from_entries,
    max_by,
    sequence,
    size,
    struct,
    timestamp_seconds,
    try_divide,
    try_element_at,
    unix_seconds,
    when,
)

from ringledger.functions.arrays import merge_distinct_arrays
from ringledger.functions.clock import truncate_to_month
from ringledger.loads.tables import Tables, TableSource
from ringledger.operators.columns import move_to_front, sum_or_zero
from ringledger.operators.timeline import running_totals, session_slices
from ringledger.storage.scratch import materialize

REDIAL_GAP_SECONDS = 1800


def daily_calls(
    calls: DataFrame, since: date | None = None, through: date | None = None
) -> DataFrame:
    """Return ``call_count`` per account and day, filling days without calls with zero.

    By default the range runs from each account's first call to the latest call date overall.
    """
    if since:
        calls = calls.filter(col("call_date") >= since)
    if through:
        calls = calls.filter(col("call_date") <= through)
    counts = materialize(calls.groupBy("acct_af", "call_date").count())
    start_date = lit(since) if since else F.min("call_date")
    end_date = lit(through or counts.agg(F.max("call_date")).first()[0]).cast("date")
    counts_by_date = map_from_entries(collect_list(struct("call_date", "count")))
    accounts = (
        counts.dropna(subset="acct_af")
        .groupBy("acct_af")
        .agg(
            counts_by_date.alias("counts"), sequence(start_date, end_date).alias("days")
        )
    )
    date_spine = accounts.withColumn("call_date", explode("days"))
    call_count = coalesce(try_element_at("counts", "call_date"), lit(0))
    return date_spine.select("acct_af", "call_date", call_count.alias("call_count"))


def roll_up_calls(calls: DataFrame, dimensions: list[str]) -> DataFrame:
    """Aggregate call count, distinct callers and duration for every prefix of ``dimensions``.

    A rollup with a distinct count shuffles each caller once per level. Instead, one window pass
    tags each of a caller's groups with the coarsest level at which it is that caller's first
    occurrence, which makes the distinct counts additive.
    """
    sum_exprs = [
        F.sum(name).alias(name) for name in ("calls", "seconds", "timed_calls")
    ]
    caller_totals = calls.groupBy("number_orig", *dimensions).agg(
        count("*").alias("calls"),
        F.sum("duration_seconds").alias("seconds"),
        count("duration_seconds").alias("timed_calls"),
    )
    previous_group = lag(struct(*dimensions)).over(
        Window.partitionBy("number_orig").orderBy(*dimensions)
    )
    first_level = when(isnull("previous"), 0)
    for level, name in enumerate(dimensions, 1):
        first_level = first_level.when(
            ~col(name).eqNullSafe(col("previous")[name]), level
        )
    group_totals = (
        caller_totals.withColumn("previous", previous_group)
        .groupBy(*dimensions, first_level.alias("new_from"))
        .agg(count("*").alias("callers"), *sum_exprs)
    )
    level = len(dimensions) - bit_count(grouping_id())
    callers_by_level = [
        F.sum(when(col("new_from") <= depth, col("callers")))
        for depth in range(len(dimensions) + 1)
    ]
    metrics = {
        "call_count": F.sum("calls"),
        "caller_count": get(array(*callers_by_level), level),
        "total_seconds": sum_or_zero("seconds"),
        "mean_seconds": try_divide(F.sum("seconds"), F.sum("timed_calls")),
    }
    rollup = group_totals.rollup(*dimensions).agg(
        level.alias("detail_level"),
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    return rollup.select("detail_level", *dimensions, *metrics)


def call_volume_rollup(spark: SparkSession, source: TableSource) -> DataFrame:
    """Roll up call count, exact distinct callers and duration by account, month and state.

    ``detail_level`` counts the grouped dimensions, distinguishing subtotals from null values.
    """
    calls = Tables.open(spark, source).calls(
        "acct_af", "call_date", "state", "number_orig", "duration_seconds"
    )
    calls_with_month = calls.withColumn("call_month", truncate_to_month("call_date"))
    return roll_up_calls(calls_with_month, ["acct_af", "call_month", "state"])


def daily_peak_concurrency(calls: DataFrame) -> DataFrame:
    """Compute daily peak concurrency per account with a sweep line over call starts and ends."""
    start = unix_seconds("connected")
    end = start + col("duration_seconds")
    start_event = struct(start.alias("second"), lit(1).alias("change"))
    end_event = struct(end.alias("second"), lit(-1).alias("change"))
    events = calls.filter(
        col("acct_af").isNotNull() & (col("duration_seconds") > 0)
    ).select("acct_af", "call_date", inline(array(start_event, end_event)))
    deltas = events.groupBy("acct_af", "second").agg(
        F.sum("change").alias("open_calls"),
        F.max(when(col("change") > 0, col("call_date"))).alias("call_date"),
    )
    concurrency = running_totals(
        materialize(deltas), ["acct_af"], "second", ["open_calls"]
    )
    busiest_then_earliest = struct("open_calls", -col("second"))
    return (
        concurrency.dropna(subset="call_date")
        .groupBy("acct_af", "call_date")
        .agg(
            F.max("open_calls").alias("peak_calls"),
            timestamp_seconds(max_by("second", busiest_then_earliest)).alias("peak_at"),
        )
    )


def peak_concurrent_calls(spark: SparkSession, source: TableSource) -> DataFrame:
    """Report each account's peak concurrent calls per day, for line capacity planning."""
    tables = Tables.open(spark, source)
    return daily_peak_concurrency(
        tables.calls("acct_af", "call_date", "connected", "duration_seconds")
    )


def sessionize_redials(calls: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessionize calls by caller and account, returning one row per session.

    Consecutive calls share a session if they start at most ``gap_seconds`` apart.
    """
    caller_key = ["number_orig", "acct_af"]
    slices = session_slices(
        calls,
        caller_key,
        "connected",
        gap_seconds,
        calls=count("*"),
        seconds=F.sum("duration_seconds"),
        tolls=collect_set("number_dial"),
    )
    sessions = slices.groupBy(*caller_key, "session_no").agg(
        F.min("first_event").alias("session_start"),
        F.max("last_event").alias("last_call"),
        F.sum("calls").alias("call_count"),
        size(merge_distinct_arrays("tolls")).cast("bigint").alias("toll_count"),
        sum_or_zero("seconds").alias("total_seconds"),
    )
    return move_to_front(sessions.drop("session_no"), "acct_af")


def redial_sessions(
    spark: SparkSession, source: TableSource, *, gap_seconds: int = REDIAL_GAP_SECONDS
) -> DataFrame:
    """Group each caller's rapid redials into sessions, one per contact attempt."""
    calls = Tables.open(spark, source).calls(
        "acct_af", "number_orig", "number_dial", "connected", "duration_seconds"
    )
    return sessionize_redials(calls, gap_seconds)
