"""Time-series operations that use time buckets to bound task size for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    explode,
    floor,
    lag,
    lit,
    pmod,
    unix_micros,
    when,
)

from ringledger.functions.clock import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    seconds_interval,
    ntz_to_epoch_seconds,
)
from ringledger.operators.columns import union_by_name


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    second_col: str,
    sum_cols: Sequence[str],
    max_cols: Sequence[str] = (),
) -> DataFrame:
    """Replace columns with their running sum or maximum per key, in time order.

    ``df`` must have one row per key and whole second, and is read twice. Each day is processed
    separately, starting from a carry-forward row with the totals of all earlier days. A window
    partition therefore holds at most one day's 86,400 input rows, or one row per day.
    """
    aggregates = {name: F.sum(name) for name in sum_cols} | {
        name: F.max(name) for name in max_cols
    }

    def accumulate_over(window: WindowSpec, frame_end: int) -> dict[str, Column]:
        window_frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return {
            name: aggregate.over(window_frame) for name, aggregate in aggregates.items()
        }

    with_day = df.withColumn("_day", floor(col(second_col) / SECONDS_PER_DAY))
    opening_totals = (
        with_day.groupBy(*keys, "_day")
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
        .withColumns(accumulate_over(Window.partitionBy(*keys).orderBy("_day"), -1))
        .dropna(how="all", subset=list(aggregates))
    )
    day_window = Window.partitionBy(*keys, "_day").orderBy(asc_nulls_first(second_col))
    totals = union_by_name(with_day, opening_totals).withColumns(
        accumulate_over(day_window, 0)
    )
    return totals.dropna(subset=second_col).drop("_day")


def session_slices(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: int,
    **measures: Column
) -> DataFrame:
    """Pre-aggregate events into time buckets and assign each bucket a session number.

    A session ends when more than ``gap_seconds`` pass between events. That cannot happen within a
    bucket one gap wide, so the sessionization window scans buckets rather than individual events.
    Returns the keys, ``session_no``, ``first_event``, ``last_event`` and the ``measures``.
    """
    gap_micros = gap_seconds * MICROS_PER_SECOND
    event_micros = unix_micros(time_col)
    buckets = events.groupBy(
        *keys, (event_micros - pmod(event_micros, lit(gap_micros))).alias("_slice")
    ).agg(
        F.min(time_col).alias("first_event"),
        F.max(time_col).alias("last_event"),
        *[measure.alias(name) for name, measure in measures.items()],
    )
    window = Window.partitionBy(*keys).orderBy("_slice")
    idle_micros = unix_micros("first_event") - unix_micros(
        lag("last_event").over(window)
    )
    return (
        buckets.withColumn("_opens", when(idle_micros <= gap_micros, 0).otherwise(1))
        .withColumn("session_no", F.sum("_opens").over(window))
        .drop("_slice", "_opens")
    )


def band_join(
    earlier: DataFrame,
    later: DataFrame,
    keys: Sequence[str],
    earlier_time_col: str,
    later_time_col: str,
    max_seconds: int,
) -> DataFrame:
    """Range join on ``keys`` where ``later`` follows ``earlier`` by 0 to ``max_seconds``, inclusive.

    Times are wall-clock timestamps. The time bucket is part of the join key, so a hot key is
    distributed across buckets and only rows in the same or adjacent buckets are compared. Both
    sides are reshuffled, which lets adaptive query execution split a skewed bucket.
    """
    later_bucket = _time_bucket(later_time_col, max_seconds)
    candidates = earlier.withColumn(
        "_slice", _time_bucket(earlier_time_col, max_seconds)
    ).join(
        later.withColumn("_slice", explode(array(later_bucket - 1, later_bucket))),
        [*keys, "_slice"],
    )
    in_range = _in_band(col(earlier_time_col), col(later_time_col), max_seconds)
    return candidates.filter(in_range).drop("_slice")


def flag_followed(
    earlier: DataFrame,
    later: DataFrame,
    keys: Sequence[str],
    earlier_time_col: str,
    later_time_col: str,
    max_seconds: int,
    flag_col: str,
) -> DataFrame:
    """Flag the ``earlier`` rows that :func:`band_join` would match, without generating pairs.

    If any later row is in range, so is the last one in the same bucket or the first one in the
    next, so ``later`` is aggregated to those two timestamps per key and bucket.
    """
    later_time = col(later_time_col)
    replicated = later.select(
        *keys, later_time, explode(array(lit(0), lit(1))).alias("_ahead")
    )
    target_bucket = (_time_bucket(later_time_col, max_seconds) - col("_ahead")).alias(
        "_slice"
    )
    boundary_times = replicated.groupBy(*keys, target_bucket).agg(
        F.max(when(col("_ahead") == 0, later_time)).alias("_last_in_slice"),
        F.min(when(col("_ahead") == 1, later_time)).alias("_first_in_next"),
    )
    start = col(earlier_time_col)
    in_same_bucket = _in_band(start, col("_last_in_slice"), max_seconds)
    in_next_bucket = _in_band(start, col("_first_in_next"), max_seconds)
    has_match = coalesce(in_same_bucket | in_next_bucket, lit(False))
    bucketed = earlier.withColumn("_slice", _time_bucket(earlier_time_col, max_seconds))
    return bucketed.join(boundary_times, [*keys, "_slice"], "left").select(
        *earlier.columns, has_match.alias(flag_col)
    )


def _time_bucket(time_col: str, bucket_seconds: int) -> Column:
    return floor(ntz_to_epoch_seconds(col(time_col)) / max(bucket_seconds, 1))


def _in_band(start: Column, timestamp: Column, max_seconds: int) -> Column:
    return timestamp.between(start, start + seconds_interval(lit(max_seconds)))
