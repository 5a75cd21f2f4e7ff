"""Conversions between instants (``timestamp``) and local timestamps (``timestamp_ntz``).

Spark's casts between the two types, and functions such as ``date_format`` and ``date_trunc``,
depend on the session time zone. These helpers do not, so results are the same in any session.
"""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    from_utc_timestamp,
    hour,
    lit,
    month,
    substring_index,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    trunc,
    unix_date,
    unix_micros,
    when,
    year,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_DST_SHIFT_MICROS = 3600 * MICROS_PER_SECOND


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal from a naive datetime, or from a date at midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def seconds_interval(seconds: Column) -> Column:
    """Convert whole seconds to a day-time interval."""
    return expr("INTERVAL 1 SECOND") * seconds


def at_time_of_day(day: Column, seconds: Column) -> Column:
    """Build a local timestamp from a date and seconds since midnight."""
    return day.cast("timestamp_ntz") + seconds_interval(seconds)


def ntz_to_epoch_micros(local_ts: Column) -> Column:
    """Convert a local timestamp to epoch microseconds, ignoring time zone and DST offsets."""
    return ((local_ts - expr(_EPOCH)).cast("decimal(18,6)") * MICROS_PER_SECOND).cast(
        "bigint"
    )


def ntz_to_epoch_seconds(local_ts: Column) -> Column:
    """Convert a local timestamp to epoch seconds, rounding down."""
    return floor((local_ts - expr(_EPOCH)).cast("decimal(18,6)")).cast("bigint")


def epoch_seconds_to_ntz(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a local timestamp. Inverse of :func:`ntz_to_epoch_seconds`."""
    return expr(_EPOCH) + seconds_interval(epoch_seconds)


def ntz_as_utc(local_ts: Column) -> Column:
    """Reinterpret a local timestamp as a UTC instant, as time zone conversions expect."""
    return timestamp_micros(ntz_to_epoch_micros(local_ts))


def make_utc_timestamp(day: Column, seconds: Column) -> Column:
    """Compute :func:`ntz_as_utc` for a date and time of day using only integer arithmetic."""
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY + seconds)


def classify_dst_transition(local_as_utc: Column, zone: str) -> Column:
    """Return ``skipped_time`` in a DST gap, ``repeated_time`` in an overlap, and null otherwise."""
    instant = to_utc_timestamp(local_as_utc, zone)
    hour_later = timestamp_micros(unix_micros(instant) + _DST_SHIFT_MICROS)
    is_gap = from_utc_timestamp(instant, zone) != local_as_utc
    is_overlap = from_utc_timestamp(hour_later, zone) == local_as_utc
    return when(is_gap, "skipped_time").when(is_overlap, "repeated_time")


def to_instant(local_ts: Column, zone: str) -> Column:
    """Convert a local timestamp to an instant, or null if it falls in a DST gap or overlap."""
    local_as_utc = ntz_as_utc(local_ts)
    return when(
        classify_dst_transition(local_as_utc, zone).isNull(),
        to_utc_timestamp(local_as_utc, zone),
    )


def to_local_timestamp(instant: Column, zone: str) -> Column:
    """Convert an instant to a local timestamp in ``zone``."""
    micros = unix_micros(from_utc_timestamp(instant, zone))
    return expr(_EPOCH) + expr("INTERVAL 1 MICROSECOND") * micros


def local_date(instant: Column, zone: str) -> Column:
    """Return the local date of an instant in ``zone``."""
    return to_local_timestamp(instant, zone).cast("date")


def format_to_second(local_ts: Column) -> Column:
    """Format a local timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring_index(local_ts.cast("string"), ".", 1)


def format_time_of_day(local_ts: Column) -> Column:
    """Format a local timestamp as ``HH:mm:ss``."""
    return substring_index(format_to_second(local_ts), " ", -1)


def truncate_to_hour(local_ts: Column) -> Column:
    """Truncate a local timestamp to the hour."""
    return at_time_of_day(local_ts.cast("date"), hour(local_ts) * 3600)


def truncate_to_month(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def is_in_dates(date_column: str, dates: Iterable[date]) -> Column:
    """Build an ``IN`` predicate over ``dates`` that supports Parquet row group pruning."""
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return (
        expr(f"`{date_column}` IN ({date_literals})") if date_literals else lit(False)
    )
