"""Strict parsers for numbers, dates and times in string columns.

Each parser ignores surrounding spaces and returns null for input that does not match its format.
The format is validated before casting because Spark's casts accept more than the feeds allow, such
as signs, exponents and partial dates.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat_ws,
    create_map,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    trim,
    try_element_at,
    when,
)

_DIGITS = "[0-9]{1,18}"
_YEAR = "(?!0000)[0-9]{4}"
_DATE = f"(?:[0-9][0-9]?/[0-9][0-9]?/{_YEAR}|{_YEAR}-[0-9][0-9]-[0-9][0-9])"
_HOUR_24 = "(?:[01]?[0-9]|2[0-3])"
_HOUR_12 = "(?:0?[1-9]|1[0-2])"
_MINUTES_OR_SECONDS = "(?::[0-5][0-9])"
_TIME = f"(?:{_HOUR_24}{_MINUTES_OR_SECONDS}{{1,2}}|{_HOUR_12}{_MINUTES_OR_SECONDS}{{1,2}} [AP]M)"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *{pattern} *\z")


def read_number(text: Column) -> Column:
    """Parse 1 to 18 digits as a bigint, allowing the ``.0`` suffix that spreadsheets append."""
    digits = substring_index(text, ".", 1)
    return when(
        _matches_pattern(text, rf"{_DIGITS}(?:\.0)?"), digits.try_cast("bigint")
    )


def parse_digits(text: Column) -> Column:
    """Parse 1 to 18 digits as a bigint, rejecting any other character, including spaces."""
    return when(text.rlike(rf"\A{_DIGITS}\z"), text.try_cast("bigint"))


def extract_digits(text: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(text, "[^0-9]+", "")


def read_phone_digits(text: Column) -> Column:
    """Parse all digits of a formatted phone number, including country code and extension."""
    return parse_digits(extract_digits(text))


def read_national_number(text: Column) -> Column:
    """Parse a ten-digit North American phone number, with or without its country code."""
    return parse_digits(
        regexp_extract(extract_digits(text), r"\A1?([2-9][0-9]{9})\z", 1)
    )


def read_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` or ``M/d/yyyy``, returning null for invalid dates."""
    trimmed = trim(text)
    month_and_day = replace(substring_index(trimmed, "/", 2), lit("/"), lit("-"))
    year_first = concat_ws("-", substring_index(trimmed, "/", -1), month_and_day)
    iso = when(trimmed.contains("/"), year_first).otherwise(trimmed)
    return when(_matches_pattern(text, _DATE), iso.try_cast("date"))


def _time_to_seconds(text: Column) -> Column:
    """Convert an already validated ``H:mm`` or ``H:mm:ss`` string to seconds."""
    hours = substring_index(text, ":", 1).try_cast("bigint")
    hours_and_minutes = substring_index(text, ":", 2)
    minutes = substring_index(hours_and_minutes, ":", -1).try_cast("bigint")
    seconds = substring_index(text, ":", -1).try_cast("bigint")
    return (
        hours * 3600
        + minutes * 60
        + when(hours_and_minutes == text, 0).otherwise(seconds)
    )


def read_time(text: Column) -> Column:
    """Parse an ``H:mm:ss`` time of day as seconds since midnight."""
    return when(
        _matches_pattern(text, f"{_HOUR_24}{_MINUTES_OR_SECONDS}{{2}}"),
        _time_to_seconds(text),
    )


def read_duration(text: Column) -> Column:
    """Parse an ``H:mm:ss`` or ``H:mm`` duration, with up to 99 hours, as seconds."""
    return when(
        _matches_pattern(text, f"[0-9][0-9]?{_MINUTES_OR_SECONDS}{{1,2}}"),
        _time_to_seconds(text),
    )


def read_date_time(text: Column) -> Column:
    """Parse a date with an optional 24-hour or AM/PM time as a ``timestamp_ntz``.

    The time defaults to midnight. Formats may differ between rows.
    """
    stripped = btrim(text, lit(" APM"))
    iso = regexp_replace(stripped, r"\A([0-9]+)/([0-9]+)/([0-9]+)", "$3-$1-$2")
    # Convert to 24-hour time: subtract 12 hours for 12 AM and add 12 hours for 1 to 11 PM.
    half_day_offset = text.contains("PM").cast("int") - text.rlike("[ T]12:.*M").cast(
        "int"
    )
    timestamp = (
        iso.try_cast("timestamp_ntz") + expr("INTERVAL 12 HOURS") * half_day_offset
    )
    return when(_matches_pattern(text, f"{_DATE}(?:[ T]{_TIME})?"), timestamp)


def null_if_in(text: Column, null_tokens: Iterable[str]) -> Column:
    """Replace a source's missing-value placeholders with null."""
    return when(~text.isin(*null_tokens), text)


def remap(value: Column, mapping: Mapping) -> Column:
    """Look up values in a fixed mapping, returning null for unmapped values."""
    map_args = [lit(item) for pair in mapping.items() for item in pair]
    return try_element_at(create_map(*map_args), value)
