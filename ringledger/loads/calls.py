"""Load the phone carrier's report lines into the call table.

Every line has exactly one of four outcomes: skipped (headers, footers, empty reports),
rejected (invalid, and quarantined with a reason), dropped as a duplicate, or loaded as a call.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    isnotnull,
    struct,
    to_utc_timestamp,
    when,
    xxhash64,
)

from ringledger.functions.clock import (
    classify_dst_transition,
    make_utc_timestamp,
    seconds_interval,
)
from ringledger.functions.text import read_date, read_duration, read_number, read_time
from ringledger.loads.tolls import assign_account, toll_account_map
from ringledger.loads.vintages import CALLS, publish_file_vintage
from ringledger.operators.columns import conform_to_schema, with_columns_no_pushdown
from ringledger.operators.dedup import keep_first
from ringledger.operators.joins import lookup_join
from ringledger.session import run_concurrently
from ringledger.sources.feeds import Feeds, Source
from ringledger.storage.loaded_files import LoadedFiles
from ringledger.storage.scratch import materialize, materialized
from ringledger.storage.warehouse import Target, Warehouse

QUARANTINE = "rejected_calls"
LOADED_REPORTS = "merged_carrier_files"

# Report layout: the first-line notice of an empty report, the number of header lines, and the
# date field values that identify footers and blank lines.
NO_RECORDS_NOTICE = "No records found for report"
PREAMBLE_LINES = 3
FOOTER_DATES = ("TOTAL", "", " ")

DST_REJECT_REASONS = ("skipped_time", "repeated_time")
LINE_KEY = ("file_path", "line_no")
# Deduplication key: the raw date and time strings and the parsed phone numbers.
CALL_KEY = ("connected_date", "connected_time", "number_orig", "number_dial")
# Non-key columns that can differ between duplicates of a call.
CALL_DETAILS = ("dispo_code", "duration_seconds", "number_term", "state")
CALL_COLUMNS = (
    *LINE_KEY,
    "connected",
    "call_date",
    "number_orig",
    "number_dial",
    "number_term",
    "duration_seconds",
    "dispo_code",
    "state",
    "acct_af",
)
# All ingestion paths share this schema, with nulls for missing columns. The raw date and time
# strings are also stored, because they are part of the key for later merges.
_STORED_SCHEMA = """
    file_path string, line_no bigint, connected timestamp, call_date date, number_orig bigint,
    number_dial bigint, number_term bigint, duration interval day to second, dispo_code bigint,
    state string, acct_af bigint, first_batch date, connected_date string, connected_time string,
    id bigint, disconnect_code string, zip string, created timestamp_ntz"""
_NUMBERS = ("number_orig", "number_dial", "number_term")
_LINES_PER_CHUNK = 1_000


def report_chunk_id() -> Column:
    """Return an id that splits reports into chunks of consecutive lines, which compress well."""
    return xxhash64("file_path", floor(col("line_no") / _LINES_PER_CHUNK))


def is_no_records_notice() -> Column:
    """Check whether a line marks its report as empty, regardless of the file's other contents."""
    return (col("line_no") == 1) & col("first_cell").contains(NO_RECORDS_NOTICE)


def summarize_report_files(raw_lines: DataFrame) -> DataFrame:
    """Return one row per report with its ``no_records`` flag and ``total_lines`` count."""
    return raw_lines.groupBy("file_path").agg(
        (count_if(is_no_records_notice()) > 0).alias("no_records"),
        count("*").alias("total_lines"),
    )


def filter_call_lines(
    raw_lines: DataFrame, file_summary: DataFrame | None = None
) -> DataFrame:
    """Drop headers, footers, blank lines and empty reports. The input must contain whole files.

    Pass the result of :func:`summarize_report_files` as ``file_summary`` to avoid an extra scan.
    """
    empty_reports = (
        raw_lines.filter(is_no_records_notice())
        if file_summary is None
        else file_summary.filter("no_records")
    )
    is_data_line = (col("line_no") > PREAMBLE_LINES) & ~col("connected_date").isin(
        *FOOTER_DATES
    )
    return lookup_join(
        raw_lines.filter(is_data_line),
        empty_reports.select("file_path"),
        ["file_path"],
        "left_anti",
    )


def parse_lines(
    raw_lines: DataFrame, zone: str, file_summary: DataFrame | None = None
) -> DataFrame:
    """Parse and validate the call lines.

    ``reason`` is null for valid lines, and ``raw`` holds the validated fields' original values.
    A line rejected only for a DST transition still gets a timestamp: the earlier one for an
    ambiguous time, and an hour later for a nonexistent one.
    """
    lines = filter_call_lines(raw_lines, file_summary).withColumn(
        "raw", struct("connected_date", "connected_time", *_NUMBERS)
    )
    parsed_lines = with_columns_no_pushdown(
        lines,
        call_date=read_date(col("connected_date")),
        time_of_day=read_time(col("connected_time")),
        **{name: read_number(col(name)) for name in _NUMBERS},
    )
    wall_clock_time = make_utc_timestamp(col("call_date"), col("time_of_day"))
    required_fields = {"date": "call_date", "time": "time_of_day"} | {
        name: name for name in _NUMBERS
    }
    parse_errors = [
        when(col(column).isNull(), f"bad_{field}")
        for field, column in required_fields.items()
    ]
    derived_columns = {
        "connected": to_utc_timestamp(wall_clock_time, zone),
        "duration_seconds": read_duration(col("duration")),
        "dispo_code": read_number(col("dispo_code")),
        "reason": coalesce(
            *parse_errors, classify_dst_transition(wall_clock_time, zone)
        ),
    }
    columns_to_drop = ("first_cell", "route", "duration", "line_kind", "time_of_day")
    return parsed_lines.withColumns(derived_columns).drop(*columns_to_drop)


def filter_valid_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines that passed validation, including duplicates."""
    return parsed_lines.filter(col("reason").isNull()).drop("reason", "raw")


def filter_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the invalid lines with their first rejection reason and raw values."""
    return parsed_lines.filter(col("reason").isNotNull()).select(
        *LINE_KEY, "reason", "raw.*"
    )


def deduplicate_call_lines(lines: DataFrame, **aggregates: Column) -> DataFrame:
    """Keep the first line per call, ordered by file and line number, and add any ``aggregates``."""
    # The timestamp and date are determined by the call key. Grouping by them too lets filters on
    # them be pushed below the shuffle, and leaves each output file sorted by time.
    return keep_first(
        lines, ["connected", "call_date", *CALL_KEY], LINE_KEY, **aggregates
    )


def calls_from_lines(
    parsed_lines: DataFrame, toll_map: DataFrame, columns: Sequence[str] = CALL_COLUMNS
) -> DataFrame:
    """Build the given call table columns from parsed lines.

    Accounts come from the toll map, because the account in a file name can be out of date.
    """
    # The optimizer cannot prune fields inside the deduplicated row, so drop unused columns first.
    lines = filter_valid_lines(parsed_lines).drop(
        *[name for name in CALL_DETAILS if name not in columns]
    )
    return assign_account(deduplicate_call_lines(lines), toll_map).select(*columns)


def parse_carrier_reports(feeds: Feeds) -> DataFrame:
    """Parse the lines of all carrier reports in the feeds."""
    return parse_lines(feeds.table("carrier_rows"), feeds.zone)


def clean_calls(feeds: Feeds, columns: Sequence[str] = CALL_COLUMNS) -> DataFrame:
    """Compute the given call table columns from the feeds without writing anything."""
    return calls_from_lines(
        parse_carrier_reports(feeds), toll_account_map(feeds.spark, feeds), columns
    )


def materialize_parsed_lines(
    raw_lines: DataFrame, zone: str, file_summary: DataFrame
) -> AbstractContextManager[DataFrame]:
    """Materialize :func:`parse_lines` for a ``with`` block. Only rejected lines keep ``raw``."""
    parsed_lines = parse_lines(raw_lines, zone, file_summary)
    return materialized(
        parsed_lines.withColumn("raw", when(isnotnull("reason"), col("raw")))
    )


def to_stored_calls(calls: DataFrame) -> DataFrame:
    """Conform calls from any source to the storage schema, with the duration as an interval."""
    with_duration = calls.withColumn(
        "duration", seconds_interval(col("duration_seconds"))
    )
    return conform_to_schema(with_duration, _STORED_SCHEMA, pad=True)


def from_stored_calls(stored_calls: DataFrame) -> DataFrame:
    """Convert the stored ``duration`` interval back to ``duration_seconds``."""
    with_duration = stored_calls.withColumn("duration", col("duration").cast("bigint"))
    return with_duration.withColumnRenamed("duration", "duration_seconds")


def store_calls(warehouse: Warehouse, calls: DataFrame, **notes) -> None:
    """Overwrite the call table, partitioned by month."""
    warehouse.table(CALLS).replace(
        to_stored_calls(calls), by_month="call_date", **notes
    )


def loaded_reports(warehouse: Warehouse) -> LoadedFiles:
    """Return the tracker of reports already loaded into the call table."""
    return LoadedFiles(warehouse.table(CALLS), warehouse.table(LOADED_REPORTS))


def store_reports(
    warehouse: Warehouse, raw_lines: DataFrame, feeds: Feeds
) -> DataFrame:
    """Overwrite the call and quarantine tables from report lines, and return the stored calls.

    The input is scanned twice: once for the file summary (three columns) and once for parsing.
    """
    file_summary = materialize(summarize_report_files(raw_lines))
    toll_map = toll_account_map(feeds.spark, feeds)
    with (
        materialize_parsed_lines(raw_lines, feeds.zone, file_summary) as parsed_lines,
        loaded_reports(warehouse).replacing(file_summary) as metadata,
    ):
        calls = assign_account(
            deduplicate_call_lines(filter_valid_lines(parsed_lines)), toll_map
        )
        run_concurrently(
            feeds.spark,
            lambda: store_calls(warehouse, calls, **metadata),
            lambda: warehouse.table(QUARANTINE).replace(
                filter_rejected_lines(parsed_lines)
            ),
        )
    return from_stored_calls(warehouse.read(CALLS)).select(*CALL_COLUMNS)


def load_calls(
    spark: SparkSession, source: Source, warehouse: Target = None
) -> DataFrame:
    """Load carrier reports into the call table, quarantine rejects and publish the vintage."""
    feeds = Feeds.open(spark, source)
    warehouse = Warehouse.open(spark, warehouse)
    file_listing = feeds.table("lake_files")
    calls = store_reports(warehouse, feeds.table("carrier_rows"), feeds)
    publish_file_vintage(warehouse, CALLS, file_listing, feeds.zone)
    return calls


def rejected_calls(
    spark: SparkSession, source: Source, warehouse: Target = None
) -> DataFrame:
    """Quarantine every invalid carrier line with its rejection reason."""
    rejected_lines = filter_rejected_lines(
        parse_carrier_reports(Feeds.open(spark, source))
    )
    return Warehouse.open(spark, warehouse).store(QUARANTINE, rejected_lines)


def recover_clock_change_calls(spark: SparkSession, source: Source) -> DataFrame:
    """Recover calls rejected only because DST makes their local time nonexistent or ambiguous."""
    feeds = Feeds.open(spark, source)
    lines = (
        parse_carrier_reports(feeds)
        .filter(col("reason").isin(*DST_REJECT_REASONS))
        .drop("raw")
    )
    calls = assign_account(
        deduplicate_call_lines(lines), toll_account_map(spark, feeds)
    )
    return calls.select(*CALL_COLUMNS, "reason")
