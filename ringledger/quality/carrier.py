"""Audit the call load for dropped lines, account mapping errors and missing calls."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from ringledger.functions.clock import (
    SECONDS_PER_DAY,
    seconds_interval,
    to_instant,
    to_local_timestamp,
    timestamp_ntz_literal,
)
from ringledger.functions.filenames import report_account
from ringledger.loads.calls import (
    CALL_DETAILS,
    CALL_KEY,
    LINE_KEY,
    parse_carrier_reports,
    parse_lines,
    report_chunk_id,
    summarize_report_files,
    filter_valid_lines,
)
from ringledger.loads.db_calls import (
    LOOKBACK_DAYS,
    RUN_TIME,
    clean_db_calls,
    filter_connected_after,
    lookback_start,
)
from ringledger.loads.tables import Tables, TableSource
from ringledger.operators.columns import union_by_name, sum_or_zero
from ringledger.operators.groups import with_group_aggregate
from ringledger.operators.sizing import repartition_by_row_count
from ringledger.operators.timeline import band_join
from ringledger.sources.feeds import Feeds, Source
from ringledger.storage.scratch import materialize

# Columns that identify a call in both the database and the carrier reports.
_CALL_MATCH_KEY = ("connected", "number_orig", "number_dial", "call_date")


def duplicate_call_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List each line dropped as a duplicate, the retained line and the columns that differ."""
    valid_lines = filter_valid_lines(parse_carrier_reports(Feeds.open(spark, source)))
    lines = materialize(
        valid_lines.select("connected", *CALL_KEY, *LINE_KEY, *CALL_DETAILS)
    )
    first_line = F.min(struct(*LINE_KEY, *CALL_DETAILS))
    retained = col("kept")
    is_retained = (col("file_path") == retained["file_path"]) & (
        col("line_no") == retained["line_no"]
    )
    differences = [
        when(~col(name).eqNullSafe(retained[name]), name) for name in CALL_DETAILS
    ]
    return (
        with_group_aggregate(lines, ["connected", *CALL_KEY], "kept", first_line)
        .filter(~is_retained)
        .select(
            *LINE_KEY,
            *[retained[name].alias(f"kept_{name}") for name in LINE_KEY],
            array_compact(array(*differences)).alias("differing"),
        )
    )


def carrier_file_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each report's line count into skipped, rejected, duplicate and loaded lines."""
    feeds = Feeds.open(spark, source)
    rows = feeds.table("carrier_rows")
    files = materialize(summarize_report_files(rows))
    rows = repartition_by_row_count(
        rows, files.agg(sum_or_zero("total_lines")).first()[0], report_chunk_id()
    )
    # Each rejected line forms its own group, so one pass counts both loaded and rejected lines.
    # A second grouping set counts lines per file and is partially aggregated before the shuffle.
    is_valid = col("reason").isNull()
    line_key = struct(*LINE_KEY)
    lines = parse_lines(rows, feeds.zone, files).select(
        "file_path",
        line_key.alias("line"),
        when(is_valid, struct(*CALL_KEY)).alias("call"),
        when(~is_valid, line_key).alias("reject"),
    )
    group_keys = ("call", "reject", "file_path")
    groups = lines.groupingSets([group_keys[:2], group_keys[2:]], *group_keys).agg(
        F.min("line").alias("first"), count("*").alias("lines")
    )
    line_counts = groups.groupBy(col("first.file_path").alias("path")).agg(
        F.sum(when(isnotnull("file_path"), col("lines"))).alias("body"),
        count("reject").alias("rejected"),
        count("call").alias("loaded"),
    )
    body, rejected, loaded = (
        coalesce(name, lit(0)) for name in ("body", "rejected", "loaded")
    )
    return files.join(line_counts, col("file_path") == col("path"), "left").select(
        *files.columns,
        (col("total_lines") - body).alias("skipped_lines"),
        rejected.alias("rejected_lines"),
        (body - rejected - loaded).alias("repeated_lines"),
        loaded.alias("loaded_lines"),
    )


def toll_account_audit(spark: SparkSession, source: TableSource) -> DataFrame:
    """Find toll numbers that are unmapped or whose account differs from the report filename's."""
    account = col("acct_af")
    file_account = col("file_acct")
    problem = when(account.isNull(), "unmapped").when(
        account != file_account, "mismatch"
    )
    aggregates = {
        "call_count": count("*"),
        "first_call_date": F.min("call_date"),
        "last_call_date": F.max("call_date"),
    }
    return (
        Tables.open(spark, source)
        .calls("file_path", "call_date", "number_dial", "acct_af")
        .withColumn("file_acct", report_account("file_path"))
        .groupBy("number_dial", "file_acct", "acct_af", problem.alias("problem"))
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .dropna(subset="problem")
    )


def _get_db_and_report_calls(feeds: Feeds, start: date) -> tuple[DataFrame, DataFrame]:
    """Return match keys for database calls in the lookback window and for all valid report calls.

    Database calls with a null in any key column are dropped.
    """
    db_calls = clean_db_calls(
        filter_connected_after(feeds.table("inbound_calls"), start), feeds.zone
    )
    report_calls = filter_valid_lines(parse_carrier_reports(feeds))
    return db_calls.select(*_CALL_MATCH_KEY).dropna(), report_calls.select(
        *_CALL_MATCH_KEY
    )


def db_report_reconciliation(
    spark: SparkSession,
    source: Source,
    *,
    run_time: datetime = RUN_TIME,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Reconcile database calls against report calls for each day in the lookback window."""
    feeds = Feeds.open(spark, source)
    start = lookback_start(run_time.date(), days)
    db_calls, report_calls = _get_db_and_report_calls(feeds, start)
    recent = report_calls.filter(
        col("connected") > to_instant(timestamp_ntz_literal(start), feeds.zone)
    )
    tagged_calls = union_by_name(
        db_calls.withColumn("from_db", lit(True)),
        recent.withColumn("from_db", lit(False)),
    )
    calls = tagged_calls.groupBy(*_CALL_MATCH_KEY).agg(
        bool_or("from_db").alias("in_db"), (~bool_and("from_db")).alias("in_reports")
    )
    return calls.groupBy("call_date").agg(
        count_if(col("in_db") & col("in_reports")).alias("in_both"),
        count_if(~col("in_reports")).alias("only_in_db"),
        count_if(~col("in_db")).alias("only_in_reports"),
    )


def db_report_clock_offsets(
    spark: SparkSession,
    source: Source,
    *,
    run_time: datetime = RUN_TIME,
    days: int = LOOKBACK_DAYS,
    tolerance_seconds: int = 10,
) -> DataFrame:
    """Count calls by day and by the offset in whole seconds between report and database times.

    Each database call is matched to the nearest report call between the same two numbers, with
    ties going to the earlier call. A null offset means there is no match within the tolerance, so
    the call is missing from the reports rather than shifted by clock skew.
    """
    start = lookback_start(run_time.date(), days)
    db_calls, report_calls = _get_db_and_report_calls(Feeds.open(spark, source), start)
    utc = to_local_timestamp(col("connected"), "UTC")
    join_keys = ["number_orig", "number_dial"]
    band_start = utc - seconds_interval(lit(tolerance_seconds))
    min_date = date_sub(lit(start), tolerance_seconds // SECONDS_PER_DAY + 1)
    candidates = report_calls.filter(col("call_date") >= min_date).select(
        *join_keys, utc.alias("at")
    )
    matches = band_join(
        db_calls.distinct().withColumn("opens", band_start),
        candidates.distinct(),
        join_keys,
        "opens",
        "at",
        2 * tolerance_seconds,
    )
    offset = col("offset_seconds")
    nearest_matches = (
        union_by_name(
            db_calls,
            matches.withColumn("offset_seconds", (col("at") - utc).cast("bigint")),
        )
        .groupBy(*_CALL_MATCH_KEY)
        .agg(
            min_by(offset, 2 * F.abs(offset) + (offset > 0).cast("int")).alias(
                "offset_seconds"
            )
        )
    )
    return nearest_matches.groupBy("call_date", offset).agg(
        count("*").alias("call_count")
    )
