"""Parse the loaders' run logs into tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    when,
)

from ringledger.functions.text import parse_digits
from ringledger.operators.columns import with_columns_no_pushdown
from ringledger.session import run_concurrently
from ringledger.sources.feeds import Feeds, Source
from ringledger.storage.warehouse import Target, Warehouse

RECORDS = "run_log_records"
LAYOUTS = "run_log_layouts"

# A record has eight pipe-delimited fields and may span lines, so it needs an explicit terminator.
# A file may start with a header record containing the log format's placeholders.
RECORD_END = "==>>\n"
FIELD_COUNT = 8
HEADER_START = "%(asctime)s"
_LOG_TIME = r"\A([0-9]{4})\.([0-9]{2})\.([0-9]{2})/([0-9]{2})\.([0-9]{2})\.([0-9]{2})\z"


def _read_log_time(text: Column) -> Column:
    iso = regexp_replace(text, _LOG_TIME, "$1-$2-$3 $4:$5:$6")
    return when(
        text.rlike(_LOG_TIME) & ~text.startswith("0000"), iso.try_cast("timestamp_ntz")
    )


def parse_log_records(files: DataFrame) -> DataFrame:
    """Return one typed row per log record, skipping the header and any unterminated last record."""
    split_df = files.select("file_path", split("log_text", RECORD_END).alias("pieces"))
    complete_records = F.slice("pieces", 1, size("pieces") - 1)
    records_df = split_df.select(
        "file_path", posexplode(complete_records).alias("place", "record")
    )
    is_header = (col("place") == 0) & col("record").startswith(HEADER_START)
    fields_df = with_columns_no_pushdown(
        records_df.filter(~is_header), fields=split("record", r"\|", FIELD_COUNT)
    )
    time, name, module, process, thread, function, level, message = (
        get("fields", index) for index in range(FIELD_COUNT)
    )
    return fields_df.select(
        "file_path",
        (col("place") + 1).cast("bigint").alias("record_no"),
        _read_log_time(time).alias("asctime"),
        name.alias("name"),
        module.alias("module"),
        parse_digits(process).alias("process"),
        parse_digits(thread).alias("thread"),
        function.alias("func_name"),
        regexp_replace(level, r"(?s)\A\[(.*)\]\z", "$1").alias("levelname"),
        message.alias("message"),
    )


def parse_log_layouts(files: DataFrame) -> DataFrame:
    """Extract the field names from each file's header, e.g. ``name`` from ``%(name)s``."""
    text = col("log_text")
    header = substring_index(text, RECORD_END, 1)
    return files.filter(
        text.startswith(HEADER_START) & text.contains(RECORD_END)
    ).select(
        "file_path",
        regexp_extract_all(header, lit(r"%\((\w+)\)"), 1).alias("field_names"),
    )


def parse_run_logs(
    spark: SparkSession, source: Source, warehouse: Target = None
) -> DataFrame:
    """Parse the log files into a typed records table and store each file's declared layout."""
    files = Feeds.open(spark, source).table("log_files")
    warehouse = Warehouse.open(spark, warehouse)
    records_df, _ = run_concurrently(
        spark,
        lambda: warehouse.store(RECORDS, parse_log_records(files)),
        lambda: warehouse.table(LAYOUTS).replace(parse_log_layouts(files)),
    )
    return records_df


def run_log_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the logs by date and module, including each group's latest error."""
    records_df = parse_log_records(Feeds.open(spark, source).table("log_files"))
    records_df = with_columns_no_pushdown(
        records_df, asctime=col("asctime"), levelname=col("levelname")
    )
    is_error = col("levelname").isin("ERROR", "CRITICAL")
    error = when(is_error, struct("asctime", "file_path", "record_no", "message"))
    process_stats_df = (
        records_df.dropna(subset=["asctime", "levelname"])
        .groupBy(
            "process",
            col("asctime").cast("date").alias("log_date"),
            "module",
            "file_path",
        )
        .agg(
            count("*").alias("records"),
            count_if(col("levelname") == "WARNING").alias("warnings"),
            count_if(is_error).alias("errors"),
            F.max(error).alias("last_error"),
        )
    )
    return process_stats_df.groupBy("log_date", "module").agg(
        F.sum("records").alias("record_count"),
        F.sum("warnings").alias("warning_count"),
        F.sum("errors").alias("error_count"),
        count("process").alias("process_count"),
        F.max("last_error")["message"].alias("last_error"),
    )
