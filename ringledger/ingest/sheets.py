"""Profile the inbox's workbooks: extract cells, detect schema drift and infer column types."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    col,
    collect_set,
    count_distinct,
    count_if,
    isnull,
    lit,
    map_keys,
    size,
    sort_array,
    when,
)

from ringledger.functions.filenames import MESSAGE_WORKBOOKS, WORKBOOKS
from ringledger.ingest.messages import HEADER_ROW, MESSAGE_HEADERS
from ringledger.sources.feeds import Feeds, Source
from ringledger.sources.workbooks import (
    SHEET_KEY,
    boolean_value,
    date_value,
    explode_cells,
    number_value,
    read_workbooks,
    cell_as_bigint,
)
from ringledger.storage.warehouse import Target, Warehouse

QUARANTINE = "unreadable_workbooks"


def workbook_cells(
    spark: SparkSession, source: Source, warehouse: Target = None
) -> DataFrame:
    """Read every sheet of every workbook as typed cells, quarantining unreadable files."""
    workbooks = read_workbooks(
        Feeds.open(spark, source).table("inbox_files"), WORKBOOKS
    )
    Warehouse.open(spark, warehouse).table(QUARANTINE).replace(workbooks.unreadable)
    cell = col("cell")
    return explode_cells(workbooks.records).select(
        *SHEET_KEY,
        "sheet_name",
        "row_no",
        "column_no",
        cell["kind"].alias("kind"),
        cell["text"].alias("text_value"),
        number_value(cell).alias("number_value"),
        date_value(cell).alias("date_value"),
        boolean_value(cell).alias("boolean_value"),
    )


def profile_sheet_columns(sheet_rows: DataFrame, header_row: int) -> DataFrame:
    """Return one row per sheet and non-empty column, with its ``header`` and data value counts.

    ``rows_led`` counts the rows whose leftmost cell is in this column, so summing it over a
    sheet gives that sheet's data row count.
    """
    cells = explode_cells(
        sheet_rows.withColumn("leftmost", array_min(map_keys("cells")))
    )
    cell = col("cell")
    is_data_row = col("row_no") > header_row
    return cells.groupBy(*SHEET_KEY, "sheet_name", "column_no").agg(
        F.max(when(col("row_no") == header_row, cell["text"])).alias("header"),
        count_if(is_data_row).alias("values"),
        count_if(is_data_row & (col("column_no") == col("leftmost"))).alias("rows_led"),
        count_if(is_data_row & cell_as_bigint(cell).isNotNull()).alias("whole_numbers"),
        *[
            count_if(is_data_row & (cell["kind"] == cell_type)).alias(f"{cell_type}s")
            for cell_type in ("number", "boolean", "date")
        ],
    )


def _profile_message_columns(spark: SparkSession, source: Source) -> DataFrame:
    inbox = Feeds.open(spark, source).table("inbox_files")
    return profile_sheet_columns(
        read_workbooks(inbox, MESSAGE_WORKBOOKS).records, HEADER_ROW
    )


def workbook_header_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Find message sheets with missing, unknown or headerless columns, ignoring column order."""
    expected = lit(sorted(MESSAGE_HEADERS))
    actual = sort_array(collect_set("header"))
    sheets = (
        _profile_message_columns(spark, source)
        .groupBy("file_path", "sheet_name")
        .agg(
            array_except(expected, actual).alias("missing_headers"),
            array_except(actual, expected).alias("unknown_headers"),
            count_if(isnull("header") & (col("values") > 0)).alias(
                "headerless_columns"
            ),
            F.sum("rows_led").alias("data_rows"),
        )
    )
    drift_count = (
        size("missing_headers") + size("unknown_headers") + col("headerless_columns")
    )
    return sheets.filter(drift_count > 0)


def infer_types(column_profiles: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each :func:`profile_sheet_columns` header."""
    value_count = F.sum("values")
    inferred_type = (
        when(value_count == 0, "string")
        .when(F.sum("whole_numbers") == value_count, "bigint")
        .when(F.sum("numbers") == value_count, "double")
        .when(F.sum("booleans") == value_count, "boolean")
        .when(F.sum("dates") == value_count, "timestamp_ntz")
        .otherwise("string")
    )
    named_columns = column_profiles.dropna(subset="header")
    return named_columns.groupBy("header").agg(
        count_distinct(*SHEET_KEY).alias("sheet_count"),
        value_count.alias("value_count"),
        inferred_type.alias("inferred_type"),
    )


def workbook_column_types(spark: SparkSession, source: Source) -> DataFrame:
    """Infer one nullable type per header across all message workbooks."""
    return infer_types(_profile_message_columns(spark, source))
