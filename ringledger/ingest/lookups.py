"""Ingest each office's copy of the client workbook and the JSON lookups derived from it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    exists,
    isnull,
    lit,
    max_by,
    size,
    struct,
    try_element_at,
    when,
)

from ringledger.functions.filenames import (
    CLIENT_WORKBOOKS,
    PRACTICE_LOOKUPS,
    TOLL_LOOKUPS,
)
from ringledger.functions.text import read_number
from ringledger.loads.practices import PRACTICE_TYPES
from ringledger.loads.tolls import toll_account_map
from ringledger.operators.joins import lookup_join
from ringledger.session import run_concurrently
from ringledger.sources.decoding import DecodeResult
from ringledger.sources.feeds import Feeds, Source
from ringledger.sources.json_lookups import read_column_documents, read_flat_objects
from ringledger.sources.workbooks import (
    header_names_missing,
    read_workbooks,
    sheet_headers,
    select_cells_by_header,
    cell_as_bigint,
)
from ringledger.storage.warehouse import Target, Warehouse

OFFICE_PRACTICES = "office_practices"
OFFICE_TOLLS = "office_tolls"
WORKBOOK_QUARANTINE = "unreadable_client_workbooks"
PRACTICE_QUARANTINE = "unreadable_practice_lookups"
TOLL_QUARANTINE = "unreadable_toll_lookups"
TYPE_MISMATCHES = "practice_lookup_type_mismatches"

# Client workbook layout. Headers match the dimension's column names, except for af_prac_id.
PRACTICE_SHEET = "master"
TOLL_SHEET = "phone_map"
HEADER_ROW = 1
PRACTICE_HEADERS = {
    "af_prac_id" if name == "practice_id" else name: name for name in PRACTICE_TYPES
}
# Patterns for the Spark and pandas type names that a JSON document may use for each declared type.
_TYPE_NAMES = {
    "string": "str|string|object|category",
    "bigint": "bigint|u?int(8|16|32|64)?",
}


def _cast_cell(cell: Column, data_type: str) -> Column:
    if data_type == "string":
        return cell["text"]
    return coalesce(cell_as_bigint(cell), read_number(cell["text"]))


def office_practices(workbook_rows: DataFrame) -> DataFrame:
    """Return typed, non-blank rows from each practice sheet that has all required headers."""
    sheet_rows = workbook_rows.where(col("sheet_name") == PRACTICE_SHEET)
    aligned = select_cells_by_header(sheet_rows, HEADER_ROW, PRACTICE_HEADERS)
    has_all_headers = size(header_names_missing(PRACTICE_HEADERS)) == 0
    typed_columns = [
        _cast_cell(col("picked")[index], data_type).alias(name)
        for index, (name, data_type) in enumerate(PRACTICE_TYPES.items())
    ]
    valid_rows = aligned.where(
        has_all_headers & exists("picked", lambda cell: cell.isNotNull())
    )
    return valid_rows.select("file_path", "row_no", *typed_columns)


def office_tolls(workbook_rows: DataFrame) -> DataFrame:
    """Parse the account and toll number from the first two columns of each toll sheet."""
    sheet_rows = workbook_rows.where(
        (col("sheet_name") == TOLL_SHEET) & (col("row_no") > HEADER_ROW)
    )
    account, toll = (
        _cast_cell(try_element_at("cells", lit(column_no)), "bigint")
        for column_no in (1, 2)
    )
    return sheet_rows.select(
        "file_path", "row_no", account.alias("af_acct"), toll.alias("toll")
    )


def find_incomplete_workbooks(paths: DataFrame, workbook_rows: DataFrame) -> DataFrame:
    """Return the ``paths`` missing the practice sheet or a required header, each with a reason."""
    headers = sheet_headers(
        workbook_rows.where(col("sheet_name") == PRACTICE_SHEET), HEADER_ROW
    )
    missing_headers = header_names_missing(PRACTICE_HEADERS)
    reason = when(
        isnull("headers"), f"no sheet {PRACTICE_SHEET} with headers"
    ).otherwise(concat(lit("missing headers: "), array_join(missing_headers, ", ")))
    joined = paths.join(headers, "file_path", "left")
    return joined.where(size(missing_headers) > 0).select(
        "file_path", reason.alias("reason")
    )


def read_client_workbooks(inbox: DataFrame) -> DecodeResult:
    """Read client workbook rows, also reporting files with missing or incomplete practice sheets."""
    workbooks = read_workbooks(inbox, CLIENT_WORKBOOKS)
    paths = inbox.select("file_path").where(CLIENT_WORKBOOKS.matches(col("file_path")))
    readable_paths = paths.join(workbooks.unreadable, "file_path", "left_anti")
    incomplete = find_incomplete_workbooks(readable_paths, workbooks.records)
    return DecodeResult(workbooks.records, workbooks.unreadable.unionByName(incomplete))


def ingest_client_workbooks(
    spark: SparkSession, source: Source, warehouse: Target = None
) -> DataFrame:
    """Load the practice and toll sheets of each office's client workbook and return the practices."""
    warehouse = Warehouse.open(spark, warehouse)
    workbooks = read_client_workbooks(Feeds.open(spark, source).table("inbox_files"))
    practices, *_ = run_concurrently(
        spark,
        lambda: warehouse.store(OFFICE_PRACTICES, office_practices(workbooks.records)),
        lambda: warehouse.table(OFFICE_TOLLS).replace(office_tolls(workbooks.records)),
        lambda: warehouse.table(WORKBOOK_QUARANTINE).replace(workbooks.unreadable),
    )
    return practices


def _cast_json_value(value: Column, data_type: str) -> Column:
    text = when(value["kind"] == "string", value["text"])
    if data_type == "string":
        return text
    number = when(value["kind"] == "number", value["text"]).try_cast("decimal(38,19)")
    return coalesce(read_number(text), when(number % 1 == 0, number.try_cast("bigint")))


def pivot_practice_cells(cells: DataFrame) -> DataFrame:
    """Pivot the cells of sparse lookup documents into typed practice rows."""
    column = col("column_name")
    value = struct("position", "kind", "text")
    pivoted = (
        cells.where(column.isin(*PRACTICE_TYPES))
        .groupBy("file_path", "row_no")
        .agg(
            *[F.max(when(column == name, value)).alias(name) for name in PRACTICE_TYPES]
        )
    )
    return pivoted.withColumns(
        {
            name: _cast_json_value(col(name), data_type)
            for name, data_type in PRACTICE_TYPES.items()
        }
    )


def find_type_mismatches(source_types: DataFrame) -> DataFrame:
    """Return practice columns whose type metadata in a document differs from the declared type."""
    mismatches = [
        when(
            (col("column_name") == name)
            & ~coalesce("claimed_type", lit("")).rlike(
                rf"(?i)\A({_TYPE_NAMES[data_type]})\z"
            ),
            data_type,
        )
        for name, data_type in PRACTICE_TYPES.items()
    ]
    flagged = source_types.withColumn("declared_type", coalesce(*mismatches))
    return flagged.dropna(subset="declared_type")


def ingest_practice_json(
    spark: SparkSession, source: Source, warehouse: Target = None
) -> DataFrame:
    """Rebuild practice tables from sparse, column-oriented JSON files and validate their types."""
    inbox = Feeds.open(spark, source).table("inbox_files")
    warehouse = Warehouse.open(spark, warehouse)
    documents, source_types = read_column_documents(inbox, PRACTICE_LOOKUPS)
    run_concurrently(
        spark,
        lambda: warehouse.table(PRACTICE_QUARANTINE).replace(documents.unreadable),
        lambda: warehouse.table(TYPE_MISMATCHES).replace(
            find_type_mismatches(source_types)
        ),
    )
    return pivot_practice_cells(documents.records)


def parse_toll_entries(entries: DataFrame) -> DataFrame:
    """Return the last account listed for each parseable toll number in each flat JSON document."""
    return (
        entries.groupBy("file_path", read_number(col("key")).alias("toll"))
        .agg(max_by(read_number(col("text")), "position").alias("af_acct"))
        .dropna(subset="toll")
    )


def ingest_toll_json(
    spark: SparkSession, source: Source, warehouse: Target = None
) -> DataFrame:
    """Read flat JSON toll lookups and compare each office's copy with the current toll map."""
    feeds = Feeds.open(spark, source)
    lookups = read_flat_objects(feeds.table("inbox_files"), TOLL_LOOKUPS)
    Warehouse.open(spark, warehouse).table(TOLL_QUARANTINE).replace(lookups.unreadable)
    office_tolls = parse_toll_entries(lookups.records)
    current_tolls = toll_account_map(spark, feeds).select(
        "toll", col("af_acct").alias("current_acct")
    )
    is_match = col("af_acct").eqNullSafe(col("current_acct")).alias("agrees")
    return lookup_join(office_tolls, current_tolls, ["toll"]).select(
        *office_tolls.columns, "current_acct", is_match
    )
