"""Type inference and casting for undeclared columns in the message workbooks.

The message table stores these columns as strings because a later workbook may change their types.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, try_element_at, when

from ringledger.functions.filenames import MESSAGE_WORKBOOKS
from ringledger.ingest.messages import (
    EXTRA_COLUMNS,
    HEADER_ROW,
    MESSAGE_HEADERS,
    store_workbooks,
)
from ringledger.ingest.sheets import infer_types, profile_sheet_columns
from ringledger.loads.messages import MESSAGE_ROW_KEY
from ringledger.operators.joins import lookup_join
from ringledger.session import run_concurrently
from ringledger.sources.feeds import Feeds, Source
from ringledger.sources.workbooks import read_workbooks
from ringledger.storage.warehouse import Target, Warehouse

EXTRA_TYPES = "message_extra_column_types"

_VALUE_COLUMNS = {
    "bigint": "bigint_value",
    "double": "double_value",
    "boolean": "boolean_value",
    "timestamp_ntz": "timestamp_value",
    "string": "string_value",
}


def with_typed_extras(
    messages: DataFrame, column_types: DataFrame, prefix: str = "extra_"
) -> DataFrame:
    """Expand the extra columns map into one nullable column per header, cast to its inferred type.

    Underscores are appended to a column name to resolve case-insensitive collisions.
    """
    columns = {}
    used_names = {name.lower() for name in messages.columns}
    for header, data_type in sorted(
        column_types.select("header", "inferred_type").collect()
    ):
        name = prefix + header
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        columns[name] = try_element_at(EXTRA_COLUMNS, lit(header)).cast(data_type)
    return messages.withColumns(columns).drop(EXTRA_COLUMNS)


def typed_message_columns(
    spark: SparkSession, source: Source, warehouse: Target = None, *, wide: bool = False
) -> DataFrame:
    """Load the message workbooks and cast cells in undeclared columns to their inferred types.

    Return one row per such cell or, if ``wide`` is set, the message table with those columns added.
    """
    feeds, warehouse = Feeds.open(spark, source), Warehouse.open(spark, warehouse)
    workbooks = read_workbooks(feeds.table("inbox_files"), MESSAGE_WORKBOOKS)
    column_profiles = profile_sheet_columns(workbooks.records, HEADER_ROW)
    undeclared = column_profiles.filter(~col("header").isin(*MESSAGE_HEADERS))
    messages, column_types = run_concurrently(
        spark,
        lambda: store_workbooks(warehouse, workbooks, feeds),
        lambda: warehouse.store(EXTRA_TYPES, infer_types(undeclared)),
    )
    if wide:
        return with_typed_extras(messages, column_types)
    cells = messages.select(
        *MESSAGE_ROW_KEY, explode(EXTRA_COLUMNS).alias("header", "text")
    )
    value_columns = [
        when(col("inferred_type") == data_type, col("text").cast(data_type)).alias(name)
        for data_type, name in _VALUE_COLUMNS.items()
    ]
    cells_with_types = lookup_join(cells, column_types, ["header"], "inner")
    return cells_with_types.select(
        *MESSAGE_ROW_KEY, "header", "inferred_type", *value_columns
    )
