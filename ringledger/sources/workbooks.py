"""Read workbooks into sheet rows, then explode their cells or select them by header.

A sheet row holds ``cells``, a map from column number to a cell. A cell has a ``kind`` (text,
number, date or boolean) and either a ``text`` or a ``number``.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    array_sort,
    coalesce,
    col,
    explode,
    expr,
    floor,
    format_string,
    get,
    lit,
    map_entries,
    map_filter,
    map_from_arrays,
    map_keys,
    rint,
    transform,
    transform_values,
    try_element_at,
    when,
)

from ringledger.functions.clock import SECONDS_PER_DAY, seconds_interval
from ringledger.functions.filenames import FilePattern
from ringledger.operators.columns import with_columns_no_pushdown
from ringledger.operators.joins import lookup_join
from ringledger.sources import xlsx
from ringledger.sources.decoding import DecodeResult, Decoder, decode_files

SHEET_KEY = ("file_path", "sheet_no")

_XLSX_DECODER = Decoder(
    xlsx.sheet_rows,
    """sheet_no int, sheet_name string, row_no bigint,
    cells map<int, struct<kind string, text string, number double>>""",
    xlsx.CORRUPT_FILE_ERRORS,
    records_per_batch=1024,
)


def read_workbooks(files: DataFrame, pattern: FilePattern) -> DecodeResult:
    """Read the non-empty rows from every sheet of the matching workbooks."""
    return decode_files(files, pattern, _XLSX_DECODER)


def number_value(cell: Column) -> Column:
    """Return a numeric cell as a double."""
    return when(cell["kind"] == "number", cell["number"])


def cell_as_bigint(cell: Column) -> Column:
    """Return a numeric cell as a bigint, or null if it is fractional or out of range."""
    number = cell["number"]
    fits_bigint = (number == rint(number)) & (number >= -(2.0**63)) & (number < 2.0**63)
    return when((cell["kind"] == "number") & fits_bigint, number.try_cast("bigint"))


def date_value(cell: Column) -> Column:
    """Return a date cell as a ``timestamp_ntz``, rounded to the nearest second."""
    days = when(cell["kind"] == "date", cell["number"])
    seconds = floor(days * SECONDS_PER_DAY + 0.5)
    return expr("TIMESTAMP_NTZ '1899-12-30 00:00:00'") + seconds_interval(seconds)


def boolean_value(cell: Column) -> Column:
    """Return a boolean cell as true or false."""
    return when(cell["kind"] == "boolean", cell["number"] != 0)


def text_or_digits(cell: Column) -> Column:
    """Return a text cell unchanged, an integer cell as a digit string, and null otherwise."""
    integer_value = when(cell["number"] == rint(cell["number"]), number_value(cell))
    decimal_text = integer_value.try_cast("decimal(38,0)").cast("string")
    return coalesce(cell["text"], cell_as_bigint(cell).cast("string"), decimal_text)


def cell_as_text(cell: Column) -> Column:
    """Convert a cell of any kind to a string."""
    fallbacks = (
        read(cell).cast("string") for read in (number_value, date_value, boolean_value)
    )
    overflow_text = when(
        F.abs(number_value(cell)) >= 1e38, format_string("%.0f", cell["number"])
    )
    return coalesce(text_or_digits(cell), overflow_text, *fallbacks)


def explode_cells(df: DataFrame) -> DataFrame:
    """Return one row per cell, replacing ``cells`` with ``column_no`` and ``cell``."""
    return df.select("*", explode("cells").alias("column_no", "cell")).drop("cells")


def sheet_headers(df: DataFrame, header_row: int) -> DataFrame:
    """Return each sheet's ``headers``, a map from header text to its leftmost column number."""
    texts = transform_values("cells", lambda _, cell: cell["text"])
    entries = array_sort(
        map_entries(map_filter(texts, lambda _, text: text.isNotNull()))
    )
    header_df = df.filter(col("row_no") == header_row).select(
        *SHEET_KEY, entries.alias("entries")
    )
    positions = col("entries.key")
    names = col("entries.value")
    unique_names = array_distinct(names)
    first_positions = transform(
        unique_names, lambda name: get(positions, array_position(names, name) - 1)
    )
    return header_df.select(
        *SHEET_KEY, map_from_arrays(unique_names, first_positions).alias("headers")
    )


def header_names_missing(expected: Collection[str]) -> Column:
    """Return the sorted ``expected`` names that are missing from ``headers``."""
    return array_except(lit(sorted(expected)), coalesce(map_keys("headers"), array()))


def select_cells_by_header(
    df: DataFrame, header_row: int, columns: Collection[str]
) -> DataFrame:
    """Return the rows below the header row, with their sheet's ``headers`` and a ``picked`` array.

    ``picked`` holds a cell or null for each name in ``columns``, regardless of sheet column order.
    """
    positions = array(*[try_element_at("headers", lit(header)) for header in columns])
    layouts_df = sheet_headers(df, header_row).withColumn("places", positions)
    body_df = lookup_join(
        df.filter(col("row_no") > header_row), layouts_df, SHEET_KEY, "inner"
    )
    selected_cells = transform(
        "places", lambda column_no: try_element_at("cells", column_no)
    )
    return with_columns_no_pushdown(body_df, picked=selected_cells).drop("places")
