"""Column and schema helpers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct
from pyspark.sql.types import StructType


def conform_to_schema(df: DataFrame, schema: str, pad: bool = False) -> DataFrame:
    """Select, order and cast columns to match a DDL schema. ``pad`` adds missing ones as null."""
    fields = StructType.fromDDL(schema).fields
    if pad:
        missing_cols = [field.name for field in fields if field.name not in df.columns]
        df = df.withColumns(dict.fromkeys(missing_cols, lit(None)))
    return df.select([col(field.name).cast(field.dataType) for field in fields])


def move_to_front(df: DataFrame, *names: str) -> DataFrame:
    """Move the named columns to the front, preserving the order of the rest."""
    return df.select(*names, *[name for name in df.columns if name not in names])


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but block predicate pushdown for expensive expressions.

    The optimizer inlines a column's expression into every filter that references it, so a value
    may be parsed many times per row. Wrapping the expressions in a generator prevents this.
    """
    values = struct(*[value.alias(name) for name, value in columns.items()])
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(*other_cols, inline(array(values)))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    result, *remaining_dfs = dfs
    for df in remaining_dfs:
        result = result.unionByName(df, allowMissingColumns=True)
    return result


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 when the input is empty or all null."""
    return coalesce(F.sum(value), lit(0))
