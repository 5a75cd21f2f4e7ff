"""Aggregate functions for report array columns: sorted, distinct, and null instead of empty."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    collect_set,
    flatten,
    size,
    sort_array,
    when,
)


def null_if_empty(values: Column) -> Column:
    """Replace an empty array with null."""
    return when(size(values) > 0, values)


def collect_distinct(column: Column | str) -> Column:
    """Collect a group's distinct non-null values, deduplicating before the shuffle."""
    return sort_array(null_if_empty(collect_set(column)))


def merge_distinct_arrays(column: Column | str) -> Column:
    """Merge a small number of :func:`collect_distinct` results into one array."""
    return sort_array(array_distinct(flatten(null_if_empty(collect_list(column)))))
