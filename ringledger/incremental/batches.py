"""Detect new or changed input and split a backlog into monthly batches."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    count,
    lit,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from ringledger.functions.clock import local_date, truncate_to_month
from ringledger.operators.joins import lookup_join
from ringledger.operators.sizing import repartition_by_row_count
from ringledger.sources.feeds import Feeds
from ringledger.storage.loaded_files import LoadedFiles, filter_by_path_range
from ringledger.storage.scratch import materialize, scratch_folder

BATCH_COLUMN = "batch"


def rows_checksum(*columns: str) -> Column:
    """Return an aggregate checksum string that changes when a row is added, removed or modified."""
    row_hash = xxhash64(to_json(struct(*columns))).cast("decimal(38,0)")
    return concat_ws(":", count("*"), F.sum(row_hash))


def digest(df: DataFrame) -> str:
    """Compute :func:`rows_checksum` over an entire DataFrame."""
    return df.agg(rows_checksum(*df.columns)).first()[0]


def find_new_files(
    feeds: Feeds, feed_name: str, loaded_files: LoadedFiles
) -> DataFrame:
    """Return a feed's files that have not been loaded yet, comparing by path only.

    ``batch`` is the file's UTC arrival month, or null if it is missing from the lake listing.
    """
    new_files = loaded_files.missing_from(
        feeds.table(feed_name).select("file_path").distinct()
    )
    month = truncate_to_month(local_date(col("modified"), "UTC")).alias(BATCH_COLUMN)
    arrival_months = feeds.table("lake_files").select("file_path", month)
    return materialize(new_files.join(arrival_months, "file_path", "left"))


def join_file_batches(df: DataFrame, files: DataFrame) -> DataFrame:
    """Filter rows to the files from :func:`find_new_files` and add each file's ``batch``."""
    return lookup_join(filter_by_path_range(df, files), files, ["file_path"], "inner")


def is_in_batch(month: date | None) -> Column:
    return col(BATCH_COLUMN).eqNullSafe(lit(month).cast("date"))


def monthly_batches(
    df: DataFrame, chunk_id: Column | None = None
) -> Iterator[tuple[date | None, DataFrame]]:
    """Yield ``(month, rows)`` for each ``batch`` value, oldest first and null last.

    The backlog is counted and then staged with one partition per batch, to avoid rescanning it for
    every batch. Each write task sorts its rows by partition, so the rows per task are bounded. Rows
    with the same ``chunk_id`` go to the same task, so chunks should be small.
    """
    staging_path = f"{scratch_folder(df.sparkSession, 'batches')}/rows"
    shuffle_keys = (
        [spark_partition_id(), *df.columns] if chunk_id is None else [chunk_id]
    )
    repartition_by_row_count(df, df.count(), *shuffle_keys).write.parquet(
        staging_path, partitionBy=BATCH_COLUMN
    )
    staged = df.sparkSession.read.schema(df.schema).parquet(staging_path)
    for (month,) in (
        staged.select(BATCH_COLUMN)
        .distinct()
        .orderBy(asc_nulls_last(BATCH_COLUMN))
        .collect()
    ):
        yield month, staged.filter(is_in_batch(month)).drop(BATCH_COLUMN)
