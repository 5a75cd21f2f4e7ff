"""Helpers for reading the corpus tables, and for joining and deduplicating them by id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, max_by, struct, to_json

from ringledger.operators.joins import salted_join
from ringledger.operators.sizing import is_small
from ringledger.storage.scratch import materialize

_MAX_BROADCAST_BYTES = 16 << 20


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``pages`` from the ``source`` folder."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` if it measures small, to avoid shuffling texts in a join on a unique id."""
    return broadcast(df) if is_small(df, _MAX_BROADCAST_BYTES) else df


def replicate_documents(texts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Join each row of ``assignments`` to its document, spreading hot keys across tasks."""
    if is_small(assignments, _MAX_BROADCAST_BYTES):
        return texts.join(broadcast(assignments), "doc_id")
    return salted_join(
        assignments, texts, ["doc_id"], "inner", spread_by=assignments.columns
    )


def _filter_by_ids(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    (key,) = ids.columns
    lookup = broadcast_if_small(ids).alias("listed")
    return df.alias("rows").join(
        lookup, col(f"rows.{key}") == col(f"listed.{key}"), how
    )


def semi_join_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose id is in the single-column ``ids``, with columns unchanged."""
    return _filter_by_ids(df, ids, "left_semi")


def anti_join_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose id is not in the single-column ``ids``, with columns unchanged."""
    return _filter_by_ids(df, ids, "left_anti")


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Make ``key`` unique and non-null, for operators whose output references rows by it.

    Rows with a null key cannot be referenced and are dropped. Among duplicates, the row with the
    greatest ``order_col`` is kept. Only rows with duplicate keys are shuffled in full.
    """
    non_null = df.filter(col(key).isNotNull())
    duplicate_ids = non_null.groupBy(key).count().filter(col("count") > 1).select(key)
    if not duplicate_ids.count():
        return non_null
    duplicate_ids = materialize(duplicate_ids)
    duplicates = semi_join_ids(non_null, duplicate_ids).select(
        key, order_col, struct("*").alias("row")
    )
    max_row = max_by("row", struct(order_col, to_json("row"))).alias("row")
    return anti_join_ids(non_null, duplicate_ids).union(
        duplicates.groupBy(key).agg(max_row).select("row.*")
    )
