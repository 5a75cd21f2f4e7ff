"""Audit the message feed, which is loaded without deduplication."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, when

from ringledger.loads.tables import Tables, TableSource

# Columns that determine who is billed for a message and when.
_BILLING_COLUMNS = ("acct", "call_date", "callerid", "practice_id")


def resent_messages(spark: SparkSession, source: TableSource) -> DataFrame:
    """List recordings sent more than once and the billing columns with conflicting values.

    Billing merges exact duplicates, but conflicting duplicates can each produce a charge.
    """
    row_count = count("*")

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | count(name).between(1, row_count - 1)

    conflicts = array_compact(
        array(*[when(has_conflict(name), name) for name in _BILLING_COLUMNS])
    )
    recordings_df = (
        Tables.open(spark, source)
        .messages()
        .dropna(subset="recording_id")
        .groupBy("recording_id")
        .agg(
            row_count.alias("copies"),
            F.min("file_path").alias("first_file"),
            F.max("file_path").alias("last_file"),
            conflicts.alias("differing"),
        )
    )
    return recordings_df.filter(col("copies") > 1)
