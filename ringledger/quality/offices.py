"""Audit the offices' copies of the client sheet for drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, array_size, col, struct, when

from ringledger.ingest.lookups import ingest_client_workbooks, ingest_practice_json
from ringledger.loads.practices import PRACTICE_TYPES, clean_practices
from ringledger.operators.columns import union_by_name
from ringledger.operators.dedup import keep_first
from ringledger.operators.joins import lookup_join
from ringledger.session import run_concurrently
from ringledger.sources.feeds import Feeds, Source
from ringledger.storage.warehouse import Target, Warehouse


def compare_with_sheet(copies_df: DataFrame, practices_df: DataFrame) -> DataFrame:
    """Return the copied rows that match no current sheet row with the same practice id.

    ``sheet_row_no`` identifies the closest sheet row and ``differing`` lists the mismatched
    columns. Both are null when the id is missing from the sheet.
    """
    key_columns = ["file_path", "row_no", "practice_id"]
    sheet_df = practices_df.select("practice_id", struct("*").alias("listing"))
    sheet_row = col("listing")
    mismatches = [
        when(~col(name).eqNullSafe(sheet_row[name]), name) for name in PRACTICE_TYPES
    ]
    diff_df = lookup_join(
        copies_df.dropna(subset="practice_id"), sheet_df, ["practice_id"]
    ).select(
        *key_columns,
        sheet_row["row_no"].alias("sheet_row_no"),
        when(sheet_row.isNotNull(), array_compact(array(*mismatches))).alias(
            "differing"
        ),
    )
    scored_df = diff_df.withColumn("differences", array_size("differing"))
    best_match_df = keep_first(scored_df, key_columns, ["differences", "sheet_row_no"])
    return best_match_df.filter(~col("differences").eqNullSafe(0)).select(
        *diff_df.columns
    )


def office_sheet_drift(
    spark: SparkSession, source: Source, warehouse: Target = None
) -> DataFrame:
    """Report where the offices' workbook and JSON copies differ from the current client sheet."""
    feeds, warehouse = Feeds.open(spark, source), Warehouse.open(spark, warehouse)
    copies = run_concurrently(
        spark,
        lambda: ingest_client_workbooks(spark, feeds, warehouse),
        lambda: ingest_practice_json(spark, feeds, warehouse),
    )
    return compare_with_sheet(
        union_by_name(*copies), clean_practices(feeds.table("practice_sheet"))
    )
