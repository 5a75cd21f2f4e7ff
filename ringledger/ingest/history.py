"""Ingest legacy billing data from CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ringledger.functions.filenames import HISTORY_EXPORTS
from ringledger.functions.text import read_number
from ringledger.loads.history import PRIOR_BILLABLES, clean_history
from ringledger.session import run_concurrently
from ringledger.sources.csv_exports import read_csv_files
from ringledger.sources.decoding import DecodeResult
from ringledger.sources.feeds import Feeds, Source
from ringledger.sources.schemas import RAW_SCHEMAS
from ringledger.storage.warehouse import Target, Warehouse

QUARANTINE = "unreadable_history_exports"


def read_history_exports(files: DataFrame) -> DecodeResult:
    """Parse the CSV exports into records with ``file_path`` and the ``history_rows`` columns."""
    columns = StructType.fromDDL(RAW_SCHEMAS["history_rows"]).fieldNames()
    exports = read_csv_files(files, HISTORY_EXPORTS, columns)
    rows = exports.records.withColumn("af_prac_id", read_number(col("af_prac_id")))
    return DecodeResult(rows, exports.unreadable)


def ingest_history_csv(
    spark: SparkSession, source: Source, warehouse: Target = None
) -> DataFrame:
    """Load legacy billing data from the inbox's CSV exports, matching columns by name per file."""
    feeds, warehouse = Feeds.open(spark, source), Warehouse.open(spark, warehouse)
    exports = read_history_exports(feeds.table("inbox_files"))
    prior_billables, _ = run_concurrently(
        spark,
        lambda: warehouse.store(
            PRIOR_BILLABLES, clean_history(exports.records, feeds.zone)
        ),
        lambda: warehouse.table(QUARANTINE).replace(exports.unreadable),
    )
    return prior_billables
