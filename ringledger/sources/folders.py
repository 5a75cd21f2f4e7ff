"""Read folder trees as the ``inbox_files``, ``lake_files`` and ``log_files`` inputs.

Paths are relative to the folder and returned verbatim, including spaces, ``+`` and ``%``.
As elsewhere in Spark, names starting with ``_`` or ``.`` are treated as hidden.
"""

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    regexp_replace,
    substr,
    timestamp_millis,
)

from ringledger.storage.filesystem import Location

_SCHEME = r"\A[^/]*/+"
# Hadoop looks for a sidecar checksum for each local file and fails on names containing a colon,
# which are common in reports named after an email subject.
_NO_LOCAL_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def _strip_scheme(uri: Column | str) -> Column:
    return regexp_replace(uri, _SCHEME, "")


def _listed_uris(scan_df: DataFrame) -> DataFrame:
    """Return a scan's cached file listing as a DataFrame, without passing rows through Python."""
    spark = scan_df.sparkSession
    jvm = scan_df.sparkSession._jvm
    uris = jvm.scala.Predef.genericWrapArray(scan_df._jdf.inputFiles()).toSeq()
    dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(dataset.toDF(), spark).toDF("uri")


def _empty_files(scan_df: DataFrame) -> DataFrame:
    """Build rows for zero-byte files, which Spark lists but skips when scheduling scan tasks."""
    spark = scan_df.sparkSession
    listed_df = _listed_uris(scan_df)
    scanned_paths_df = scan_df.select(
        _strip_scheme("_metadata.file_path").alias("scanned")
    )
    skipped_df = listed_df.join(
        scanned_paths_df, _strip_scheme("uri") == col("scanned"), "left_anti"
    )
    paths = [unquote(row.uri) for row in skipped_df.toLocalIterator()]
    modified_times = [(path, Location(spark, path).modified_millis()) for path in paths]
    return spark.createDataFrame(modified_times, "path string, millis bigint").select(
        "path",
        timestamp_millis("millis").alias("modificationTime"),
        lit(0).alias("length"),
        lit(b"").alias("content"),
    )


def read_folder(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Read files recursively as ``file_path``, ``modified``, ``size_bytes`` and ``file_bytes``.

    Files are opened only by queries that use ``file_bytes``.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=glob
    )
    scan_df = reader.options(**_NO_LOCAL_CHECKSUMS).load(str(folder))
    root = re.sub(_SCHEME, "", Location(spark, folder).qualified_path()).rstrip("/")
    return scan_df.unionByName(_empty_files(scan_df)).select(
        substr(_strip_scheme("path"), lit(len(root) + 2)).alias("file_path"),
        col("modificationTime").alias("modified"),
        col("length").alias("size_bytes"),
        col("content").alias("file_bytes"),
    )


def read_log_folder(spark: SparkSession, folder: str, glob: str = "*.log") -> DataFrame:
    """Read the log files under a folder as ``file_path`` and ``log_text``."""
    text = make_valid_utf8(col("file_bytes").cast("string"))
    return read_folder(spark, folder, glob).select("file_path", text.alias("log_text"))
