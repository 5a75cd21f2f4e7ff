"""Intermediate results, written to shared storage so that they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ringledger.storage.filesystem import Location

# Small row groups let one task's output, such as a huge decoded file, be read in parallel.
_ROW_GROUP_BYTES = 8 << 20


def _default_folder(spark: SparkSession) -> str:
    temp_dir = spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir")
    return Location(spark, temp_dir).qualified_path()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, else one on the session's default file system.

    A cluster whose default file system is each machine's own disk must name the folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        default = _default_folder(spark)
        if default.startswith("file:") and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = Location(spark, default).temporary_subfolder("ringledger").path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared scratch folder that is deleted when the application exits."""
    return (
        Location(spark, shared_folder(spark))
        .temporary_subfolder(f"ringledger-{label}")
        .path
    )


def _write_and_read(frame: DataFrame, folder: str) -> DataFrame:
    frame.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(f"{folder}/rows")
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{folder}/rows")


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so that it is computed only once.

    Parquet allows column pruning for each reader and gives the planner a size estimate.
    """
    return _write_and_read(frame, scratch_folder(frame.sparkSession, "step"))


@contextmanager
def materialized(frame: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on exit so long-running streams do not leak files."""
    spark = frame.sparkSession
    with Location(spark, shared_folder(spark)).working_subfolder(
        "ringledger-batch"
    ) as folder:
        yield _write_and_read(frame, folder.path)


def materialize_frame(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, preserving its partitions and the row order within them."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()
