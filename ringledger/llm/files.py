"""Direct file I/O from tasks, for formats that have no Spark data source.

Each task attempt writes uniquely named files and returns the names as rows. Spark commits those
rows as the folder's manifest, so orphan files from failed or speculative attempts are never listed.
"""

import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from ringledger.storage.filesystem import Location

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(use_mmap=True), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(path, '/:@')}"
    )


def create_file(folder: str, prefix: str, extension: str) -> tuple[str, pa.NativeFile]:
    """Create a file with a name unique across task attempts. Return its name and output stream."""
    filename = f"{prefix}-{uuid.uuid4().hex}.{extension}"
    filesystem, path = _resolve(f"{folder}/{filename}")
    return filename, filesystem.open_output_stream(
        path, compression=None, buffer_size=1 << 20
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads. Local files are memory-mapped."""
    filesystem, path = _resolve(uri)
    return filesystem.open_input_file(path)


def prepare_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its qualified URI. Fail if it already has a manifest."""
    location = Location(spark, folder)
    if (location / "manifest").exists():
        raise FileExistsError(f"{folder} already has a manifest")
    location.make_folder()
    return location.qualified_path()


def write_manifest(files: DataFrame, folder: str) -> None:
    """Commit a folder by writing its manifest. ``files`` has one row per file, with its ``name``."""
    files.write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a committed folder's manifest and add each file's fully qualified ``path``."""
    uri = Location(spark, folder).qualified_path()
    files = spark.read.parquet(f"{uri}/manifest")
    return files.withColumn("path", concat(lit(f"{uri}/"), "name"))


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition to about one file per task, since each small row represents a file to process."""
    return files.repartitionByRange(max(files.count(), 1), "path")
