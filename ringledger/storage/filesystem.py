"""Small metadata files on whichever Hadoop-compatible file system Spark writes to."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or folder, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def parent(self) -> "Location":
        return Location(self.spark, self.qualified_path().rpartition("/")[0])

    def _java_class(self, name: str):
        return getattr(self.spark._jvm, name)

    def _resolve(self):
        path = self._java_class("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified_path(self) -> str:
        """Return the absolute path, including its scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def modified_millis(self) -> int:
        fs, path = self._resolve()
        return fs.getFileStatus(path).getModificationTime()

    def fingerprint(self) -> str:
        """Return a string that changes when files under this path are added, removed or resized."""
        fs, path = self._resolve()
        summary = fs.getContentSummary(path)
        return (
            f"{summary.getFileCount()}:{summary.getLength()}:{self.modified_millis()}"
        )

    def read_json(self) -> dict:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, document: dict) -> None:
        """Atomically create this file as JSON. It must not already exist."""
        fs, path = self._resolve()
        _, temp_path = (self.parent() / f".draft-{uuid.uuid4().hex}")._resolve()
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(document, indent=1).encode())
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(f"{self.path} was written by another run")

    def create_from(self, parts: Iterable["Location"]) -> None:
        """Create this file by concatenating ``parts``, without loading them into memory."""
        fs, path = self._resolve()
        with closing(fs.create(path, False)) as output_stream:
            for part in parts:
                with closing(fs.open(part._resolve()[1])) as input_stream:
                    input_stream.transferTo(output_stream)

    def move_over(self, target: "Location") -> None:
        """Atomically rename this file to ``target``, overwriting any existing file."""
        (fs, path), (_, destination) = self._resolve(), target._resolve()
        if not fs.exists(destination) and fs.rename(path, destination):
            return
        context = self._java_class("org.apache.hadoop.fs.FileContext").getFileContext(
            fs.getUri(), fs.getConf()
        )
        rename_enum = self._java_class("org.apache.hadoop.fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context.rename(path, destination, options)

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def temporary_subfolder(self, prefix: str) -> "Location":
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        folder.make_folder()
        fs, path = folder._resolve()
        fs.deleteOnExit(path)
        return folder

    @contextmanager
    def working_subfolder(self, prefix: str) -> Iterator["Location"]:
        """Yield a new, uniquely named subfolder that is deleted when the context exits."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        folder.make_folder()
        try:
            yield folder
        finally:
            fs, path = folder._resolve()
            fs.delete(path, True)


class Journal:
    """An append-only log, stored as a folder of JSON entries numbered from 1."""

    def __init__(self, folder: Location):
        self.folder = folder

    def _entry(self, number: int) -> Location:
        return self.folder / f"{number:010d}.json"

    def last_number(self) -> int:
        """Return the latest entry number, or 0 if the journal is empty.

        Numbers are contiguous, so a binary search avoids listing years of entries.
        """
        upper = 1
        while self._entry(upper).exists():
            upper *= 2
        candidates = range(upper // 2 + 1, upper)
        return upper // 2 + bisect_left(
            candidates, True, key=lambda n: not self._entry(n).exists()
        )

    def latest(self) -> dict | None:
        """Return the latest entry, or None if the journal is empty."""
        return self.read(number) if (number := self.last_number()) else None

    def append(self, entry: dict) -> int:
        """Append an entry and return its number."""
        number = self.last_number() + 1
        self.write(number, entry)
        return number

    def read(self, number: int) -> dict:
        return self._entry(number).read_json()

    def write(self, number: int, entry: dict) -> None:
        """Write an entry. If two writers use the same number, the second fails."""
        self._entry(number).create_json(entry)
