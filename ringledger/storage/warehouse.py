"""Versioned Parquet tables with atomic commits.

Overwriting a folder in place destroys the old table before the new one exists. Instead, every
write goes to a new folder, and a versioned manifest written afterwards lists the folders
that make up the table::

    <warehouse>/att_data/data-<id>/part-*.parquet
    <warehouse>/att_data/_manifests/0000000002.json

A failed write commits no manifest, so the table is unchanged. Nothing is deleted: see
:meth:`Table.superseded_folders`. Each table must have one writer at a time.
"""

import uuid
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from ringledger.functions.clock import is_in_dates, truncate_to_month
from ringledger.storage.filesystem import Journal, Location
from ringledger.storage.scratch import scratch_folder

_MONTH, _PART = "month", "part"


@dataclass(frozen=True)
class Manifest:
    """One version of a table. ``notes`` holds progress metadata committed with the data."""

    version: int = 0
    schema: dict | None = None
    by_month: str | None = None
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)
    by_part: str | None = None

    def folders_of_parts(self, partitions: Iterable[int]) -> list[str]:
        """Return the folders for the given values of the SQL partition expression ``by_part``."""
        names = {f"{_PART}={partition}" for partition in partitions}
        return [folder for folder in self.folders if folder.rpartition("/")[2] in names]

    def crowded_folders(self, threshold: int) -> list[str]:
        """Return all folders of the partitions that have at least ``threshold`` folders."""
        counts = Counter(folder.partition("/")[2] for folder in self.folders)
        return [
            folder
            for folder in self.folders
            if counts[folder.partition("/")[2]] >= threshold
        ]

    def folders_of(self, months: Collection[date] | None) -> list[str]:
        """Return the folders for the months containing the given dates, or all folders if None."""
        if months is None:
            return self.folders
        if self.folders and self.by_month is None:
            raise ValueError("the table is not kept by month")
        names = {f"{_MONTH}={day.replace(day=1)}" for day in months}
        return [folder for folder in self.folders if folder.rpartition("/")[2] in names]


def collect_distinct_dates(frame: DataFrame, date_column: str) -> list[date]:
    """Collect a column's distinct dates, oldest first. Low cardinality keeps the result small."""
    return sorted(
        day for (day,) in frame.select(date_column).dropna().distinct().collect()
    )


def _compaction_level(folder: str) -> int:
    """Return how many times a folder's rows were compacted, from the ``.<n>`` name suffix."""
    return int(folder.partition("/")[0].partition(".")[2] or 0)


class Table:
    """A stored table, optionally partitioned by the month of a date column or a SQL expression."""

    def __init__(self, location: Location, file_format: str = "parquet"):
        self.location = location
        self.file_format = file_format
        self.spark = location.spark
        self._manifests = Journal(location / "_manifests")

    def manifest(self, version: int | None = None) -> Manifest:
        """Return the given or latest manifest. Version 0 means the table is not yet written."""
        if version is None:
            version = self._manifests.last_number()
        return Manifest(**self._manifests.read(version)) if version else Manifest()

    def exists(self) -> bool:
        return self._manifests.last_number() > 0

    def paths(self) -> list[str]:
        """Return the current version's folder paths, for tools that read them directly."""
        return [(self.location / folder).path for folder in self.manifest().folders]

    def read(
        self, *, months: Collection[date] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the table. ``months`` prunes a month-partitioned table to those partitions."""
        manifest = self.manifest(version)
        return self._read(manifest, manifest.folders_of(months))

    def read_folders(self, folders: list[str]) -> DataFrame:
        """Read the given folders of the latest manifest."""
        return self._read(self.manifest(), folders)

    def _read(self, manifest: Manifest, folders: list[str]) -> DataFrame:
        if manifest.schema is None:
            raise FileNotFoundError(f"no table has been stored at {self.location.path}")
        paths = [(self.location / folder).path for folder in folders]
        rows = self.spark.read.load(
            paths, self.file_format, StructType.fromJson(manifest.schema)
        )
        return rows if paths else rows.filter("false")

    def read_days(
        self, date_column: str, days: Collection[date], like: DataFrame
    ) -> DataFrame:
        """Read the rows for ``days`` from a table partitioned by the month of ``date_column``.

        If the table does not exist yet, return an empty DataFrame with the schema of ``like``.
        """
        if not self.exists():
            return like.filter("false")
        return self.read(months=days).filter(is_in_dates(date_column, days))

    def replace(self, rows: DataFrame, *, by_month: str | None = None, **notes) -> None:
        """Overwrite the whole table with ``rows``."""
        self._commit(
            Manifest(version=self.manifest().version), [], rows, by_month, notes
        )

    def append(self, rows: DataFrame, *, by_month: str | None = None, **notes) -> None:
        """Append rows without rewriting existing files."""
        current = self.manifest()
        self._commit(current, current.folders, rows, by_month, notes)

    def replace_months(
        self, rows: DataFrame, months: Collection[date], *, by_month: str, **notes
    ) -> None:
        """Overwrite the ``months`` partitions with ``rows``, clearing any that have no new rows."""
        current = self.manifest()
        retained = sorted(set(current.folders) - set(current.folders_of(months)))
        self._commit(current, retained, rows, by_month, notes)

    def write_parts(
        self, rows: DataFrame, by_part: str, replaced: list[str], **notes
    ) -> None:
        """Append rows to their partitions and drop the ``replaced`` folders from the manifest."""
        current = self.manifest()
        retained = sorted(set(current.folders) - set(replaced))
        self._commit(current, retained, rows, None, notes, by_part)

    def note(self, **notes) -> None:
        """Record progress in a metadata-only commit."""
        current = self.manifest()
        updated = asdict(current) | {
            "version": current.version + 1,
            "notes": current.notes | notes,
        }
        self._manifests.write(current.version + 1, updated)

    def compact(self, months: Collection[date] | None = None) -> None:
        """Compact the small files left by appends, in the given months or the whole table."""
        self._gather(self.manifest().folders_of(months))

    def compact_appends(self, fan_in: int = 16) -> None:
        """Merge each group of ``fan_in`` or more folders sharing a partition and compaction level.

        Calling this after each of n appends keeps the folder count and rewrites per row O(log n).
        """
        while True:
            tiers = defaultdict(list)
            for folder in self.manifest().folders:
                tiers[_compaction_level(folder), folder.partition("/")[2]].append(
                    folder
                )
            if len(largest_tier := max(tiers.values(), key=len, default=[])) < fan_in:
                return
            self._gather(largest_tier)

    def _gather(self, folders: list[str]) -> None:
        current = self.manifest()
        level = max(map(_compaction_level, folders), default=0) + 1
        retained = sorted(set(current.folders) - set(folders))
        rows = self._read(current, folders)
        self._commit(
            current, retained, rows, current.by_month, {}, current.by_part, level
        )

    def superseded_folders(
        self, keep_versions: int = 2, pinned: Iterable[int] = ()
    ) -> list[str]:
        """Return folders not referenced by the last ``keep_versions`` or ``pinned`` versions."""
        latest = self.manifest().version
        retained = {*range(max(latest - keep_versions, 0) + 1, latest + 1), *pinned}
        referenced = {
            path.split("/")[0] for v in retained for path in self.manifest(v).folders
        }
        data_folders = [
            name for name in self.location.names() if name.startswith("data-")
        ]
        return [
            (self.location / name).path
            for name in data_folders
            if name not in referenced
        ]

    def _commit(
        self,
        base: Manifest,
        retained: list[str],
        rows: DataFrame,
        by_month: str | None,
        notes: dict,
        by_part: str | None = None,
        compaction_level: int = 0,
    ) -> None:
        if (
            retained
            and StructType.fromJson(base.schema).simpleString()
            != rows.schema.simpleString()
        ):
            raise ValueError(
                f"new rows do not have the columns stored at {self.location.path}"
            )
        if retained and (by_month, by_part) != (base.by_month, base.by_part):
            raise ValueError(
                f"new rows are not split into folders as at {self.location.path}"
            )
        name = f"data-{uuid.uuid4().hex}" + (
            f".{compaction_level}" if compaction_level else ""
        )
        target = self.location / name
        if by_month or by_part:
            column, value = (
                (_MONTH, truncate_to_month(by_month))
                if by_month
                else (_PART, expr(by_part))
            )
            output_rows = rows.withColumn(column, value)
            output_rows.write.save(target.path, self.file_format, partitionBy=column)
            written = [
                f"{name}/{part}"
                for part in target.names()
                if part.startswith(f"{column}=")
            ]
        else:
            rows.write.save(target.path, self.file_format)
            written = [name]
        schema = rows.schema.jsonValue()
        notes = base.notes | notes
        manifest = Manifest(
            base.version + 1, schema, by_month, retained + written, notes, by_part
        )
        self._manifests.write(manifest.version, asdict(manifest))


class Warehouse:
    """A folder of tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, target: "Target") -> "Warehouse":
        """Resolve a job's ``warehouse`` argument, defaulting to a scratch folder."""
        if isinstance(target, Warehouse):
            return target
        return cls(
            spark, scratch_folder(spark, "warehouse") if target is None else target
        )

    def table(self, name: str) -> Table:
        """Return the named table, whether or not it has been written yet."""
        return Table(self.location / name)

    def text_table(self, name: str) -> Table:
        """Return a table of one string column, stored as UTF-8 text with one value per line."""
        return Table(self.location / name, "text")

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.table(name).read()

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        table = self.table(name)
        table.replace(rows)
        return table.read()


Target = str | Warehouse | None
