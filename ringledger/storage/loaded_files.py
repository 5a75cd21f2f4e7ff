"""Track the files loaded into a table, so that a merge can resume from any earlier load."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ringledger.operators.joins import lookup_join
from ringledger.operators.sizing import is_small
from ringledger.storage.scratch import materialize
from ringledger.storage.warehouse import Table

_LOAD_ID_KEY = "load"


def filter_by_path_range(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Filter rows to the min/max path range of ``files``, which lets the scan skip row groups."""
    min_path, max_path = files.agg(F.min("file_path"), F.max("file_path")).first()
    return rows.filter(col("file_path").between(min_path, max_path))


def filter_by_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Keep rows from ``files``, shuffling only if many files are included and many are excluded."""
    candidates = filter_by_path_range(rows, files)
    included = files.select("file_path")
    if not is_small(included):
        excluded = (
            candidates.select("file_path")
            .distinct()
            .join(included, "file_path", "left_anti")
        )
        if is_small(excluded := materialize(excluded)):
            return lookup_join(candidates, excluded, ["file_path"], "left_anti")
    return lookup_join(candidates, included, ["file_path"], "left_semi")


def append_files_once(table: Table, rows: DataFrame, files: DataFrame) -> None:
    """Append ``rows`` idempotently, skipping files already appended by an interrupted run."""
    if table.exists():
        loaded_paths = (
            filter_by_files(table.read(), files).select("file_path").distinct()
        )
        rows = lookup_join(rows, loaded_paths, ["file_path"], "left_anti").select(
            *rows.columns
        )
    table.append(rows)


@dataclass(frozen=True)
class LoadedFiles:
    """A table and the ``listing`` of source files loaded into it.

    A full load records the same load id in both manifests. If another job has since overwritten
    the table, or the load was interrupted, the ids differ and the listing is invalid.
    """

    table: Table
    listing: Table

    def are_known(self) -> bool:
        load_id = self.table.manifest().notes.get(_LOAD_ID_KEY)
        return load_id is not None and load_id == self.listing.manifest().notes.get(
            _LOAD_ID_KEY
        )

    @contextmanager
    def replacing(self, files: DataFrame) -> Iterator[dict]:
        """Yield the manifest notes for a table overwrite, then replace the listing on success."""
        notes = {_LOAD_ID_KEY: uuid.uuid4().hex}
        yield notes
        self.listing.replace(files.select("file_path"), **notes)

    def missing_from(self, files: DataFrame) -> DataFrame:
        """Return the files that are not in the listing. ``files`` must be distinct."""
        return files.join(self.listing.read(), "file_path", "left_anti")

    def add(self, files: DataFrame) -> None:
        """Add files to the listing. Call this after their rows are committed."""
        self.listing.append(self.missing_from(files.select("file_path")))
        self.listing.compact_appends()
