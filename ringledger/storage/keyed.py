"""Key-based upserts for warehouse tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ringledger.operators.joins import filter_by_batch_keys
from ringledger.storage.warehouse import Table

_REVISION = "revision"


class KeyedTable:
    """A merge-on-read table in which the latest rows written for a key supersede earlier ones.

    ``part`` is a SQL partition expression that maps the keys to a limited number of integers, such
    as id ranges. A batch reads only the partitions containing its keys, and appends rows for the
    keys it changes. A partition is compacted once it has ``compact_after`` folders, which bounds
    the number of revisions per key.
    """

    def __init__(
        self, table: Table, keys: Sequence[str], part: str, compact_after: int = 16
    ):
        self.table = table
        self.keys = list(keys)
        self.part = f"coalesce({part}, -1)"
        self.compact_after = compact_after

    def _current(self, revisions: DataFrame) -> DataFrame:
        latest_revision = F.max(_REVISION).over(Window.partitionBy(*self.keys))
        flagged = revisions.withColumn("_current", col(_REVISION) == latest_revision)
        return flagged.filter("_current").drop("_current")

    def read(self) -> DataFrame:
        """Return the current rows for every key."""
        return self._current(self.table.read()).drop(_REVISION)

    def rows_for(self, batch: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``batch``, using null-safe key matching."""
        manifest = self.table.manifest()
        folders = manifest.folders
        if manifest.by_part == self.part:
            partitions = batch.selectExpr(self.part).distinct().collect()
            folders = manifest.folders_of_parts(part for (part,) in partitions)
        revisions = filter_by_batch_keys(
            self.table.read_folders(folders), batch, self.keys
        )
        return self._current(revisions).drop(_REVISION)

    def upsert(self, rows: DataFrame, *, afresh: bool = False, **notes) -> None:
        """Upsert ``rows`` by key, or overwrite the whole table if ``afresh`` is set.

        A table stored with a different ``part`` expression is repartitioned during the write.
        """
        manifest = self.table.manifest()
        changes = rows.withColumn(_REVISION, lit(manifest.version + 1).cast("bigint"))
        incremental = manifest.by_part == self.part and not afresh
        replaced = (
            manifest.crowded_folders(self.compact_after)
            if incremental
            else manifest.folders
        )
        if replaced and not afresh:
            changes = self._current(
                self.table.read_folders(replaced).unionByName(changes)
            )
        self.table.write_parts(changes, self.part, replaced, **notes)
