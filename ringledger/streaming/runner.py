"""Shared streaming utilities: landing folders, checkpoints and idempotent batch writes.

No job uses a watermark, because reports arrive weeks late and billing keys never expire. Previously
seen keys are looked up in the stored tables instead, which can be pruned by month and are not held
in executor memory.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ringledger.sources.schemas import RAW_SCHEMAS
from ringledger.storage.keyed import KeyedTable
from ringledger.storage.warehouse import Table, Warehouse


@dataclass(frozen=True)
class Landing:
    """Source and trigger settings for Parquet files arriving in ``<folder>/<input name>/``.

    All rows of a report must arrive in the same batch; landing them in one file ensures this.
    Without an ``interval`` such as ``"1 minute"``, a job processes the available files and stops.
    """

    folder: str
    files_per_batch: int | None = None
    interval: str | None = None

    def stream(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a raw input as a stream with its declared schema."""
        reader = spark.readStream.schema(RAW_SCHEMAS[name]).option(
            "recursiveFileLookup", True
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(f"{self.folder}/{name}")


@dataclass(frozen=True)
class MicroBatch:
    """A streaming micro-batch whose writes are idempotent on replay.

    Each write records the batch id in the manifest that commits its rows. When Spark replays the
    batch after a restart, tables that have already committed it are skipped.
    """

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def _note(self) -> dict[str, int]:
        return {f"stream {self.stream_id}": self.number}

    def _is_new_to(self, table: Table) -> bool:
        last_batch_id = table.manifest().notes.get(f"stream {self.stream_id}")
        return last_batch_id is None or last_batch_id < self.number

    def append(
        self, table: Table, rows: DataFrame, by_month: str | None = None
    ) -> None:
        if self._is_new_to(table):
            table.append(rows, by_month=by_month, **self._note)
            table.compact_appends()

    def upsert(self, keyed_table: KeyedTable, rows: DataFrame) -> None:
        if self._is_new_to(keyed_table.table):
            keyed_table.upsert(rows, **self._note)


def run_stream(
    stream: DataFrame,
    name: str,
    landing: Landing,
    warehouse: Warehouse,
    write_batch: Callable[[MicroBatch], None],
    output_mode: str = "append",
) -> None:
    """Pass each micro-batch to ``write_batch``, resuming from the warehouse's checkpoint."""
    checkpoint = warehouse.location / "_checkpoints" / name

    def on_batch(rows: DataFrame, batch_id: int) -> None:
        # Batch ids restart with a new checkpoint, so they are only unique within its query id.
        write_batch(
            MicroBatch(rows, (checkpoint / "metadata").read_json()["id"], batch_id)
        )

    trigger = (
        {"processingTime": landing.interval}
        if landing.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    query = writer.option("checkpointLocation", checkpoint.path).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not (checkpoint / "commits").names():
        # No files have landed yet. Write an empty batch so the output tables exist for readers.
        on_batch(warehouse.spark.createDataFrame([], stream.schema), -1)
