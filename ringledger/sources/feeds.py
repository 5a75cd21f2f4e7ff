"""Locate and read a job's raw inputs."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from ringledger.config import TIME_ZONE
from ringledger.operators.columns import conform_to_schema
from ringledger.sources.schemas import RAW_SCHEMAS
from ringledger.storage.filesystem import Location
from ringledger.storage.warehouse import Table


@dataclass(frozen=True)
class Feeds:
    """The raw inputs, each read with its declared schema.

    An input is ``<folder>/<name>.parquet``, or the table of that name if the folder is a warehouse.
    ``inputs`` overrides any of them (e.g. from a database, catalog or folder) with a DataFrame or
    a callable returning one. ``zone`` is the time zone of all wall-clock times in the inputs.
    """

    spark: SparkSession
    folder: str | None = None
    inputs: Mapping[str, DataFrame | Callable[[], DataFrame]] = field(
        default_factory=dict
    )
    zone: str = TIME_ZONE
    fingerprints: Mapping[str, str | None] = field(default_factory=dict)

    def __post_init__(self):
        if unknown := sorted(set(self.inputs) - set(RAW_SCHEMAS)):
            raise ValueError(
                f"unknown inputs {unknown}; expected some of {sorted(RAW_SCHEMAS)}"
            )

    @classmethod
    def open(cls, spark: SparkSession, source: "Source") -> "Feeds":
        """Resolve a job's ``source`` argument."""
        return source if isinstance(source, Feeds) else cls(spark, str(source))

    def with_input(
        self,
        name: str,
        data: DataFrame | Callable[[], DataFrame],
        fingerprint: str | None = None,
    ) -> "Feeds":
        """Return a copy of these feeds with one input overridden."""
        fingerprints = {**self.fingerprints, name: fingerprint}
        return replace(
            self, inputs={**self.inputs, name: data}, fingerprints=fingerprints
        )

    def has(self, name: str) -> bool:
        """Return whether the named input is available."""
        return name in self.inputs or (
            self.folder is not None and self._locate(name).exists()
        )

    def _locate(self, name: str) -> Table | Location:
        if self.folder is None:
            raise ValueError(f"no source was given for input {name!r}")
        folder = Location(self.spark, self.folder)
        table = Table(folder / name)
        return table if table.exists() else folder / f"{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a raw input with exactly its declared columns."""
        schema = RAW_SCHEMAS[name]
        if name in self.inputs:
            override = self.inputs[name]
            return conform_to_schema(
                override() if callable(override) else override, schema
            )
        source = self._locate(name)
        if isinstance(source, Table):
            return conform_to_schema(source.read(), schema)
        return self.spark.read.schema(schema).parquet(source.path)

    def fingerprint(self, name: str) -> str | None:
        """Return an input's change-detection fingerprint, or None for an override without one."""
        if name in self.inputs:
            return self.fingerprints.get(name)
        source = self._locate(name)
        if isinstance(source, Table):
            return f"{source.location.path}:{source.manifest().version}"
        return f"{source.path}:{source.fingerprint()}"


Source = str | Feeds
