"""TOML configuration for inputs and databases. See the README for an example."""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from ringledger.config import TIME_ZONE
from ringledger.sources.feeds import Feeds
from ringledger.sources.folders import read_folder, read_log_folder
from ringledger.storage.database import Database


def _expand_env_vars(options: Mapping[str, object]) -> dict[str, str]:
    """Expand ``$NAME`` environment variables in option values, so secrets stay out of the file."""
    return {name: os.path.expandvars(str(value)) for name, value in options.items()}


@dataclass(frozen=True)
class Settings:
    """Top-level settings from the TOML file."""

    zone: str = TIME_ZONE
    inputs: Mapping[str, Mapping] = field(default_factory=dict)
    databases: Mapping[str, Mapping] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> "Settings":
        with open(path, "rb") as file:
            return cls(**tomllib.load(file))

    def database(self, name: str) -> Database:
        """Return the database configured under ``[databases.<name>]``."""
        if name not in self.databases:
            raise ValueError(f"the settings have no [databases.{name}] section")
        section = self.databases[name]
        return Database(
            **{**section, "options": _expand_env_vars(section.get("options", {}))}
        )

    def feeds(self, spark: SparkSession, folder: str | None) -> Feeds:
        """Return feeds that lazily open each configured input on first use."""
        inputs = {
            name: cache(partial(self._open_input, spark, name)) for name in self.inputs
        }
        return Feeds(spark, folder, inputs, self.zone)

    def _open_input(self, spark: SparkSession, name: str) -> DataFrame:
        section = self.inputs[name]
        if "folder" in section:
            read = read_log_folder if name == "log_files" else read_folder
            df = read(spark, section["folder"], section.get("glob", "*"))
        elif "query" in section:
            df = self.database(section["database"]).query(spark, section["query"])
        elif "database" in section:
            database = self.database(section["database"])
            df = database.read(spark, section["table"], section.get("split_by"))
        elif "format" in section:
            options = _expand_env_vars(section.get("options", {}))
            df = spark.read.format(section["format"]).options(**options).load()
        elif "table" in section:
            df = spark.table(section["table"])
        else:
            raise ValueError(
                f"[inputs.{name}] needs a folder, database, format or table"
            )
        return df.withColumnsRenamed(dict(section.get("rename", {})))
