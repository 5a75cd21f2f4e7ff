"""Access to the five cleaned tables that reports use, from raw feeds or a warehouse."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ringledger.config import TIME_ZONE
from ringledger.loads.calls import (
    parse_carrier_reports,
    clean_calls,
    from_stored_calls,
    filter_valid_lines,
)
from ringledger.loads.forms import FORMS, clean_form_leads
from ringledger.loads.history import PRIOR_BILLABLES, clean_history
from ringledger.loads.messages import clean_messages
from ringledger.loads.practices import PRACTICES, build_label_map, clean_practices
from ringledger.loads.tolls import assign_account, toll_account_map
from ringledger.loads.vintages import CALLS, MESSAGES
from ringledger.session import run_concurrently
from ringledger.sources.feeds import Feeds, Source
from ringledger.storage.scratch import materialize
from ringledger.storage.warehouse import Warehouse

HOT_CALLERS = "hot_callers"


class Tables(ABC):
    """Interface for reading calls, messages, form leads, billing history and practices."""

    zone: str

    @staticmethod
    def open(spark: SparkSession, source: "TableSource") -> "Tables":
        """Resolve a report's ``source``: a loaded warehouse, or raw feeds to clean on the fly."""
        if isinstance(source, Tables):
            return source
        if isinstance(source, Warehouse):
            return StoredTables(source)
        return FeedTables(Feeds.open(spark, source))

    @abstractmethod
    def calls(self, *columns: str) -> DataFrame:
        """Return the given columns of the call table."""

    def callers(self) -> DataFrame:
        """Return the distinct ``number_orig`` and ``acct_af`` pairs in the call table."""
        return self.calls("number_orig", "acct_af").distinct()

    def hot_callers(self) -> DataFrame | None:
        """Return the highest-volume callers if precomputed for this exact snapshot, else None."""
        return None

    @abstractmethod
    def messages(self) -> DataFrame:
        """Return the answering service's messages."""

    @abstractmethod
    def forms(self) -> DataFrame:
        """Return the web-form leads."""

    @abstractmethod
    def prior(self) -> DataFrame:
        """Return the previously billed leads from the legacy billing history."""

    @abstractmethod
    def practices(self) -> DataFrame:
        """Return the practice dimension."""

    @abstractmethod
    def reusable(self, *dfs: DataFrame) -> list[DataFrame]:
        """Materialize selections from these tables if needed to make repeated scans cheap."""


class FeedTables(Tables):
    """Tables computed lazily from the raw feeds."""

    def __init__(self, feeds: Feeds):
        self.feeds = feeds
        self.zone = feeds.zone

    def calls(self, *columns: str) -> DataFrame:
        return clean_calls(self.feeds, columns)

    def callers(self) -> DataFrame:
        # Duplicate lines add no new callers, so skip the deduplication shuffle.
        toll_map = toll_account_map(self.feeds.spark, self.feeds)
        lines = assign_account(
            filter_valid_lines(parse_carrier_reports(self.feeds)), toll_map
        )
        return lines.select("number_orig", "acct_af").distinct()

    def messages(self) -> DataFrame:
        return clean_messages(self.feeds.table("message_rows"))

    def forms(self) -> DataFrame:
        return clean_form_leads(
            self.feeds.table("form_leads"), build_label_map(self.practices())
        )

    def prior(self) -> DataFrame:
        return clean_history(self.feeds.table("history_rows"), self.zone)

    def practices(self) -> DataFrame:
        return clean_practices(self.feeds.table("practice_sheet"))

    def reusable(self, *dfs: DataFrame) -> list[DataFrame]:
        return run_concurrently(
            self.feeds.spark, *[partial(materialize, df) for df in dfs]
        )


class StoredTables(Tables):
    """Tables read from a warehouse at the given versions, defaulting to the latest."""

    def __init__(
        self,
        warehouse: Warehouse,
        versions: Mapping[str, int] | None = None,
        zone: str = TIME_ZONE,
    ):
        self.warehouse = warehouse
        self.versions = versions or {}
        self.zone = zone

    def read(self, name: str) -> DataFrame:
        return self.warehouse.table(name).read(version=self.versions.get(name))

    def calls(self, *columns: str) -> DataFrame:
        return from_stored_calls(self.read(CALLS)).select(*columns)

    def hot_callers(self) -> DataFrame | None:
        return self.read(HOT_CALLERS) if HOT_CALLERS in self.versions else None

    def messages(self) -> DataFrame:
        return self.read(MESSAGES)

    def forms(self) -> DataFrame:
        return self.read(FORMS)

    def prior(self) -> DataFrame:
        return self.read(PRIOR_BILLABLES)

    def practices(self) -> DataFrame:
        return self.read(PRACTICES)

    def reusable(self, *dfs: DataFrame) -> list[DataFrame]:
        return list(dfs)


TableSource = Source | Warehouse | Tables
