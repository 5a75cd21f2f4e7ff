"""The daily refresh: check feed freshness, reload the live tables and republish the views.

A refresh may span several runs. Each completed load is checkpointed under ``_refreshes``, and a
retry skips any load whose checkpoint still matches its inputs.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from ringledger.config import AS_OF, CUTOVER
from ringledger.incremental.calls import catch_up_calls
from ringledger.incremental.tables import (
    catch_up_forms,
    catch_up_messages,
    catch_up_practices,
)
from ringledger.loads.calls import load_calls
from ringledger.loads.forms import FORMS, load_form_leads
from ringledger.loads.history import PRIOR_BILLABLES, load_prior_billables
from ringledger.loads.messages import load_messages
from ringledger.loads.practices import PRACTICES, load_practices
from ringledger.loads.tables import StoredTables
from ringledger.loads.vintages import CALLS, MESSAGES, VINTAGE_TABLES
from ringledger.operators.columns import union_by_name
from ringledger.plans.catalog import CLIENT_REPORT, NAMESPACE, run_sql
from ringledger.plans.views import (
    latest_versions,
    open_views,
    publication_journal,
    publish_views,
    published_tables,
)
from ringledger.quality.arrivals import freshness_report
from ringledger.session import run_concurrently
from ringledger.sources.feeds import Feeds, Source
from ringledger.storage.filesystem import Journal
from ringledger.storage.warehouse import Target, Warehouse

FRESHNESS = "freshness_report"
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadSpec:
    """A target table, the job that loads it and the job's inputs."""

    table: str
    job: Callable[[SparkSession, Feeds, Warehouse], object]
    inputs: tuple[str, ...]
    only_once: bool = False


LOADS = (
    LoadSpec(PRIOR_BILLABLES, load_prior_billables, ("history_rows",), only_once=True),
    LoadSpec(PRACTICES, load_practices, ("practice_sheet",)),
    LoadSpec(CALLS, load_calls, ("carrier_rows", "toll_sheet", "lake_files")),
    LoadSpec(MESSAGES, load_messages, ("message_rows", "lake_files")),
    LoadSpec(FORMS, load_form_leads, ("form_leads", "practice_sheet")),
)
_INCREMENTAL_JOBS = {
    PRACTICES: catch_up_practices,
    CALLS: catch_up_calls,
    MESSAGES: catch_up_messages,
    FORMS: catch_up_forms,
}
INCREMENTAL_LOADS = tuple(
    replace(load, job=_INCREMENTAL_JOBS.get(load.table, load.job)) for load in LOADS
)

# Names of the account column across the published tables and views.
_ACCOUNT_COLUMNS = {"acct_af", "acct", "att_af_acct", "af_group", "af_acct"}


class RefreshFailed(RuntimeError):
    """Raised when a load fails. No views are republished; rerun the refresh to resume."""


class _RefreshRun:
    """A single attempt at the warehouse's pending refresh."""

    def __init__(self, feeds: Feeds, warehouse: Warehouse, as_of: datetime):
        self.feeds = feeds
        self.warehouse = warehouse
        self.as_of = as_of.isoformat()
        self.finished = Journal(warehouse.location / "_refreshes" / "finished")
        self.folder = (
            warehouse.location / "_refreshes" / str(self.finished.last_number() + 1)
        )
        self.number = Journal(self.folder / "runs").append({"as_of": self.as_of})

    def _state_of_inputs(self, load: LoadSpec) -> dict[str, str]:
        """Return the load's input fingerprints and the time zone, for change detection.

        Inputs without a fingerprint, such as databases, fall back to ``as_of``.
        """
        fingerprints = {
            name: self.feeds.fingerprint(name) or self.as_of for name in load.inputs
        }
        return fingerprints | {"zone": self.feeds.zone}

    def ensure(self, load: LoadSpec) -> dict:
        """Run a load if needed and return its checkpoint, with ``run`` and table ``versions``."""
        journal = Journal(self.folder / load.table)
        checkpoint = journal.latest() or {}
        versions = latest_versions(self.warehouse, load.table)
        if load.only_once and versions[load.table]:
            return {"run": checkpoint.get("run"), "versions": versions}
        try:
            input_state = self._state_of_inputs(load)
            if (checkpoint.get("given"), checkpoint.get("versions")) == (
                input_state,
                versions,
            ):
                _log.info("%s was loaded by run %d", load.table, checkpoint["run"])
                return checkpoint
            load.job(self.feeds.spark, self.feeds, self.warehouse)
        except Exception as error:
            raise RefreshFailed(
                f"run {self.number} could not load {load.table}"
            ) from error
        versions = latest_versions(self.warehouse, load.table)
        checkpoint = {"run": self.number, "versions": versions, "given": input_state}
        journal.append(checkpoint)
        return checkpoint

    def finish(self) -> None:
        """Mark this refresh as complete so that the next run starts a new one."""
        self.finished.append({"run": self.number})


def refresh(
    feeds: Feeds,
    warehouse: Warehouse,
    loads: Sequence[LoadSpec] = LOADS,
    *,
    cutover: date = CUTOVER,
    as_of: datetime = AS_OF,
    parallel: bool = True,
    namespace: str | None = None,
) -> None:
    """Run or resume a refresh. Stale feeds only log a warning; a failed load fails the run."""
    freshness = warehouse.store(
        FRESHNESS, freshness_report(feeds.spark, feeds, as_of=as_of)
    )
    fresh_feeds = {row.feed for row in freshness.filter("is_fresh").collect()}
    for feed in VINTAGE_TABLES.keys() - fresh_feeds:
        _log.warning("feed %s has no fresh file as of %s", feed, as_of)

    run = _RefreshRun(feeds, warehouse, as_of)
    steps = [partial(run.ensure, load) for load in loads]
    results = (
        run_concurrently(feeds.spark, *steps)
        if parallel
        else [step() for step in steps]
    )
    settings = {"cutover": cutover.isoformat(), "zone": feeds.zone}
    publish_views(
        warehouse,
        {
            name: version
            for result in results
            for name, version in result["versions"].items()
        },
        settings | {"namespace": namespace} if namespace else settings,
        run=run.number,
        loaded_in_run={
            load.table: result["run"] for load, result in zip(loads, results)
        },
    )
    run.finish()


def _published_objects(warehouse: Warehouse) -> dict[str, DataFrame]:
    tables = published_tables(warehouse)
    return {load.table: tables.read(load.table) for load in LOADS} | open_views(
        warehouse
    )


def _vintage_of(tables: StoredTables, name: str) -> Column:
    vintage = (
        tables.read(VINTAGE_TABLES[name]).scalar()
        if name in VINTAGE_TABLES
        else lit(None)
    )
    return vintage.cast("timestamp_ntz").alias("vintage")


def warehouse_contents(warehouse: Warehouse) -> DataFrame:
    """Return the row count, vintage and completing run of each published table and view."""
    tables = published_tables(warehouse)
    publication = publication_journal(warehouse).latest()

    def summarize(name: str, df: DataFrame) -> DataFrame:
        run_number = publication["loaded_in_run"].get(name, publication["run"])
        return df.agg(count("*").alias("row_count")).select(
            lit(name).alias("object_name"),
            lit("table" if name in tables.versions else "view").alias("kind"),
            "row_count",
            _vintage_of(tables, name),
            lit(run_number).cast("int").alias("finished_in_run"),
        )

    return union_by_name(*starmap(summarize, _published_objects(warehouse).items()))


def contents_by_account(warehouse: Warehouse) -> DataFrame:
    """Return the per-account row counts and the vintage of each published table and view."""
    tables = published_tables(warehouse)

    def summarize(name: str, df: DataFrame) -> DataFrame:
        (account,) = _ACCOUNT_COLUMNS.intersection(df.columns)
        counts = df.groupBy(col(account).alias("account")).agg(
            count("*").alias("row_count")
        )
        return counts.select(
            lit(name).alias("object_name"), "*", _vintage_of(tables, name)
        )

    return union_by_name(*starmap(summarize, _published_objects(warehouse).items()))


def refresh_warehouse(
    spark: SparkSession,
    source: Source,
    warehouse: Target = None,
    *,
    cutover: date = CUTOVER,
    as_of: datetime = AS_OF,
    parallel: bool = True,
) -> DataFrame:
    """Check feed freshness, reload the four live tables and republish the five report views.

    Historical billing data is imported on the first refresh only. Rerun after a failure to resume.
    """
    feeds = Feeds.open(spark, source)
    warehouse = Warehouse.open(spark, warehouse)
    refresh(feeds, warehouse, cutover=cutover, as_of=as_of, parallel=parallel)
    return warehouse_contents(warehouse).drop("finished_in_run")


def refresh_incremental(
    spark: SparkSession,
    source: Source,
    warehouse: Target = None,
    *,
    cutover: date = CUTOVER,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Merge new reports and changed lookups, producing the same views as a full refresh.

    Falls back to a full refresh if no views are published, and publishes nothing if nothing has
    changed. Rerun after a failure to resume. Returns row counts for each table and view by account.
    """
    feeds = Feeds.open(spark, source)
    warehouse = Warehouse.open(spark, warehouse)
    loads = INCREMENTAL_LOADS if publication_journal(warehouse).latest() else LOADS
    refresh(feeds, warehouse, loads, cutover=cutover, as_of=as_of)
    return contents_by_account(warehouse)


def publish_sql_catalog(
    spark: SparkSession,
    source: Source,
    warehouse: Target = None,
    *,
    namespace: str = NAMESPACE,
    sql: str = CLIENT_REPORT,
    cutover: date = CUTOVER,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Refresh, publish the tables, vintages and views to the SQL catalog, and run ``sql`` on them.

    Any later job that republishes this warehouse's views also updates the namespace.
    """
    feeds = Feeds.open(spark, source)
    warehouse = Warehouse.open(spark, warehouse)
    refresh(feeds, warehouse, cutover=cutover, as_of=as_of, namespace=namespace)
    return run_sql(spark, sql, namespace)
