"""Publish and read a warehouse's five report views.

Publishing pins the views to specific versions of the tables and their vintages. Any session can
then open them, and reads that snapshot until the next run completes.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from ringledger.billing.deliveries import delivery_history, lead_deliveries
from ringledger.billing.leads import billable_leads
from ringledger.loads.tables import HOT_CALLERS, StoredTables
from ringledger.loads.vintages import VINTAGE_TABLES
from ringledger.plans.catalog import register_catalog_objects
from ringledger.storage.filesystem import Journal
from ringledger.storage.warehouse import Warehouse
from ringledger.traffic.outcomes import call_deliveries, call_summary, count_hot_callers


def publication_journal(warehouse: Warehouse) -> Journal:
    """Return the journal that records each publication of the views."""
    return Journal(warehouse.location / "_views")


def latest_versions(warehouse: Warehouse, table_name: str) -> dict[str, int]:
    """Return the latest version of a table and of its vintage table, if it has one."""
    names = filter(None, (table_name, VINTAGE_TABLES.get(table_name)))
    return {name: warehouse.table(name).manifest().version for name in names}


def publish_views(
    warehouse: Warehouse,
    versions: Mapping[str, int],
    settings: Mapping[str, str],
    **metadata,
) -> None:
    """Atomically pin the views to the given table versions, unless they are already up to date.

    ``settings`` holds the ``cutover``, the ``zone`` and an optional SQL catalog ``namespace`` to
    keep in sync. Omitted versions and settings retain their last published values.
    """
    journal = publication_journal(warehouse)
    previous = journal.latest() or {"versions": {}}
    entry = {**previous, **settings, "versions": {**previous["versions"], **versions}}
    if entry != previous:
        hot_callers_table = warehouse.table(HOT_CALLERS)
        tables = StoredTables(warehouse, entry["versions"], entry["zone"])
        hot_callers_table.replace(count_hot_callers(warehouse.spark, tables))
        entry["versions"][HOT_CALLERS] = hot_callers_table.manifest().version
        journal.append(entry | metadata)
    if "namespace" in entry:
        register_catalog_objects(
            published_tables(warehouse), entry["namespace"], entry["cutover"]
        )


def republish(warehouse: Warehouse, table_name: str) -> None:
    """Update the published views, if any, to the latest version of a table."""
    if publication_journal(warehouse).latest():
        publish_views(warehouse, latest_versions(warehouse, table_name), {})


def published_tables(warehouse: Warehouse) -> StoredTables:
    """Return the tables and vintages at their last published versions."""
    if (publication := publication_journal(warehouse).latest()) is None:
        raise FileNotFoundError(
            f"no views have been published at {warehouse.location.path}"
        )
    return StoredTables(warehouse, publication["versions"], publication["zone"])


def open_views(
    warehouse: Warehouse, drop_unmatched: bool = False
) -> dict[str, DataFrame]:
    """Return the last published views and register them as temp views for ``spark.sql``."""
    spark = warehouse.spark
    tables = published_tables(warehouse)
    cutover = date.fromisoformat(publication_journal(warehouse).latest()["cutover"])
    views = {
        "lead_deliveries": lead_deliveries(spark, tables),
        "call_deliveries": call_deliveries(spark, tables),
        "call_summary": call_summary(spark, tables, drop_unmatched=drop_unmatched),
        "delivery_history": delivery_history(spark, tables, cutover=cutover),
        "billable_leads": billable_leads(spark, tables, cutover=cutover),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return views


def expired_folders(warehouse: Warehouse, keep: int = 2) -> list[str]:
    """List folders unreferenced by the last ``keep`` table versions and last ``keep`` publications.

    Nothing is deleted. A retention policy may remove them while no job is writing.
    """
    if keep < 1:
        raise ValueError("the current version must be kept")
    journal = publication_journal(warehouse)
    pins = [
        journal.read(n)["versions"] for n in range(1, journal.last_number() + 1)[-keep:]
    ]
    return [
        folder
        for name in warehouse.location.names()
        if (table := warehouse.table(name)).exists()
        for folder in table.superseded_folders(
            keep, [pin[name] for pin in pins if name in pin]
        )
    ]
