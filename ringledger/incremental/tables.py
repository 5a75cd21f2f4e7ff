"""Incremental loads of the message, practice and form tables that write only when data changes."""

from pyspark.sql import SparkSession

from ringledger.incremental.batches import digest, find_new_files
from ringledger.loads.forms import FORMS, load_form_leads
from ringledger.loads.messages import (
    CLIENT_DOMAIN,
    ISSUES,
    clean_messages,
    build_client_domain,
    load_messages,
    loaded_workbooks,
    message_issues,
)
from ringledger.loads.practices import PRACTICES, load_practices
from ringledger.loads.tables import FeedTables
from ringledger.loads.vintages import MESSAGES, update_file_vintage
from ringledger.sources.feeds import Feeds
from ringledger.storage.loaded_files import append_files_once, filter_by_files
from ringledger.storage.scratch import materialized
from ringledger.storage.warehouse import Warehouse


def catch_up_messages(spark: SparkSession, feeds: Feeds, warehouse: Warehouse) -> None:
    """Append messages from unprocessed workbooks, then update the client names and data vintage."""
    loaded_files = loaded_workbooks(warehouse)
    if not loaded_files.are_known():
        load_messages(spark, feeds, warehouse)
        return
    new_files = find_new_files(feeds, "message_rows", loaded_files)
    if not new_files.isEmpty():
        with materialized(
            filter_by_files(feeds.table("message_rows"), new_files)
        ) as raw_rows:
            for name, new_rows in (
                (MESSAGES, clean_messages(raw_rows)),
                (ISSUES, message_issues(raw_rows)),
            ):
                append_files_once(warehouse.table(name), new_rows, new_files)
                warehouse.table(name).compact_appends()
        warehouse.table(CLIENT_DOMAIN).replace(
            build_client_domain(warehouse.read(MESSAGES))
        )
        loaded_files.add(new_files)
    update_file_vintage(warehouse, MESSAGES, feeds)


def catch_up_practices(spark: SparkSession, feeds: Feeds, warehouse: Warehouse) -> None:
    """Reload the practices if the client sheet has changed."""
    if digest(FeedTables(feeds).practices()) != digest(warehouse.read(PRACTICES)):
        load_practices(spark, feeds, warehouse)


def catch_up_forms(spark: SparkSession, feeds: Feeds, warehouse: Warehouse) -> None:
    """Fully reload the form leads if they or their labels changed, as they have no merge key."""
    if digest(FeedTables(feeds).forms()) != digest(warehouse.read(FORMS)):
        load_form_leads(spark, feeds, warehouse)
