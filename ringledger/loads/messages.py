"""Load the answering service's workbook rows into the message table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from ringledger.functions.filenames import workbook_account
from ringledger.functions.text import read_number, remap
from ringledger.loads.vintages import MESSAGES, publish_file_vintage
from ringledger.operators.numbering import add_global_row_number
from ringledger.operators.validation import (
    collect_violations,
    outside_domain,
    unreadable,
)
from ringledger.session import run_concurrently
from ringledger.sources.feeds import Feeds, Source
from ringledger.storage.loaded_files import LoadedFiles
from ringledger.storage.warehouse import Target, Warehouse

CLIENT_DOMAIN = "message_client_domain"
ISSUES = "message_issues"
LOADED_WORKBOOKS = "merged_message_files"
MESSAGE_ROW_KEY = ("file_path", "sheet_name", "row_no")
READERS = {"callerid": read_number, "zipcode": read_number}

# Postal codes of the 50 US states, the District of Columbia and the territories.
STATE_CODES = """
    AK AL AR AS AZ CA CO CT DC DE FL GA GU HI IA ID IL IN KS KY LA MA MD ME MI MN MO MP MS
    MT NC ND NE NH NJ NM NV NY OH OK OR PA PR RI SC SD TN TX UM UT VA VI VT WA WI WV WY
""".split()


def _drop_footer_rows(raw_messages: DataFrame) -> DataFrame:
    return raw_messages.filter(col("connected").isNotNull())


def _has_unknown_state() -> Column:
    return outside_domain(col("statecheck"), STATE_CODES)


def clean_messages(raw_messages: DataFrame) -> DataFrame:
    """Parse the rows that have a timestamp. Duplicates are kept, as billing merges them later."""
    return _drop_footer_rows(raw_messages).withColumns(
        {
            **{name: parse(col(name)) for name, parse in READERS.items()},
            "call_for_ad": remap(col("call_for_ad"), {"Yes": True, "No": False}),
            "acct": workbook_account("file_path"),
            "call_date": col("connected").cast("date"),
        }
    )


def message_issues(raw_messages: DataFrame) -> DataFrame:
    """Return one row per unparseable number or unknown state code, with its source location."""
    checks = [
        *unreadable(READERS),
        ("statecheck", "unknown_state", _has_unknown_state()),
    ]
    return collect_violations(
        _drop_footer_rows(raw_messages), checks, keep=MESSAGE_ROW_KEY
    )


def build_client_domain(messages: DataFrame) -> DataFrame:
    """Return the distinct client names, numbered in code point order, with message counts."""
    with_client = messages.filter(col("client").isNotNull())
    counts = with_client.groupBy("client").agg(count("*").alias("message_count"))
    return add_global_row_number(counts, ["client"], "ordinal").select(
        "client", "ordinal", "message_count"
    )


def loaded_workbooks(warehouse: Warehouse) -> LoadedFiles:
    """Return the tracker of workbooks already loaded into the message table."""
    return LoadedFiles(warehouse.table(MESSAGES), warehouse.table(LOADED_WORKBOOKS))


def load_messages(
    spark: SparkSession, source: Source, warehouse: Target = None
) -> DataFrame:
    """Load the message table, and write its issue report, client domain and vintage."""
    feeds, warehouse = Feeds.open(spark, source), Warehouse.open(spark, warehouse)
    file_listing = feeds.table("lake_files")
    raw_messages = feeds.table("message_rows")
    with loaded_workbooks(warehouse).replacing(
        raw_messages.select("file_path").distinct()
    ) as metadata:
        warehouse.table(MESSAGES).replace(clean_messages(raw_messages), **metadata)
        messages = warehouse.read(MESSAGES)
        run_concurrently(
            spark,
            lambda: warehouse.table(ISSUES).replace(message_issues(raw_messages)),
            lambda: warehouse.table(CLIENT_DOMAIN).replace(
                build_client_domain(messages)
            ),
            lambda: publish_file_vintage(warehouse, MESSAGES, file_listing, feeds.zone),
        )
    return messages


def message_client_domain(spark: SparkSession, source: Source) -> DataFrame:
    """List the distinct client names in the message feed, used as that column's enum values."""
    return build_client_domain(
        clean_messages(Feeds.open(spark, source).table("message_rows"))
    )


def state_domain_violations(spark: SparkSession, source: Source) -> DataFrame:
    """List the messages whose ``statecheck`` does not exactly match a US state or territory code."""
    messages = clean_messages(Feeds.open(spark, source).table("message_rows"))
    violations = messages.filter(_has_unknown_state())
    return violations.select(*MESSAGE_ROW_KEY, "acct", "call_date", "statecheck")
