"""Ingest workbooks into the message table, handling schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    map_contains_key,
    map_filter,
    transform,
    transform_values,
)

from ringledger.functions.filenames import MESSAGE_WORKBOOKS
from ringledger.functions.text import read_date_time, read_number
from ringledger.loads.messages import MESSAGE_ROW_KEY, clean_messages
from ringledger.loads.vintages import MESSAGES, publish_file_vintage
from ringledger.operators.columns import with_columns_no_pushdown
from ringledger.session import run_concurrently
from ringledger.sources.decoding import DecodeResult
from ringledger.sources.feeds import Feeds, Source
from ringledger.sources.workbooks import (
    cell_as_text,
    date_value,
    read_workbooks,
    text_or_digits,
    select_cells_by_header,
)
from ringledger.storage.warehouse import Target, Warehouse

QUARANTINE = "unreadable_message_workbooks"
EXTRA_COLUMNS = "extra_columns"

# Each sheet has a title row followed by a header row. MESSAGE_HEADERS maps the answering
# service's headers to message table columns.
HEADER_ROW = 2
MESSAGE_HEADERS = {
    "Date/Time": "connected",
    "Recording#": "recording_id",
    "Caller ID": "callerid",
    "CallType": "call_for_ad",
    "Caller": "caller_name",
    "Phone": "phone",
    "Extension": "ext",
    "State": "addr_state",
    "City": "addr_city",
    "PracticeID": "practice_id",
    "BestTime": "besttime",
    "SentEmailsTo": "sent_emails_to",
    "Reference": "reference",
    "CityID": "city_id",
    "Email": "email",
    "StateCheck": "statecheck",
    "PostalCode": "zipcode",
    "MajorCity": "majorcity",
    "_DISPOSITION": "dispo",
    "History": "history",
    "PracticeName": "client",
}


def message_rows(sheet_rows: DataFrame) -> DataFrame:
    """Map sheet rows to the ``message_rows`` input schema by header name.

    Values under unknown headers are stored as strings in the ``extra_columns`` map, so an
    unexpected header in one file neither loses data nor changes the table's schema.
    """
    aligned = select_cells_by_header(sheet_rows, HEADER_ROW, MESSAGE_HEADERS)
    column_names = list(MESSAGE_HEADERS.values())
    timestamp_cell = col("picked")[column_names.index("connected")]
    parsed = with_columns_no_pushdown(
        aligned,
        connected=coalesce(
            date_value(timestamp_cell), read_date_time(timestamp_cell["text"])
        ),
        texts=transform("picked", text_or_digits),
    )
    columns = {name: col("texts")[index] for index, name in enumerate(column_names)}
    columns |= {
        name: read_number(columns[name]) for name in ("recording_id", "practice_id")
    }
    columns["connected"] = col("connected")

    unknown_headers = map_filter(
        "headers",
        lambda header, column_no: ~header.isin(*MESSAGE_HEADERS)
        & map_contains_key("cells", column_no),
    )
    columns[EXTRA_COLUMNS] = transform_values(
        unknown_headers,
        lambda _, column_no: cell_as_text(element_at("cells", column_no)),
    )
    return parsed.select(
        *MESSAGE_ROW_KEY, *[expr.alias(name) for name, expr in columns.items()]
    )


def store_workbooks(
    warehouse: Warehouse, workbooks: DecodeResult, feeds: Feeds
) -> DataFrame:
    """Overwrite the message table, its quarantine and vintage, and return the stored messages."""
    messages, _ = run_concurrently(
        feeds.spark,
        lambda: warehouse.store(
            MESSAGES, clean_messages(message_rows(workbooks.records))
        ),
        lambda: warehouse.table(QUARANTINE).replace(workbooks.unreadable),
    )
    publish_file_vintage(warehouse, MESSAGES, feeds.table("inbox_files"), feeds.zone)
    return messages


def ingest_message_workbooks(
    spark: SparkSession, source: Source, warehouse: Target = None
) -> DataFrame:
    """Load the message table from the inbox's workbooks, quarantining unreadable files."""
    feeds = Feeds.open(spark, source)
    workbooks = read_workbooks(feeds.table("inbox_files"), MESSAGE_WORKBOOKS)
    return store_workbooks(Warehouse.open(spark, warehouse), workbooks, feeds).drop(
        EXTRA_COLUMNS
    )
