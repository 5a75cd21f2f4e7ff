"""Load the legacy billing history into the table of previously billed leads.

No row is ever dropped here, because a missing row could cause a client to be billed twice.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count

from ringledger.functions.clock import to_instant
from ringledger.functions.text import null_if_in, read_date_time, read_number
from ringledger.operators.columns import with_columns_no_pushdown
from ringledger.operators.validation import (
    Readers,
    collect_violations,
    profile_columns,
    unreadable,
)
from ringledger.session import run_concurrently
from ringledger.sources.feeds import Feeds, Source
from ringledger.storage.warehouse import Target, Warehouse

PRIOR_BILLABLES = "prior_billables"
ISSUES = "prior_billables_issues"
PROFILE = "prior_billables_profile"

# Placeholders for missing values in the billing history.
NULL_TOKENS = ("", "NA", "N/A", "null")
_NUMBERS = ("callerid", "toll", "af_acct")


def _read_date(text: Column) -> Column:
    return read_date_time(text).cast("date")


def history_readers(zone: str) -> Readers:
    """Return the parser for each typed column, to apply after replacing null tokens."""
    return {
        **dict.fromkeys(_NUMBERS, read_number),
        "call_date": _read_date,
        "lead_delivery_date": _read_date,
        "processed": lambda text: to_instant(read_date_time(text), zone),
    }


def replace_null_tokens(df: DataFrame) -> DataFrame:
    """Replace missing-value placeholders with null in every string column."""
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    return df.withColumns(
        {name: null_if_in(col(name), NULL_TOKENS) for name in string_columns}
    )


def clean_history(raw_history: DataFrame, zone: str) -> DataFrame:
    """Parse the billing history. A missing or invalid delivery date falls back to the call date."""
    call_date = _read_date(col("call_date"))
    delivery_date = coalesce(_read_date(col("lead_delivery_date")), call_date)
    return (
        with_columns_no_pushdown(
            replace_null_tokens(raw_history), lead_delivery_date=delivery_date
        )
        .withColumns(
            {
                **{name: read_number(col(name)) for name in _NUMBERS},
                "call_date": call_date,
                "processed": read_date_time(col("processed")),
            }
        )
        .withColumn("processed", to_instant(col("processed"), zone))
        .select(*raw_history.columns)
    )


def find_history_issues(raw_history: DataFrame, zone: str) -> DataFrame:
    """Count the rows for each unparseable value."""
    violations = collect_violations(
        replace_null_tokens(raw_history), unreadable(history_readers(zone))
    )
    return violations.groupBy(*violations.columns).agg(count("*").alias("row_count"))


def load_prior_billables(
    spark: SparkSession, source: Source, warehouse: Target = None
) -> DataFrame:
    """Load the billing history, so that returning callers are not billed again."""
    feeds, warehouse = Feeds.open(spark, source), Warehouse.open(spark, warehouse)
    raw_history = feeds.table("history_rows")
    prior_billables, _ = run_concurrently(
        spark,
        lambda: warehouse.store(
            PRIOR_BILLABLES, clean_history(raw_history, feeds.zone)
        ),
        lambda: warehouse.table(ISSUES).replace(
            find_history_issues(raw_history, feeds.zone)
        ),
    )
    warehouse.table(PROFILE).replace(profile_columns(prior_billables))
    return prior_billables


def profile_prior_billables(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the cleaned billing history: each column's type and non-null count."""
    feeds = Feeds.open(spark, source)
    return profile_columns(clean_history(feeds.table("history_rows"), feeds.zone))
