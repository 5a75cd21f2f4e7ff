"""Strict loading: a single unparseable value blocks the load of its table."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ringledger.loads import forms, history, practices
from ringledger.operators.columns import union_by_name
from ringledger.operators.validation import count_unreadable
from ringledger.session import run_concurrently
from ringledger.sources.feeds import Feeds, Source
from ringledger.storage.warehouse import Target, Warehouse

FINDINGS = "strict_load_findings"

_LOADERS = {
    "form_leads": forms.load_form_leads,
    "history_rows": history.load_prior_billables,
    "practice_sheet": practices.load_practices,
}
_log = logging.getLogger(__name__)


def count_bad_values(feeds: Feeds) -> DataFrame:
    """Count the values that a permissive load would set to null, per input and typed column."""
    billing_history = history.replace_null_tokens(feeds.table("history_rows"))
    counts = {
        "form_leads": count_unreadable(feeds.table("form_leads"), forms.READERS),
        "history_rows": count_unreadable(
            billing_history, history.history_readers(feeds.zone)
        ),
        "practice_sheet": count_unreadable(
            feeds.table("practice_sheet"), practices.READERS
        ),
    }
    return union_by_name(
        *[
            df.select(lit(name).alias("source_table"), "*")
            for name, df in counts.items()
        ]
    )


def strict_load_gate(
    spark: SparkSession, source: Source, warehouse: Target = None
) -> DataFrame:
    """Load forms, history and practices only if valid, and report on every validated column.

    An input with a bad value leaves its stored table unchanged and does not block the others.
    """
    feeds, warehouse = Feeds.open(spark, source), Warehouse.open(spark, warehouse)
    findings = warehouse.store(FINDINGS, count_bad_values(feeds))
    invalid_tables = {
        row.source_table for row in findings.filter(col("bad_values") > 0).collect()
    }
    for name in sorted(invalid_tables):
        _log.warning("%s was not loaded; table %s lists its bad values", name, FINDINGS)
    valid_tables = [name for name in _LOADERS if name not in invalid_tables]
    run_concurrently(
        spark,
        *[partial(_LOADERS[name], spark, feeds, warehouse) for name in valid_tables]
    )
    return findings.withColumn("load_passes", col("source_table").isin(valid_tables))
