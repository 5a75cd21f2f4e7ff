"""Load web-form submissions into the form-lead table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from ringledger.functions.text import read_date_time, read_number, read_phone_digits
from ringledger.loads.practices import form_label_map
from ringledger.operators.columns import with_columns_no_pushdown
from ringledger.operators.joins import lookup_join
from ringledger.operators.validation import collect_violations, unreadable
from ringledger.session import run_concurrently
from ringledger.sources.feeds import Feeds, Source
from ringledger.storage.warehouse import Target, Warehouse

FORMS = "f_lead_email_form"
ISSUES = "form_lead_issues"
READERS = {
    "date_submitted": read_date_time,
    "af_acct": read_number,
    "af_msg_id": read_phone_digits,
}


def _with_practice_id(submissions: DataFrame, label_map: DataFrame) -> DataFrame:
    return lookup_join(
        submissions, label_map.withColumnRenamed("label", "practice"), ["practice"]
    )


def clean_form_leads(submissions: DataFrame, label_map: DataFrame) -> DataFrame:
    """Parse submissions and map labels to practice ids. Failed parses and lookups yield null."""
    parsed_submissions = with_columns_no_pushdown(
        _with_practice_id(submissions, label_map),
        **{name: parse(col(name)) for name, parse in READERS.items()},
    )
    return parsed_submissions.select(
        col("date_submitted").alias("submitted"),
        "af_acct",
        "lead_name",
        "lead_phone",
        "city",
        "af_msg_id",
        "send_to_emails",
        col("date_submitted").cast("date").alias("lead_delivery_date"),
        "practice_id",
    )


def form_lead_issues(submissions: DataFrame, label_map: DataFrame) -> DataFrame:
    """Count the submissions for each unparseable value and unresolved label."""
    is_unresolved = col("practice").isNotNull() & col("practice_id").isNull()
    checks = [*unreadable(READERS), ("practice", "unresolved_label", is_unresolved)]
    violations = collect_violations(_with_practice_id(submissions, label_map), checks)
    return violations.groupBy(*violations.columns).agg(count("*").alias("row_count"))


def load_form_leads(
    spark: SparkSession, source: Source, warehouse: Target = None
) -> DataFrame:
    """Load the web-form leads, and report unparseable values and unresolved labels.

    To fetch them from a remote warehouse, configure it as the feeds' ``form_leads`` input.
    """
    feeds, warehouse = Feeds.open(spark, source), Warehouse.open(spark, warehouse)
    submissions = feeds.table("form_leads")
    label_map = form_label_map(spark, feeds)
    run_concurrently(
        spark,
        lambda: warehouse.table(FORMS).replace(
            clean_form_leads(submissions, label_map)
        ),
        lambda: warehouse.table(ISSUES).replace(
            form_lead_issues(submissions, label_map)
        ),
    )
    return warehouse.read(FORMS)
