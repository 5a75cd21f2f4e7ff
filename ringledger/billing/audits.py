"""Billing audits for dropped leads, double billing and changes since the last refresh."""

from collections.abc import Mapping
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    lit,
    lower,
    size,
    sort_array,
    struct,
    trim,
    when,
)

from ringledger.billing.deliveries import (
    BILLING_KEY,
    FORM_CODE,
    get_deliveries_with_arrival_time,
    delivery_history,
    form_eligibility_rules,
    is_live,
    lead_deliveries,
    message_eligibility_rules,
    extract_legacy_deliveries,
    union_at_cutover,
)
from ringledger.billing.leads import FIRST_DATE_COLUMN, get_first_deliveries
from ringledger.config import CUTOVER
from ringledger.functions.clock import timestamp_ntz_literal
from ringledger.functions.text import read_national_number, read_number
from ringledger.loads.tables import FeedTables, Tables, TableSource
from ringledger.operators.columns import move_to_front, union_by_name
from ringledger.sources.feeds import Feeds, Source

PREVIOUS_REFRESH_TIME = datetime(2023, 2, 1)


def _count_eligibility_outcomes(
    df: DataFrame, lead_source: str, rules: Mapping[str, Column]
) -> DataFrame:
    failures = [when(~rule, reason) for reason, rule in rules.items()]
    outcome = coalesce(*failures, lit("kept")).alias("outcome")
    counts = df.groupBy(outcome).agg(count("*").alias("row_count"))
    return counts.select(lit(lead_source).alias("lead_source"), "*")


def eligibility_funnel(
    spark: SparkSession, source: Source, *, cutover: date = CUTOVER
) -> DataFrame:
    """Count each source's rows by first failed eligibility rule, or as ``kept`` if none fails."""
    feeds = Feeds.open(spark, source)
    tables = FeedTables(feeds)
    # Read the raw feed so that rows dropped by the message load are also counted.
    messages = feeds.table("message_rows").select(
        col("connected").cast("date").alias("lead_delivery_date"),
        read_number(col("callerid")).alias("callerid"),
        "practice_id",
    )
    date_rule = {"no_date": col("lead_delivery_date").isNotNull()}
    cutover_rule = {"before_cutover": is_live(cutover)}
    return union_by_name(
        _count_eligibility_outcomes(
            messages, "messages", date_rule | message_eligibility_rules() | cutover_rule
        ),
        _count_eligibility_outcomes(
            tables.forms(), "forms", form_eligibility_rules() | date_rule | cutover_rule
        ),
        _count_eligibility_outcomes(
            tables.prior(), "history", date_rule | {"from_cutover": ~is_live(cutover)}
        ),
    )


def cutover_reconciliation(
    spark: SparkSession, source: TableSource, *, cutover: date = CUTOVER
) -> DataFrame:
    """Find leads that go unbilled because the cutover filter drops all of their deliveries."""
    tables = Tables.open(spark, source)
    dated_deliveries = union_by_name(
        lead_deliveries(spark, tables).withColumn("from_feeds", lit(True)),
        extract_legacy_deliveries(tables.prior(), tables.zone).withColumn(
            "from_feeds", lit(False)
        ),
    ).dropna(subset="lead_delivery_date")
    leads = dated_deliveries.groupBy(*BILLING_KEY).agg(
        bool_or(col("from_feeds") == is_live(cutover)).alias("is_billed"),
        count_if("from_feeds").alias("dropped_live"),
        count_if(~col("from_feeds")).alias("dropped_history"),
        F.min("lead_delivery_date").alias("first_dropped_date"),
    )
    return leads.filter(~col("is_billed")).drop("is_billed")


def cross_account_double_billing(
    spark: SparkSession, source: TableSource, *, cutover: date = CUTOVER
) -> DataFrame:
    """Find callers billed to the same practice under more than one account."""
    history = delivery_history(spark, source, cutover=cutover).dropna(
        subset=list(BILLING_KEY)
    )
    sorted_charges = sort_array(collect_list(struct(FIRST_DATE_COLUMN, "af_acct")))
    callers = (
        get_first_deliveries(history)
        .groupBy("callerid", "practice_id")
        .agg(
            sorted_charges["af_acct"].alias("accounts"),
            F.min(FIRST_DATE_COLUMN).alias("first_billed"),
            F.max(FIRST_DATE_COLUMN).alias("last_billed"),
            (count("*") - 1).alias("extra_charges"),
        )
    )
    return callers.filter(col("extra_charges") > 0)


def practice_key_conflicts(
    spark: SparkSession, source: TableSource, *, cutover: date = CUTOVER
) -> DataFrame:
    """Find duplicate practice ids and count the extra client report rows from join fan-out."""
    tables = Tables.open(spark, source)
    duplicate_practices = (
        tables.practices()
        .dropna(subset="practice_id")
        .groupBy("practice_id")
        .agg(
            sort_array(collect_list("row_no")).alias("row_nos"),
            # Wrap the name in a struct so that null counts as a distinct value.
            size(collect_set(struct("af_practice"))).cast("bigint").alias("name_count"),
        )
        .filter(size("row_nos") > 1)
    )
    keys = (
        delivery_history(spark, tables, cutover=cutover).select(*BILLING_KEY).distinct()
    )
    key_counts = keys.groupBy("practice_id").agg(count("*").alias("billing_keys"))
    rows_per_key = size("row_nos") * col("name_count")
    return (
        duplicate_practices.join(key_counts, "practice_id", "left")
        .fillna({"billing_keys": 0})
        .withColumn("surplus_rows", col("billing_keys") * (rows_per_key - 1))
    )


def billable_changes(
    spark: SparkSession,
    source: Source,
    *,
    since: datetime = PREVIOUS_REFRESH_TIME,
    cutover: date = CUTOVER,
) -> DataFrame:
    """Find leads that are new, repeated or backdated since the refresh at local time ``since``.

    The previous state is reconstructed from form submission and workbook arrival times, so no
    earlier snapshot is needed.
    """
    feeds = Feeds.open(spark, source)
    submitted_before = col("processed") < timestamp_ntz_literal(since)
    arrived_before = col("arrived") < lit(since.replace(tzinfo=ZoneInfo(feeds.zone)))
    known_at_refresh = when(
        col("delivery_code") == FORM_CODE, submitted_before
    ).otherwise(arrived_before)
    history = union_at_cutover(
        extract_legacy_deliveries(FeedTables(feeds).prior(), feeds.zone).withColumn(
            "known", lit(True)
        ),
        get_deliveries_with_arrival_time(feeds).withColumn("known", known_at_refresh),
        cutover,
    )
    metrics = {
        "old_count": count_if("known"),
        "new_count": count("*"),
        "old_first_date": F.min(when(col("known"), col("lead_delivery_date"))),
        "new_first_date": F.min("lead_delivery_date"),
    }
    leads = history.groupBy(*BILLING_KEY).agg(
        *[expr.alias(name) for name, expr in metrics.items()]
    )
    change_kind = (
        when(col("old_count") == 0, "new")
        .when(col("new_first_date") < col("old_first_date"), "backdated")
        .otherwise("repeat")
    )
    changed_leads = leads.filter(col("old_count") != col("new_count"))
    return changed_leads.select(
        *BILLING_KEY, change_kind.alias("change_kind"), *metrics
    )


def country_code_double_billing(
    spark: SparkSession, source: TableSource, *, cutover: date = CUTOVER
) -> DataFrame:
    """Find callers billed twice because their caller id appears with and without a country code."""
    national_number = read_national_number(col("callerid").cast("string"))
    history = delivery_history(spark, source, cutover=cutover).withColumns(
        {"has_code": col("callerid") != national_number, "callerid": national_number}
    )
    has_code = col("has_code")
    delivery_date = col("lead_delivery_date")
    leads = history.groupBy(*BILLING_KEY).agg(
        F.min(when(~has_code, delivery_date)).alias("billed_plain"),
        F.min(when(has_code, delivery_date)).alias("billed_with_code"),
    )
    return leads.dropna(subset=["billed_plain", "billed_with_code"])


def leads_without_a_payer(
    spark: SparkSession, source: TableSource, *, cutover: date = CUTOVER
) -> DataFrame:
    """Count new leads delivered to practices that are missing or not active in the client sheet.

    ``problem`` is ``not_listed``, ``not_active``, or ``no_status`` if the status is blank.
    """
    tables = Tables.open(spark, source)
    new_leads = (
        get_first_deliveries(delivery_history(spark, tables, cutover=cutover))
        .filter(col(FIRST_DATE_COLUMN) >= lit(cutover))
        .groupBy("practice_id")
        .agg(
            count("*").alias("lead_count"),
            F.min(FIRST_DATE_COLUMN).alias("first_lead_date"),
            F.max(FIRST_DATE_COLUMN).alias("last_lead_date"),
        )
    )
    status = lower(trim("status"))
    overall_status = (
        when(count_if(status == "active") > 0, "active")
        .when(count_if(status != "") > 0, "not_active")
        .otherwise("no_status")
    )
    statuses = (
        tables.practices().groupBy("practice_id").agg(overall_status.alias("problem"))
    )
    joined = new_leads.join(statuses, "practice_id", "left").fillna(
        {"problem": "not_listed"}
    )
    return move_to_front(
        joined.filter(col("problem") != "active"), "practice_id", "problem"
    )
