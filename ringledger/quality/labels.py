"""Audit the web form's practice labels. Leads whose label maps to no practice are never billed."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    lit,
    posexplode,
    regexp_replace,
    translate,
    trim,
)

from ringledger.functions.markup import decode_entities, option_values
from ringledger.loads.practices import form_label_map
from ringledger.operators.dedup import keep_first
from ringledger.operators.joins import lookup_join
from ringledger.operators.similarity import edit_distance_join
from ringledger.sources.feeds import Feeds, Source
from ringledger.storage.warehouse import Target, Warehouse

OPTION_LIST = "form_practice_options"
MAX_SUGGESTION_EDITS = 3


def extract_dropdown_options(pages: DataFrame) -> DataFrame:
    """Return one row per option in each saved dropdown, numbered from 1 in page order."""
    options = pages.select(
        "page_id",
        posexplode(option_values(col("html"))).alias("option_no", "option_value"),
    )
    return options.withColumn("option_no", col("option_no") + 1)


def form_practice_options(
    spark: SparkSession, source: Source, warehouse: Target = None
) -> DataFrame:
    """Extract the dropdown labels from the saved form pages and write them one per line."""
    options = extract_dropdown_options(Feeds.open(spark, source).table("form_pages"))
    # Each page is one input row and there is no shuffle, so its options stay together and in order.
    escaped_value = regexp_replace(
        regexp_replace("option_value", "\r", "&#13;"), "\n", "&#10;"
    )
    Warehouse.open(spark, warehouse).text_table(OPTION_LIST).replace(
        options.select(escaped_value.alias("value"))
    )
    return options


def form_option_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Check all current and past dropdown options against the label lookup to find unbillable ones.

    ``needs_decoding`` flags options that the sheet lists only with undecoded HTML entities.
    """
    feeds = Feeds.open(spark, source)
    distinct_page_option = explode(array_distinct(option_values(col("html"))))
    options = (
        feeds.table("form_pages")
        .select("fetched", distinct_page_option.alias("option_value"))
        .groupBy("option_value")
        .agg(count("*").alias("page_count"), F.max("fetched").alias("last_fetched"))
        .withColumn("label", decode_entities(col("option_value")))
    )
    labels = form_label_map(spark, feeds)
    undecoded = labels.toDF("option_value", "undecoded_id")
    resolved = lookup_join(
        lookup_join(options, labels, ["label"]), undecoded, ["option_value"]
    )
    needs_decoding = col("practice_id").isNull() & col("undecoded_id").isNotNull()
    return resolved.select(
        "option_value",
        "label",
        "page_count",
        "last_fetched",
        "practice_id",
        needs_decoding.alias("needs_decoding"),
    )


def _normalize_label(label_col: str) -> Column:
    return translate(trim(label_col), ascii_uppercase, ascii_lowercase)


def unresolved_form_labels(
    spark: SparkSession, source: Source, *, max_edits: int = MAX_SUGGESTION_EDITS
) -> DataFrame:
    """List unmapped labels that leave leads unbilled, each with the closest known label, if any."""
    feeds = Feeds.open(spark, source)
    labels = form_label_map(spark, feeds)
    submitted = (
        feeds.table("form_leads").select(col("practice").alias("label")).dropna()
    )
    lead_counts = submitted.groupBy("label").agg(count("*").alias("lead_count"))
    unresolved = lookup_join(lead_counts, labels, ["label"], "left_anti")

    candidates = labels.toDF("suggested_label", "suggested_practice_id")
    fuzzy_matches = edit_distance_join(
        unresolved.select("label", _normalize_label("label").alias("typed")),
        candidates.withColumn("meant", _normalize_label("suggested_label")),
        "typed",
        "meant",
        max_edits,
    )
    best_matches = keep_first(
        fuzzy_matches, ["label"], ["edit_distance", "suggested_label"]
    )

    sheet_labels = feeds.table("practice_sheet").select(
        col("lead_email_form").alias("label")
    )
    flagged = lookup_join(
        unresolved, sheet_labels.distinct().withColumn("listed", lit(1)), ["label"]
    )
    return flagged.join(best_matches, "label", "left").select(
        "label",
        "lead_count",
        col("listed").isNotNull().alias("in_sheet"),
        *candidates.columns,
        "edit_distance",
    )
