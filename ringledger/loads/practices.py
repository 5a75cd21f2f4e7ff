"""Build the practice dimension and form-label lookup from the manually maintained client sheet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from ringledger.functions.text import read_number
from ringledger.sources.feeds import Feeds, Source
from ringledger.storage.warehouse import Target, Warehouse

PRACTICES = "d_practice"
READERS = {"af_acct": read_number}

# Columns of the dimension and their types.
PRACTICE_TYPES = {
    "af_practice": "string",
    "practice_id": "bigint",
    "af_acct": "bigint",
    "lead_ref_id": "bigint",
    "client_id": "bigint",
    "lead_company": "string",
    "status": "string",
    "lead_email_form": "string",
}


def clean_practices(sheet: DataFrame) -> DataFrame:
    """Parse the sheet's non-blank rows. Duplicate ids are kept for the conflict audit to report."""
    renamed_sheet = sheet.withColumnRenamed("af_prac_id", "practice_id")
    non_blank_rows = renamed_sheet.dropna(how="all", subset=list(PRACTICE_TYPES))
    parsed_rows = non_blank_rows.withColumns(
        {name: parse(col(name)) for name, parse in READERS.items()}
    )
    return parsed_rows.select("row_no", *PRACTICE_TYPES)


def build_label_map(practices: DataFrame) -> DataFrame:
    """Map each web-form label to one practice id.

    Only each practice's last label is used. If several practices share a label, it maps to the
    one whose first labelled row has the highest row number.
    """
    labelled_practices = practices.dropna(subset=["practice_id", "lead_email_form"])
    latest_labels = labelled_practices.groupBy("practice_id").agg(
        max_by("lead_email_form", "row_no").alias("label"),
        F.min("row_no").alias("first_row"),
    )
    return latest_labels.groupBy("label").agg(
        max_by("practice_id", "first_row").alias("practice_id")
    )


def load_practices(
    spark: SparkSession, source: Source, warehouse: Target = None
) -> DataFrame:
    """Load the client sheet into the practice dimension."""
    practices = clean_practices(Feeds.open(spark, source).table("practice_sheet"))
    return Warehouse.open(spark, warehouse).store(PRACTICES, practices)


def form_label_map(spark: SparkSession, source: Source) -> DataFrame:
    """Build the lookup from a web-form label to its practice id."""
    return build_label_map(
        clean_practices(Feeds.open(spark, source).table("practice_sheet"))
    )
