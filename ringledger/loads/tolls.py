"""Map each toll-free number to the account that owns it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from ringledger.functions.text import read_number
from ringledger.operators.dedup import keep_last
from ringledger.operators.joins import lookup_join
from ringledger.sources.feeds import Feeds, Source


def clean_toll_listings(sheet: DataFrame) -> DataFrame:
    """Parse the toll sheet and drop rows with a missing or unparseable toll number."""
    parsed_rows = sheet.withColumns(
        {name: read_number(col(name)) for name in ("toll", "af_acct")}
    )
    return parsed_rows.dropna(subset="toll")


def build_toll_map(sheet: DataFrame) -> DataFrame:
    """Map each toll number to the account in its last listing, even if that account is null."""
    latest_listings = keep_last(
        clean_toll_listings(sheet), ["toll"], ["row_no"], listings=count("*")
    )
    return latest_listings.select("toll", "af_acct", "listings")


def assign_account(calls: DataFrame, toll_map: DataFrame) -> DataFrame:
    """Add ``acct_af`` by looking up ``number_dial`` in the toll map; null if unmatched."""
    account_lookup = toll_map.select(
        col("toll").alias("number_dial"), col("af_acct").alias("acct_af")
    )
    return lookup_join(calls, account_lookup, ["number_dial"]).select(
        *calls.columns, "acct_af"
    )


def toll_account_map(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate the manually maintained toll sheet to one account per toll number."""
    return build_toll_map(Feeds.open(spark, source).table("toll_sheet"))
