"""Evaluate person matching against the clerks' manual identity labels.

A *true pair* is two billed leads that belong to the same person but have different caller ids, or
different names if they have no caller id. Accounts are ignored because the clerks do not record
them. The number of true pairs is derived from each person's lead count, without enumerating them.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ringledger.billing.deliveries import delivery_history
from ringledger.config import CUTOVER
from ringledger.functions.text import read_number
from ringledger.identity.people import lead_key, match_leads
from ringledger.loads.tables import FeedTables
from ringledger.operators.joins import lookup_join
from ringledger.operators.tiles import TILE_KEY, Tiles, join_in_tiles
from ringledger.sources.feeds import Feeds, Source
from ringledger.storage.scratch import materialize

# Every scored pair meets threshold 0, so recall at 0 is the fraction of true pairs compared at all.
THRESHOLDS = (0.0, 0.5, 0.7, 0.9)


def _with_mention_key(df: DataFrame, prefix: str = "") -> DataFrame:
    """Add a null-safe composite join key of practice, caller id and exact caller name."""
    fields = [
        col(f"{prefix}{name}").alias(name) for name in ("callerid", "caller_name")
    ]
    return df.withColumn(f"{prefix}mention", struct("practice_id", *fields))


def get_labelled_mentions(labels: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per audit round and billed ``mention`` labelled with exactly one person."""
    parsed = _with_mention_key(
        labels.withColumn("callerid", read_number(col("callerid")))
    )
    resolved = parsed.groupBy(
        "audit_round", "mention", "practice_id", lead_key().alias("lead")
    ).agg(
        when(F.min("person_id") == F.max("person_id"), F.min("person_id")).alias(
            "person_id"
        )
    )
    billed = _with_mention_key(history).select("mention").distinct()
    return resolved.dropna(subset="person_id").join(billed, "mention", "left_semi")


def _count_true_pairs(labelled: DataFrame) -> DataFrame:
    lead_counts = labelled.groupBy("audit_round", "practice_id", "person_id").agg(
        count_distinct("lead").alias("leads")
    )
    return lead_counts.groupBy("audit_round").agg(
        expr("sum(leads * (leads - 1) DIV 2) AS true_pairs")
    )


def _with_multi_practice_flag(labelled: DataFrame) -> DataFrame:
    """Add ``roams``: true if a lead is labelled at multiple practices in a round, else null."""
    keys = ["audit_round", "lead"]
    is_multi_practice = (F.min("practice_id") != F.max("practice_id")).alias("roams")
    return lookup_join(
        labelled,
        materialize(labelled.groupBy(*keys).agg(is_multi_practice).filter("roams")),
        keys,
    )


def _count_pair_outcomes(
    pairs: DataFrame, tiles: Tiles, labelled: DataFrame
) -> DataFrame:
    """Count labelled lead ``pairs`` by best ``score`` and whether they are the ``same`` person.

    Pairs are counted within each tile. Only pairs of two multi-practice leads can appear in more
    than one tile, so only those are shuffled individually for deduplication.
    """
    label_columns = ("mention", "person_id", "roams")
    tiled = tiles.deal(_with_multi_practice_flag(labelled), col("lead"))
    later = tiled.select(*TILE_KEY, "audit_round", *label_columns)
    earlier = later.withColumnsRenamed(
        {name: f"earlier_{name}" for name in label_columns}
    )
    joined = _with_mention_key(
        join_in_tiles(_with_mention_key(pairs), later, "mention"), "earlier_"
    )
    joined = join_in_tiles(
        joined, earlier, "audit_round", "earlier_mention"
    ).withColumns(
        {
            "pair": sort_array(array(lead_key(), lead_key("earlier_"))),
            "recurs": isnotnull("roams") & isnotnull("earlier_roams"),
        }
    )
    outcome = struct(
        "score", (col("person_id") == col("earlier_person_id")).alias("same")
    )
    best_per_tile = joined.groupBy(
        xxhash64("pair"), "pair", *TILE_KEY, "audit_round", "recurs"
    ).agg(F.max(outcome).alias("verdict"))
    may_span_tiles = col("recurs")
    group_keys = (
        when(may_span_tiles, col("pair")),
        when(~may_span_tiles, col("verdict")),
    )
    counts = best_per_tile.groupBy("audit_round", "recurs", *group_keys).agg(
        F.max("verdict").alias("best"),
        when(may_span_tiles, 1).otherwise(count("*")).alias("pairs"),
    )
    return counts.select("audit_round", "best.*", "pairs")


def evaluate_matches(
    pairs: DataFrame,
    tiles: Tiles,
    labelled: DataFrame,
    thresholds: Sequence[float] = THRESHOLDS,
) -> DataFrame:
    """Compute precision and recall of scored ``pairs`` against :func:`get_labelled_mentions`.

    A metric is null when its denominator is zero.
    """
    exploded_thresholds = explode(lit([float(threshold) for threshold in thresholds]))
    match_counts = (
        _count_pair_outcomes(pairs, tiles, labelled)
        .withColumn("threshold", exploded_thresholds)
        .filter(col("score") >= col("threshold"))
        .groupBy("audit_round", "threshold")
        .agg(
            F.sum("pairs").alias("matched_pairs"),
            F.sum(when(col("same"), col("pairs"))).alias("correct_pairs"),
        )
    )
    return (
        _count_true_pairs(labelled)
        .withColumn("threshold", exploded_thresholds)
        .join(match_counts, ["audit_round", "threshold"], "left")
        .fillna(0, ["matched_pairs", "correct_pairs"])
        .withColumn("precision", try_divide("correct_pairs", "matched_pairs"))
        .withColumn("recall", try_divide("correct_pairs", "true_pairs"))
    )


def person_match_quality(
    spark: SparkSession, source: Source, *, cutover: date = CUTOVER
) -> DataFrame:
    """Evaluate person matching against manual labels to help choose a score threshold for refunds.

    Returns one row per audit round and threshold. Undecided labels, mentions labelled as multiple
    people and leads that never reached billing are excluded. Duplicate labels count once.
    """
    feeds = Feeds.open(spark, source)
    history = delivery_history(spark, feeds, cutover=cutover)
    labelled = materialize(
        get_labelled_mentions(feeds.table("lead_identities"), history)
    )
    pairs, tiles = match_leads(FeedTables(feeds), cutover, every_pair=True)
    return evaluate_matches(pairs, tiles, labelled)
