"""Benchmark contamination detection using only built-in Spark SQL functions.

A *passage* is a sliding window with the same word count as the benchmark item, truncated at
document boundaries. The search is exact: it is equivalent to comparing every passage with every
item.

To reach the threshold, a passage must share at least that fraction of the item's shingle weight.
Each document shingle is therefore looked up in an inverted index of the items. Wherever the hits
have enough total weight, all surrounding passages are scored against the item's full shingle set.

Shingles are generated, looked up and discarded within the scan stage. Only hits are shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    min_by,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from ringledger.llm.tables import (
    broadcast_if_small,
    deduplicate_by_id,
    read_table,
    anti_join_ids,
)
from ringledger.operators.joins import lookup_join, null_safe_join
from ringledger.operators.numbering import add_global_row_number
from ringledger.storage.scratch import materialize

# Maximum fraction of the required match weight that is assumed present without an index lookup.
# This trades fewer hits on common shingles for more comparisons and does not affect the result.
_ASSUMED_SHARE = 0.75
# Retains passages exactly at the threshold, regardless of floating-point summation order.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the contamination search.

    A passage matches an item if their weighted Jaccard similarity is at least ``threshold``.
    At most ``index_rows`` rows are broadcast at once. A larger index is split across multiple
    passes over the documents, with the same result.
    """

    shingle_words: int = 3
    threshold: float = 0.5
    index_rows: int = 1_000_000


def _word_hashes(text_col: str) -> Column:
    """Tokenize text into alphanumeric words and hash each, ignoring case and punctuation."""
    words = regexp_extract_all(
        upper(coalesce(text_col, lit(""))), lit(r"[\p{L}\p{N}]+"), 0
    )
    return transform(words, lambda word: xxhash64(word))


def _shingle_starts() -> Column:
    return sequence(lit(0), greatest(size("words") - col("width"), lit(0)))


def _shingle_at(position: Column) -> Column:
    return xxhash64(F.slice("words", position + 1, col("width")))


def _shingle_hashes() -> Column:
    """Hash each ``width``-word shingle in ``words``, preserving order."""
    return transform(_shingle_starts(), _shingle_at)


def _deduplicate_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    items = benchmark.groupBy(_word_hashes("text").alias("words")).agg(
        F.min("item_id").alias("item_id")
    )
    length = size("words")
    return items.filter(length > 0).select(
        xxhash64("words").alias("item"),
        "*",
        length.alias("length"),
        least(length, lit(shingle_words)).alias("width"),
    )


def _compute_shingle_weights(items: DataFrame) -> DataFrame:
    """Group each item's shingles into ``tiers`` by weight, down-weighting those shared by items."""
    item_cols = ["item", "item_id", "length", "width"]
    shingles = items.select(
        *item_cols, explode(array_distinct(_shingle_hashes())).alias("shingle")
    )
    weights = shingles.groupBy("shingle").agg(
        (1 / (1 + log(F.count("*")))).alias("weight")
    )
    return (
        lookup_join(shingles, weights, ["shingle"], "inner")
        .groupBy(*item_cols, "weight")
        .agg(collect_list("shingle").alias("shingles"))
        .groupBy(*item_cols)
        .agg(sort_array(collect_list(struct("weight", "shingles"))).alias("tiers"))
    )


def _build_shingle_index(weighted_items: DataFrame, threshold: float) -> DataFrame:
    """Build the inverted shingle index. ``needed`` is the minimum hit weight to match an item.

    An item's lowest-weight tiers, such as a template shared by many items, cannot produce a match
    on their own. They are omitted from the index and assumed present in every passage, so their
    weight is subtracted from ``needed``.
    """
    item_window = Window.partitionBy("item")
    tier_weight = col("weight") * size("shingles")
    min_weight = threshold * F.sum(tier_weight).over(item_window)
    is_assumed = (
        F.sum(tier_weight).over(item_window.orderBy("weight"))
        < _ASSUMED_SHARE * min_weight
    )
    assumed_weight = F.sum(when(col("is_assumed"), tier_weight).otherwise(0.0)).over(
        item_window
    )
    return (
        weighted_items.select("item", "length", inline("tiers"))
        .withColumn("is_assumed", is_assumed)
        .withColumn("needed", min_weight - assumed_weight - _ROUNDING_TOLERANCE)
        .filter(~col("is_assumed"))
        .select(
            "item", "length", "needed", "weight", explode("shingles").alias("shingle")
        )
    )


def _weighted_jaccard(shingles_col: str, tiers_col: str) -> Column:
    """Compute weighted Jaccard similarity. Shingles not in the item get the maximum weight of 1."""

    def sum_weights(selector: Callable[[Column], Column]) -> Column:
        return aggregate(
            tiers_col,
            lit(0.0),
            lambda acc, tier: acc + tier.weight * size(selector(tier.shingles)),
        )

    unmatched_weight = size(
        array_except(shingles_col, flatten(f"{tiers_col}.shingles"))
    )
    shared_weight = sum_weights(
        lambda tier_shingles: array_intersect(tier_shingles, shingles_col)
    )
    return shared_weight / (
        sum_weights(lambda tier_shingles: tier_shingles) + unmatched_weight
    )


def _find_shingle_hits(
    documents: DataFrame, index: DataFrame, widths: list[int]
) -> DataFrame:
    """Join document shingles to the broadcast ``index`` and return each hit with its ``position``."""
    return (
        documents.select("doc_id", _word_hashes("text").alias("words"))
        .withColumn("width", explode(lit(widths)))
        .withColumn("position", explode(_shingle_starts()))
        .select("doc_id", "position", _shingle_at(col("position")).alias("shingle"))
        .join(broadcast(index), "shingle")
        .select("doc_id", "position", "item", "length", "needed", "weight")
    )


def _find_candidate_spans(hits: DataFrame) -> DataFrame:
    """Return each document's ``spans``: word ranges (``first`` to ``last``) where a match may start.

    Word positions are bucketed into cells of the item's length. A passage ends in its starting
    cell or the next, so the hits in those two cells give an upper bound on its hit weight.
    """
    length = col("length")
    hit_cell = floor(col("position") / length).cast("int")
    first = greatest(col("cell") * length, F.min("position") - length + 1)
    last = least((col("cell") + 1) * length - 1, F.max("position"))
    return (
        hits.withColumn("cell", explode(array(hit_cell - 1, hit_cell)))
        .groupBy("doc_id", "item", "length", "needed", "cell")
        .agg(F.sum("weight").alias("weight"), first.alias("first"), last.alias("last"))
        .filter((col("weight") >= col("needed")) & (col("first") <= col("last")))
        .groupBy("doc_id")
        .agg(collect_list(struct("item", "length", "first", "last")).alias("spans"))
    )


def _passages(
    documents: DataFrame, spans: DataFrame, weighted_items: DataFrame
) -> DataFrame:
    """Expand spans into one row per candidate, with ``passage`` shingles, ``start_word`` and item."""
    texts = documents.select("doc_id", "text")
    offset = greatest("first", lit(0))
    span_words = F.slice("words", offset + 1, col("last") + col("length") - offset)
    excerpts = (
        null_safe_join(texts, broadcast_if_small(spans), ["doc_id"], "inner")
        .select("doc_id", "spans", _word_hashes("text").alias("words"))
        .select("doc_id", "words", inline("spans"))
        .select("doc_id", "item", "first", "last", span_words.alias("words"))
    )
    start = greatest("begin", lit(0))
    count = greatest(col("begin") + col("length") - start - col("width") + 1, lit(0))
    return (
        lookup_join(materialize(excerpts), weighted_items, ["item"], "inner")
        .withColumn("shingles", _shingle_hashes())
        .withColumn("begin", explode(sequence("first", "last")))
        .withColumns(
            {
                "start_word": start,
                "passage": F.slice("shingles", start - offset + 1, count),
            }
        )
    )


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item.

    The columns are ``doc_id``, ``item_id``, ``similarity`` and the zero-based ``start_word`` of the
    most similar passage, with ties broken by earliest position. Items with identical words are
    reported under their smallest ``item_id``, which may be null. Documents and items whose text is
    null or has no words never match. Rows that share a ``doc_id`` are searched as one document,
    and other columns are ignored.
    """
    items = materialize(_deduplicate_items(benchmark, config.shingle_words))
    # An item shorter than the shingle size becomes a single shingle of its own length.
    widths = sorted(
        width for (width,) in items.select("width").distinct().collect()
    ) or [1]
    weighted_items = materialize(_compute_shingle_weights(items))
    entries = materialize(_build_shingle_index(weighted_items, config.threshold))
    index = add_global_row_number(entries, ["item", "shingle"], "number", 0)
    index_chunks = [
        index.filter(col("number").between(start, start + config.index_rows - 1))
        for start in range(0, max(entries.count(), 1), config.index_rows)
    ]
    chunk_hits = [
        materialize(_find_shingle_hits(documents, chunk, widths))
        for chunk in index_chunks
    ]
    hits = reduce(lambda left, right: left.union(right), chunk_hits)
    return (
        _passages(documents, materialize(_find_candidate_spans(hits)), weighted_items)
        .withColumn("similarity", _weighted_jaccard("passage", "tiers"))
        .groupBy("doc_id", "item", "item_id")
        .agg(
            F.max("similarity").alias("similarity"),
            min_by("start_word", expr("(-similarity, start_word)")).alias("start_word"),
        )
        .filter(col("similarity") >= config.threshold)
        .drop("item")
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match for each document.

    The match columns come from :func:`find_leaks` and are null for clean documents. Ties are broken
    by smallest item id. Documents are deduplicated with :func:`deduplicate_by_id`.
    """
    texts = deduplicate_by_id(documents.select("doc_id", "text"))
    leak = struct("item_id", "similarity", "start_word")
    best_match = min_by(leak, struct(-col("similarity"), leak)).alias("closest")
    leaks = find_leaks(texts, benchmark, config).groupBy("doc_id")
    joined = texts.join(
        leaks.agg(F.count("*").alias("n_items"), best_match), "doc_id", "left"
    )
    return joined.select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "closest.*",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving the input columns.

    Documents are first deduplicated with :func:`deduplicate_by_id`.
    """
    documents = deduplicate_by_id(documents)
    contaminated_ids = (
        find_leaks(documents, benchmark, config).select("doc_id").distinct()
    )
    return anti_join_ids(documents, materialize(contaminated_ids))


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag whether each document in ``source`` contains a benchmark item."""
    documents = read_table(spark, source, "documents")
    return flag_contaminated(documents, read_table(spark, source, "benchmark"))
