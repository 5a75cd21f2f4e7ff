"""Equi-joins that handle skewed join keys.

An auto-dialler, a busy toll number or one huge report can account for a third of a table. Adaptive
query execution does not split full outer joins or joins fed directly by an aggregate, so these
joins either broadcast a side whose size has been checked or salt the hot keys explicitly.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from ringledger.operators.sizing import BROADCAST_BYTES, is_small

ROWS_PER_SALT = 5_000
# Lower for many-to-many joins, since each salt grid cell outputs the product of its two sides.
ROWS_PER_GRID_SALT = 500

# A key is hot only above this fraction of the rows, which caps the broadcast at 10,000 keys.
_HOT_KEY_FRACTION = 0.0001
_MAX_SALTS = 32_768
_STREAM_SALTS = 16
# Sized so that a bucket of non-hot keys stays below a third of the hot key threshold.
_COUNT_BUCKETS = 32_768
# Bloom filter size in 64-bit words. The false positive rate is under 10% at ten million keys.
_SUMMARY_WORDS = 1 << 20


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other."""
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def filter_by_batch_keys(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the existing rows whose key is in ``batch``, using null-safe equality.

    A small batch's keys are broadcast to avoid shuffling ``existing``.
    """
    batch_keys = batch.select(*keys).distinct()
    if is_small(batch.select(*keys)):
        batch_keys = broadcast(batch_keys)
    return null_safe_join(existing, batch_keys, keys, "left_semi")


def filter_new_keys(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in ``existing``, using null-safe equality.

    Keys must be unique on both sides. An anti join cannot broadcast its left side, so for a small
    batch the existing keys are first narrowed with a broadcast semi join.
    """
    batch_keys = batch.select(*keys)
    existing_keys = existing.select(*keys)
    if is_small(batch_keys):
        existing_keys = broadcast(
            null_safe_join(existing_keys, broadcast(batch_keys), keys, "left_semi")
        )
    return null_safe_join(batch, existing_keys, keys, "left_anti")


def flag_possible_matches(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Use a Bloom filter to flag rows whose key, nulls included, may be in ``other``.

    There are few false positives and no false negatives, so only flagged rows need an exact join.
    ``rows`` is not shuffled: each key of ``other`` sets two bits in a filter of bounded size,
    which is broadcast. The keys must have the same types on both sides.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(key_hash, _SUMMARY_WORDS)
    mask = _bit_mask(shiftright(key_hash, 32)).bitwiseOR(
        _bit_mask(shiftright(key_hash, 48))
    )
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.select(*rows.columns, might_match.alias(name))


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join facts to a lookup, using a broadcast join if it fits and a salted join otherwise."""
    if is_small(lookup, max_bytes):
        return facts.join(broadcast(lookup), list(keys), how)
    if facts.isStreaming:
        # A stream's keys cannot be counted in advance, so every key gets the same salt count.
        salted_facts = _with_salt_seed(facts, ()).withColumn(
            "_salt", pmod("_ticket", _STREAM_SALTS)
        )
        replicated_lookup = lookup.withColumn(
            "_salt", _explode_salts(lit(_STREAM_SALTS))
        )
        return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop(
            "_ticket", "_salt"
        )
    return salted_join(facts, lookup, keys, how)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str] = (),
    rows_per_salt: int = ROWS_PER_SALT,
    hot: DataFrame | None = None,
    distinct_facts: bool = False,
) -> DataFrame:
    """Join skewed facts to a lookup with few rows per key (inner, left, semi or anti).

    Each hot key gets a salt count proportional to its fact rows, and only hot keys' lookup rows
    are replicated per salt. Unless ``hot`` is supplied from :func:`find_hot_keys`, ``facts`` is
    read twice, once for its keys alone. With ``spread_by``, ``distinct_facts`` deduplicates the
    facts within the join's own shuffle.
    """
    if hot is None:
        key_counts = facts.groupBy(*keys).agg(count("*").alias("left_rows"))
        row_count = col("left_rows")
        hot = key_counts.filter(
            row_count > _hot_key_threshold(key_counts, row_count, rows_per_salt)
        )
    hot = hot.select(*keys, _salt_count("left_rows", rows_per_salt).alias("_salts"))
    num_salts = coalesce("_salts", lit(1))
    salted_facts = _mark_hot_keys(_with_salt_seed(facts, spread_by), hot, keys).select(
        *facts.columns, _assign_salt("_salts").alias("_salt")
    )
    if distinct_facts:
        salted_facts = salted_facts.repartition(*keys, "_salt").distinct()
    replicated_lookup = _mark_hot_keys(lookup, hot, keys).select(
        *lookup.columns, _explode_salts(num_salts).alias("_salt")
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def find_hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    min_rows: int = ROWS_PER_GRID_SALT,
) -> DataFrame:
    """Return up to 10,000 join keys that need salting, with ``left_rows`` and ``right_rows``.

    Rows are first counted per hash bucket. Only buckets above the threshold can contain a hot key,
    so only their keys are shuffled and counted individually. Persist the result to avoid
    recounting in later joins of the same data.
    """
    all_keys = left.select(*keys, lit(True).alias("_is_left")).unionByName(
        right.select(*keys, lit(False).alias("_is_left"))
    )
    all_keys = all_keys.withColumn("_bucket", pmod(xxhash64(*keys), _COUNT_BUCKETS))
    bucket_counts = all_keys.groupBy("_bucket").agg(count("*").alias("_rows"))
    row_count = col("_rows")
    with_threshold = bucket_counts.withColumn(
        "_limit", _hot_key_threshold(bucket_counts, row_count, min_rows)
    )
    candidates = all_keys.join(
        broadcast(with_threshold.filter(row_count > col("_limit"))), "_bucket"
    )
    key_counts = candidates.groupBy(*keys, "_limit").agg(
        count_if("_is_left").alias("left_rows"),
        count_if(~col("_is_left")).alias("right_rows"),
    )
    return key_counts.filter(greatest("left_rows", "right_rows") > col("_limit")).drop(
        "_limit"
    )


def salted_full_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str] = (),
    rows_per_salt: int = ROWS_PER_GRID_SALT,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Perform a many-to-many full outer join that handles skew on either or both sides.

    Each hot key uses a two-dimensional salt grid. A row is assigned one salt for its own side and
    replicated across the other side's salts, so every pair matches in exactly one cell. A side
    with few rows for the key has one salt, and keys with no match are not replicated. Unless
    ``hot`` is supplied from :func:`find_hot_keys`, both sides' keys are read twice before the join.
    """
    if hot is None:
        hot = find_hot_keys(left, right, keys, rows_per_salt)
    keys_not_null = reduce(and_, [col(key).isNotNull() for key in keys])
    hot = hot.select(
        *keys,
        _salt_count("left_rows", rows_per_salt).alias("_left_salts"),
        _salt_count("right_rows", rows_per_salt).alias("_right_salts"),
        when(keys_not_null & (least("left_rows", "right_rows") > 0), True).alias(
            "_paired"
        ),
    )

    def salt_side(df: DataFrame, side: str, other_side: str) -> DataFrame:
        num_replicas = when(col("_paired"), col(f"{other_side}_salts")).otherwise(1)
        return _mark_hot_keys(_with_salt_seed(df, spread_by), hot, keys).select(
            *df.columns,
            col("_paired").alias(f"{side}_paired"),
            _assign_salt(f"{side}_salts").alias(f"{side}_salt"),
            _explode_salts(num_replicas).alias(f"{other_side}_salt"),
        )

    salt_cols = ["_left_salt", "_right_salt"]
    joined = salt_side(left, "_left", "_right").join(
        salt_side(right, "_right", "_left"), [*keys, *salt_cols], "full"
    )
    # Drop replicas with no match in their own cell, since the original row matches in other cells.
    valid_rows = joined.filter(col("_left_paired").eqNullSafe(col("_right_paired")))
    return valid_rows.drop(*salt_cols, "_left_paired", "_right_paired")


def _salt_count(rows: str, rows_per_salt: int) -> Column:
    return least(ceil(col(rows) / rows_per_salt), lit(_MAX_SALTS))


def _assign_salt(num_salts_col: str) -> Column:
    """Return a row's salt. Non-hot keys get 0 without evaluating the salt seed."""
    return when(isnotnull(num_salts_col), pmod("_ticket", num_salts_col)).otherwise(0)


def _explode_salts(num_salts: Column) -> Column:
    return explode(sequence(lit(0), num_salts - 1))


def _bit_mask(number: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), number.bitwiseAND(63).cast("int")
    )


def _hot_key_threshold(counts: DataFrame, rows: Column, min_rows: int) -> Column:
    return greatest(lit(min_rows), counts.agg(F.sum(rows) * _HOT_KEY_FRACTION).scalar())


def _mark_hot_keys(rows: DataFrame, hot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Attach hot key metadata. The join is null-safe because null keys can also cause skew."""
    return null_safe_join(rows, broadcast(hot), keys, "left")


def _with_salt_seed(rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    """Add ``_ticket``, the hash from which a row's salt is derived.

    It is deterministic, so a retried task sends every row to the same partition. With
    ``spread_by`` it depends only on those columns, which preserves predicate pushdown and
    co-locates duplicates. Otherwise it hashes all non-map columns and the input partition ID, so
    duplicates are also distributed across salts.
    """
    hash_inputs = [name for name in spread_by if name in rows.columns]
    if not hash_inputs:
        hashable_cols = [
            name for name, data_type in rows.dtypes if "map<" not in data_type
        ]
        hash_inputs = [spark_partition_id(), *hashable_cols]
    return rows.withColumn("_ticket", xxhash64(*hash_inputs))
