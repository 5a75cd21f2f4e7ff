"""Probabilistic record linkage for leads with different or missing caller ids.

A *contact* is a billed lead under one of its names. Within a practice, contacts that share a match
key form a block, and all pairs in a selective block are scored. In an oversized block, such as one
for a common name, a large group of indistinguishable contacts forms one *equivalence class* and
every other contact is a singleton class. Scoring each class against itself and every other class
gives the score of every pair. Each member is also paired with the block's earliest contact, which
should have been the only one charged.

Pairs far outnumber contacts, so they are generated, scored and deduplicated within :class:`Tiles`.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_intersect,
    arrays_overlap,
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    exp,
    explode,
    explode_outer,
    first,
    flatten,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    trim,
    when,
    xxhash64,
)

from ringledger.billing.deliveries import (
    BILLING_KEY,
    extract_form_deliveries,
    extract_message_deliveries,
    extract_legacy_deliveries,
    union_at_cutover,
)
from ringledger.config import CUTOVER
from ringledger.functions.names import (
    fold_case_and_accents,
    name_key,
    name_similarity,
    one_letter_shorter,
)
from ringledger.functions.text import read_national_number
from ringledger.loads.tables import Tables, TableSource
from ringledger.operators.columns import union_by_name, with_columns_no_pushdown
from ringledger.operators.dedup import keep_last
from ringledger.operators.joins import lookup_join
from ringledger.operators.sizing import estimate_partition_count
from ringledger.operators.tiles import TILE_KEY, Tiles, join_in_tiles
from ringledger.storage.scratch import materialize

# Log-odds that two contacts are the same person: the prior, the weight per unit of name similarity
# relative to the neutral point, and the (agreement, disagreement) weights of the other fields.
_PRIOR_LOG_ODDS = -2.0
_NAME_WEIGHT, _NEUTRAL_SIMILARITY = 8.0, 0.75
_WEIGHTS = {
    "same_email": (3.0, -1.0),
    "same_place": (3.5, -3.0),
    "same_phone": (4.0, -0.5),
}
# Bonus when names match and no field disagrees, divided by how many other callers have the name.
_RARE_NAME_WEIGHT = 2.0
_DETAIL_COLUMNS = ("email", "zipcode", "city", "phone")
_OUTPUT_COLUMNS = ("af_acct", "callerid", "caller_name", "first_date", "class_id")
_COMPARISON_COLUMNS = (*_OUTPUT_COLUMNS, *_DETAIL_COLUMNS, "name", "bearers", "is_sole")
_CONTACT_KEY = ["contact_id", "practice_id"]
MAX_SELECTIVE_BLOCK_SIZE = 32
CONTACTS_PER_SLICE = 100_000
# A contact's match keys use roughly as much memory as this many full rows.
_ROWS_PER_CONTACT = 5


def build_billed_contacts(tables: Tables, cutover: date) -> DataFrame:
    """Return one row per billing key and name, with the distinct values of each detail column."""
    detail_columns = [col("addr_city").alias("city"), "zipcode", "email"]
    live = union_by_name(
        extract_message_deliveries(tables.messages(), keep=detail_columns),
        extract_form_deliveries(tables.forms(), keep=["city"]),
    )
    history = union_at_cutover(
        extract_legacy_deliveries(tables.prior(), tables.zone), live, cutover
    )
    phone_columns = (col("caller_phone"), col("callerid").cast("string"))
    mentions = history.withColumns(
        {
            "name": name_key(col("caller_name")),
            "city": name_key(col("city")),
            "email": when(
                col("email").contains("@"), fold_case_and_accents(trim("email"))
            ),
            "phone": coalesce(*map(read_national_number, phone_columns)),
        }
    )
    dated_name = when(
        isnotnull("caller_name"), struct("lead_delivery_date", "caller_name")
    )
    contacts = mentions.groupBy(*BILLING_KEY, "name").agg(
        F.min("lead_delivery_date").alias("first_date"),
        F.max(dated_name)["caller_name"].alias("caller_name"),
        *[collect_set(column).alias(column) for column in _DETAIL_COLUMNS],
    )
    contact_id = xxhash64(to_json(struct("af_acct", "callerid", "name")))
    return contacts.dropna(subset="practice_id").withColumn("contact_id", contact_id)


def _with_match_keys(contacts: DataFrame) -> DataFrame:
    """Add hashed blocking keys: name, name variants, (word, location) pairs, emails and phones.

    A variant drops one letter, or one word if the name has at least three. The name hash is the
    XOR of its word hashes, so a typo only replaces one word's contribution, regardless of word
    order or the length of the rest of the name.
    """
    words = array_distinct(split("name", " "))
    name_hash = aggregate(
        words, lit(0).cast("bigint"), lambda acc, word: acc.bitwiseXOR(xxhash64(word))
    )
    hashed = with_columns_no_pushdown(contacts, words=words, name_hash=name_hash)

    def hash_without_word(word: Column) -> Column:
        return col("name_hash").bitwiseXOR(xxhash64(word))

    def hash_deletion_variants(word: Column) -> Column:
        base_hash = hash_without_word(word)
        return transform(
            one_letter_shorter(word),
            lambda variant: base_hash.bitwiseXOR(xxhash64(variant)),
        )

    def hash_words_by_location(column: str) -> Column:
        return flatten(
            transform(column, lambda location: _hash_elements(col("words"), location))
        )

    key_arrays = (
        array_append(
            flatten(transform("words", hash_deletion_variants)), col("name_hash")
        ),
        when(size("words") > 2, transform("words", hash_without_word)),
        hash_words_by_location("city"),
        hash_words_by_location("zipcode"),
        *[_hash_elements(col(column), lit(column)) for column in ("email", "phone")],
    )
    all_keys = concat(*[coalesce(keys, array()) for keys in key_arrays])
    return hashed.select(
        *contacts.columns, array_distinct(all_keys).alias("match_keys")
    )


def _hash_elements(values: Column, *extra_columns: Column) -> Column:
    return transform(values, lambda value: xxhash64(value, *extra_columns))


def _assign_blocks(contacts: DataFrame) -> DataFrame:
    """Return one row per contact and ``block``, partitioned by practice and block ``slice``.

    A contact's keys for each slice are shuffled as a single row and only exploded afterwards.
    """
    practice_sizes = materialize(contacts.groupBy("practice_id").count())
    keyed = lookup_join(_with_match_keys(contacts), practice_sizes, ["practice_id"])

    def get_slice_id(key: Column) -> Column:
        return pmod(key, ceil(col("count") / CONTACTS_PER_SLICE))

    slice_ids = explode(array_distinct(transform("match_keys", get_slice_id)))
    slice_keys = F.filter("match_keys", lambda key: get_slice_id(key) == col("slice"))
    member_columns = [*_CONTACT_KEY, "first_date", "slice"]
    num_partitions = estimate_partition_count(
        contacts.sparkSession, contacts.count() * _ROWS_PER_CONTACT
    )
    return (
        keyed.withColumn("slice", slice_ids)
        .select(*member_columns, slice_keys.alias("keys"))
        .repartition(num_partitions, "practice_id", "slice")
        .select(*member_columns, explode_outer("keys").alias("block"))
    )


def _find_shared_blocks(contacts: DataFrame) -> DataFrame:
    """Return one row per contact that shares a block with another contact.

    Blocks with identical members are deduplicated by their membership hash, ``circle``. Each row
    has the contact's membership hashes (``circles``), those of the oversized blocks in which it is
    the earliest contact (``first_in``), and its shared ``blocks`` if any of them is oversized.
    """
    window = Window.partitionBy("block", "practice_id", "slice").orderBy(
        "first_date", "contact_id"
    )
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    members = _assign_blocks(contacts).select(
        *_CONTACT_KEY,
        "block",
        count("*").over(window).alias("members"),
        bit_xor("contact_id").over(window).alias("circle"),
        first("contact_id").over(window).alias("first_id"),
    )
    is_oversized = col("members") > MAX_SELECTIVE_BLOCK_SIZE
    is_earliest = is_oversized & (col("contact_id") == col("first_id"))
    return (
        members.filter(col("members") > 1)
        .groupBy(*_CONTACT_KEY)
        .agg(
            collect_set("circle").alias("circles"),
            collect_set(when(is_earliest, col("circle"))).alias("first_in"),
            when(bool_or(is_oversized), sort_array(collect_list("block"))).alias(
                "blocks"
            ),
        )
    )


def _get_comparable_contacts(contacts: DataFrame) -> DataFrame:
    """Return contacts that share a block, giving interchangeable ones the same ``traits`` hash.

    Shared emails and phones are already captured by the blocks; for unshared ones, only presence
    matters. ``traits`` is only set for a caller's sole contact, because contacts of the same caller
    are never compared with each other.
    """
    caller_key = ["practice_id", "callerid"]
    repeated_callers = (
        contacts.dropna(subset="callerid")
        .groupBy(*caller_key)
        .count()
        .filter(col("count") > 1)
    )
    enriched = (
        lookup_join(
            _with_name_frequency(contacts), materialize(repeated_callers), caller_key
        )
        .join(_find_shared_blocks(contacts), _CONTACT_KEY)
        .withColumns({"is_sole": isnull("count"), "is_crowded": isnotnull("blocks")})
    )
    features = struct(
        "name",
        "blocks",
        *[sort_array(column).alias(column) for column in ("zipcode", "city")],
        *[(size(column) > 0).alias(column) for column in ("email", "phone")],
    )
    feature_hash = when(col("is_crowded") & col("is_sole"), xxhash64(to_json(features)))
    return enriched.withColumn("traits", feature_hash).drop("blocks", "count")


def _with_singleton_classes(contacts: DataFrame) -> DataFrame:
    class_columns = {"class_id": col("contact_id"), "is_head": lit(True)}
    return contacts.withColumns(
        class_columns | {"class_score": lit(None).cast("double")}
    )


def _with_equivalence_classes(contacts: DataFrame) -> DataFrame:
    """Assign one ``class_id`` to each large group of contacts with equal ``traits``.

    ``is_head`` marks the earliest contact as the class representative, and ``class_score`` is the
    score of any two members. Contacts in groups within the block size limit remain singletons,
    since all their pairs can be enumerated.
    """
    class_key = ["practice_id", "traits"]
    eligible = contacts.dropna(subset="traits").withColumn("class_id", col("traits"))
    groups = eligible.groupBy(*class_key).agg(
        count("*").alias("members"),
        F.min(struct("first_date", "contact_id"))["contact_id"].alias("head_id"),
        F.max("contact_id").alias("contact_id"),
        F.min("contact_id").alias("earlier_id"),
    )
    large_groups = materialize(
        groups.filter(col("members") > MAX_SELECTIVE_BLOCK_SIZE).drop("traits")
    )
    if large_groups.isEmpty():
        return _with_singleton_classes(contacts)
    samples = large_groups.join(eligible, _CONTACT_KEY).join(
        _alias_as_earlier(eligible), ["earlier_id", "practice_id"]
    )
    class_scores = score_pairs(samples).selectExpr(
        *class_key, "head_id", "score AS class_score"
    )
    class_id = when(isnull("head_id"), col("contact_id")).otherwise(col("traits"))
    is_representative = coalesce("head_id", "contact_id") == col("contact_id")
    joined = lookup_join(contacts, materialize(class_scores), class_key)
    return joined.withColumns(
        {"class_id": class_id, "is_head": is_representative}
    ).drop("head_id")


def _compute_practice_sizes(contacts: DataFrame) -> DataFrame:
    """Count each practice's contacts (``rows``) and ``pairs``, once per shared ``circle``."""
    members = contacts.select(
        "practice_id", "is_head", explode("circles").alias("circle")
    )
    block_sizes = members.groupBy("practice_id", "circle").agg(
        count_if("is_head").alias("heads"), count_if(~col("is_head")).alias("others")
    )
    pair_counts = block_sizes.selectExpr(
        "practice_id", "heads * (heads - 1) DIV 2 + others AS pairs"
    )
    counts = union_by_name(
        pair_counts, contacts.select("practice_id", lit(1).alias("rows"))
    )
    return counts.groupBy("practice_id").agg(
        *[F.sum(name).alias(name) for name in ("rows", "pairs")]
    )


def generate_candidate_pairs(tiled: DataFrame) -> DataFrame:
    """Return each tile's candidate pairs as ``practice_id``, ``contact_id`` and ``earlier_id``.

    Within a block, class representatives are paired with each other, and all other members are
    paired with the block's earliest contact.
    """
    key_columns = [*TILE_KEY, "practice_id"]
    member = struct("first_date", "contact_id")
    later = tiled.select(
        *key_columns,
        "partner",
        "is_head",
        member.alias("member"),
        explode("circles").alias("circle"),
    )
    is_earliest = array_contains("first_in", col("circle"))
    join_flags = explode(when(is_earliest, lit([True, False])).otherwise(lit([True])))
    representatives = tiled.filter("is_head").withColumn("circle", explode("circles"))
    earlier = representatives.withColumn("partner", col("band")).select(
        *key_columns,
        "partner",
        join_flags.alias("is_head"),
        member.alias("earlier"),
        "circle",
    )
    joined = join_in_tiles(
        later, earlier, "practice_id", "partner", "is_head", "circle"
    )
    id_exprs = ("member.contact_id", "earlier.contact_id AS earlier_id")
    return (
        joined.filter("member > earlier").selectExpr(*key_columns, *id_exprs).distinct()
    )


def _alias_as_earlier(contacts: DataFrame, *keys: str) -> DataFrame:
    aliased = [col(name).alias(f"earlier_{name}") for name in _COMPARISON_COLUMNS]
    return contacts.select(
        *keys, "practice_id", col("contact_id").alias("earlier_id"), *aliased
    )


def _detail_matches(column: str) -> Column:
    """Return whether two contacts share a value in ``column``, or null if either has none."""
    later = col(column)
    earlier = col(f"earlier_{column}")
    return when(least(size(later), size(earlier)) > 0, arrays_overlap(later, earlier))


def _with_name_frequency(contacts: DataFrame) -> DataFrame:
    """Add ``bearers``, the number of distinct callers in the practice with the contact's name."""
    keys = ["practice_id", "name"]
    callers = contacts.select(*keys, "callerid").dropna(subset="name").distinct()
    shared_names = (
        callers.groupBy(*keys).agg(count("*").alias("bearers")).filter("bearers > 1")
    )
    return lookup_join(contacts, materialize(shared_names), keys).fillna(1, "bearers")


def _name_rarity() -> Column:
    """Return 1 for a name unique to the pair, near 0 for a common name, and 0 if the names differ.

    A full name with additional words, such as a middle name, counts as the same name.
    """
    later, earlier = (
        array_distinct(split(name, " ")) for name in ("name", "earlier_name")
    )
    overlap = size(array_intersect(later, earlier))
    is_subset = (overlap > 1) & (overlap == least(size(later), size(earlier)))
    frequency = when(
        col("name") == col("earlier_name"), greatest("bearers", lit(2))
    ).when(is_subset, col("bearers") + col("earlier_bearers"))
    return coalesce(1 / (frequency - 1), lit(0.0))


def score_pairs(pairs: DataFrame) -> DataFrame:
    """Compute a match score for each contact pair, excluding pairs with the same non-null caller id."""
    is_other_caller = coalesce(col("callerid") != col("earlier_callerid"), lit(True))

    matches = {column: _detail_matches(column) for column in _DETAIL_COLUMNS}
    features = {
        "name_similarity": name_similarity(col("name"), col("earlier_name")),
        "same_email": matches["email"],
        # A postal code implies its city, so the two count as a single feature.
        "same_place": coalesce(matches["zipcode"], matches["city"]),
        "same_phone": matches["phone"],
    }
    similarity = coalesce("name_similarity", lit(_NEUTRAL_SIMILARITY))
    log_odds = _PRIOR_LOG_ODDS + _NAME_WEIGHT * (similarity - _NEUTRAL_SIMILARITY)
    for name, (agree_weight, disagree_weight) in _WEIGHTS.items():
        log_odds += (
            when(col(name), agree_weight)
            .when(~col(name), disagree_weight)
            .otherwise(0.0)
        )
    has_disagreement = ~least(*_WEIGHTS)
    log_odds += when(has_disagreement, 0.0).otherwise(
        _RARE_NAME_WEIGHT * _name_rarity()
    )
    score = 1 / (1 + exp(-log_odds))
    return (
        pairs.filter(is_other_caller).withColumns(features).withColumn("score", score)
    )


def lead_key(prefix: str = "") -> Column:
    """Return a lead's key within its account: the caller id, or the name if the id is null."""
    name = when(isnull(f"{prefix}callerid"), col(f"{prefix}caller_name"))
    return struct(col(f"{prefix}callerid").alias("callerid"), name.alias("name"))


def match_leads(
    tables: Tables, cutover: date, every_pair: bool
) -> tuple[DataFrame, Tiles]:
    """Return the :func:`same_person_matching` rows with their tile keys, and the tiles used."""
    contacts = materialize(
        _get_comparable_contacts(materialize(build_billed_contacts(tables, cutover)))
    )
    use_classes = not (every_pair or contacts.filter("is_crowded").isEmpty())
    contacts = (
        _with_equivalence_classes(contacts)
        if use_classes
        else _with_singleton_classes(contacts)
    )
    tiles = Tiles.for_groups(_compute_practice_sizes(contacts), "practice_id")
    tiled = tiles.deal(contacts.drop("traits", "is_crowded"), lead_key())
    pairs = join_in_tiles(generate_candidate_pairs(tiled), tiled, *_CONTACT_KEY)
    pairs = join_in_tiles(
        pairs, _alias_as_earlier(tiled, *TILE_KEY), "earlier_id", "practice_id"
    )

    lead_keys = [
        struct(col(f"{prefix}af_acct").alias("af_acct"), lead_key(prefix).alias("lead"))
        for prefix in ("", "earlier_")
    ]
    # A lead's sole contact appears in every row of its pairs. Using it as the leading group key
    # speeds up the sort and keeps a contact's rows adjacent, which improves compression.
    sole_id = when(col("is_sole"), col("contact_id"))
    sole_id = sole_id.when(col("earlier_is_sole"), col("earlier_id")).alias("sole")
    lead_columns = [
        f"{prefix}{name}" for prefix in ("", "earlier_") for name in _OUTPUT_COLUMNS
    ]
    columns = [
        *TILE_KEY,
        "practice_id",
        *lead_columns,
        "name_similarity",
        *_WEIGHTS,
        "score",
        "class_score",
    ]
    scored = score_pairs(pairs).select(
        sole_id, sort_array(array(*lead_keys)).alias("pair"), *columns
    )
    order_by = ["score", "class_id"] if use_classes else ["score"]
    return (
        keep_last(scored, ["sole", "pair", *TILE_KEY, "practice_id"], order_by).select(
            *columns
        ),
        tiles,
    )


def same_person_matching(
    spark: SparkSession,
    source: TableSource,
    *,
    cutover: date = CUTOVER,
    every_pair: bool = False,
) -> DataFrame:
    """Score potential duplicates among a practice's billed leads by name, location, email and phone.

    Each row has a lead, an earlier lead, the comparison features (null if either side lacks the
    field) and a match score from 0 to 1. An exact name match with no other evidence scores 0.88 if
    no other caller in the practice has that name, and just over 0.5 if many do.

    Within a practice, leads with the same ``class_id`` are interchangeable, so a row represents all
    pairs between its two classes. ``class_score`` is the score of any two leads in the row's
    ``class_id``, or null for a singleton class. Set ``every_pair`` to get one row per pair instead.
    """
    pairs, _ = match_leads(Tables.open(spark, source), cutover, every_pair)
    return pairs.drop(*TILE_KEY)
