"""Near-duplicate detection using min-max hash LSH and exact Jaccard verification.

1. Documents with identical shingle sets are deduplicated, so exact copies add no further work.
2. Each LSH bucket with multiple sets is keyed by its smallest id. Buckets with the same key merge
   into a *neighbourhood*, so any two sets that share a bucket also share a neighbourhood.
3. Sets are compared in *tiles* of bounded size. Each tile compares its members' full shingle sets
   and emits at most one edge per member, so candidate pairs are never materialized as rows.
4. A small neighbourhood is a single tile. An oversized one is first pruned and connected in linear
   time, using its most representative member as a hub. Only members outside its largest component
   then need to be compared with all the others.

Bucket sizes are not capped: every candidate pair is compared, proven not to match, or already
connected.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    floor,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ringledger.llm.batches import map_texts, apply_text_kernel, iter_sorted_groups
from ringledger.llm.minmax import (
    SimilarityConfig,
    find_component_roots,
    shingle_sets,
    sketch,
)
from ringledger.llm.tables import (
    broadcast_if_small,
    replicate_documents,
    deduplicate_by_id,
    read_table,
    semi_join_ids,
    anti_join_ids,
)
from ringledger.operators.components import connected_components
from ringledger.operators.joins import lookup_join
from ringledger.storage.scratch import materialize

# A document's weight is its shingle count plus this overhead, which limits both the number of
# documents and the amount of text in a block.
_MEMBER_WEIGHT = 1_000
BLOCK_WEIGHT = 400_000
# The blocks of an oversized neighbourhood form a tree of this degree. About one in _ENVOY_EVERY
# members is also replicated to the parent block.
_TREE_DEGREE, _ENVOY_EVERY = 4, 16
_LINKS_PER_BATCH = 10_000


def _link_tiles(
    batches: Iterable[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    members = apply_text_kernel(
        batches, "shingles", partial(shingle_sets, size=likeness.shingle_words)
    )

    def iter_edges() -> Iterator[tuple[int, int]]:
        for tile in iter_sorted_groups(members, "tile"):
            ids = tile["doc_id"].to_numpy()
            root_ids = ids[find_component_roots(tile["shingles"], likeness.percent)]
            yield from zip(ids[ids != root_ids], root_ids[ids != root_ids])

    edges = iter_edges()
    while edge_batch := list(islice(edges, _LINKS_PER_BATCH)):
        yield pa.record_batch(list(np.array(edge_batch).T), ["doc_id", "other_id"])


def _block_count(weight: Column | str, block_weight: int) -> Column:
    return ceil(try_divide(weight, lit(block_weight)))


def _assign_block(block_count_col: str) -> Column:
    return pmod(xxhash64("doc_id", "home"), block_count_col)


def _build_neighbourhoods(sketches: DataFrame) -> DataFrame:
    """Return one row per membership: ``home`` (the neighbourhood key), ``doc_id`` and ``weight``."""
    weight = (col("n_shingles") + _MEMBER_WEIGHT).alias("weight")
    entries = sketches.select("doc_id", weight, explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("home"), count("*").alias("n")
    )
    collisions = materialize(buckets.filter(col("n") > 1).drop("n"))
    return materialize(
        lookup_join(entries, collisions, ["bucket"], "inner").drop("bucket").distinct()
    )


def _get_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    return materialize(semi_join_ids(texts, members.select("doc_id").distinct()))


@dataclass(frozen=True)
class _Linker:
    """Finds verified edges giving the same components as comparing all pairs per neighbourhood."""

    likeness: SimilarityConfig
    block_weight: int

    def links(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        texts = _get_member_texts(members, texts)
        oversized_keys = materialize(
            self._count_blocks(members).filter(col("blocks") > 1).select("home")
        )
        single_block_members = lookup_join(
            members, oversized_keys, ["home"], "left_anti"
        )
        tiles = single_block_members.select(xxhash64("home").alias("tile"), "doc_id")
        if oversized_keys.isEmpty():
            return self._confirm(tiles, texts)
        multi_block_members = lookup_join(
            members, oversized_keys, ["home"], "left_semi"
        )
        multi_block_texts = _get_member_texts(multi_block_members, texts)
        multi_block_members = self._without_loners(
            multi_block_members, multi_block_texts
        )
        edges = self._confirm(tiles.union(self._tree_tiles(multi_block_members)), texts)
        components = connected_components(edges).toDF("doc_id", "component")
        return components.union(
            self._confirm(
                self._grid_tiles(multi_block_members, components), multi_block_texts
            )
        )

    def _count_blocks(self, members: DataFrame, *extra_aggs: Column) -> DataFrame:
        num_blocks = _block_count(F.sum("weight"), self.block_weight)
        return members.groupBy("home").agg(num_blocks.alias("blocks"), *extra_aggs)

    def _confirm(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        likeness = self.likeness
        tile_texts = replicate_documents(texts, materialize(tiles))
        partitioned = tile_texts.repartition("tile").sortWithinPartitions("tile")
        return partitioned.mapInArrow(
            lambda batches: _link_tiles(batches, likeness),
            "doc_id bigint, other_id bigint",
        )

    def _without_loners(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Prune members that share too few shingles with all others combined to match any of them.

        This eliminates oversized neighbourhoods caused by shared boilerplate. Remaining members get
        an ``oddity`` column: the fraction of their shingles that no other member has.
        """
        size = self.likeness.shingle_words
        shingles = map_texts(
            "text", lambda: partial(shingle_sets, size=size), "array<bigint>"
        )
        overlap_counts = materialize(
            texts.select("doc_id", shingles.alias("shingles"))
            .select(
                "doc_id", F.size("shingles").alias("size"), explode_outer("shingles")
            )
            .groupBy("col")
            .agg(
                *[F.min(name).alias(name) for name in ("doc_id", "size")],
                count("*").alias("n"),
            )
            .filter(col("n") == 1)
            .groupBy("doc_id", "size")
            .agg((col("size") - count("*")).alias("shared"))
        )
        has_low_overlap = 100 * col("shared") < self.likeness.percent * col(
            "size"
        ).cast("bigint")
        unique_ratio = coalesce(1 - try_divide("shared", "size"), lit(0.0)).alias(
            "oddity"
        )
        with_overlap = members.join(
            broadcast_if_small(overlap_counts), "doc_id", "left"
        )
        candidates = with_overlap.filter(~has_low_overlap.eqNullSafe(True))
        return materialize(candidates.select(*members.columns, unique_ratio))

    def _tree_tiles(self, members: DataFrame) -> DataFrame:
        """Split neighbourhoods into blocks and replicate a sample of each block to its parent.

        The member with the lowest ``oddity`` is replicated to every block as a hub. Independently
        edited copies may match only their original, and would otherwise all fall through to the
        grid comparison.
        """
        hub = min_by("doc_id", struct("oddity", -col("weight"), "doc_id")).alias("hub")
        neighbourhoods = materialize(self._count_blocks(members, hub))
        block = _assign_block("blocks")
        is_sampled = (pmod(xxhash64("doc_id"), _ENVOY_EVERY) == 0) & (block > 0)
        parent = when(is_sampled, floor((block - 1) / _TREE_DEGREE))
        assignments = (
            lookup_join(members, neighbourhoods, ["home"], "inner")
            .select(
                "home", "doc_id", "hub", explode(array(block, parent)).alias("block")
            )
            .dropna()
            .withColumn("tile", xxhash64("home", "block"))
        )
        return assignments.select("tile", "doc_id").union(
            assignments.select("tile", "hub").distinct()
        )

    def _grid_tiles(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Build the tiles for a blockwise cross join within each neighbourhood.

        Each block of members outside the largest component is paired with every block of the
        whole neighbourhood.
        """
        labelled = materialize(
            members.join(components, "doc_id", "left").withColumn(
                "component", coalesce("component", "doc_id")
            )
        )
        weights = labelled.groupBy("home", "component").agg(
            F.sum("weight").alias("weight")
        )
        grids = weights.groupBy("home").agg(
            max_by("component", struct("weight", "component")).alias("largest"),
            _block_count(F.sum("weight") - F.max("weight"), self.block_weight).alias(
                "rows"
            ),
            _block_count(F.sum("weight"), self.block_weight).alias("columns"),
        )
        grid_members = lookup_join(
            labelled, materialize(grids.filter("rows > 0")), ["home"], "inner"
        )

        def assign_tiles(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
            replicas = explode(sequence(lit(0), col(replica_axis) - 1))
            cells = df.select(
                "home",
                "doc_id",
                _assign_block(hash_axis).alias(hash_axis),
                replicas.alias(replica_axis),
            )
            return cells.select(
                xxhash64("home", "rows", "columns").alias("tile"), "doc_id"
            )

        outside_largest = grid_members.filter(col("component") != col("largest"))
        return assign_tiles(grid_members, "columns", "rows").union(
            assign_tiles(outside_largest, "rows", "columns")
        )


def find_near_duplicates(
    documents: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the document's connected component of near duplicates,
    and ``kept`` is true for the document with that id. Texts that are null or have no words never
    match. Documents are deduplicated with :func:`deduplicate_by_id`, and other columns are ignored.
    ``block_weight`` bounds the memory used per tile and does not affect the result.
    """
    texts = deduplicate_by_id(documents.select(col("doc_id").cast("bigint"), "text"))
    sketch_col = map_texts(
        "text",
        lambda: partial(sketch, likeness=likeness),
        "n_shingles bigint, digest binary, buckets array<bigint>",
    )
    sketches = materialize(
        texts.select("doc_id", sketch_col.alias("s")).select("doc_id", "s.*")
    )

    digests = sketches.select("doc_id", "digest").dropna()
    digest_counts = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), count("*").alias("n")
    )
    duplicate_digests = materialize(digest_counts.filter(col("n") > 1).drop("n"))
    exact_matches = lookup_join(digests, duplicate_digests, ["digest"], "inner").drop(
        "digest"
    )
    exact_duplicates = materialize(
        exact_matches.filter(col("doc_id") != col("original"))
    )

    members = _build_neighbourhoods(
        anti_join_ids(sketches, exact_duplicates.select("doc_id"))
    )
    edges = _Linker(likeness, block_weight).links(members, texts)
    components = connected_components(edges.union(exact_duplicates)).toDF(
        "doc_id", "component_id"
    )

    component_id = coalesce("component_id", "doc_id")
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id and preserving all columns."""
    documents = deduplicate_by_id(documents)
    duplicates = find_near_duplicates(documents, likeness).filter(~col("kept"))
    return anti_join_ids(documents, materialize(duplicates.select("doc_id")))


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and an 85% Jaccard threshold."""
    return find_near_duplicates(
        read_table(spark, source, "documents"), SimilarityConfig(3, 85)
    )
