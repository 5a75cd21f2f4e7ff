"""Connected components by iterative graph contraction.

Each iteration splits the edges into partitions of bounded size and contracts each partition's
local components to their smallest node. A node that appears in several partitions links their
components, and those edges form the next, smaller graph. Edges are partitioned by one endpoint,
chosen by a hash reseeded every iteration, so paths shrink by a constant factor each time. A
high-degree node's edges may span any number of partitions, each of which reduces it to one row.
"""

import sys
from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    sort_array,
    xxhash64,
)

from ringledger.operators.joins import lookup_join
from ringledger.storage.scratch import materialize

MAX_EDGES_PER_TASK = 1_000_000

# Minimum task size when a graph is split further to use all cores.
_MIN_EDGES_PER_TASK = 2_000


def _label_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label each node in a partition with the smallest node in its local component."""
    if not (batches := list(batches)):
        return
    endpoints = np.concatenate(
        [batch[name].to_numpy() for name in ("low", "high") for batch in batches]
    )
    nodes, indexes = np.unique(endpoints, return_inverse=True)
    src, dst = np.split(indexes, 2)
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    yield pa.record_batch({"node": nodes, "root": nodes[root]})


def _contract_edges(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Return the sorted ``roots`` of each node's local components, at most one per partition."""
    endpoint_hash = least(*[xxhash64(lit(seed), name) for name in ("low", "high")])
    partitioned = edges.repartitionByRange(num_partitions, endpoint_hash, "low", "high")
    local_components = partitioned.mapInArrow(
        _label_local_components, "node bigint, root bigint"
    )
    return local_components.groupBy("node").agg(
        sort_array(collect_set("root")).alias("roots")
    )


def connected_components(
    raw_edges: DataFrame, edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Map each non-isolated ``node`` to its ``component``, the smallest reachable node ID.

    ``raw_edges`` has two bigint columns. Direction, duplicates, nulls and self-loops are ignored.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    endpoint_cols = raw_edges.columns
    normalized = raw_edges.select(
        least(*endpoint_cols).alias("low"), greatest(*endpoint_cols).alias("high")
    )
    edges = materialize(normalized.filter(col("low") < col("high")).distinct())

    num_cores = raw_edges.sparkSession.sparkContext.defaultParallelism
    levels = []
    while edge_count := edges.count():
        min_partitions = min(num_cores, ceil(edge_count / _MIN_EDGES_PER_TASK))
        num_partitions = max(ceil(edge_count / edges_per_task), min_partitions)
        level = materialize(_contract_edges(edges, num_partitions, seed=len(levels)))
        min_root = col("roots")[0]
        levels.append(level.select("node", min_root.alias("component")))
        if num_partitions == 1:
            break
        root_edges = level.select(min_root.alias("low"), explode("roots").alias("high"))
        edges = materialize(root_edges.filter(col("low") < col("high")).distinct())

    labels = levels.pop() if levels else edges.toDF("node", "component")
    for level in reversed(levels):
        relabelled = lookup_join(
            level, labels.toDF("component", "merged_into"), ["component"]
        )
        final_component = coalesce("merged_into", "component").alias("component")
        labels = materialize(relabelled.select("node", final_component))
    return labels
