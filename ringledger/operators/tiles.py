"""Block partitioning for processing pairs within groups without shuffling the pairs.

A group's rows are hashed into buckets (*bands*). Each unordered pair of bands, including a band
with itself, forms one *tile*. Rows are shuffled to their tiles' partitions once. Joins and
aggregates whose keys include ``TILE_KEY`` then run locally, on a bounded number of pairs at a time.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    inline_outer,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    sqrt,
    struct,
    xxhash64,
)

from ringledger.operators.joins import lookup_join
from ringledger.operators.sizing import estimate_partition_count
from ringledger.storage.scratch import materialize

TILE_KEY = ("task", "tile")
PAIRS_PER_TILE = 2_000_000
ROWS_PER_TILE = 500_000


@dataclass(frozen=True)
class Tiles:
    """A tile layout: the number of ``bands`` per ``key`` value and the total number of ``tasks``."""

    key: str
    bands: DataFrame
    tasks: int

    @classmethod
    def for_groups(cls, group_sizes: DataFrame, key: str) -> "Tiles":
        """Build a tile layout from the ``rows`` and ``pairs`` counts in ``group_sizes``."""
        bands_for_pairs = ceil(sqrt(2 * col("pairs") / PAIRS_PER_TILE))
        bands_for_rows = ceil(2 * col("rows") / ROWS_PER_TILE)
        groups = materialize(
            group_sizes.withColumn("_bands", greatest(bands_for_pairs, bands_for_rows))
        )
        (total_rows,) = groups.agg(
            F.sum(col("pairs") + col("rows") * col("_bands"))
        ).first()
        return cls(
            key,
            groups.select(key, "_bands"),
            estimate_partition_count(group_sizes.sparkSession, total_rows or 0),
        )

    def deal(self, df: DataFrame, band_key: Column) -> DataFrame:
        """Replicate each row to its tiles, adding its ``band`` and each tile's ``partner`` band.

        Rows with equal ``band_key`` share a band, so all pairs between two keys are in one tile.
        """
        replicated = lookup_join(df, self.bands, [self.key], "inner").select(
            *df.columns,
            pmod(xxhash64(band_key), col("_bands")).alias("band"),
            explode(sequence(lit(0), col("_bands") - 1)).alias("partner"),
        )
        low = least("band", "partner")
        high = greatest("band", "partner")
        tiled = replicated.withColumn("tile", shiftright(high * (high + 1), 1) + low)
        partition_id = pmod(F.hash(self.key) + col("tile"), lit(self.tasks)).cast("int")
        # Pack rows to block column pruning, so consumers of different columns reuse one shuffle.
        packed = tiled.select(
            partition_id.alias("task"), array(struct("*")).alias("row")
        )
        return packed.repartitionById(self.tasks, "task").select(
            "task", inline_outer("row")
        )


def join_in_tiles(pairs: DataFrame, tiled_rows: DataFrame, *keys: str) -> DataFrame:
    """Run an inner hash join per tile, building on ``tiled_rows`` and probing with ``pairs``."""
    return pairs.join(tiled_rows.hint("shuffle_hash"), [*TILE_KEY, *keys])
