"""Sliding-window SimHash fingerprints and multi-index Hamming search in pure Spark SQL.

Each of a fingerprint's 64 bits is a majority vote of the window's word hashes (Charikar, 2002). All
64 positions are counted in parallel using bit planes: plane k holds bit k of every count, and word
hashes are added to the planes by full adders built from bitwise operations.

Two fingerprints within Hamming distance ``r`` differ by at most ``r // 4`` bits in at least one of
their four blocks (Norouzi et al., 2012), so indexing every such block variant finds all matches.
"""

from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, broadcast, col, explode, lit, struct

_BLOCKS, _BLOCK_BITS = 4, 16
_MAX_WINDOW_WIDTH = 64
_BIT_PLANE_COLUMNS = [f"plane_{bit}" for bit in range(_MAX_WINDOW_WIDTH.bit_length())]
_WORDS_PER_STEP = 16


def _accumulate_bit_planes(
    windows: DataFrame, keep_cols: Sequence[str], indices: range
) -> DataFrame:
    """Add the word hashes at the given indices of ``window`` to the bit planes."""
    exprs = [f"coalesce(get(window, {index}), 0L) AS word_{index}" for index in indices]
    carries, totals = [f"word_{index}" for index in indices], []
    for plane in _BIT_PLANE_COLUMNS:
        terms, carries = deque([plane, *carries]), []
        while len(terms) > 1:
            a, b, c = (terms.popleft() if terms else "0L" for _ in range(3))
            terms.append(f"sum_{len(exprs)}")
            carries.append(f"carry_{len(exprs)}")
            exprs.append(f"{a} ^ {b} ^ {c} AS {terms[-1]}")
            exprs.append(f"({a} & {b}) | ({c} & ({a} | {b})) AS {carries[-1]}")
        totals += terms
    # Spark codegen starts a new method after a generator such as explode. A single method for all
    # steps would be too large for the JVM to JIT-compile and would run many times slower.
    totals[-1] = f"explode(array({totals[-1]}))"
    planes = [f"{total} AS {plane}" for total, plane in zip(totals, _BIT_PLANE_COLUMNS)]
    return windows.selectExpr(*keep_cols, *exprs).selectExpr(*keep_cols, *planes)


def fingerprint_windows(
    texts: DataFrame, shapes: Sequence[tuple[int, int]]
) -> DataFrame:
    """Fingerprint sliding windows of each ``(stride, width)`` over the word hashes in ``words``.

    Adds ``stride``, ``width``, the ``position`` of the window's first word and its ``fingerprint``.
    Everything runs in a single code-generated loop that never copies ``words``.
    """
    shapes_sql = ", ".join(
        f"struct({stride} AS stride, {width} AS width)" for stride, width in shapes
    )
    # Bias the counters so the top plane is set exactly when a count exceeds half the width.
    bias = f"({_MAX_WINDOW_WIDTH - 1} ^ shiftright(width, 1))"
    planes = [
        f"if(({bias} & {1 << k}) = 0, 0L, -1L) AS {name}"
        for k, name in enumerate(_BIT_PLANE_COLUMNS)
    ]
    keep_cols = [*texts.columns, "stride", "width", "position"]
    windows = (
        texts.selectExpr("*", f"inline(array({shapes_sql}))")
        .filter("size(words) >= width")
        .selectExpr(
            "*", "explode(sequence(0, size(words) - width, stride)) AS position"
        )
        .selectExpr("*", "slice(words, position + 1, width) AS window", *planes)
    )
    indices = range(max(width for _, width in shapes))
    for start in indices[::_WORDS_PER_STEP]:
        windows = _accumulate_bit_planes(
            windows, [*keep_cols, "window"], indices[start : start + _WORDS_PER_STEP]
        )
    return windows.select(*keep_cols, col(_BIT_PLANE_COLUMNS[-1]).alias("fingerprint"))


def _with_block_keys(windows: DataFrame) -> DataFrame:
    """Explode to one row per block, with a join ``key`` of window shape, block offset and bits."""
    shifts = explode(lit([block * _BLOCK_BITS for block in range(_BLOCKS)]))
    table_id = "bigint(shiftleft(width, 12) | shiftleft(stride, 6) | shift)"
    bits = f"shiftright(fingerprint, shift) & {(1 << _BLOCK_BITS) - 1}"
    key = f"shiftleft({table_id}, {_BLOCK_BITS}) | ({bits}) AS key"
    return windows.withColumn("shift", shifts).selectExpr(*windows.columns, key)


def _bit_flip_masks(radius: int) -> list[int]:
    return [
        mask
        for mask in range(1 << _BLOCK_BITS)
        if mask.bit_count() <= radius // _BLOCKS
    ]


def join_within_radius(
    windows: DataFrame, targets: DataFrame, radius: int
) -> DataFrame:
    """Join windows to all ``targets`` of the same shape within Hamming distance ``radius``.

    ``targets`` is broadcast, so the caller must limit its size. Its columns are returned in the
    ``wanted`` struct. A pair appears once per matching block.
    """
    target_struct = struct(*targets.columns).alias("wanted")
    variants = _with_block_keys(targets).withColumn(
        "flip", explode(lit(_bit_flip_masks(radius)))
    )
    index = variants.select(
        col("key").bitwiseXOR(col("flip")).alias("key"), target_struct
    )
    distance = bit_count(col("fingerprint").bitwiseXOR(col("wanted.fingerprint")))
    probes = _with_block_keys(windows)
    return probes.join(broadcast(index), "key").filter(distance <= radius).drop("key")
