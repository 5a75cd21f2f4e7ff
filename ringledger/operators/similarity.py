"""An exact edit-distance join that avoids a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, inline, levenshtein, substr, when

from ringledger.operators.joins import lookup_join

_SEGMENT_KEY = ("_length", "_segment_no", "_segment")


def _extract_segment(
    text: Column, length: Column, segment_no: Column, shift: Column, num_segments: int
) -> Column:
    """Extract a segment from ``text``, or return null if it is out of bounds.

    Segment boundaries are computed for a string of ``length``, then offset by ``shift``.
    """
    start = floor(length * segment_no / num_segments)
    size = floor(length * (segment_no + 1) / num_segments) - start
    in_bounds = (
        (length >= 0) & (start + shift >= 0) & (start + shift + size <= F.length(text))
    )
    return when(
        in_bounds, substr(text, (start + shift + 1).cast("int"), size.cast("int"))
    )


def _explode_segments(
    df: DataFrame,
    text_col: str,
    segment_specs: list[tuple[int, int, int]],
    num_segments: int,
) -> DataFrame:
    """Explode each row into one row per (length difference, segment number, shift) spec."""
    text = col(text_col)
    specs_sql = ", ".join(
        f"struct({length_diff}, {segment_no}, {shift})"
        for length_diff, segment_no, shift in segment_specs
    )
    exploded = df.select(
        "*",
        inline(expr(f"array({specs_sql})")).alias(
            "_difference", "_segment_no", "_shift"
        ),
    ).withColumn("_length", F.length(text) - col("_difference"))
    segment = _extract_segment(
        text, col("_length"), col("_segment_no"), col("_shift"), num_segments
    )
    return exploded.withColumn("_segment", segment).select(*df.columns, *_SEGMENT_KEY)


def edit_distance_join(
    queries: DataFrame,
    references: DataFrame,
    query_col: str,
    reference_col: str,
    max_distance: int,
) -> DataFrame:
    """Return all distinct row pairs within ``max_distance`` edits, with their ``edit_distance``.

    Each reference string is split into ``max_distance + 1`` segments, so any match contains one of
    them unchanged, near its original position. Only rows that share such a segment are compared
    (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011).
    """
    num_segments = max_distance + 1
    offsets = range(-max_distance, max_distance + 1)
    segment_specs = [
        (length_diff, segment_no, shift)
        for length_diff in offsets
        for segment_no in range(num_segments)
        for shift in offsets
        if abs(shift) <= segment_no
        and abs(length_diff - shift) <= max_distance - segment_no
    ]
    probes = _explode_segments(queries, query_col, segment_specs, num_segments)
    segments = _explode_segments(
        references,
        reference_col,
        [(0, i, 0) for i in range(num_segments)],
        num_segments,
    )
    candidates = (
        lookup_join(probes, segments, _SEGMENT_KEY, "inner")
        .drop(*_SEGMENT_KEY)
        .distinct()
    )
    with_distance = candidates.withColumn(
        "edit_distance", levenshtein(query_col, reference_col)
    )
    return with_distance.filter(col("edit_distance") <= max_distance)
