"""Test packing plans against lower bounds and round-trip documents through packed sequences."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from ringledger.llm.linear_grouping import (
    pack_best_fit_decreasing,
    group_linearly,
    plan_packing,
    find_shortest_plan,
)
from ringledger.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    packed_pieces,
)
from ringledger.llm.tokenizer import ID_TYPE
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    generate_text,
    with_conflicting_columns,
)


def validate_and_count_sequences(plan, histogram, capacity) -> int:
    """Assert that the plan packs exactly the histogram's pieces and return its sequence count."""
    packed_counts = Counter()
    for pattern in plan:
        assert pattern.sequences > 0 and pattern.room >= 0
        assert (
            sum(length * count for length, count in pattern.runs)
            == capacity - pattern.room
        )
        for length, count in pattern.runs:
            packed_counts[length] += count * pattern.sequences
    assert packed_counts == Counter(histogram)
    return sum(pattern.sequences for pattern in plan)


def test_groups_have_equal_cardinality_and_round_up():
    groups = group_linearly({90: 1, 80: 3, 70: 1, 60: 4}, 3)
    assert {size: list(members) for size, members in groups.items()} == {
        90: [[90, 1], [80, 2]],
        80: [[80, 1], [70, 1], [60, 1]],
        60: [[60, 3]],
    }


def test_configuration_packing_is_optimal_where_best_fit_is_not():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert (
        validate_and_count_sequences(
            pack_best_fit_decreasing([], histogram, 100), histogram, 100
        )
        == 1100
    )
    assert (
        validate_and_count_sequences(
            plan_packing(histogram, 100, 5, 0.2), histogram, 100
        )
        == 900
    )


@pytest.mark.parametrize(
    "histogram, fewest",
    [({51: 600, 27: 600, 26: 600, 23: 1200}, 900), ({43: 200, 19: 600}, 200)],
)
def test_small_piece_threshold_adapts_to_length_distribution(histogram, fewest):
    thresholds = (0.2, 0.3, 0.1)
    plans = [plan_packing(histogram, 100, 20, threshold) for threshold in thresholds]
    assert (
        max(validate_and_count_sequences(plan, histogram, 100) for plan in plans)
        > fewest
    )
    assert (
        validate_and_count_sequences(
            find_shortest_plan(histogram, 100, 20, thresholds), histogram, 100
        )
        == fewest
    )


@pytest.mark.parametrize("seed", range(40))
def test_packs_every_piece_exactly_once_for_random_histograms(seed):
    rng = Random(seed)
    capacity = rng.choice([1, 7, 64, 200])
    counts = [1, 2, 50, 10**12]
    histogram = {
        rng.randint(1, capacity): rng.choice(counts) for _ in range(rng.randrange(60))
    }
    plan = plan_packing(
        histogram, capacity, rng.choice([1, 5, 40]), rng.choice([0, 0.25, 1])
    )
    assert validate_and_count_sequences(plan, histogram, capacity) <= sum(
        histogram.values()
    )


def test_documents_round_trip_through_packed_sequences(
    spark, tokenizer, ids_of, several_partitions
):
    texts = [
        *EDGE_CASE_TEXTS,
        *[" a" * size for size in (62, 63, 64, 127, 128)],
        generate_text(0, 3000),
    ]
    rows = list(
        enumerate(
            [*texts, *[generate_text(i, i % 25) for i in range(150)], *["tie"] * 60]
        )
    )
    documents_df = with_conflicting_columns(
        create_dataframe(spark, [*rows, *rows[:5], (None, "no id")])
    )
    packed_df = pack_pieces(
        split_into_pieces(documents_df, tokenizer, 64), 64, groups=16
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 64 * ID_TYPE.itemsize

    reconstructed = {doc_id: [] for doc_id, _ in rows}
    for piece in sorted(packed_df.collect()):
        assert piece.start == len(reconstructed[piece.doc_id])
        assert piece.piece == 0 or piece.length == 64
        ids = np.frombuffer(sequences[piece.sequence_id], ID_TYPE)
        reconstructed[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert reconstructed == {doc_id: [*ids_of(text), 0] for doc_id, text in rows}


def test_rejects_pieces_with_oversized_or_null_length(spark):
    pieces_df = create_dataframe(
        spark, [(1, 0, 65), (2, 0, None)], "doc_id bigint, piece int, length bigint"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces_df, 64)


def test_handles_empty_input(spark, tokenizer):
    assert (
        pack_pieces(split_into_pieces(create_dataframe(spark, []), tokenizer)).collect()
        == []
    )


def test_sample_documents_pack_with_high_utilization(spark, sample_feeds):
    sequence_lengths = Counter()
    for piece in sorted(
        packed_pieces(spark, sample_feeds).collect(), key=lambda row: row.offset
    ):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(
        sequence_lengths.values()
    ) == 2048 and sequence_lengths.total() > 0.995 * 2048 * len(sequence_lengths)
