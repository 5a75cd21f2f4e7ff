"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import string
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ringledger.llm import near_duplicates
from ringledger.llm.minmax import (
    SimilarityConfig,
    find_component_roots,
    shingle_sets,
    compute_signatures,
    sketch,
)
from ringledger.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
    near_duplicate_groups,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_words,
    create_dataframe,
    generate_text,
    read_sample_columns,
    with_conflicting_columns,
    split_words,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, size: int) -> set[tuple]:
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return {
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    } - {()}


def group_duplicates_brute_force(
    rows: list[tuple], likeness: SimilarityConfig
) -> list[tuple]:
    doc_shingles = {
        doc_id: set(map(hash, shingles(text, likeness.shingle_words)))
        for doc_id, text in rows
    }
    components = {doc_id: doc_id for doc_id in doc_shingles}
    for (id_a, a), (id_b, b) in combinations(
        sorted(doc_shingles.items(), key=lambda x: len(x[1])), 2
    ):
        is_candidate = a and 100 * len(a) >= likeness.percent * len(b)
        if is_candidate and 100 * (overlap := len(a & b)) >= likeness.percent * (
            len(a) + len(b) - overlap
        ):
            low, high = sorted((components[id_a], components[id_b]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return [
        (doc_id, len(doc_shingles[doc_id]), label, label == doc_id)
        for doc_id, label in components.items()
    ]


@pytest.mark.parametrize("size", [1, 3, 5])
def test_shingle_counts_for_edge_case_texts(size):
    texts = [
        text or ""
        for text in (
            *EDGE_CASE_TEXTS,
            "a b a b a b a b",
            "A b c a B C",
            generate_text(1, 50),
        )
    ]
    for batch in (texts, texts[:3], texts[3:4]):
        counts = (
            sketch(pa.array(batch), SimilarityConfig(size))
            .field("n_shingles")
            .to_pylist()
        )
        assert counts == [len(shingles(text, size)) for text in batch]


def test_minmax_hash_is_unbiased_with_lower_variance_than_minhash():
    sets = shingle_sets(pa.array(["a b c", "b c d"]), 1)
    signatures = compute_signatures(
        sets.values.to_numpy(), sets.offsets.to_numpy()[:-1], 20_000
    )
    matches = signatures[..., 0] == signatures[..., 1]
    assert matches.mean(axis=1) == pytest.approx([0.5, 0.5], abs=0.03)
    minhash_matches = matches[0].reshape(2, -1)
    assert matches.mean(axis=0).var() < 0.8 * minhash_matches.mean(axis=0).var()


def test_similarity_threshold_is_inclusive():
    sets = pa.array(
        [np.arange(20), np.arange(17), np.arange(100, 120), np.arange(100, 116)]
    )
    assert find_component_roots(sets, 85).tolist() == [0, 0, 2, 3]


def test_sample_groups_match_brute_force(spark, sample_feeds):
    rows = read_sample_columns(sample_feeds, "documents", "doc_id", "text")
    expected = group_duplicates_brute_force(rows, SimilarityConfig(3, 85))
    assert_same_rows(near_duplicate_groups(spark, sample_feeds), expected)


def test_skewed_buckets_miss_no_duplicates(spark, several_partitions):
    rng = Random(3)
    base = generate_text(1, 150)
    passage = generate_text(2, 120)
    long_text = generate_text(3, 30_000)
    # Variants share edits, so many are near-duplicates of each other but not of the base text.
    edit_positions = range(4, 150, 7)
    variants = [
        replace_words(base, *rng.sample(edit_positions, rng.randint(1, 6)))
        for _ in range(250)
    ]
    chain = [
        replace_words(generate_text(4, 150), *range(5, 5 + 10 * step, 5))
        for step in range(12)
    ]
    shared_prefix_texts = [
        f"{passage} {generate_text(100 + i, 15 + i % 20)}" for i in range(120)
    ]
    texts = [
        *variants,
        *[base] * 150,
        *chain,
        *shared_prefix_texts,
        long_text,
        replace_words(long_text, 9),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -50))
    config = SimilarityConfig(3, 85)
    groups_df = find_near_duplicates(
        create_dataframe(spark, rows), config, block_weight=12_000
    )
    assert_same_rows(groups_df, group_duplicates_brute_force(rows, config))


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (2, text),
        (2, text),
        (5, replace_words(text, 7)),
        (None, text),
        (7, None),
        (8, "a"),
        (8, "b"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(create_dataframe(spark, rows))
    )
    assert_same_rows(
        deduplicated_df,
        with_conflicting_columns(
            create_dataframe(spark, [(2, text), (7, None), (8, "b")])
        ),
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(create_dataframe(spark, [])).collect() == []


@pytest.mark.parametrize("is_small", [True, False])
def test_variants_matching_only_the_original_need_no_grid_tiles(
    spark, monkeypatch, is_small
):
    rng, original = Random(4), generate_text(4, 300)
    variants = [
        replace_words(original, *rng.sample(range(5, 295, 5), 6), mark=i)
        for i in range(600)
    ]
    rows = list(enumerate([*variants[:300], original, *variants[300:]]))
    tile_row_counts = []
    original_grid_tiles = near_duplicates._Linker._grid_tiles

    def grid_tiles_spy(*args):
        tile_row_counts.append((tiles_df := original_grid_tiles(*args)).count())
        return tiles_df

    monkeypatch.setattr(near_duplicates._Linker, "_grid_tiles", grid_tiles_spy)
    monkeypatch.setattr("ringledger.llm.tables.is_small", lambda *_: is_small)
    groups_df = find_near_duplicates(create_dataframe(spark, rows), block_weight=30_000)
    assert_same_rows(
        groups_df.select("doc_id", "component_id"), [(doc_id, 0) for doc_id, _ in rows]
    )
    assert tile_row_counts == [0]
