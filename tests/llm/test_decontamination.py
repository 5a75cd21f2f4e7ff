"""Test SimHash fingerprints, index lookups and benchmark contamination detection."""

import re
from collections import Counter
from math import log
from random import Random

import pytest

from ringledger.llm import simhash
from ringledger.llm.decontamination import (
    SearchConfig,
    benchmark_contamination,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.compare import assert_same_rows, get_physical_plan, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_words,
    create_dataframe,
    generate_text,
    read_sample_columns,
    with_conflicting_columns,
)

BIT_MASKS = [*(1 << bit for bit in range(63)), -(1 << 63)]
ITEMS_SCHEMA = "item_id bigint, text string"


def test_fingerprints_match_bitwise_majority(spark):
    rng = Random(1)
    window_shapes = [(1, 1), (1, 5), (2, 8), (4, 20), (8, 48), (16, 64)]
    hashed_texts = [
        [rng.getrandbits(64) - 2**63 for _ in range(size)] for size in (0, 3, 21, 70)
    ]
    hashed_texts += [[-1] * 64, [0] * 64]

    def bitwise_majority(hashes: list[int]) -> int:
        return sum(
            bit
            for bit in BIT_MASKS
            if 2 * sum(h & bit != 0 for h in hashes) > len(hashes)
        )

    expected = [
        (i, stride, width, start, bitwise_majority(hashes[start : start + width]))
        for i, hashes in enumerate(hashed_texts)
        for stride, width in window_shapes
        for start in range(0, len(hashes) - width + 1, stride)
    ]
    hashed_df = create_dataframe(
        spark, enumerate(hashed_texts), "no int, words array<bigint>"
    )
    windows_df = simhash.fingerprint_windows(hashed_df, window_shapes).drop("words")
    assert_same_rows(windows_df, expected)
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(windows_df))


@pytest.mark.parametrize("radius", [3, 7, 9])
def test_index_returns_exactly_the_fingerprints_within_hamming_radius(spark, radius):
    rng = Random(radius)
    schema = "stride int, width int, fingerprint bigint"
    target = rng.getrandbits(63)
    candidates = {target ^ sum(rng.sample(BIT_MASKS, i % 13)) for i in range(3000)}
    windows_df = create_dataframe(
        spark, [(4, 12, value) for value in candidates] + [(4, 16, target)], schema
    )
    matches_df = simhash.join_within_radius(
        windows_df, create_dataframe(spark, [(4, 12, target)], schema), radius
    )
    expected = {
        (12, value)
        for value in candidates
        if ((value ^ target) % 2**64).bit_count() <= radius
    }
    assert {(row.width, row.fingerprint) for row in matches_df.collect()} == expected


def test_detects_items_at_any_length_and_offset(spark):
    items = {
        size: generate_text(size, size)
        for size in (4, 7, 10, 11, 14, 15, 30, 31, 62, 63, 200)
    }
    cases = [
        (size, prefix_len, suffix_len)
        for size in items
        for prefix_len in range(17)
        for suffix_len in (0, 9)
    ]
    cases += [(200, 4000, 5000), (31, 4090, 5000), (14, 20_000, 0)]
    rows = [
        (
            i,
            f"{generate_text(1000 + i, prefix_len)}\n{items[size].upper()}!! {generate_text(5000 + i, suffix_len)}",
        )
        for i, (size, prefix_len, suffix_len) in enumerate(cases)
    ]
    two_pass_config = SearchConfig(index_rows=10_000)
    flagged_df = flag_contaminated(
        create_dataframe(spark, rows),
        create_dataframe(spark, items.items(), ITEMS_SCHEMA),
        two_pass_config,
    )
    expected = [
        (i, True, 1, size, 1.0, prefix_len)
        for i, (size, prefix_len, _) in enumerate(cases)
    ]
    assert_same_rows(flagged_df, expected)


def test_handles_edits_shared_templates_and_edge_case_rows(spark):
    template = generate_text(1, 40)
    question = generate_text(2, 12)
    other_item = generate_text(3, 30)
    items = [(i, f"{template} {generate_text(10 + i, 12)}") for i in range(10, 19)]
    items += [
        (19, f"{template} {question}"),
        (2, other_item),
        (1, other_item),
        (1, other_item),
        (3, None),
    ]
    items += [(4, "?!"), (None, generate_text(4, 20))]
    texts = {
        100: replace_words(f"{generate_text(6, 16)} {template} {question}", 67),
        101: f"{template} {generate_text(5, 50)}",
        102: f"{other_item} {other_item} {template} {question}",
        103: generate_text(4, 20),
        **dict(enumerate(EDGE_CASE_TEXTS)),
    }
    documents_df = with_conflicting_columns(
        create_dataframe(spark, [*texts.items(), (None, other_item)] * 2)
    )
    rows = records(
        flag_contaminated(documents_df, create_dataframe(spark, items, ITEMS_SCHEMA))
    )
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    contaminated_rows = [row for row in rows if row["contaminated"]]
    leaks = {
        row["doc_id"]: (row["n_items"], row["item_id"], row["similarity"])
        for row in contaminated_rows
    }
    item_weight = 38 / (1 + log(10)) + 12
    assert leaks == {
        100: (1, 19, pytest.approx((item_weight - 1) / (item_weight + 1))),
        102: (2, 1, 1.0),
        103: (1, None, 1.0),
    }


def plain_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.upper())


def find_contamination_brute_force(
    texts: list[str], items: list[str], threshold: float
) -> dict:
    """Map each contaminated (doc_id, item_id) pair to its best passage's similarity and offset."""

    def shingles(words: list[str]) -> set:
        return set(zip(words, words[1:], words[2:])) or {tuple(words)}

    item_frequency = Counter(
        shingle for item in items for shingle in shingles(plain_words(item))
    )

    def total_weight(shingle_set: set) -> float:
        return sum(
            sorted(1 / (1 + log(item_frequency[shingle])) for shingle in shingle_set)
        )

    leaks = {}
    for item_id, item in enumerate(map(plain_words, items)):
        item_shingles = shingles(item)
        item_weight = total_weight(item_shingles)
        for doc_id, words in enumerate(map(plain_words, texts)):
            best_match = (0.0, 0)
            for start in range(1 - len(item), len(words)):
                passage_shingles = shingles(words[max(start, 0) : start + len(item)])
                similarity = total_weight(passage_shingles & item_shingles) / (
                    item_weight + len(passage_shingles - item_shingles)
                )
                if similarity > best_match[0]:
                    best_match = (similarity, max(start, 0))
            if best_match[0] >= threshold:
                leaks[doc_id, item_id] = best_match
    return leaks


@pytest.mark.parametrize(
    "search", [SearchConfig(), SearchConfig(threshold=0.3, index_rows=150)]
)
def test_edited_and_partial_items_match_brute_force_at_every_alignment(spark, search):
    # The benchmark items and their edited variants are synthetic.
    rng = Random(2)
    items = [generate_text(size, size) for size in (1, 2, 8, 15, 20, 31, 47, 70)]
    items += [f"{generate_text(90, 9)} {generate_text(91 + i, 16)}" for i in range(3)]

    def generate_variants(words: list[str]) -> list[list[str]]:
        edit_positions = [
            rng.choices(range(len(words)), k=n_edits) for n_edits in (1, 2, 4)
        ]
        replaced = [
            ["zzz" if pos in positions else w for pos, w in enumerate(words)]
            for positions in edit_positions
        ]
        pos = rng.randrange(len(words))
        trim_len = len(words) // 4
        shifted = [words[:pos] + words[pos + 1 :], [*words[:pos], "zzz", *words[pos:]]]
        return [
            *replaced,
            *shifted,
            words[trim_len:],
            words[: -trim_len or None],
            words[pos:] + words[:pos],
        ]

    texts = [
        " ".join(
            [
                generate_text(200 + prefix_len, prefix_len),
                *variant,
                generate_text(300, rng.choice([0, 20])),
            ]
        )
        for item in items
        for prefix_len in range(17)
        for variant in generate_variants(plain_words(item))
    ]
    texts.append(
        " ".join(
            [
                generate_text(400, 4096),
                *plain_words(items[6])[12:],
                generate_text(401, 200),
            ]
        )
    )
    expected = find_contamination_brute_force(texts, items, search.threshold)

    documents_df = create_dataframe(spark, enumerate(texts))
    benchmark_df = create_dataframe(spark, enumerate(items), ITEMS_SCHEMA)
    rows = find_leaks(documents_df, benchmark_df, search).collect()
    actual = {
        (row.doc_id, row.item_id): (row.similarity, row.start_word) for row in rows
    }
    assert len(rows) == len(expected)
    assert actual == {key: pytest.approx(leak) for key, leak in expected.items()}
    clean_ids = {
        row.doc_id
        for row in drop_contaminated(documents_df, benchmark_df, search).collect()
    }
    assert clean_ids == set(range(len(texts))) - {doc_id for doc_id, _ in expected}


def test_empty_benchmark_flags_no_documents(spark):
    flagged_df = flag_contaminated(
        create_dataframe(spark, [(1, generate_text(1, 30))]),
        create_dataframe(spark, [], ITEMS_SCHEMA),
    )
    assert_same_rows(flagged_df, [(1, False, 0, None, None, None)])


def test_sample_contamination_matches_substring_search(spark, sample_feeds):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.upper()))

    items = [
        normalize(text)
        for (text,) in read_sample_columns(sample_feeds, "benchmark", "text")
    ]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in read_sample_columns(
            sample_feeds, "documents", "doc_id", "text"
        )
    }
    expected = [
        (doc_id, sum(item in text for item in items)) for doc_id, text in texts.items()
    ]
    flagged_df = benchmark_contamination(spark, sample_feeds)
    assert_same_rows(flagged_df.select("doc_id", "n_items"), expected)
