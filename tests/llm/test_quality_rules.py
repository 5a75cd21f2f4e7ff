"""Test rule metrics against a Python reference, and policies and ablations against known results."""

from collections import Counter

from ringledger.llm.quality_rules import (
    BASE_POLICY,
    METRICS,
    ablate_rules,
    apply_policy,
    evaluate_rules,
    drop_rejected,
    mask_of,
    quality_rule_verdicts,
)
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    generate_text,
    read_sample_columns,
    with_conflicting_columns,
    split_words,
)

BASE_COLUMNS = ["doc_id", *METRICS[:5]]


def compute_expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_for_edge_case_rows(spark):
    eight_words = generate_text(1, 8)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        eight_words,
        eight_words,
        f"{eight_words} x {eight_words}",
        generate_text(2, 400_000),
    ]
    rows = [
        *enumerate(texts),
        (None, "a\n\n \n \na\na\r\na"),
        (3, "#1 & <b>"),
        (3, "#1 & <b>"),
    ]
    ledger_df = evaluate_rules(with_conflicting_columns(create_dataframe(spark, rows)))
    assert_same_rows(
        ledger_df.select(BASE_COLUMNS),
        [(doc_id, *compute_expected_metrics(text)) for doc_id, text in rows],
    )
    assert "Exchange" not in get_physical_plan(ledger_df)


def test_each_rule_sets_its_own_bit_and_policies_differ(spark):
    text = generate_text(1, 100)
    expected_failures = {
        text: [],
        generate_text(1, 20): [],
        generate_text(1, 19): ["too_short"],
        None: ["too_short"],
        f"{generate_text(2, 15)} {generate_text(3, 70)} {generate_text(2, 15)}": [],
        f"{generate_text(2, 15)} {generate_text(3, 69)} {generate_text(2, 15)}": [
            "repeated_passages"
        ],
        text.replace(" ", "# "): ["many_symbols"],
        text.upper(): ["shouting"],
        text.replace(" ", " 1234 "): ["few_letters", "one_word_dominates"],
        f"{text}\nmenu\nmenu\nmenu": ["repeated_lines"],
        text.replace(" ", "\nmenu\n"): ["repeated_lines", "one_word_dominates"],
        text.replace(" ", "superlative "): ["odd_word_length"],
    }
    documents_df = with_conflicting_columns(
        create_dataframe(spark, enumerate(expected_failures))
    )
    ledger_df = evaluate_rules(documents_df)
    expected_masks = enumerate(map(mask_of, expected_failures.values()))
    assert_same_rows(ledger_df.select("doc_id", "failed_rules"), expected_masks)
    base_rejected_df = apply_policy(apply_policy(ledger_df), BASE_POLICY).filter(
        "NOT kept"
    )
    assert_same_rows(
        base_rejected_df.select("doc_id", "policy_version"), [(2, 1), (3, 1), (5, 1)]
    )
    assert_same_rows(
        drop_rejected(documents_df), documents_df.filter("doc_id IN (0, 1, 4, 9, 11)")
    )
    assert get_physical_plan(drop_rejected(documents_df)).count("over_texts(") == 1


def test_ablation_counts_only_documents_rejected_by_a_single_rule(spark):
    short_mask, uppercase_mask, lines_mask, word_length_mask = (
        mask_of([rule])
        for rule in ("too_short", "shouting", "repeated_lines", "odd_word_length")
    )
    rows = [(0, 50), (short_mask, 5), (short_mask, 6), (short_mask | uppercase_mask, 7)]
    rows += [(lines_mask, 80), (lines_mask | word_length_mask, 90)]
    assert_same_rows(
        ablate_rules(
            create_dataframe(spark, rows, "failed_rules bigint, n_words bigint")
        ),
        [
            ("too_short", 3, 2, 11, 0, uppercase_mask),
            ("shouting", 1, 0, 0, short_mask, short_mask),
            ("repeated_lines", 2, 1, 90, 0, word_length_mask),
            ("odd_word_length", 1, 1, 90, lines_mask, lines_mask),
        ],
    )


def test_handles_empty_input(spark):
    assert ablate_rules(evaluate_rules(create_dataframe(spark, []))).collect() == []


def test_sample_verdicts_match_reference(spark, sample_feeds, warehouse):
    verdicts_df = quality_rule_verdicts(spark, sample_feeds, warehouse)
    texts = read_sample_columns(sample_feeds, "documents", "doc_id", "text")
    metrics = {doc_id: compute_expected_metrics(text) for doc_id, text in texts}
    expected = [
        (doc_id, *m, m[0] < 20 or 100 * m[4] > 30 * m[0])
        for doc_id, m in metrics.items()
    ]
    assert_same_rows(verdicts_df.select(*BASE_COLUMNS, "base_failed"), expected)
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_sample_columns(
            sample_feeds, "labels", "doc_id", "quality"
        )
        if quality
    }
    assert all(
        row.kept != row.base_failed
        for row in verdicts_df.collect()
        if row.doc_id in high_quality_ids
    )
    assert warehouse.read("quality_ledger").count() == len(metrics)
