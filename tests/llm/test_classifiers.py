"""Tests for the quality and toxicity classifiers on held-out rows and synthetic text."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from ringledger.llm.attention import AttentionTrainer, Bags
from ringledger.llm.quality_classifier import (
    QualityModel,
    fit_quality,
    quality_scores,
    score_quality,
)
from ringledger.llm.toxicity import (
    Ftrl,
    fit_toxicity,
    extract_hashed_features,
    score_toxicity,
    toxicity_scores,
)
from ringledger.llm.training import SampleLimits, sample_training_data
from tests.compare import records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    generate_text,
    read_sample_columns,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
CLASSIFIERS = [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_training_sample_respects_limits_and_excludes_held_out_labels(spark):
    documents = create_dataframe(
        spark, [(i, f"{i:010d}") for i in range(100)] * 2 + [(None, "no id")]
    )
    labels = [(i, None if i < 10 else i % 2, 0) for i in range(120)] * 2 + [
        (None, 1, 1)
    ]
    labels = create_dataframe(spark, labels, LABELS_SCHEMA)
    texts, sampled_labels = sample_training_data(documents, labels, "quality")
    expected = [(i, i % 2) for i in range(10, 100) if not is_held_out(i)]
    assert sorted(zip(map(int, texts.to_pylist()), sampled_labels)) == expected
    limited_texts, _ = sample_training_data(
        documents, labels, "quality", SampleLimits(rows=30, text_bytes=125)
    )
    assert limited_texts == texts[:12]


def test_unmatched_labels_do_not_count_toward_row_limit(spark):
    shard = create_dataframe(spark, [(i, str(i)) for i in range(40)])
    labels = create_dataframe(
        spark, [(i, i % 2, 0) for i in range(5000)], LABELS_SCHEMA
    )
    texts, _ = sample_training_data(shard, labels, "quality", SampleLimits(rows=20))
    assert len(texts) == 20


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    bags = Bags(rng.normal(size=(9, 3)), np.array([1, 5, 3]))
    labels = np.array([1, 0, 1])
    network = AttentionTrainer(4, 2, steps=3, rate=0.3).fit(bags, labels)

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - network.forward(bags).probability)).mean()

    for weights, gradient in zip(network, network.gradients(bags, labels)):
        loss_before = compute_loss()
        delta = rng.normal(size=weights.shape) * 1e-7
        weights += delta
        assert compute_loss() - loss_before == pytest.approx(
            np.sum(gradient * delta), rel=1e-2
        )


def test_attention_detects_single_low_quality_passage_in_long_document(spark):
    def make_corrupted_text(seed: int, num_words: int) -> str:
        return f"{generate_text(seed, num_words)} {generate_text(-seed, 64).replace(' ', '$$$ ')}"

    texts = [
        (
            generate_text(i, 64 * (2 + i % 9))
            if i % 2
            else make_corrupted_text(i, 64 * (i % 9))
        )
        for i in range(80)
    ]
    model = QualityModel.fit(pa.array(texts), np.arange(80) % 2)
    test_df = create_dataframe(
        spark,
        [(1, make_corrupted_text(900, 64 * 12)), (2, generate_text(901, 64 * 13))],
    )
    corrupted, clean = sorted(
        test_df.select("doc_id", model.score(), model.attention()).collect()
    )
    assert corrupted[1] < 0.3 < 0.9 < clean[1]
    assert sum(corrupted[2]) == pytest.approx(1) and corrupted[2][-1] > 0.5


def test_sparse_model_detects_toxic_words_and_skip_grams_at_any_position():
    suffixes = ["Snarf!", "you {} blorp", "blorp {} you", "you", "blorp", ""]
    texts = [
        f"{generate_text(i, 40)} {suffixes[i % 6].format(generate_text(-i, 1))}"
        for i in range(1200)
    ]
    model = Ftrl().fit(pa.array(texts), (np.arange(1200) % 6 < 2).astype(int))
    test_texts = [
        f"{generate_text(5000, 300)} {suffix.format('utter').upper()}"
        for suffix in suffixes
    ]
    assert (model.kernel()(pa.array(test_texts)).to_numpy() > 0.5).tolist() == [
        True
    ] * 2 + [False] * 4
    assert len(model.features) < 0.01 * len(
        np.unique(extract_hashed_features(pa.array(texts))[1])
    )


@pytest.mark.parametrize("fit, score", CLASSIFIERS)
def test_edge_case_scores_depend_only_on_text(spark, fit, score):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 100_000)]),
        (None, "one"),
        (3, "one"),
        (99, "one"),
    ]
    documents = with_conflicting_columns(create_dataframe(spark, rows))
    labels = create_dataframe(
        spark,
        [(i, i % 2, i % 2) for i in range(11)] + [(99, None, None)],
        LABELS_SCHEMA,
    )
    scored = records(score(documents, fit(documents, with_conflicting_columns(labels))))
    assert len(scored) == len(rows) and all(0 <= row["score"] <= 1 for row in scored)
    scores = {row["doc_id"]: round(row["score"], 9) for row in scored}
    assert (
        scores[0] == scores[1] == scores[2] and scores[None] == scores[3] == scores[99]
    )


@pytest.mark.parametrize("fit, score", CLASSIFIERS)
def test_all_documents_pass_when_training_set_is_empty(spark, fit, score):
    model = fit(create_dataframe(spark, []), create_dataframe(spark, [], LABELS_SCHEMA))
    assert score(create_dataframe(spark, []), model).collect() == []
    (row,) = score(create_dataframe(spark, [(1, "anything")]), model).collect()
    assert row.predicted == (fit is fit_quality)


@pytest.mark.parametrize(
    "query, label, least_recall",
    [(quality_scores, "quality", 0.97), (toxicity_scores, "toxic", 0.5)],
)
def test_recall_and_precision_on_held_out_set(
    spark, sample_feeds, query, label, least_recall
):
    labels = dict(read_sample_columns(sample_feeds, "labels", "doc_id", label))
    rows = query(spark, sample_feeds).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    label_pairs = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert (
        np.mean([predicted for actual, predicted in label_pairs if actual])
        >= least_recall
    )
    assert np.mean([actual for actual, predicted in label_pairs if predicted]) >= 0.95
