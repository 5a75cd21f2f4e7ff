"""Toxicity scoring with FTRL-proximal logistic regression (McMahan et al., 2013).

Features are hashed words, word stems, bigrams and skip-grams, each counted once per document so
that a long text does not dilute a few insults. Every feature has its own learning rate, and the L1
penalty leaves nearly all weights at exactly zero, so the model is sparse and cheap to broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from ringledger.llm.batches import TextKernel, map_texts, iter_text_slices
from ringledger.llm.tables import read_table
from ringledger.llm.training import (
    SampleLimits,
    sample_training_data,
    build_score_report,
    sigmoid,
)
from ringledger.llm.words import Words

THRESHOLD = 0.5

# Each feature family has its own hash range. Longer n-grams are mostly noise, so are down-weighted.
_FAMILY_BITS = 20
_GRAM_VALUES = {(0,): 1.0, (0, 1): 0.25, (0, 2): 0.25}
_STEM_VALUES = {4: 1.0, 5: 1.0, 6: 1.0}
_VALUES = np.array([*_GRAM_VALUES.values(), *_STEM_VALUES.values()], np.float32)
FEATURE_COUNT = len(_VALUES) << _FAMILY_BITS


def extract_hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (text index, feature) pairs, ignoring case and punctuation."""
    words = Words.of(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pN]+", ""
    )
    words = words.respelled(normalized)
    hashes = words.hashes()
    families = [words.grams(hashes, offsets) for offsets in _GRAM_VALUES]
    for stem_len in _STEM_VALUES:
        stems = pc.utf8_slice_codeunits(normalized, 0, stem_len)
        stemmed = words.respelled(
            pc.if_else(pc.equal(pc.utf8_length(stems), stem_len), stems, "")
        )
        families.append(stemmed.grams(stemmed.hashes(), (0,)))
    pairs = [
        words.text_index[starts] << 32
        | family << _FAMILY_BITS
        | (ngram_hashes >> np.uint64(64 - _FAMILY_BITS)).view(np.int64)
        for family, (starts, ngram_hashes) in enumerate(families)
    ]
    sorted_pairs = np.sort(np.concatenate(pairs))
    distinct = sorted_pairs[np.diff(sorted_pairs, prepend=-1) > 0]
    return distinct >> 32, distinct.astype(np.int32)


def _compute_feature_scales(
    examples: Sequence[np.ndarray], labels: Sequence[int]
) -> np.ndarray:
    """Scale each feature by its association with the toxic class (after Wang and Manning, 2012).

    A document has around a thousand features, of which few are informative. Without scaling, the
    rest would fit noise, and padding an insult with harmless words would lower its score.
    """
    clean, toxic = doc_counts = np.zeros((2, FEATURE_COUNT), np.float32)
    for features, label in zip(examples, labels):
        doc_counts[label, features] += 1
    base_rate = float(np.sum(labels)) / (len(labels) + 1)
    association = np.maximum(toxic - clean * (base_rate / (1 - base_rate)), 0) / (
        toxic + clean + 1
    )
    return association**2 * np.repeat(_VALUES, 1 << _FAMILY_BITS)


def _log_length_feature(feature_counts: np.ndarray) -> np.ndarray:
    """Return log-scaled length (0 for about a page), to offset chance matches in longer texts."""
    return np.log((feature_counts + 200) / 1200).astype(np.float32)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic regression model: non-zero feature weights, a length weight and a bias."""

    features: np.ndarray
    weights: np.ndarray
    length_weight: float
    bias: float

    def kernel(self) -> TextKernel:
        dense_weights = np.zeros(FEATURE_COUNT, np.float32)
        dense_weights[self.features] = self.weights

        def predict(texts: pa.Array) -> pa.Array:
            text_index, features = extract_hashed_features(texts)
            log_lengths = _log_length_feature(
                np.bincount(text_index, minlength=len(texts))
            )
            logits = self.bias + np.bincount(
                text_index, dense_weights[features], len(texts)
            )
            return pa.array(sigmoid(logits + self.length_weight * log_lengths))

        return predict

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a full text is toxic. Null or empty text has no features."""
        model = SparkSession.active().sparkContext.broadcast(vars(self))
        return map_texts(text, lambda: ToxicityModel(**model.value).kernel(), "double")


@dataclass(frozen=True)
class Ftrl:
    """FTRL learner with per-coordinate rate ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 5.0
    beta: float = 1.0
    l1: float = 1.5
    l2: float = 0.01
    epochs: int = 5

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def fit(self, texts: pa.Array, labels: Sequence[int]) -> ToxicityModel:
        """Train online, one example at a time. With no examples, the model predicts non-toxic."""
        examples = []
        for batch in iter_text_slices(texts):
            text_index, features = extract_hashed_features(batch)
            examples += np.split(
                features, np.searchsorted(text_index, range(1, len(batch)))
            )
        # The last two coordinates are length and intercept. The intercept starts at prior log odds.
        scale = np.append(
            _compute_feature_scales(examples, labels), np.ones(2, np.float32)
        )
        dense_idx = np.arange(FEATURE_COUNT, len(scale), dtype=np.int32)
        log_lengths = _log_length_feature(
            np.array([len(example) for example in examples])
        )
        examples = [
            np.append(example[scale[example] > 0], dense_idx) for example in examples
        ]
        prior = np.log((np.sum(labels) + 1) / (len(labels) - np.sum(labels) + 2))

        z, n = np.zeros((2, len(scale)), np.float32)
        for _ in range(self.epochs):
            for idx, log_length, label in zip(examples, log_lengths, labels):
                values, old_z, old_n = scale[idx], z[idx], n[idx]
                values[-2] = log_length
                weights = self._weights(old_z, old_n)
                gradient = float(sigmoid(prior + weights @ values) - label) * values
                n[idx] = new_n = old_n + gradient**2
                z[idx] = (
                    old_z
                    + gradient
                    - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
                )

        active = np.flatnonzero(np.abs(z[:FEATURE_COUNT]) > self.l1)
        scaled_weights = self._weights(z[active], n[active]) * scale[active]
        length_weight, bias_correction = self._weights(
            z[dense_idx], n[dense_idx]
        ).tolist()
        return ToxicityModel(
            active, scaled_weights, length_weight, float(prior + bias_correction)
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    learner: Ftrl = Ftrl(),
    bound: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Train on ``labels.toxic``. See :func:`sample_training_data` for nulls and duplicates."""
    return learner.fit(*sample_training_data(documents, labels, "toxic", bound))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score rows with :func:`build_score_report`. Keeps null and duplicate ids; no shuffle."""
    return build_score_report(documents, model.score(), threshold)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train a toxicity model, excluding the held-out fold, and score every document."""
    documents = read_table(spark, source, "documents")
    return score_toxicity(
        documents, fit_toxicity(documents, read_table(spark, source, "labels"))
    )
