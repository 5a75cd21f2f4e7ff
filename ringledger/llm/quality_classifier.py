"""Document quality scoring with attention pooling over passages.

Labels apply to whole documents, but low quality is often confined to one part. Each passage is
therefore featurized and encoded independently, and the network learns which ones drive the label.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from ringledger.llm.attention import AttentionTrainer, Bags, Network
from ringledger.llm.batches import counts_to_offsets, map_texts, iter_text_slices
from ringledger.llm.tables import read_table
from ringledger.llm.training import (
    SampleLimits,
    sample_training_data,
    build_score_report,
)
from ringledger.llm.words import Words

THRESHOLD = 0.3
PASSAGE_WORDS = 64

# The fraction of words matching each pattern is a feature. Works for any space-delimited language.
_WORD_PATTERNS = {
    "lettered": r"\pL",
    "capitalised": r"^\p{Lu}",
    "numeric": r"[0-9]",
    "sentence end": r"[.]$",
    "clause end": r"[,;:]$",
    "emphatic": r"[!?]",
    "symbolic": r"[#*$%&~^]",
    "markup": r"[|<>{}=/\\@_]",
}
# Standard deviation floor, so a rare feature such as one e-mail address cannot dominate a passage.
_MIN_SPREAD = 0.1


def describe_passages(texts: pa.Array) -> Bags:
    """Split each text evenly into passages of at most ``PASSAGE_WORDS`` and extract their features.

    An empty text yields one passage.
    """
    words = Words.of(texts)
    bag_sizes = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    text_index = words.text_index
    passage_index = (
        counts_to_offsets(bag_sizes)[text_index]
        + words.positions() * bag_sizes[text_index] // words.counts[text_index]
    )
    lengths = words.each(pc.utf8_length(words.vocabulary))
    word_features = [
        *map(words.matching, _WORD_PATTERNS.values()),
        words.each(pc.utf8_is_upper(words.vocabulary)),
        lengths <= 3,
        lengths > 20,
        np.minimum(lengths, 20) / 10,
        pd.Series(passage_index << 32 | words.codes).duplicated().to_numpy(),
        words.in_repeated_window(4),
    ]
    counts = np.bincount(passage_index, minlength=bag_sizes.sum())
    means = [
        np.bincount(passage_index, values, len(counts)) / counts.clip(1)
        for values in word_features
    ]
    return Bags(np.column_stack([*means, counts / PASSAGE_WORDS]), bag_sizes)


@dataclass(frozen=True)
class QualityModel:
    """A network of a few hundred weights and its feature standardization parameters."""

    centre: np.ndarray
    spread: np.ndarray
    network: Network

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        learner: AttentionTrainer = AttentionTrainer(),
    ) -> "QualityModel":
        bag_batches = map(describe_passages, list(iter_text_slices(texts)) or [texts])
        instances, sizes = map(np.concatenate, zip(*bag_batches))
        features = instances if len(instances) else np.zeros((1, instances.shape[1]))
        mean = features.mean(axis=0)
        std = features.std(axis=0).clip(_MIN_SPREAD)
        return cls(
            mean, std, learner.fit(Bags((instances - mean) / std, sizes), labels)
        )

    def _passages(self, texts: pa.Array) -> Bags:
        instances, sizes = describe_passages(texts)
        return Bags((instances - self.centre) / self.spread, sizes)

    def predict(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.network.forward(self._passages(texts)).probability)

    def _attend(self, texts: pa.Array) -> pa.Array:
        bags = self._passages(texts)
        return pa.ListArray.from_arrays(
            counts_to_offsets(bags.sizes), self.network.forward(bags).attention
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is high quality.

        A null or empty text is scored as a single empty passage.
        """
        return map_texts(text, lambda: self.predict, "double")

    def attention(self, text: Column | str = "text") -> Column:
        """Return the attention weight of each passage in a text. The weights sum to 1."""
        return map_texts(text, lambda: self._attend, "array<double>")


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    learner: AttentionTrainer = AttentionTrainer(),
    bound: SampleLimits = SampleLimits(),
) -> QualityModel:
    """Train a model to predict ``labels.quality`` from a sample of the documents.

    See :func:`sample_training_data` for how invalid rows are handled. With no training examples,
    every text scores 0.5.
    """
    return QualityModel.fit(
        *sample_training_data(documents, labels, "quality", bound), learner
    )


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score every row with :func:`build_score_report`.

    Null and duplicate ids pass through. No shuffle is required.
    """
    return build_score_report(documents, model.score(), threshold)


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return rows scoring at least ``threshold``, unchanged. Each is scored on its text alone."""
    return documents.where(model.score() >= threshold)


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train the quality model, excluding the held-out fold, and score every document."""
    documents = read_table(spark, source, "documents")
    return score_quality(
        documents, fit_quality(documents, read_table(spark, source, "labels"))
    )
