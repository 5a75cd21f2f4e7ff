"""Shared text classifier utilities: the holdout split, bounded sampling and score reports."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from ringledger.storage.scratch import materialize

FOLDS = 5


@dataclass(frozen=True)
class SampleLimits:
    """Limits on a training sample's document count and total bytes of untruncated text."""

    rows: int = 20_000
    text_bytes: int = 32 << 20


def is_held_out(key: str = "doc_id") -> Column:
    """Return whether a row is in the 20% fold excluded from training, or null for a null key."""
    return crc32(col(key).cast("string")) % FOLDS == 0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def sample_training_data(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    limits: SampleLimits = SampleLimits(),
) -> tuple[pa.Array, np.ndarray]:
    """Sample texts and 0/1 labels from the training folds, in deterministic pseudo-random order.

    Documents are taken in that order, skipping any that would exceed the limits. Null ids, null
    labels and labels without a matching document are dropped and do not count towards the limits.
    Duplicate ids resolve to their maximum label and text.
    """
    train = labels.filter(~is_held_out()).select(
        "doc_id", col(label_col).cast("int").alias("label")
    )
    order = [xxhash64("doc_id"), "doc_id"]
    deduped = (
        train.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    matched = deduped.join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    sampled_labels = broadcast(materialize(matched.orderBy(*order).limit(limits.rows)))
    texts = documents.select("doc_id", coalesce("text", lit("")).alias("text"))
    sample = materialize(
        texts.join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )

    remaining_bytes = limits.text_bytes
    selected_ids = []
    for doc_id, size in (
        sample.select("doc_id", octet_length("text")).orderBy(*order).collect()
    ):
        if size <= remaining_bytes:
            selected_ids.append(doc_id)
            remaining_bytes -= size
    selected = documents.sparkSession.createDataFrame(
        pa.table(
            {
                "doc_id": pa.array(selected_ids, pa.int64()),
                "place": np.arange(len(selected_ids)),
            }
        )
    )
    examples = sample.join(broadcast(selected), "doc_id").toArrow().sort_by("place")
    return examples["text"].combine_chunks(), examples["label"].to_numpy()


def build_score_report(
    documents: DataFrame, score: Column, threshold: float
) -> DataFrame:
    """Return ``doc_id``, ``held_out``, ``score`` and ``predicted`` (0 or 1) for each input row."""
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
