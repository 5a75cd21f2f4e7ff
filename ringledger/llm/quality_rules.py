"""Heuristic quality rules, with results stored in a ledger table of failure bitmasks.

Texts are scanned once. The ledger stores each document's metrics and one bit per failed rule, so
a policy is a bitmask check on a narrow table and can be changed or ablated without a rescan.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    col,
    count,
    inline,
    lit,
    struct,
)

from ringledger.llm.batches import map_texts, make_struct_array
from ringledger.llm.tables import read_table
from ringledger.llm.words import Words
from ringledger.storage.warehouse import Target, Warehouse

REPEAT_WINDOW = 8
METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letter_words",
    "n_upper_words",
    "n_top_word",
)

# Failure predicate for each rule. Order determines the bit position, so add new rules at the end.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_short": lambda m: m.n_words < 20,
    "repeated_passages": lambda m: 100 * m.n_repeat_words > 30 * m.n_words,
    "many_symbols": lambda m: 100 * m.n_symbols > 30 * m.n_words,
    "shouting": lambda m: 100 * m.n_upper_words > 60 * m.n_words,
    "few_letters": lambda m: 100 * m.n_letter_words < 60 * m.n_words,
    "repeated_lines": lambda m: 100 * m.n_dup_lines > 30 * m.n_lines,
    "odd_word_length": lambda m: ~m.word_chars.between(3 * m.n_words, 12 * m.n_words),
    "one_word_dominates": lambda m: 100 * m.n_top_word > 30 * m.n_words,
}


def mask_of(rules: Sequence[str]) -> int:
    """Return the bitmask for the given rules. Raises ``ValueError`` for an unknown rule name."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Keeps documents that fail no ``hard`` rules and at most ``tolerated`` ``soft`` rules."""

    version: int
    hard: tuple[str, ...]
    soft: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failed_mask: Column) -> Column:
        soft_failures = bit_count(failed_mask.bitwiseAND(mask_of(self.soft)))
        return (failed_mask.bitwiseAND(mask_of(self.hard)) == 0) & (
            soft_failures <= self.tolerated
        )


BASE_POLICY = QualityPolicy(1, hard=("too_short", "repeated_passages"))
CURRENT_POLICY = QualityPolicy(
    2,
    hard=(*BASE_POLICY.hard, "many_symbols", "shouting", "few_letters"),
    soft=("repeated_lines", "odd_word_length", "one_word_dominates"),
    tolerated=1,
)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    non_blank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    text_index = pc.list_parent_indices(line_lists).to_numpy()[non_blank]
    codes = lines.dictionary_encode().indices.to_numpy()[non_blank]
    dup_text_index = text_index[
        pd.Series(text_index << 32 | codes).duplicated().to_numpy()
    ]
    return np.bincount(text_index, minlength=len(texts)), np.bincount(
        dup_text_index, minlength=len(texts)
    )


def _count_top_word(words: Words) -> np.ndarray:
    pairs, counts = np.unique(words.text_index << 32 | words.codes, return_counts=True)
    max_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_counts, pairs >> 32, counts)
    return max_counts


def _compute_batch_metrics(texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    line_counts, dup_line_counts = _count_lines(texts)
    return make_struct_array(
        n_words=words.counts,
        word_chars=words.total(words.each(pc.utf8_length(words.vocabulary))),
        n_symbols=words.total(
            words.each(pc.count_substring_regex(words.vocabulary, "[#*$%&|<>]"))
        ),
        n_dup_lines=dup_line_counts,
        n_repeat_words=words.total(words.in_repeated_window(REPEAT_WINDOW)),
        n_lines=line_counts,
        n_letter_words=words.total(words.matching(r"\pL")),
        n_upper_words=words.total(words.each(pc.utf8_is_upper(words.vocabulary))),
        n_top_word=_count_top_word(words),
    )


def compute_text_metrics(text: Column | str) -> Column:
    """Return a struct of :data:`METRICS` for a text. All are 0 for a null or empty text."""
    return map_texts(
        text,
        lambda: _compute_batch_metrics,
        ", ".join(f"{name} bigint" for name in METRICS),
    )


def failed_rules_bitmask(metrics: Column) -> Column:
    """Evaluate every rule on a metrics struct and return the bitmask of failed rules."""
    return sum(
        predicate(metrics).cast("bigint") * mask_of([name])
        for name, predicate in RULES.items()
    )


def evaluate_rules(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, the metrics and the ``failed_rules`` bitmask for each input row.

    Null and duplicate ids pass through, and other columns are ignored. A null or empty text has no
    words and fails only ``too_short``. No shuffle is required.
    """
    metrics_df = documents.select(
        "doc_id", compute_text_metrics("text").alias("measured")
    )
    failed_mask = failed_rules_bitmask(col("measured")).alias("failed_rules")
    return metrics_df.select("doc_id", "measured.*", failed_mask)


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add ``kept`` and ``policy_version`` to a ledger, overwriting any existing values."""
    is_kept = policy.keeps(col("failed_rules"))
    return ledger.withColumns({"kept": is_kept, "policy_version": lit(policy.version)})


def drop_rejected(
    documents: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, unchanged. Each is evaluated on its text alone."""
    return documents.where(
        policy.keeps(failed_rules_bitmask(compute_text_metrics("text")))
    )


def ablate_rules(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """For each rule with failures, count the documents and words recovered by disabling it.

    ``always_with`` and ``ever_with`` are bitmasks of the other rules failed by all, or any, of the
    documents that fail the rule. The ledger is pre-aggregated to one row per distinct bitmask.
    """
    mask_counts = ledger.groupBy("failed_rules").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = [
        struct(lit(r).alias("rule"), lit(mask_of([r])).alias("bit")) for r in RULES
    ]
    failed_mask = col("failed_rules")
    other_failures = failed_mask.bitwiseXOR(col("bit"))
    is_recovered = (policy.keeps(other_failures) & ~policy.keeps(failed_mask)).cast(
        "int"
    )
    return (
        mask_counts.select("*", inline(array(*rules)))
        .where(failed_mask.bitwiseAND(col("bit")) != 0)
        .groupBy("rule")
        .agg(
            F.sum("documents").alias("failing_documents"),
            F.sum(is_recovered * col("documents")).alias("regained_documents"),
            F.sum(is_recovered * col("words")).alias("regained_words"),
            bit_and(other_failures).alias("always_with"),
            bit_or(other_failures).alias("ever_with"),
        )
    )


def quality_rule_verdicts(
    spark: SparkSession, source: str, warehouse: Target = None
) -> DataFrame:
    """Store the rule ledger for all documents and apply the base and current policies to it."""
    ledger = evaluate_rules(read_table(spark, source, "documents"))
    results = apply_policy(
        Warehouse.open(spark, warehouse).store("quality_ledger", ledger)
    )
    base_failed = (~BASE_POLICY.keeps(col("failed_rules"))).alias("base_failed")
    base_metrics = METRICS[:5]
    extra_metrics = METRICS[5:]
    return results.select(
        "doc_id",
        *base_metrics,
        base_failed,
        "kept",
        "policy_version",
        "failed_rules",
        *extra_metrics,
    )
