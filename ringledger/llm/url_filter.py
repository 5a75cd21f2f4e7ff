"""Classify pages by URL using explicit rules, with character n-gram models as the fallback.

The models are trained on accepted and rejected URLs. Their per-character log-likelihood ratio is
calibrated to a probability on held-out examples.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exp,
    lit,
    lower,
    regexp_extract,
    sha2,
    struct,
    translate,
    unhex,
    when,
)

from ringledger.llm.character_models import CharacterModels, count_ngrams
from ringledger.llm.tables import read_table
from ringledger.llm.training import is_held_out, sigmoid
from ringledger.operators.joins import lookup_join
from ringledger.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# Blocked pages are dropped permanently, so the models need high confidence to block.
BLOCK_PROBABILITY = 0.9


class Rule(NamedTuple):
    """Matches ``host`` and all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


DEFAULT_RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path`` and any matching ``rule`` and ``verdict``.

    The longest matching rule takes precedence, with ties broken by list order. A null URL, or one
    without ``://``, has an empty host and path.
    """
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path"))

    def match_rule(rule: Rule) -> Column:
        in_domain = concat(lit("."), "host").endswith(f".{rule.host}")
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        result = struct(name.alias("rule"), verdict.alias("verdict"))
        return when(in_domain & col("path").startswith(rule.path), result)

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    best_match = coalesce(*map(match_rule, longest_first), no_match)
    return parsed.withColumn("winner", best_match).select(*parsed.columns, "winner.*")


def _model_input() -> list[Column]:
    """Return a hash key, compact enough to repeat per character, and the lowercased ``url``."""
    text = lower(coalesce("url", lit("")))
    return [unhex(sha2(text, 256)).alias("url_key"), text.alias("text")]


def fit_platt(
    scores: np.ndarray, rejected: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that map scores to log odds of rejection (Platt, 1999).

    Scores are weighted by ``counts``. Targets are smoothed, so both parameters stay finite even if
    the classes are separable or one is missing. With no examples, both are 0.
    """
    positives = counts @ rejected
    negatives = counts @ (1 - rejected)
    targets = np.where(rejected, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design = np.column_stack((scores, np.ones(len(scores))))

    def loss(params: np.ndarray) -> float:
        logits = design @ params
        return counts @ (np.logaddexp(0, logits) - targets * logits)

    params = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(design @ params)
        hessian = (design.T * counts * probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (counts * (probs - targets)))
        params = min((params - step / 2**halvings for halvings in range(8)), key=loss)
    return float(params[0]), float(params[1])


@dataclass(frozen=True)
class UrlModel:
    """Character n-gram models of URLs, with Platt scaling parameters for their log ratio."""

    characters: CharacterModels
    slope: float
    intercept: float

    @classmethod
    def fit(cls, examples: DataFrame, order: int = 5) -> "UrlModel":
        """Train on all distinct (``url``, ``rejected``) pairs, dropping those with nulls.

        Calibration uses an 80/20 train/holdout split. The final models use all examples.
        """
        distinct = examples.dropna(subset=["url", "rejected"]).select(
            *_model_input(), "rejected"
        )
        distinct = materialize(
            distinct.distinct().withColumn("held_out", is_held_out("text"))
        )
        ngram_counts = materialize(count_ngrams(distinct, order, "held_out"))

        train_models = CharacterModels.from_counts(
            ngram_counts.filter(~col("held_out")), order
        )
        scored = train_models.log_ratios(distinct.filter("held_out"))
        # Per-character log ratios are at most in the tens, so this collects a few thousand rows.
        bins = scored.groupBy(F.round("log_ratio", 2), "rejected").count().collect()
        platt_params = fit_platt(*np.array(sorted(bins), float).reshape(-1, 3).T)
        return cls(CharacterModels.from_counts(ngram_counts, order), *platt_params)

    def score(self, df: DataFrame) -> DataFrame:
        """Set ``log_ratio`` and ``reject_probability`` from ``url``, treating null as empty."""
        df = df.drop("log_ratio", "reject_probability")
        ratios = materialize(
            self.characters.log_ratios(df.select(*_model_input()).distinct())
        )
        keyed = df.select(struct("*").alias("row"), _model_input()[0])
        logit = col("log_ratio") * self.slope + self.intercept
        probability = (1 / (1 + exp(-logit))).alias("reject_probability")
        return lookup_join(keyed, ratios, ["url_key"]).select(
            "row.*", "log_ratio", probability
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    model: UrlModel | None = None,
    block_probability: float = BLOCK_PROBABILITY,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and model scores for each row.

    If no ``model`` is given, one is trained on the pages that match a rule; if none match, every
    probability is 0.5. A null URL matches no rule and is scored as an empty string. Null and
    duplicate ids pass through, and other columns are ignored.
    """
    labelled = apply_rules(pages, rules)
    model = model or UrlModel.fit(
        labelled.withColumn("rejected", col("verdict") == BLOCK)
    )
    predicted = when(col("reject_probability") >= block_probability, BLOCK).otherwise(
        ALLOW
    )
    return (
        model.score(labelled)
        .withColumn("verdict", coalesce("verdict", predicted))
        .drop("url")
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block every page, using the default rules and models trained on their verdicts."""
    return classify_urls(read_table(spark, source, "pages"))
