"""Variable-order character Markov models, stored as DataFrames and scored with joins.

One model is trained on accepted strings and one on rejected strings. Each interpolates all orders
with Witten-Bell smoothing. For a context seen ``total`` times and followed by ``kinds`` distinct
characters:

    P(c | context) = (count + kinds * P(c | shorter context)) / (total + kinds)

Well-observed contexts get more weight, and an unseen context backs off entirely to a shorter one.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    left,
    length,
    lit,
    log,
    regexp_extract_all,
    rint,
    sort_array,
    struct,
    substring,
    try_divide,
)

from ringledger.operators.joins import lookup_join
from ringledger.storage.scratch import materialize

CLASSES = ("accepted", "rejected")

_START, _END = "\x02", "\x03"
_UNSEEN_PROBABILITY = 1 / 256
# Sum log ratios as fixed-point integers so that scores do not depend on row order.
_FIXED_POINT_SCALE = 1_000_000


def _explode_ngrams(text_col: str, order: int) -> Column:
    """Explode text into padded n-grams, one ending at each character and one at the end marker."""
    padded = concat(lit(_START * (order - 1)), text_col, lit(_END))
    return explode(regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order}}}))."), 1))


def _explode_suffixes(order: int) -> Column:
    return explode(
        array(*[substring("gram", -size, size) for size in range(1, order + 1)])
    )


def _ngram_context(suffix_col: str) -> Column:
    return left(suffix_col, length(suffix_col) - 1).alias("context")


def _probability(label: str) -> Column:
    def interpolate(backoff_prob: Column, level: Column) -> Column:
        count = coalesce(level[label], lit(0))
        num_types = level[f"{label}_kinds"]
        smoothed = try_divide(
            count + num_types * backoff_prob, level[f"{label}_total"] + num_types
        )
        return coalesce(smoothed, backoff_prob)

    return aggregate("levels", lit(_UNSEEN_PROBABILITY), interpolate)


def count_ngrams(examples: DataFrame, order: int, *group_cols: str) -> DataFrame:
    """Count each n-gram in ``text``, separately for accepted and ``rejected`` examples."""
    ngrams = examples.select(
        *group_cols, "rejected", _explode_ngrams("text", order).alias("gram")
    )
    return ngrams.groupBy("gram", *group_cols).agg(
        count_if(~col("rejected")).alias("accepted"),
        count_if("rejected").alias("rejected"),
    )


@dataclass(frozen=True)
class CharacterModels:
    """N-gram and context counts of every order for the accepted and rejected models."""

    order: int
    counts: DataFrame
    contexts: DataFrame

    @classmethod
    def from_counts(cls, ngram_counts: DataFrame, order: int) -> "CharacterModels":
        """Build the models from :func:`count_ngrams` output, deriving the lower-order counts."""
        suffixes = ngram_counts.withColumn("suffix", _explode_suffixes(order)).groupBy(
            "suffix"
        )
        counts = materialize(
            suffixes.agg(*[F.sum(label).alias(label) for label in CLASSES])
        )
        contexts = counts.groupBy(_ngram_context("suffix")).agg(
            *[F.sum(label).alias(f"{label}_total") for label in CLASSES],
            *[count_if(col(label) > 0).alias(f"{label}_kinds") for label in CLASSES],
        )
        return cls(order, counts, materialize(contexts))

    def log_ratios(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with ``log_ratio``, the mean log(P_rejected / P_accepted) per character.

        The other columns must form a unique key. Probabilities are computed once per distinct
        n-gram.
        """
        key_cols = [name for name in texts.columns if name != "text"]
        ngrams = texts.select(
            *key_cols, _explode_ngrams("text", self.order).alias("gram")
        )
        levels = (
            ngrams.select("gram")
            .distinct()
            .withColumn("suffix", _explode_suffixes(self.order))
        )
        levels = lookup_join(levels, self.counts, ["suffix"]).select(
            "*", _ngram_context("suffix")
        )
        levels = lookup_join(levels, self.contexts, ["context"])

        level = struct(
            length("suffix"), *CLASSES, *self.contexts.drop("context").columns
        )
        log_ratio = log(_probability("rejected") / _probability("accepted"))
        ngram_scores = (
            levels.groupBy("gram")
            .agg(sort_array(collect_list(level)).alias("levels"))
            .select(
                "gram",
                rint(log_ratio * _FIXED_POINT_SCALE).cast("bigint").alias("ratio"),
            )
        )
        mean = (F.sum("ratio") / F.count("*") / _FIXED_POINT_SCALE).alias("log_ratio")
        return (
            lookup_join(ngrams, materialize(ngram_scores), ["gram"])
            .groupBy(*key_cols)
            .agg(mean)
        )
