"""Predict a message's disposition from the operator's notes.

The model is naive Bayes over each note's unigrams and bigrams. It is a sparse table of counts per
term and disposition, applied with a join, so there is no limit on vocabulary size or class count.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_union,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    isnotnull,
    lit,
    log,
    lower,
    min_by,
    regexp_extract_all,
    rint,
    sha2,
    size,
    struct,
    unhex,
    when,
    zip_with,
)

from ringledger.config import HOLDOUT_START
from ringledger.loads.messages import MESSAGE_ROW_KEY
from ringledger.loads.tables import Tables, TableSource
from ringledger.operators.joins import lookup_join
from ringledger.storage.scratch import materialize
from ringledger.storage.warehouse import Target, Warehouse

MODEL = "message_dispositions"
PREDICTIONS = "predicted_dispositions"
ACCURACY = "message_dispositions_accuracy"

_SMOOTHING = 0.05
# Sentinel term added to every note, so its count is the number of training examples per class.
_CLASS_PRIOR_TERM = ""


def _with_terms(messages: DataFrame) -> DataFrame:
    """Tokenize each note and add its distinct unigrams and bigrams as ``terms``."""
    tokenized = messages.withColumn(
        "words", regexp_extract_all(lower("history"), lit(r"[\p{L}\p{M}]+"), 0)
    )
    next_words = F.slice("words", 2, size("words"))
    bigrams = zip_with(
        "words", next_words, lambda word, next_word: concat(word, lit(" "), next_word)
    )
    return tokenized.withColumn("terms", array_union("words", array_compact(bigrams)))


def _fixed_point_log(value: Column) -> Column:
    """Return the log in integer millionths, so that sums and ties do not depend on row order."""
    return rint(log(value) * 1e6).cast("bigint")


def train_dispositions(messages: DataFrame) -> DataFrame:
    """Train the model by computing document frequency (``notes``) per ``term`` and ``dispo``."""
    term = explode(array_append("terms", _CLASS_PRIOR_TERM)).alias("term")
    grouped_terms = _with_terms(messages).select("dispo", term).groupBy("term", "dispo")
    return grouped_terms.agg(count("*").alias("notes"))


def predict_dispositions(messages: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_dispo``: the most likely class among those sharing a term with the note.

    Notes with no in-vocabulary terms get the majority class. Identical notes are scored once.
    """
    is_prior = col("term") == _CLASS_PRIOR_TERM
    vocabulary = materialize(model.filter(~is_prior).select("term").distinct())
    smoothed_total = (
        F.sum(when(~is_prior, col("notes"))) + _SMOOTHING * vocabulary.count()
    )
    class_stats = model.groupBy("dispo").agg(
        _fixed_point_log(F.max(when(is_prior, col("notes")))).alias("prior"),
        _fixed_point_log(_SMOOTHING / smoothed_total).alias("per_term"),
    )
    term_weights = model.select(
        "term", "dispo", _fixed_point_log(1 + col("notes") / _SMOOTHING).alias("gain")
    )

    note_hash = unhex(sha2("history", 256)).alias("note")
    tokenized = _with_terms(messages.select("history").distinct())
    terms = tokenized.select(note_hash, explode_outer("terms").alias("term"))
    known_terms = materialize(lookup_join(terms, vocabulary, ["term"], "left_semi"))
    grouped_weights = lookup_join(known_terms, term_weights, ["term"], "inner").groupBy(
        "note", "dispo"
    )
    candidates = grouped_weights.agg(F.sum("gain").alias("gain")).join(
        known_terms.groupBy("note").count(), "note"
    )
    score = col("prior") + col("count") * col("per_term") + col("gain")
    candidates_by_note = lookup_join(candidates, class_stats, ["dispo"]).groupBy("note")
    predictions = materialize(
        candidates_by_note.agg(
            min_by("dispo", struct(-score, "dispo")).alias("likeliest")
        )
    )

    majority_class = class_stats.agg(
        min_by("dispo", struct(-col("prior"), "dispo"))
    ).scalar()
    predicted_dispo = coalesce("likeliest", majority_class).alias("predicted_dispo")
    with_predictions = lookup_join(
        messages.select("*", note_hash), predictions, ["note"]
    )
    return with_predictions.select(*messages.columns, predicted_dispo)


def message_dispo_model(
    spark: SparkSession,
    source: TableSource,
    warehouse: Target = None,
    *,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Train the model, score unlabelled and holdout messages, and store the holdout accuracy."""
    warehouse = Warehouse.open(spark, warehouse)
    messages_with_notes = Tables.open(spark, source).messages().dropna(subset="history")
    is_training = isnotnull("dispo") & (col("call_date") < lit(holdout_start))
    model = warehouse.store(
        MODEL, train_dispositions(messages_with_notes.filter(is_training))
    )
    predictions = predict_dispositions(messages_with_notes.filter(~is_training), model)
    predictions = predictions.select(*MESSAGE_ROW_KEY, "dispo", "predicted_dispo")
    stored_predictions = warehouse.store(PREDICTIONS, predictions)
    is_correct = col("dispo").eqNullSafe(col("predicted_dispo")).cast("int")
    accuracy = stored_predictions.dropna(subset="dispo").agg(
        count("*").alias("held_out_messages"), avg(is_correct).alias("accuracy")
    )
    warehouse.table(ACCURACY).replace(accuracy)
    return stored_predictions
