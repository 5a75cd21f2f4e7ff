"""Call-to-lead propensity model trained on carrier data features only."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    dayofweek,
    floor,
    hour,
    lit,
    log2,
    when,
)

from ringledger.billing.deliveries import extract_message_deliveries
from ringledger.config import HOLDOUT_START, MESSAGE_DELAY_SECONDS
from ringledger.loads.calls import LINE_KEY
from ringledger.loads.tables import Tables, TableSource
from ringledger.models.store import load_model, save_model
from ringledger.operators.timeline import flag_followed
from ringledger.storage.scratch import materialize
from ringledger.storage.warehouse import Target, Warehouse
from ringledger.traffic.outcomes import CALLER_KEY, caller_calls

MODEL = "call_lead_propensity"
SCORES = "call_lead_scores"
QUALITY = "call_lead_propensity_quality"

# Features are hashed, so model size does not depend on the number of toll numbers or states.
_NUM_FEATURES = 1 << 13
# Fixed Gaussian prior on the weights. It regularizes rare categories and weakens as data grows.
_PRIOR_PRECISION = 5.0
# Further digits depend on the order in which partitions were summed, and differ between runs.
_SCORE_DIGITS = 4


def label_calls(calls: DataFrame, messages: DataFrame, max_seconds: int) -> DataFrame:
    """Add ``became_lead``: whether the caller became a lead within ``max_seconds`` of call start."""
    leads = extract_message_deliveries(messages).dropna(subset="af_acct")
    return flag_followed(
        calls, leads, CALLER_KEY, "call_time", "processed", max_seconds, "became_lead"
    )


def _with_features(calls: DataFrame) -> DataFrame:
    """Add a ``features`` vector by hashing every input as a categorical feature.

    Null is its own category. Durations are bucketed on a log2 scale in steps of 0.5.
    """
    categorical_cols = {
        "_duration": floor(2 * log2(col("duration_seconds") + 1)),
        "_hour": hour("call_time"),
        "_weekday": dayofweek(col("call_time").cast("date")),
        **{
            f"_{name}": col(name)
            for name in ("number_dial", "af_acct", "state", "dispo_code")
        },
    }
    string_cols = {
        name: concat_ws("", value.cast("string"))
        for name, value in categorical_cols.items()
    }
    hasher = FeatureHasher(
        inputCols=list(string_cols), outputCol="features", numFeatures=_NUM_FEATURES
    )
    return hasher.transform(calls.withColumns(string_cols)).drop(*string_cols)


def train_propensity(labelled_calls: DataFrame, warehouse: Warehouse) -> None:
    """Fit and save a logistic regression model.

    One positive and one negative example with all-null inputs are added, as in Laplace smoothing,
    so the model is defined even when there are few calls or only one class.
    """
    smoothing_rows = labelled_calls.sparkSession.range(2).select(
        (col("id") > 0).alias("became_lead")
    )
    training_df = _with_features(
        labelled_calls.unionByName(smoothing_rows, allowMissingColumns=True)
    )
    estimator = LogisticRegression(
        regParam=_PRIOR_PRECISION / (labelled_calls.count() + 2),
        standardization=False,
        maxIter=25,
        tol=1e-5,
    )
    model = estimator.fit(
        training_df.withColumn("label", col("became_lead").cast("double"))
    )
    save_model(warehouse, MODEL, model)


def score_calls(calls: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add ``score``, the saved model's predicted probability that a call becomes a lead."""
    model, _ = load_model(warehouse, MODEL, LogisticRegressionModel)
    predictions = model.transform(_with_features(calls))
    probability = vector_to_array(col("probability"))[1]
    return predictions.select(
        *calls.columns, F.round(probability, _SCORE_DIGITS).alias("score")
    )


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Return one row with the call count, actual lead rate, mean score and ROC AUC."""
    labelled_scores = scores.withColumn("label", col("became_lead").cast("double"))
    return labelled_scores.agg(
        count("*").alias("call_count"),
        avg("label").alias("lead_share"),
        avg("score").alias("mean_score"),
        when(
            F.min("label") < F.max("label"),
            BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
                labelled_scores
            ),
        ).alias("roc_area"),
    )


def call_lead_propensity(
    spark: SparkSession,
    source: TableSource,
    warehouse: Target = None,
    *,
    holdout_start: date = HOLDOUT_START,
    max_seconds: int = MESSAGE_DELAY_SECONDS,
) -> DataFrame:
    """Train on calls before ``holdout_start`` and score the calls on or after it.

    A high score on a call that did not become a lead identifies a callback candidate.
    """
    tables = Tables.open(spark, source)
    warehouse = Warehouse.open(spark, warehouse)
    calls = caller_calls(
        tables, *LINE_KEY, "call_date", "duration_seconds", "state", "dispo_code"
    )
    labelled_calls = materialize(
        label_calls(calls.dropna(subset="af_acct"), tables.messages(), max_seconds)
    )
    is_holdout = col("call_date") >= lit(holdout_start)
    train_propensity(labelled_calls.filter(~is_holdout), warehouse)
    scored_calls = score_calls(labelled_calls.filter(is_holdout), warehouse)
    scores = warehouse.store(
        SCORES, scored_calls.select(*LINE_KEY, "became_lead", "score")
    )
    warehouse.table(QUALITY).replace(evaluate_scores(scores))
    return scores
