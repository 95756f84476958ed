"""Predict the probability that a session reaches its brand's KPI from session-start features."""

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    floor,
    lit,
    log2,
    lower,
    regexp_replace,
)

from sitetally.functions.text import clean_url
from sitetally.models.learning import (
    write_model_metrics,
    build_token_classifier,
    tokens,
)
from sitetally.operators.segments import counted_sessions
from sitetally.operators.sessions import VISITOR_KEY
from sitetally.periods import parse_date
from sitetally.runtime import materialize, new_shared_path
from sitetally.sources.tables import Source, Tables

OUTCOME_COLUMNS = ("view_id", "visitor_id", "session_seq", "reached_kpi")


def build_session_features(tables: Tables) -> DataFrame:
    """Build each counted session's ``tokens`` from its first hit, landing page and prior sessions."""
    sessions = counted_sessions(tables, ["medium", "source", "campaign", "device"])
    visitor_window = Window.partitionBy(*VISITOR_KEY).orderBy("session_seq")
    history_window = visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    features = tokens(
        view="view_id",
        medium=lower("medium"),
        source=lower("source"),
        # Campaigns are named <brand>_<theme>, and a theme performs similarly across brands.
        theme=regexp_replace(lower("campaign"), "^[^_]*_", ""),
        device="device",
        landing=clean_url("landing_page"),
        visit=_log_bucket(col("session_seq")),
        earlier_kpis=_log_bucket(count_if("reached_kpi").over(history_window)),
    )
    return sessions.select(*OUTCOME_COLUMNS, "session_date", features.alias("tokens"))


def train(sessions: DataFrame, path: str) -> None:
    """Fit a model on ``build_session_features`` output and save it to a new ``path``.

    Sessions with identical features and labels are aggregated into one weighted row.
    """
    examples = sessions.groupBy(
        "tokens", col("reached_kpi").cast("double").alias("label")
    ).agg(F.count("*").alias("weight"))
    build_token_classifier("binomial", hash_bits=16).fit(examples).save(path)


def score(sessions: DataFrame, path: str) -> DataFrame:
    """Score ``build_session_features`` output with a saved model."""
    predictions = PipelineModel.load(path).transform(sessions)
    return predictions.select(
        *OUTCOME_COLUMNS, vector_to_array("probability")[1].alias("score")
    )


def kpi_propensity(
    spark: SparkSession,
    source: Source,
    folder: str | None = None,
    score_from: str = "2017-11-13",
) -> DataFrame:
    """Train on the sessions before ``score_from`` and score the rest.

    The model and its holdout metrics are saved to a new ``folder``. If the training set is empty,
    every session gets a score of 0.5.
    """
    folder = folder or new_shared_path(spark, "kpi-propensity")
    sessions = materialize(build_session_features(Tables.of(spark, source)))
    is_training = col("session_date") < parse_date(score_from)
    train_df = sessions.where(is_training)
    holdout_df = sessions.where(~is_training)
    if train_df.isEmpty():
        predictions = holdout_df.select(*OUTCOME_COLUMNS, lit(0.5).alias("score"))
    else:
        train(train_df, f"{folder}/model")
        predictions = materialize(score(holdout_df, f"{folder}/model"))
    write_model_metrics(spark, folder, _evaluate_predictions(predictions))
    return predictions


def _evaluate_predictions(predictions: DataFrame) -> dict[str, float | None]:
    labelled = predictions.withColumn("label", col("reached_kpi").cast("double"))
    metrics = labelled.agg(
        F.count("*").alias("sessions"),
        avg("label").alias("kpi_share"),
        avg("score").alias("mean_score"),
    ).first()
    has_both_classes = metrics.kpi_share not in (None, 0, 1)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    auc = evaluator.evaluate(labelled) if has_both_classes else None
    return {**metrics.asDict(), "area_under_roc": auc}


def _log_bucket(count: Column) -> Column:
    """Bucket counts on a log scale: exact for small counts, increasingly wide for large ones."""
    return floor(2 * log2(count + 1))
