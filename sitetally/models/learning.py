"""Shared model utilities: a classifier for high-cardinality tags, and metrics reporting."""

import json
import logging
from collections.abc import Mapping

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, concat_ws, lit

from sitetally.sources.folders import Folder

METRICS_FILE = "quality.json"

logger = logging.getLogger(__name__)


def tokens(**features: Column | str) -> Column:
    """Encode features as an array of ``name=value`` strings."""
    return array(
        *(concat_ws("=", lit(name), value) for name, value in features.items())
    )


def build_token_classifier(family: str, hash_bits: int) -> Pipeline:
    """Build a logistic regression pipeline predicting ``label`` from ``tokens``, weighted by ``weight``.

    Feature hashing fixes the model size regardless of tag cardinality, and handles unseen tags.
    Features are not standardized, so regularization shrinks the coefficients of rare tags the most.
    """
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=2**hash_bits
    )
    classifier = LogisticRegression(
        family=family,
        weightCol="weight",
        regParam=3e-4,
        standardization=False,
        maxIter=30,
    )
    return Pipeline(stages=[hashing_tf, classifier])


def write_model_metrics(
    spark: SparkSession, folder: str, metrics: Mapping[str, float | None]
) -> None:
    """Log a model's evaluation metrics and write them to the model's folder."""
    logger.info("quality of %s: %s", folder, metrics)
    Folder(spark, folder).publish_text(METRICS_FILE, json.dumps(metrics, indent=2))


def read_model_metrics(spark: SparkSession, folder: str) -> dict[str, float | None]:
    return json.loads(Folder(spark, folder).read_text(METRICS_FILE))
