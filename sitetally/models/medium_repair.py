"""Predict an allowed medium for mistagged rows with a classifier trained on correctly tagged traffic."""

from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    arrays_zip,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    split,
    transform,
    try_divide,
    when,
)

from sitetally.functions.text import NOT_SET, is_digits
from sitetally.models.learning import (
    write_model_metrics,
    build_token_classifier,
    tokens,
)
from sitetally.operators.lookups import with_brand
from sitetally.operators.relabelling import MediumRuleSet
from sitetally.plans.mediums import relabelled_extracts
from sitetally.runtime import materialize, new_shared_path
from sitetally.sources.tables import Source, Tables


def learned_medium_repair(
    spark: SparkSession,
    source: Source,
    folder: str | None = None,
    holdout_from: str = "201705",
) -> DataFrame:
    """Predict a medium for each row with a disallowed medium, and for each holdout row.

    Allowed rows before the month ``holdout_from`` form the training set. The prediction is the most
    probable medium that the brand allows, and ``confidence`` is its probability normalized over
    those mediums. The holdout accuracy is written to a new ``folder``.
    """
    tables = Tables.of(spark, source)
    row_kind = (
        when(~col("allowed"), "repair")
        .when(col("year_month") >= holdout_from, "holdout")
        .otherwise("example")
    )
    features_df = materialize(
        relabelled_extracts(tables, "year_month", "campaign").select(
            "row_id",
            "view_id",
            "medium",
            row_kind.alias("row_kind"),
            _feature_tokens().alias("tokens"),
        )
    )
    is_train = col("row_kind") == "example"
    predictions_df = _with_predictions(
        features_df.where(is_train), features_df.where(~is_train)
    )

    allowed_df = (
        MediumRuleSet.of(tables).lists_by_view().select("view_id", "allowed_mediums")
    )
    allowed_predictions = F.filter(
        "guesses", lambda pred: array_contains("allowed_mediums", pred["medium"])
    )
    top_prediction = array_max("guesses")
    total_prob = aggregate("guesses.chance", lit(0.0), lambda acc, prob: acc + prob)
    repairs_df = materialize(
        with_brand(predictions_df.join(allowed_df, "view_id", "left"), tables.brands)
        .withColumn("guesses", allowed_predictions)
        .select(
            "row_id",
            "brand",
            "row_kind",
            "medium",
            top_prediction["medium"].alias("predicted_medium"),
            coalesce(try_divide(top_prediction["chance"], total_prob), lit(0.0)).alias(
                "confidence"
            ),
        )
    )
    is_correct = col("medium").eqNullSafe(col("predicted_medium"))
    metrics_df = repairs_df.where(col("row_kind") == "holdout").agg(
        count("*").alias("holdout_rows"), avg(is_correct.cast("int")).alias("accuracy")
    )
    write_model_metrics(
        spark,
        folder or new_shared_path(spark, "medium-repair"),
        metrics_df.first().asDict(),
    )
    return repairs_df


def _feature_tokens() -> Column:
    """Tokenize a row's tags, excluding medium. Placement words are scoped per view, like their rules."""
    ad = when(is_digits("ad_content"), "placement id").otherwise(col("ad_content"))
    has_campaign = ~col("campaign").isin(NOT_SET, "")
    placement_words = split(coalesce("placement", lit("")), r"[^\p{L}\p{N}]+")
    return concat(
        tokens(
            view="view_id",
            device="device",
            source="source",
            ad=ad,
            source_and_ad=concat_ws("|", "source", ad),
            source_and_campaign=concat_ws("|", "source", has_campaign),
        ),
        transform(placement_words, lambda word: concat_ws("|", "view_id", word)),
    )


def _with_predictions(train_df: DataFrame, df: DataFrame) -> DataFrame:
    """Add ``guesses``: the probability (``chance``) of each ``medium`` seen in the training data."""
    if train_df.isEmpty():
        empty_predictions = array().cast(
            "array<struct<chance: double, medium: string>>"
        )
        return df.withColumn("guesses", empty_predictions)
    weighted_df = train_df.groupBy("tokens", "medium").agg(count("*").alias("weight"))
    indexer = StringIndexer(inputCol="medium", outputCol="label").fit(train_df)
    model = build_token_classifier("multinomial", hash_bits=13).fit(
        indexer.transform(weighted_df)
    )
    predictions = arrays_zip(
        vector_to_array("probability").alias("chance"),
        lit(indexer.labels).alias("medium"),
    )
    return model.transform(df).select(*df.columns, predictions.alias("guesses"))
