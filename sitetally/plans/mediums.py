"""Clean mediums in the archived extracts and audit the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_if,
    explode,
    levenshtein,
    lower,
    struct,
    transform,
    try_divide,
)

from sitetally.functions.figures import total, totals
from sitetally.operators.extracts import get_base_extract
from sitetally.operators.joins import join_summary
from sitetally.operators.lookups import with_brand
from sitetally.operators.reallocation import (
    Recipients,
    conserving_grid,
    summarize_groups,
    medium_grid,
)
from sitetally.operators.relabelling import MediumRuleSet, relabel
from sitetally.sources.tables import Source, Tables


def relabelled_extracts(tables: Tables, *extra_cols: str) -> DataFrame:
    return relabel(
        get_base_extract(tables.traffic_extracts, tables.brands, *extra_cols),
        MediumRuleSet.of(tables),
    )


def relabel_mediums(spark: SparkSession, source: Source) -> DataFrame:
    """Return each extract row with its new medium, the applied rule and an ``allowed`` flag."""
    tables = Tables.of(spark, source)
    return with_brand(relabelled_extracts(tables), tables.brands).select(
        "row_id",
        "brand",
        "device",
        "source",
        "raw_medium",
        "placement",
        "medium",
        "rule_priority",
        "allowed",
        "sessions",
        "users",
    )


def clean_medium(
    spark: SparkSession,
    source: Source,
    pooled: bool = False,
    recipients: Recipients = "other",
) -> DataFrame:
    """Build each brand's full medium-by-device grid, reallocating traffic from unknown mediums.

    To clean any other extract the same way, use ``medium_grid(relabel(df, rule_set))``.
    """
    tables = Tables.of(spark, source)
    return with_brand(
        medium_grid(relabelled_extracts(tables), pooled, recipients), tables.brands
    )


def clean_medium_pooled(spark: SparkSession, source: Source) -> DataFrame:
    """Clean sparse data by pooling donor rows, then reallocating only to allowed mediums."""
    return clean_medium(spark, source, pooled=True, recipients="allowed")


def clean_medium_conserving(spark: SparkSession, source: Source) -> DataFrame:
    """Clean mediums while preserving the exact input totals per brand and device."""
    tables = Tables.of(spark, source)
    return with_brand(conserving_grid(relabelled_extracts(tables)), tables.brands)


def reallocate_unknown_mediums(spark: SparkSession, source: Source) -> DataFrame:
    """Return the traffic reallocated to each medium, source and device, with its donor count."""
    tables = Tables.of(spark, source)
    recipients_df = summarize_groups(relabelled_extracts(tables)).where(
        col("donors") > 0
    )
    return with_brand(recipients_df.drop("other_sessions"), tables.brands)


def reallocation_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each brand's input sessions against the reallocation results.

    Sessions are already allowed, reallocated to an allowed medium (returned) or a disallowed one
    (misdirected), left without a recipient (orphan), or lost to rounding.
    """
    tables = Tables.of(spark, source)
    is_allowed = col("allowed")
    is_orphan = ~is_allowed & (col("other_sessions") == 0)
    lost_sessions = col("donor_sessions") - col("returned_sessions")
    explained_loss = col("orphan_sessions") + col("misdirected_sessions")
    audit_df = (
        summarize_groups(relabelled_extracts(tables))
        .groupBy("view_id")
        .agg(
            total("base_sessions").alias("input_sessions"),
            total("base_sessions", is_allowed).alias("allowed_sessions"),
            total("base_sessions", ~is_allowed).alias("donor_sessions"),
            total("base_sessions", is_orphan).alias("orphan_sessions"),
            total("extra_sessions", is_allowed).alias("returned_sessions"),
            total("extra_sessions", ~is_allowed).alias("misdirected_sessions"),
        )
        .withColumn("rounding_sessions", lost_sessions - explained_loss)
        .withColumn("lost_share", try_divide(lost_sessions, "input_sessions"))
    )
    return with_brand(audit_df, tables.brands)


def unknown_medium_suggestions(
    spark: SparkSession, source: Source, max_distance: int = 2
) -> DataFrame:
    """Return each brand's unknown mediums with their traffic and closest match by edit distance."""
    tables = Tables.of(spark, source)
    exact_match_rules_df = tables.medium_rules.where(
        "rule_field = 'medium' AND match_kind = 'equals'"
    )
    known_df = tables.allowed_mediums.unionByName(
        exact_match_rules_df.select(lower("match_text").alias("medium"), "brand_name")
    )
    spellings_df = (
        MediumRuleSet.of(tables)
        .by_view(known_df)
        .groupBy("view_id")
        .agg(collect_set("medium").alias("spellings"))
    )
    unknown_df = (
        relabelled_extracts(tables)
        .where(~col("allowed"))
        .groupBy("view_id", "medium")
        .agg(count("*").alias("row_count"), *totals("sessions"))
    )
    candidates = transform(
        "spellings",
        lambda spelling: struct(
            levenshtein("medium", spelling).alias("distance"),
            spelling.alias("suggestion"),
        ),
    )
    closest_match = array_min(
        F.filter(candidates, lambda x: x["distance"] <= max_distance)
    )
    suggestions_df = (
        join_summary(unknown_df, spellings_df, ["view_id"], "left")
        .withColumn("nearest", closest_match)
        .select(*unknown_df.columns, "nearest.suggestion", "nearest.distance")
    )
    return with_brand(suggestions_df, tables.brands)


def medium_rule_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the traffic each rule matches and is applied to, to find unused or overridden rules."""
    tables = Tables.of(spark, source)
    is_applied = col("priority") == col("rule_priority")
    usage_df = (
        relabelled_extracts(tables)
        .withColumn("priority", explode("matched_rules"))
        .groupBy("priority")
        .agg(
            count("*").alias("matched_rows"),
            total("sessions").alias("matched_sessions"),
            count_if(is_applied).alias("won_rows"),
            total("sessions", is_applied).alias("won_sessions"),
        )
    )
    rules_df = tables.medium_rules.select(
        "priority", "rule_field", "match_text", "medium"
    )
    return rules_df.join(usage_df, "priority", "left").fillna(0)
