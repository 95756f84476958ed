"""Attribute KPI conversions to the channels that led to them.

A *journey* is a sequence of a visitor's sessions that ends with one that reaches the KPI, or with
their last session. A visitor has at most 48 sessions per day, so the date range bounds the size of
the window partitions used here.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    lag,
    sort_array,
    struct,
    when,
)

from sitetally.functions.figures import total
from sitetally.operators.lookups import with_brand
from sitetally.operators.relabelling import MediumRuleSet, relabel
from sitetally.operators.segments import counted_sessions
from sitetally.operators.sessions import VISITOR_KEY
from sitetally.sources.tables import Source, Tables

OTHER = "(other)"
CHANNEL_TAGS = ("medium", "source", "ad_content")
JOURNEY_KEY = (*VISITOR_KEY, "journey")
EFFECTS_SCHEMA = "view_id long, channel string, removal_effect double, credit double"


def with_channel(sessions: DataFrame, tables: Tables) -> DataFrame:
    """Add each session's ``channel``: its relabelled medium if that is allowed, else ``OTHER``."""
    channel = when(col("allowed"), col("medium")).otherwise(OTHER)
    return relabel(sessions, MediumRuleSet.of(tables)).withColumn("channel", channel)


def journey_steps(tables: Tables) -> DataFrame:
    """Return counted sessions with ``channel``, ``journey`` and the journey's ``previous_channel``."""
    sessions = counted_sessions(tables, CHANNEL_TAGS)
    visitor_window = Window.partitionBy(*VISITOR_KEY).orderBy("session_seq")
    preceding_window = visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    non_converting_channel = when(~col("reached_kpi"), col("channel"))
    return with_channel(sessions, tables).select(
        *VISITOR_KEY,
        "session_seq",
        "session_date",
        "channel",
        "reached_kpi",
        count_if("reached_kpi").over(preceding_window).alias("journey"),
        lag(non_converting_channel).over(visitor_window).alias("previous_channel"),
    )


def kpi_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Compute first-touch, last-touch and linear attribution for each channel."""
    tables = Tables.of(spark, source)
    journey_window = Window.partitionBy(*JOURNEY_KEY)
    is_converting = col("converts")
    credits = (
        journey_steps(tables)
        .withColumns(
            {
                "converts": bool_or("reached_kpi").over(journey_window),
                "steps": count("*").over(journey_window),
            }
        )
        .groupBy("view_id", "channel")
        .agg(
            count("*").alias("sessions"),
            count_if(is_converting & col("previous_channel").isNull()).alias(
                "first_touch"
            ),
            count_if("reached_kpi").alias("last_touch"),
            total(1 / col("steps"), is_converting).alias("linear_credit"),
        )
    )
    return with_brand(credits, tables.brands)


def conversion_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Report journeys, conversion rate and average days to convert for each channel path."""
    tables = Tables.of(spark, source)
    channel_changed = ~col("channel").eqNullSafe(col("previous_channel"))
    touchpoints = sort_array(
        collect_list(when(channel_changed, struct("session_seq", "channel")))
    )
    paths = (
        journey_steps(tables)
        .groupBy(*JOURNEY_KEY)
        .agg(
            array_join(touchpoints["channel"], " > ").alias("channel_path"),
            bool_or("reached_kpi").alias("converts"),
            datediff(F.max("session_date"), F.min("session_date")).alias("days"),
        )
        .groupBy("view_id", "channel_path")
        .agg(
            count("*").alias("journeys"),
            count_if("converts").alias("conversions"),
            (count_if("converts") / count("*")).alias("conversion_rate"),
            avg(when(col("converts"), col("days"))).alias("avg_days"),
        )
    )
    return with_brand(paths, tables.brands)


def channel_removal_effect(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the relative drop in conversion probability when each channel is removed.

    Journeys are modelled as a Markov chain, and Spark counts the transitions between channels. A
    brand's allowed mediums bound the number of states, and one matrix inversion gives every removal
    effect: the share of converting paths that pass through the channel.
    """
    tables = Tables.of(spark, source)

    def compute_removal_effects(transitions: pd.DataFrame) -> pd.DataFrame:
        dst_idx, channels = pd.factorize(transitions["channel"])
        src_idx = channels.get_indexer(transitions["previous_channel"])
        num_channels = len(channels)
        counts = transitions["sessions"].to_numpy()
        has_previous = src_idx >= 0
        sessions = np.bincount(dst_idx, counts, num_channels)
        conversions = np.bincount(dst_idx, transitions["conversions"], num_channels)
        start_counts = np.bincount(
            dst_idx[~has_previous], counts[~has_previous], num_channels
        )
        transition_matrix = np.zeros((num_channels, num_channels))
        transition_matrix[src_idx[has_previous], dst_idx[has_previous]] = (
            counts[has_previous] / sessions[src_idx[has_previous]]
        )

        can_convert = conversions > 0
        for _ in range(num_channels):
            can_convert |= (transition_matrix > 0) @ can_convert
        expected_visits = np.linalg.inv(np.eye(num_channels) - transition_matrix)
        expected_reach = start_counts @ expected_visits / expected_visits.diagonal()
        conversion_prob = np.where(
            can_convert, expected_visits @ (conversions / sessions), 0.0
        )
        removal_effect = np.clip(
            expected_reach * conversion_prob / conversions.sum(), 0.0, 1.0
        )
        return pd.DataFrame(
            {
                "view_id": transitions["view_id"].iloc[0],
                "channel": channels,
                "removal_effect": removal_effect,
                "credit": conversions.sum() * removal_effect / removal_effect.sum(),
            }
        )

    credits = (
        journey_steps(tables)
        .groupBy("view_id", "previous_channel", "channel")
        .agg(count("*").alias("sessions"), count_if("reached_kpi").alias("conversions"))
        .withColumn("in_view", F.sum("conversions").over(Window.partitionBy("view_id")))
        .where(col("in_view") > 0)
        .groupBy("view_id")
        .applyInPandas(compute_removal_effects, EFFECTS_SCHEMA)
    )
    return with_brand(credits, tables.brands)
