"""Intermediate results of each medium-cleaning step on the archived extracts."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lower

from sitetally.functions.figures import total, totals
from sitetally.functions.text import matches
from sitetally.operators.extracts import get_base_extract
from sitetally.operators.joins import with_share
from sitetally.operators.lookups import placement_names, with_brand, with_placement
from sitetally.operators.reallocation import (
    CELL_KEY,
    METRIC_COLUMNS,
    GRID_KEY,
    complete_grid,
    summarize_groups,
    received_shares,
    pre_aggregate_rows,
    compute_transfers,
)
from sitetally.operators.relabelling import MediumRuleSet, relabel
from sitetally.plans.ads import FORMAT_PATTERNS
from sitetally.plans.mediums import relabelled_extracts
from sitetally.sources.tables import Source, Tables


def case_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Count the case variants merged into each lowercased medium and source pair."""
    tables = Tables.of(spark, source)
    return (
        get_base_extract(tables.traffic_extracts, tables.brands)
        .groupBy(lower("medium").alias("medium"), lower("source").alias("source"))
        .agg(count_distinct("medium", "source").alias("spellings"), *totals("sessions"))
    )


def placements_matching(
    spark: SparkSession, source: Source, pattern: str = FORMAT_PATTERNS[0]
) -> DataFrame:
    """Flag whether each placement name matches a case-sensitive regular expression."""
    names = placement_names(Tables.of(spark, source).placements)
    return names.withColumn("is_match", matches("placement", pattern))


def named_ads(spark: SparkSession, source: Source) -> DataFrame:
    """Return each extract row's ad with the placement name used for rule matching."""
    tables = Tables.of(spark, source)
    ads = get_base_extract(tables.traffic_extracts, tables.brands).select(
        "row_id", "ad_content"
    )
    return with_placement(ads, tables.placements)


def apply_rules_for_fields(tables: Tables, *fields: str) -> DataFrame:
    """Relabel each extract row's medium using only the rules that match on ``fields``."""
    rules = tables.medium_rules.where(col("rule_field").isin(*fields))
    base_extract = get_base_extract(tables.traffic_extracts, tables.brands)
    relabelled = relabel(base_extract, replace(MediumRuleSet.of(tables), rules=rules))
    return relabelled.select("row_id", "source", "placement", "raw_medium", "medium")


def after_medium_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Relabel mediums using only the medium rules."""
    return apply_rules_for_fields(Tables.of(spark, source), "medium")


def after_source_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Relabel mediums using both the medium and source rules."""
    return apply_rules_for_fields(Tables.of(spark, source), "medium", "source")


def after_placement_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Relabel mediums using only each brand's placement name rules."""
    return apply_rules_for_fields(Tables.of(spark, source), "placement")


def allowed_rows(
    spark: SparkSession, source: Source, allowed: bool = True
) -> DataFrame:
    """Return rows with an allowed medium, or the donor rows to reallocate if ``allowed=False``."""
    tables = Tables.of(spark, source)
    filtered = with_brand(
        relabelled_extracts(tables).where(col("allowed") == allowed), tables.brands
    )
    return filtered.select("row_id", "brand", "medium", *METRIC_COLUMNS)


def values_seen(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct mediums and devices in allowed rows, which define each brand's grid."""
    tables = Tables.of(spark, source)
    allowed_df = relabelled_extracts(tables).where("allowed")
    values = allowed_df.unpivot(
        "view_id", ["medium", "device"], "dimension", "value"
    ).distinct()
    return with_brand(values, tables.brands)


def group_weights(spark: SparkSession, source: Source) -> DataFrame:
    """Return traffic by source, device and medium, used as weights to reallocate donor traffic."""
    tables = Tables.of(spark, source)
    groups = (
        relabelled_extracts(tables)
        .groupBy(*CELL_KEY, "medium")
        .agg(*totals(*METRIC_COLUMNS))
    )
    return with_brand(groups, tables.brands)


def group_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Return each medium's share of sessions within its source and device."""
    tables = Tables.of(spark, source)
    groups = pre_aggregate_rows(relabelled_extracts(tables), pooled=True)
    shares = with_share(
        groups.select(*CELL_KEY, "medium", "sessions"), CELL_KEY, "sessions"
    )
    return with_brand(shares, tables.brands)


def donor_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Sum traffic reallocated from each unknown medium to each recipient, by source and device."""
    tables = Tables.of(spark, source)
    flows = (
        compute_transfers(pre_aggregate_rows(relabelled_extracts(tables)))
        .groupBy(*CELL_KEY, "donor_medium", "medium", "figure")
        .agg(total(col("share") * col("donors")).alias("amount"))
    )
    return with_brand(flows, tables.brands)


def rounded_transfers(spark: SparkSession, source: Source) -> DataFrame:
    """Return each nonzero share before and after rounding, by donor size."""
    tables = Tables.of(spark, source)
    exact_share = (col("weight") / col("divisor") * col("size")).alias("exact_share")
    shares = compute_transfers(pre_aggregate_rows(relabelled_extracts(tables))).select(
        *CELL_KEY,
        "donor_medium",
        "medium",
        "figure",
        "size",
        "donors",
        exact_share,
        "share",
    )
    return with_brand(shares, tables.brands)


def received_traffic(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the traffic reallocated to each medium and device.

    Includes shares allocated to unknown mediums, which are dropped downstream.
    """
    tables = Tables.of(spark, source)
    shares = received_shares(pre_aggregate_rows(relabelled_extracts(tables)))
    return with_brand(
        shares.groupBy(*GRID_KEY, "allowed").agg(*totals(*METRIC_COLUMNS)),
        tables.brands,
    )


def medium_device_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Sum traffic by medium and device after relabelling, including unknown mediums."""
    tables = Tables.of(spark, source)
    metrics = (
        relabelled_extracts(tables)
        .groupBy(*GRID_KEY, "allowed")
        .agg(*totals(*METRIC_COLUMNS))
    )
    return with_brand(metrics, tables.brands)


def grid_before_spreading(spark: SparkSession, source: Source) -> DataFrame:
    """Return the complete grid of allowed mediums and devices, with traffic before reallocation."""
    tables = Tables.of(spark, source)
    aggregated = pre_aggregate_rows(relabelled_extracts(tables), pooled=True)
    base_traffic = aggregated.where("allowed").select(*GRID_KEY, *METRIC_COLUMNS)
    grid = (
        base_traffic.unionByName(complete_grid(base_traffic))
        .groupBy(*GRID_KEY)
        .agg(*totals(*METRIC_COLUMNS))
    )
    return with_brand(grid, tables.brands)


def before_and_after(spark: SparkSession, source: Source) -> DataFrame:
    """Return traffic per allowed medium and device, before and after reallocation."""
    tables = Tables.of(spark, source)
    adjusted_totals = [
        total(col(f"base_{name}") + col(f"extra_{name}")).alias(name)
        for name in METRIC_COLUMNS
    ]
    metrics = (
        summarize_groups(relabelled_extracts(tables))
        .where("allowed")
        .groupBy(*GRID_KEY)
        .agg(*totals("base_sessions", "base_users"), *adjusted_totals)
    )
    return with_brand(metrics, tables.brands)
