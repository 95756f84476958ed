"""Reallocate traffic from unknown mediums to the mediums it most likely belongs to.

The input is relabelled rows with ``sessions`` and ``users``. A *cell* is a view, source and device;
a *group* is one medium in a cell. A row whose medium is not allowed is a *donor*, and other groups
of its cell receive its traffic in proportion to their own.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    count_if,
    desc_nulls_last,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log2,
    row_number,
    sequence,
    when,
)

from sitetally.functions.figures import coalesce_zero, rounded_share, total, totals
from sitetally.operators.joins import join_summary
from sitetally.runtime import materialize

CELL_KEY = ("view_id", "source", "device")
GROUP_KEY = (*CELL_KEY, "medium", "allowed")
GRID_KEY = ("view_id", "medium", "device")
METRIC_COLUMNS = ("sessions", "users")
UNASSIGNED = "(unassigned)"

# Which mediums receive reallocated traffic: all others in the cell, or only the allowed ones.
Recipients = Literal["other", "allowed"]


def pre_aggregate_rows(df: DataFrame, pooled: bool = False) -> DataFrame:
    """Aggregate ``df`` to the coarsest grain reallocation allows, and materialize it for reuse.

    Identical donors yield identical shares, so they collapse into one row with a ``donors`` count.
    If ``pooled``, each group is treated as a single donor, which reduces rounding loss.
    """
    is_donor = ~col("allowed")
    if pooled:
        size_columns = []
        donor_count = is_donor.cast("long")
    else:
        size_columns = [
            when(is_donor, col(name)).alias(f"each_{name}") for name in METRIC_COLUMNS
        ]
        donor_count = count_if(is_donor)
    aggregated_df = df.groupBy(*GROUP_KEY, *size_columns).agg(
        *totals(*METRIC_COLUMNS), donor_count.alias("donors")
    )
    return materialize(aggregated_df.select(*GROUP_KEY, *METRIC_COLUMNS, "donors"))


def compute_transfers(
    aggregated_df: DataFrame, recipients: Recipients = "other"
) -> DataFrame:
    """Compute each group's non-zero ``share`` per metric (``figure``), donor medium and ``size``.

    Joining every donor to every group in its cell would be quadratic in the long tail of mistyped
    mediums. A donor of size n contributes 0 to any group with less than 1/(2n) of the weight, so
    groups are bucketed by powers of two and a donor joins only the buckets that can get a non-zero
    share. This gives the same result with at most 4n groups per donor.
    """
    if recipients not in ("other", "allowed"):
        raise ValueError(f"recipients must be 'other' or 'allowed', not {recipients!r}")
    amounts = aggregated_df.unpivot(
        [*GROUP_KEY, "donors"], list(METRIC_COLUMNS), "figure", "amount"
    )
    amounts = amounts.where(col("amount") > 0)
    recipient_amounts = amounts.where("allowed") if recipients == "allowed" else amounts
    cell_weights = recipient_amounts.groupBy(*CELL_KEY, "figure").agg(
        F.sum("amount").alias("cell_weight")
    )
    group_weights = (
        recipient_amounts.groupBy(*GROUP_KEY, "figure")
        .agg(F.sum("amount").alias("weight"))
        .withColumn("bin", _log2_bucket(col("weight")))
    )

    donor_window = Window.partitionBy(*CELL_KEY, "donor_medium", "figure")
    own_weight = F.sum("amount").over(donor_window) if recipients == "other" else lit(0)
    divisor, size = col("divisor"), col("size")
    donors_by_size = (
        amounts.where(~col("allowed"))
        .withColumns({"donor_medium": col("medium"), "size": expr("amount div donors")})
        .groupBy(*CELL_KEY, "donor_medium", "figure", "size")
        .agg(*totals("donors", "amount"))
        .withColumn("own_weight", own_weight)
    )
    donors = (
        join_summary(donors_by_size, cell_weights, [*CELL_KEY, "figure"])
        .withColumn("divisor", col("cell_weight") - col("own_weight"))
        .withColumn(
            "bin",
            explode(
                sequence(_log2_bucket(floor(divisor / size / 2)), _log2_bucket(divisor))
            ),
        )
    )

    share = rounded_share(col("weight"), divisor, size).alias("share")
    return (
        donors.join(group_weights, [*CELL_KEY, "figure", "bin"])
        .select(
            *GROUP_KEY,
            "figure",
            "weight",
            "donor_medium",
            "size",
            "donors",
            "divisor",
            share,
        )
        .where((col("medium") != col("donor_medium")) & (col("share") > 0))
    )


def received_shares(
    aggregated_df: DataFrame, recipients: Recipients = "other"
) -> DataFrame:
    """Sum reallocated ``sessions`` and ``users`` per group, omitting groups that receive none."""
    amount = col("share") * col("donors")
    return (
        compute_transfers(aggregated_df, recipients)
        .groupBy(*GROUP_KEY)
        .agg(
            *(
                total(amount, col("figure") == name).alias(name)
                for name in METRIC_COLUMNS
            )
        )
    )


def summarize_groups(df: DataFrame) -> DataFrame:
    """Return each group's base metrics, received shares and totals for the rest of its cell.

    ``donors`` and ``other_sessions`` cover the cell's other groups.
    """
    aggregated_df = pre_aggregate_rows(df)
    shares = received_shares(aggregated_df).withColumnsRenamed(
        {name: f"extra_{name}" for name in METRIC_COLUMNS}
    )
    group_totals = (
        aggregated_df.unionByName(shares, allowMissingColumns=True)
        .groupBy(*GROUP_KEY)
        .agg(*totals(*METRIC_COLUMNS, "donors", "extra_sessions", "extra_users"))
    )
    cell_totals = aggregated_df.groupBy(*CELL_KEY).agg(
        F.sum("donors").alias("cell_donors"), F.sum("sessions").alias("cell_sessions")
    )
    return join_summary(group_totals, cell_totals, CELL_KEY).select(
        *GROUP_KEY,
        col("sessions").alias("base_sessions"),
        col("users").alias("base_users"),
        (col("cell_donors") - col("donors")).alias("donors"),
        "extra_sessions",
        "extra_users",
        (col("cell_sessions") - col("sessions")).alias("other_sessions"),
    )


def complete_grid(df: DataFrame) -> DataFrame:
    """Return a zero-filled row for every combination of medium and device within each view.

    Expects only allowed rows, so the mediums collected per view are bounded by its allowlist.
    """
    mediums = df.groupBy("view_id").agg(collect_set("medium").alias("mediums"))
    return join_summary(
        df.select("view_id", "device").distinct(), mediums, ["view_id"]
    ).select(
        "view_id",
        explode("mediums").alias("medium"),
        "device",
        *(lit(0).cast("long").alias(name) for name in METRIC_COLUMNS),
    )


def medium_grid(
    df: DataFrame, pooled: bool = False, recipients: Recipients = "other"
) -> DataFrame:
    """Return the full grid of allowed mediums by device, including reallocated traffic.

    Totals may differ from the input: shares are rounded independently, and donors without
    recipients are dropped.
    """
    aggregated_df = pre_aggregate_rows(df, pooled)
    allowed_df = aggregated_df.where("allowed").select(*GRID_KEY, *METRIC_COLUMNS)
    shares = (
        received_shares(aggregated_df, recipients)
        .where("allowed")
        .select(*GRID_KEY, *METRIC_COLUMNS)
    )
    combined_df = allowed_df.unionByName(shares).unionByName(complete_grid(allowed_df))
    return combined_df.groupBy(*GRID_KEY).agg(*totals(*METRIC_COLUMNS))


def conserving_grid(df: DataFrame) -> DataFrame:
    """Return traffic by medium and device, preserving totals with the largest-remainder method.

    Each cell's unknown traffic is pooled first, so its row count is at most the allowlist size plus
    one. Traffic that no allowed medium can receive stays under ``(unassigned)``.
    """
    medium = when(col("allowed"), col("medium")).otherwise(UNASSIGNED)
    groups = (
        df.withColumn("medium", medium)
        .groupBy(*GROUP_KEY)
        .agg(*totals(*METRIC_COLUMNS))
    )
    for metric in METRIC_COLUMNS:
        groups = _apportion(groups, metric)
    grid = groups.groupBy(*GRID_KEY).agg(*totals(*METRIC_COLUMNS))
    return grid.where(greatest(*METRIC_COLUMNS) > 0)


def _apportion(groups: DataFrame, metric: str) -> DataFrame:
    cell_window = Window.partitionBy(*CELL_KEY)
    is_allowed = col("allowed")
    pool = col("pool")
    total_weight = col("weights")
    weight = when(is_allowed, col(metric))
    # Cast to decimal because the product of two large counts overflows 64 bits.
    numerator = weight.cast("decimal(19,0)") * pool
    quotas = groups.withColumns(
        {
            "pool": coalesce_zero(
                F.sum(when(~is_allowed, col(metric))).over(cell_window)
            ),
            "weights": F.sum(when(weight > 0, weight)).over(cell_window),
        }
    ).withColumns(
        {
            "quota": call_function("div", numerator, total_weight),
            "remainder": numerator % total_weight,
        }
    )
    remainder_rank = row_number().over(
        cell_window.orderBy(desc_nulls_last("remainder"), "medium")
    )
    should_round_up = remainder_rank <= pool - F.sum("quota").over(cell_window)
    apportioned = coalesce_zero(weight + col("quota") + should_round_up.cast("long"))
    return quotas.withColumn(
        metric, when(total_weight.isNull(), col(metric)).otherwise(apportioned)
    ).select(groups.columns)


def _log2_bucket(weight: Column) -> Column:
    return floor(log2(greatest(weight, lit(1))))
