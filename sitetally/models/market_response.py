"""Estimate the effect of ads on KPI sessions in a geo experiment with randomly timed flights.

A market's daily KPI per capita is a market fixed effect, plus a day fixed effect shared across its
view, plus for each medium ``effect * adstock / (adstock + half_saturation)``. The *adstock* is an
exponential moving average of impressions per capita, with daily retention rate ``carry_over``.

Each candidate curve is one regression column. Batches of markets are reduced to the cross-products
of those columns, Spark sums them, and each view is solved from these sufficient statistics alone.
"""

import sys
from functools import partial
from itertools import product

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    datediff,
    explode,
    lit,
    lower,
    pmod,
    sequence,
    trim,
    xxhash64,
)

from sitetally.models.ad_response import SUPPORT, fit_response_curves
from sitetally.operators.ad_lines import latest_version
from sitetally.operators.joins import join_summary
from sitetally.operators.lookups import filter_indexed_views, with_brand
from sitetally.periods import Period
from sitetally.plans.markets import TEST_PERIOD, daily_market_kpi, market_lift_tests
from sitetally.runtime import materialize
from sitetally.sources.tables import Source, Tables

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FLIGHT_PERIOD = Period.of("2018-01-01", "2018-03-31")
# Carry-over rate, and half saturation as a multiple of a medium's mean daily impressions per capita.
CURVE_PARAM_GRID = np.array(
    list(product((0.0, 0.3, 0.5, 0.65, 0.8), (0.15, 0.4, 1.0, 2.5, 8.0)))
)
MARKETS_PER_BATCH = 1000

SUMS_SCHEMA = "view_id long, cell long, total double"
RESPONSE_SCHEMA = """
    view_id long, medium string, carry_over double, half_saturation double, added_kpi double,
    added_kpi_error double, supported boolean, predicted_lift double"""


def market_response_model(
    spark: SparkSession,
    source: Source,
    flights: Period = FLIGHT_PERIOD,
    test: Period = TEST_PERIOD,
) -> DataFrame:
    """Estimate each brand's response to each medium and predict the lift in the later test.

    The model is trained on the ``flights`` period only; ``added_kpi`` is the medium's incremental
    KPI in that period. The measured ``lift`` is joined to the prediction where the medium was tested.
    """
    tables = Tables.of(spark, source)
    markets_df = filter_indexed_views(
        tables.markets.where(col("audience") > 0), tables.brands
    )
    latest_df = tables.market_ad_stats.groupBy("stat_id").agg(
        latest_version("market_id", "stat_date", "medium", "ad_impressions").alias(
            "line"
        )
    )
    ads_df = materialize(
        latest_df.select("line.*")
        .where(Period(flights.start, test.end).holds(col("stat_date")))
        .where((col("ad_impressions") > 0) & col("medium").isNotNull())
        .join(markets_df, "market_id")
        .groupBy(
            "view_id", "market_id", "stat_date", lower(trim("medium")).alias("medium")
        )
        .agg(F.sum(col("ad_impressions") / col("audience")).alias("figure"))
    )
    mediums_df = materialize(
        ads_df.groupBy("view_id", "medium").agg(avg("figure").alias("usual"))
    )
    kpi_df = daily_market_kpi(tables, flights).toDF("market_id", "stat_date", "figure")

    batch_counts_df = markets_df.groupBy("view_id").agg(
        ceil(count("*") / MARKETS_PER_BATCH).alias("batches")
    )
    panel_df = (
        ads_df.drop("view_id")
        .unionByName(kpi_df, allowMissingColumns=True)
        .join(join_summary(markets_df, batch_counts_df, ["view_id"]), "market_id")
        .withColumn("day", datediff("stat_date", lit(flights.start)))
        .withColumn("batch", pmod(xxhash64("market_id"), "batches"))
        .select("view_id", "batch", "market_id", "audience", "medium", "day", "figure")
    )
    batch_id = explode(sequence(lit(0), col("batches") - 1))
    batch_mediums_df = materialize(
        mediums_df.join(batch_counts_df, "view_id").withColumn("batch", batch_id)
    )
    day_counts = flights.days, test.days, Period(flights.start, test.end).days
    sums_df = (
        panel_df.groupBy("view_id", "batch")
        .cogroup(batch_mediums_df.groupBy("view_id", "batch"))
        .applyInPandas(partial(_sum_products, *day_counts), SUMS_SCHEMA)
        .groupBy("view_id", "cell")
        .agg(F.sum("total").alias("total"))
    )
    responses_df = (
        sums_df.groupBy("view_id")
        .cogroup(mediums_df.groupBy("view_id"))
        .applyInPandas(partial(_solve_view, flights.days), RESPONSE_SCHEMA)
    )
    join_keys = ["brand", "medium"]
    measured_lift_df = market_lift_tests(spark, tables, test).select(
        *join_keys, "lift", "lift_error"
    )
    return with_brand(responses_df, tables.brands).join(
        measured_lift_df, join_keys, "left"
    )


def _empty_sums(flight_days: int, n_mediums: int) -> np.ndarray:
    """Allocate a zeroed Gram matrix over the KPI, candidate curves and day dummies, plus two rows.

    The extra rows hold each curve's exposure in the flight and test periods. Column 0 of the first
    holds the degrees of freedom left after removing the market fixed effects.
    """
    n_columns = 1 + n_mediums * len(CURVE_PARAM_GRID) + flight_days
    return np.zeros((n_columns + 2, n_columns))


def _sum_products(
    flight_days: int,
    test_days: int,
    all_days: int,
    rows: pd.DataFrame,
    mediums: pd.DataFrame,
) -> pd.DataFrame:
    if rows.empty or mediums.empty:
        return pd.DataFrame()
    mediums, sums = mediums.sort_values("medium"), _empty_sums(
        flight_days, len(mediums)
    )
    lags = np.subtract.outer(*[np.arange(all_days)] * 2)
    carry_over = CURVE_PARAM_GRID[:, 0, None, None]
    decay_weights = np.tril((1 - carry_over) * carry_over ** np.abs(lags))
    half_sat = np.outer(CURVE_PARAM_GRID[:, 1], mediums["usual"])[:, None, :]
    # KPI rows have a null medium, so they map to index -1, the last column.
    rows = rows.assign(column=pd.Index(mediums["medium"]).get_indexer(rows["medium"]))
    for (_, audience), market in rows.groupby(["market_id", "audience"]):
        day_idx = market["day"].to_numpy()
        col_idx = market["column"].to_numpy()
        daily_values = np.zeros((len(lags), len(mediums) + 1))
        daily_values[day_idx, col_idx] = market["figure"].to_numpy()
        adstock = decay_weights @ daily_values[:, :-1]
        response = (
            (adstock / (adstock + half_sat)).transpose(1, 2, 0).reshape(len(lags), -1)
        )
        exposures = response[:flight_days].sum(axis=0), response[-test_days:].sum(
            axis=0
        )
        sums[-2:, 1:-flight_days] += audience * np.array(exposures)
        if len(kpi_days := day_idx[col_idx < 0]):
            kpi_per_capita = daily_values[kpi_days, -1] / audience
            design = np.column_stack(
                [kpi_per_capita, response[kpi_days], np.eye(flight_days)[kpi_days]]
            )
            design -= design.mean(axis=0)
            sums[:-2] += audience * (design.T @ design)
            sums[-2, 0] += len(kpi_days) - 1
    cells = np.flatnonzero(sums)
    return pd.DataFrame(
        {"cell": cells, "total": sums.flat[cells], "view_id": rows["view_id"][0]}
    )


def _solve_view(
    flight_days: int, cells: pd.DataFrame, mediums: pd.DataFrame
) -> pd.DataFrame:
    mediums, sums = mediums.sort_values("medium"), _empty_sums(
        flight_days, len(mediums)
    )
    sums.flat[cells["cell"].to_numpy()] = cells["total"].to_numpy()
    gram = sums[:-2]
    var_cols = slice(-flight_days)
    day_cols = slice(-flight_days, None)
    day_effects = (
        np.linalg.pinv(gram[day_cols, day_cols], rtol=1e-10, hermitian=True)
        @ gram[day_cols, var_cols]
    )
    # Partial out the day effects, then use a square root of the Gram matrix in place of the raw rows.
    eigenvalues, eigenvectors = np.linalg.eigh(
        gram[var_cols, var_cols] - gram[var_cols, day_cols] @ day_effects
    )
    gram_sqrt = eigenvectors * np.sqrt(np.maximum(eigenvalues, 0))
    target = gram_sqrt[0]
    features = gram_sqrt[1:].reshape(len(mediums), len(CURVE_PARAM_GRID), -1)
    curvature = np.square(features).sum(axis=2) + 1
    curve_ids, effects = fit_response_curves(features, target, curvature)

    selected = np.arange(len(mediums)), curve_ids
    flight_exposure, test_exposure = (
        row[var_cols][1:].reshape(len(mediums), -1)[selected] for row in sums[-2:]
    )
    dof = sums[-2, 0] - flight_days
    residual_variance = (
        np.square(target - effects @ features[selected]).sum() / dof
        if dof > 0
        else np.nan
    )
    std_errors = np.sqrt(residual_variance / curvature[selected])
    carry_over, saturation = np.where(
        effects > 0, CURVE_PARAM_GRID[curve_ids].T, np.nan
    )
    return mediums[["view_id", "medium"]].assign(
        carry_over=carry_over,
        half_saturation=saturation * mediums["usual"].to_numpy(),
        added_kpi=effects * flight_exposure,
        added_kpi_error=std_errors * flight_exposure,
        supported=effects > SUPPORT * std_errors,
        predicted_lift=effects * test_exposure,
    )
