"""Estimate incremental KPI sessions per ad medium, accounting for carry-over and saturation.

A brand's daily KPI sessions are modelled as weekday seasonality and a trend, plus for each medium
``effect * adstock / (adstock + half_saturation)``. A medium's *adstock* is the day's impressions
plus ``carry_over`` times the previous day's adstock (Jin et al., "Bayesian Methods for Media Mix
Modeling with Carryover and Shape Effects", 2017). Each medium has its own response curve, and a
half-normal prior shrinks its effect towards zero unless the data supports it. The data is
observational, so an effect does not establish causation.

Spark aggregates the logs to a few daily series per brand, and each brand is then fitted in one task.
"""

import sys
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lower, trim

from sitetally.functions.figures import totals
from sitetally.functions.text import coalesce_not_set
from sitetally.operators.ad_lines import get_latest_ad_lines
from sitetally.operators.lookups import filter_indexed_views, with_brand
from sitetally.operators.measures import aggregate_measures
from sitetally.operators.segments import counted_sessions
from sitetally.operators.spellings import find_spelling_corrections
from sitetally.runtime import materialize
from sitetally.sources.tables import Source, Tables

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Curve parameter grid: daily adstock retention, and half saturation as a multiple of mean adstock.
CARRY_OVER_RATES = (0.0, 0.2, 0.4, 0.6, 0.8)
SATURATIONS = (0.5, 1.0, 2.0, 4.0, 16.0)
# Prior scale: ads are expected to drive up to about this share of KPI sessions.
PRIOR_SHARE = 0.2
HOLDOUT_FRACTION = 0.2
# Significance threshold in standard errors; above two because the curve is also chosen from the data.
SUPPORT = 3
CONVERGENCE_TOLERANCE = 1e-12

RESPONSE_SCHEMA = """
    view_id long, medium string, ad_impressions long, carry_over double, half_saturation double,
    added_kpi double, added_kpi_error double, kpi_per_1000_impressions double, supported boolean,
    holdout_error double, holdout_error_without_ads double"""


@dataclass(frozen=True)
class _FitResult:
    """Each medium's curve, incremental KPI, standard error and daily contribution, plus residuals."""

    carry_over: np.ndarray
    half_saturation: np.ndarray
    added: np.ndarray
    error: np.ndarray
    explained: np.ndarray
    misses: np.ndarray


def ad_response_model(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per brand and medium with any impressions, after correcting medium typos.

    The two holdout errors are the brand's daily mean absolute error on the last fifth of its days,
    when trained on the rest with and without ads. An effect is ``supported`` only if it is
    significantly above 0 and reduces the holdout error.
    """
    tables = Tables.of(spark, source)
    sessions_df = counted_sessions(tables).withColumnRenamed("session_date", "day")
    responses_df = (
        _daily_impressions(tables)
        .groupBy("view_id")
        .cogroup(
            aggregate_measures(sessions_df, ["view_id", "day"], ["kpi"]).groupBy(
                "view_id"
            )
        )
        .applyInPandas(_fit_brand, RESPONSE_SCHEMA)
    )
    return with_brand(responses_df, tables.brands)


def _daily_impressions(tables: Tables) -> DataFrame:
    spelling = lower(trim(coalesce_not_set("medium"))).alias("spelling")
    daily_df = materialize(
        filter_indexed_views(
            get_latest_ad_lines(tables.ad_stats, "medium"), tables.brands
        )
        .where(col("ad_impressions") > 0)
        .groupBy("view_id", spelling, col("stat_date").alias("day"))
        .agg(*totals("ad_impressions"), count("*").alias("uses"))
    )
    spellings_df = daily_df.groupBy("spelling").agg(*totals("uses"))
    return (
        daily_df.join(
            find_spelling_corrections(
                spellings_df, tables.allowed_mediums.select("medium")
            ),
            "spelling",
        )
        .groupBy("view_id", col("corrected").alias("medium"), "day")
        .agg(*totals("ad_impressions"))
    )


def _fit_brand(ads: pd.DataFrame, outcomes: pd.DataFrame) -> pd.DataFrame:
    if ads.empty:
        return pd.DataFrame()
    observed_days = [*ads["day"], *outcomes["day"]]
    days = pd.date_range(min(observed_days), max(observed_days), unit="s")
    pivoted = ads.pivot(index="day", columns="medium", values="ad_impressions")
    impressions = pivoted.reindex(days.date).fillna(0)
    kpi = (
        outcomes.set_index("day")["kpi"]
        .reindex(days.date, fill_value=0)
        .to_numpy(float)
    )
    baseline = np.column_stack(
        [np.eye(7)[days.dayofweek], np.linspace(0, 1, len(days))]
    )

    n_train = len(days) - int(len(days) * HOLDOUT_FRACTION)
    ads_fit, no_ads_fit = (
        _fit(x, baseline, kpi, n_train) for x in (impressions, impressions[[]])
    )
    mae, mae_without_ads = (
        pd.Series(fit.misses[n_train:]).abs().mean() for fit in (ads_fit, no_ads_fit)
    )
    mae_without_medium = (
        pd.DataFrame((ads_fit.misses + ads_fit.explained).T[n_train:]).abs().mean()
    )

    fit = _fit(impressions, baseline, kpi, len(days))
    added_kpi = fit.added
    total_impressions = (
        ads.groupby("medium")["ad_impressions"].sum()[pivoted.columns].to_numpy()
    )
    return pd.DataFrame(
        {
            "view_id": ads["view_id"].iloc[0],
            "medium": pivoted.columns,
            "ad_impressions": total_impressions,
            "carry_over": np.where(added_kpi > 0, fit.carry_over, np.nan),
            "half_saturation": np.where(added_kpi > 0, fit.half_saturation, np.nan),
            "added_kpi": added_kpi,
            "added_kpi_error": fit.error,
            "kpi_per_1000_impressions": 1000 * added_kpi / total_impressions,
            "supported": (added_kpi > SUPPORT * fit.error) & (mae < mae_without_medium),
            "holdout_error": mae,
            "holdout_error_without_ads": mae_without_ads,
        }
    )


def _fit(
    impressions: pd.DataFrame, baseline: np.ndarray, kpi: np.ndarray, n_train: int
) -> _FitResult:
    """Estimate the maximum a posteriori curves and effects from the first ``n_train`` days."""
    baseline_pinv = np.linalg.pinv(baseline[:n_train])

    def residualize(series: np.ndarray) -> np.ndarray:
        return series - series[..., :n_train] @ baseline_pinv.T @ baseline.T

    # Axes are (medium, curve, day). The weighted mean assumes days before the series resemble its start.
    carry_overs, saturations = np.array(list(product(CARRY_OVER_RATES, SATURATIONS))).T
    adstock_by_rate = {
        rate: impressions.ewm(alpha=1 - rate).mean().T / (1 - rate)
        for rate in CARRY_OVER_RATES
    }
    adstock = np.stack(
        [adstock_by_rate[rate].to_numpy(float) for rate in carry_overs], axis=1
    )
    half_sat = saturations * adstock.mean(axis=2)
    response = adstock / (adstock + half_sat[..., None])

    target = residualize(kpi)
    features = residualize(response)
    prior_variance = (PRIOR_SHARE * max(kpi[:n_train].mean(), 1e-3)) ** 2
    reg_strength = max(target[:n_train].var(), 1e-9) / prior_variance
    medium_totals = impressions.sum().to_numpy(float)
    penalties = (
        reg_strength
        * response.mean(axis=2) ** 2
        * (medium_totals.sum() / medium_totals)[:, None]
    )
    curvature = np.square(features[..., :n_train]).sum(axis=2) + penalties
    curve_ids, effects = fit_response_curves(
        features[..., :n_train], target[:n_train], curvature
    )

    selected = np.arange(len(curve_ids)), curve_ids
    residuals = target - effects @ features[selected]
    exposure = response[selected].sum(axis=1)
    contributions = effects[:, None] * features[selected]
    std_error = residuals[:n_train].std() * exposure / np.sqrt(curvature[selected])
    return _FitResult(
        carry_overs[curve_ids],
        half_sat[selected],
        effects * exposure,
        std_error,
        contributions,
        residuals,
    )


def fit_response_curves(
    features: np.ndarray, target: np.ndarray, curvature: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select each medium's curve and non-negative effect by coordinate descent until convergence.

    The loop terminates because the penalized loss is non-negative and no step increases it.
    """
    curve_ids = np.zeros(len(features), int)
    effects = np.zeros(len(features))
    residuals = target.copy()
    tolerance = CONVERGENCE_TOLERANCE * (target @ target)
    while True:
        improvement = 0.0
        for medium, (candidates, medium_curvature) in enumerate(
            zip(features, curvature)
        ):
            curve, effect = curve_ids[medium], effects[medium]
            residuals += effect * candidates[curve]
            correlations = candidates @ residuals
            gains = np.maximum(correlations, 0) ** 2 / medium_curvature
            improvement += gains.max() - effect * (
                2 * correlations[curve] - effect * medium_curvature[curve]
            )
            curve_ids[medium] = best = gains.argmax()
            effects[medium] = max(correlations[best], 0) / medium_curvature[best]
            residuals -= effects[medium] * candidates[best]
        if improvement <= tolerance:
            return curve_ids, effects
