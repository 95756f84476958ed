"""Tests for model quality on holdout data and for the absence of data leakage."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import to_date

from sitetally.models.ad_response import ad_response_model
from sitetally.models.clustering import ENGAGEMENT_FEATURES, visitor_segments
from sitetally.models.forecast import daily_sessions_forecast
from sitetally.models.learning import read_model_metrics
from sitetally.models.market_response import market_response_model
from sitetally.models.medium_repair import learned_medium_repair
from sitetally.models.propensity import build_session_features, kpi_propensity
from sitetally.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    brand,
    extract,
    goal,
    hit,
    rows_of,
    sample_folder,
    make_tables,
)


def test_propensity_meets_auc_and_calibration_thresholds(spark, tmp_path):
    scored = kpi_propensity(spark, sample_folder("sf0.01"), str(tmp_path)).toPandas()
    positives, negatives = (
        scored.score[scored.reached_kpi == label].to_numpy() for label in (True, False)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert auc >= 0.65
    assert scored.score.mean() == pytest.approx(scored.reached_kpi.mean(), abs=0.04)
    assert read_model_metrics(spark, str(tmp_path))["area_under_roc"] == pytest.approx(
        auc, abs=0.01
    )
    assert (tmp_path / "model").is_dir()


def test_propensity_features_do_not_leak_post_landing_data(spark):
    hits = [
        hit(1, "10-05 10:00"),
        hit(2, "10-05 10:00"),
        goal(2, "10-05 10:01", medium="email"),
    ]
    first, second = build_session_features(make_tables(spark, hits=hits)).collect()
    assert first.reached_kpi != second.reached_kpi and first.tokens == second.tokens


def test_propensity_scores_unseen_tags_after_single_class_training(spark):
    hits = [hit(1, "10-05 10:00"), goal(2, "11-20 10:00", medium="never seen")]
    (row,) = kpi_propensity(spark, make_tables(spark, hits=hits)).collect()
    assert row.reached_kpi and 0 <= row.score <= 1


def test_medium_repair_is_accurate_on_holdout_months(spark, tmp_path):
    predictions = learned_medium_repair(
        spark, sample_folder("sf0.01"), str(tmp_path)
    ).toPandas()
    holdout = predictions[predictions.row_kind == "holdout"]
    accuracy = (holdout.medium == holdout.predicted_medium).mean()
    assert accuracy >= 0.9
    assert read_model_metrics(spark, str(tmp_path))["accuracy"] == pytest.approx(
        accuracy
    )
    assert predictions.confidence.between(0, 1).all()


def test_medium_repair_respects_per_brand_allowlist(spark):
    tables = make_tables(
        spark,
        brands=[brand(1), brand(2), brand(3)],
        allowed_mediums=[
            {"medium": "video", "brand_name": "Brand 1"},
            {"medium": "email", "brand_name": "Brand 2"},
        ],
        traffic_extracts=[
            extract("video", 1, source="tube"),
            extract("email", 1, source="letter", view_id=2),
            *(
                extract("typo", 1, source="tube", view_id=view_id)
                for view_id in (1, 2, 3)
            ),
        ],
    )
    assert rows_of(
        learned_medium_repair(spark, tables), "brand", "predicted_medium"
    ) == [
        ("site 1", "video"),
        ("site 2", "email"),
        ("site 3", None),
    ]


def test_visitor_segments_are_compact_and_converged(spark, tmp_path):
    visitors = visitor_segments(
        spark, sample_folder("sf0.01"), str(tmp_path)
    ).toPandas()
    features = np.log1p(visitors[list(ENGAGEMENT_FEATURES)].to_numpy(float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = visitors.segment.to_numpy()
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = np.square(features[:, None] - centroids).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (
        np.square(features - centroids[labels]).sum()
        <= 0.25 * np.square(features).sum()
    )

    saved_centroids = (
        spark.read.parquet(str(tmp_path / "centres")).orderBy("segment").toPandas()
    )
    assert list(saved_centroids.visitors) == list(np.bincount(labels))
    assert np.allclose(np.stack(saved_centroids.centre), centroids)


def test_identical_visitors_form_a_single_segment(spark):
    hits = [hit(visitor, "10-05 10:00") for visitor in range(3)]
    assert (
        rows_of(visitor_segments(spark, make_tables(spark, hits=hits)), "segment")
        == [(0,)] * 3
    )


def test_forecast_beats_recent_mean_baseline_without_leakage(spark, tmp_path):
    tables = Tables(spark, sample_folder("sf0.1"))
    forecast_df = daily_sessions_forecast(spark, tables, str(tmp_path))
    metrics = read_model_metrics(spark, str(tmp_path))
    assert metrics["absolute_error"] <= 0.7 * metrics["yardstick_absolute_error"]

    train_tables = tables.replacing(
        hits=tables.hits.where(to_date("ts") <= date(2017, 11, 19))
    )
    train_only_df = daily_sessions_forecast(spark, train_tables)
    assert_same_rows(
        train_only_df.drop("actual").collect(), forecast_df.drop("actual").collect()
    )


def test_forecast_from_a_single_day(spark):
    hits = [
        hit(1, "11-19 10:00"),
        hit(2, "11-19 10:00"),
        hit(1, "11-25 10:00", view_id=2),
    ]
    forecast_df = daily_sessions_forecast(
        spark, make_tables(spark, hits=hits, brands=[brand(1), brand(2)])
    )
    assert (
        rows_of(forecast_df, "brand", "actual", "forecast") == [("site 1", 0, 2.0)] * 14
    )


def test_daily_models_are_robust_to_epoch_timestamp_outlier(spark):
    days = [f"10-{day:02}" for day in range(1, 32)] + [
        f"11-{day:02}" for day in range(1, 20)
    ]
    hits = [hit(visitor, f"{day} 10:00") for day in days for visitor in range(40)]
    outlier = {**hit(1, "10-01 10:00"), "ts": datetime(1970, 1, 1)}
    ad_row = {
        "stat_id": 1,
        "view_id": 1,
        "stat_date": date(2017, 10, 5),
        "ad_impressions": 9,
    }
    tables = make_tables(
        spark, hits=[*hits, outlier], ad_stats=[{**ad_row, "loaded_at": outlier["ts"]}]
    )
    forecasts = [
        row.forecast for row in daily_sessions_forecast(spark, tables).collect()
    ]
    assert forecasts == pytest.approx([40] * 14, rel=0.05)
    assert rows_of(ad_response_model(spark, tables), "added_kpi") == [(0,)]


def test_ad_response_recovers_synthetic_effect(spark):
    rng = np.random.default_rng(1)
    days = [date(2017, 6, 1) + timedelta(days=offset) for offset in range(140)]
    budgets = {"video": 1000, "display": 1000, "social": 20}
    impressions = {
        name: size * rng.integers(0, 2, len(days)) for name, size in budgets.items()
    }
    adstock = np.convolve(impressions["video"], 0.6 ** np.arange(len(days)))[
        : len(days)
    ]
    true_lift = np.rint(30 * adstock / (adstock + adstock.mean())).astype(int)
    hits = [
        goal(visitor, f"{day:%m-%d} 10:00")
        for day, lift in zip(days, true_lift)
        for visitor in range(40 + lift + rng.integers(-1, 2))
    ]
    ad_rows = [
        {"view_id": 1, "stat_date": day, "medium": medium, "ad_impressions": int(count)}
        for medium, counts in impressions.items()
        for day, count in zip(days, counts)
    ]
    for row, typo in zip(ad_rows, ["viedo", " Video", "vieo", "vieo", "veo"] * 4):
        row["medium"] = typo
    ad_stats = [
        {**row, "stat_id": stat_id, "loaded_at": datetime(2017, 12, 1)}
        for stat_id, row in enumerate(ad_rows)
    ]
    response_df = ad_response_model(
        spark, make_tables(spark, hits=hits, ad_stats=ad_stats)
    )
    display, social, video = response_df.orderBy("medium").collect()
    assert (social.medium, video.ad_impressions) == (
        "social",
        impressions["video"].sum(),
    )
    assert (display.supported, social.supported, video.supported) == (
        False,
        False,
        True,
    )
    assert video.carry_over == 0.6
    assert video.added_kpi == pytest.approx(true_lift.sum(), rel=0.15)
    assert display.added_kpi <= 0.05 * true_lift.sum()
    assert video.holdout_error < video.holdout_error_without_ads / 2


def test_ad_response_handles_sparse_brands(spark, awkward_folder):
    result = ad_response_model(spark, awkward_folder).toPandas()
    assert set(result.brand) == {"site 1", "site 2", "site 3", "site 6"}
    assert np.isfinite(result.added_kpi).all() and (result.added_kpi >= 0).all()
    assert result.added_kpi[result.brand == "site 6"].sum() == 0


def test_market_response_predicts_holdout_experiment_lift(spark):
    result = market_response_model(spark, sample_folder("sf0.01")).toPandas()
    observed = result.dropna(subset="lift")
    assert observed.predicted_lift.corr(observed.lift) > 0.85
    assert observed.predicted_lift.sum() == pytest.approx(observed.lift.sum(), rel=0.15)
    assert 0.7 < result.supported.mean() < 0.9
    assert market_response_model(spark, make_tables(spark)).collect() == []
