"""Evaluate models on holdout data against simple baselines."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from feedpulse.models.forecast import engagement_forecast
from feedpulse.models.likes import estimate_likes
from feedpulse.models.risk import window_risk
from feedpulse.models.segments import FEATURE_COLUMNS, account_segments
from feedpulse.models.suspicion import suspicious_engagement
from feedpulse.plans import predictions, predictions_sql
from feedpulse.schemas import MESSAGE, POST, PROFILE
from feedpulse.sources.stored import StoredTable
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    message,
    to_pandas,
    post,
    collect_rows,
    run_sql,
    create_timed_posts_df,
)

SECONDS_PER_DAY = 86400
HOLDOUT = pd.Timestamp(predictions.HOLDOUT_DAY)


def test_forecast_outperforms_last_day_baseline(spark, sample_dir, tmp_path):
    daily_rates = to_pandas(run_sql(sample_dir, predictions_sql.DAILY_POST_RATES))
    last_rates = (
        daily_rates[daily_rates.day < HOLDOUT.date()].groupby("team").rate.last()
    )
    forecast = to_pandas(
        predictions.engagement_forecast(spark, sample_dir, str(tmp_path))
    )
    forecast = forecast.merge(daily_rates, "left", ["team", "day"], validate="1:1")
    assert forecast.groupby("team").size().to_dict() == dict.fromkeys(
        last_rates.index, 4
    )
    assert np.allclose(forecast.actual_rate, forecast.rate, equal_nan=True)
    assert forecast.forecast_rate.between(0, np.inf, inclusive="left").all()

    scored = forecast.dropna()
    model_log_mae, baseline_log_mae = (
        (np.log1p(rates) - np.log1p(scored.rate)).abs().mean()
        for rates in (scored.forecast_rate, scored.team.map(last_rates))
    )
    assert len(scored) >= 100 and model_log_mae < baseline_log_mae

    abs_error = (scored.forecast_rate - scored.rate).abs()
    expected_overall = (
        None,
        len(scored),
        abs_error.mean(),
        (abs_error**2).mean() ** 0.5,
        (abs_error / scored.rate)[scored.rate > 0].mean(),
        model_log_mae,
        baseline_log_mae,
    )
    scores = StoredTable(spark, str(tmp_path / "scores")).read()
    assert_same_rows(scores.where("day IS NULL"), [expected_overall])
    assert_same_rows(predictions.engagement_forecast_scores(spark, sample_dir), scores)


def test_forecast_ignores_holdout_days_and_invalid_counts(spark):
    posts = [
        post(-1),
        post(-2, likes=2**31 - 1),
        post(0, likes=500),
        post(0, team="newcomer"),
    ]
    last_rate = (1 + (2**31 - 1) / 10) / 2
    assert_same_rows(
        engagement_forecast(create_timed_posts_df(spark, posts), "2024-03-01", days=2),
        [
            ("A", date(2024, 3, 1), 1.0, 50.0, last_rate),
            ("A", date(2024, 3, 2), 1.0, None, last_rate),
        ],
    )


def test_likes_model_outperforms_ols_baseline(spark, sample_dir):
    estimates = predictions.hidden_likes_model(spark, sample_dir).toArrow()
    assert_same_rows(
        estimates.drop_columns("predicted_likes"),
        run_sql(sample_dir, predictions_sql.LIKES_ESTIMATED_POSTS),
    )

    def build_design_matrix(df: pd.DataFrame) -> np.ndarray:
        return np.column_stack(
            [np.ones(len(df)), np.log1p(df.comments), np.log(df.followers)]
        )

    train_df = to_pandas(run_sql(sample_dir, predictions_sql.LIKES_TRAINING_POSTS))
    estimates_df = to_pandas(estimates)
    weights = np.linalg.lstsq(build_design_matrix(train_df), np.log1p(train_df.likes))[
        0
    ]
    labeled_df = estimates_df[estimates_df.likes >= 0]
    model_log_mse, baseline_log_mse = (
        ((predicted - np.log1p(labeled_df.likes)) ** 2).mean()
        for predicted in (
            np.log1p(labeled_df.predicted_likes),
            build_design_matrix(labeled_df) @ weights,
        )
    )
    assert len(labeled_df) >= 100 and model_log_mse < baseline_log_mse
    assert estimates_df.predicted_likes.between(0, np.inf, inclusive="left").all()


@pytest.mark.parametrize(
    ("history", "estimate"), [([post(-5), post(-6)], 10.0), ([], 0.0)]
)
def test_estimate_likes_has_no_target_leakage(spark, history, estimate):
    posts_to_score = [
        post(-1, likes=None),
        post(-1, likes=-1),
        post(0, likes=0),
        post(0, likes=10**6),
    ]
    estimates = estimate_likes(
        create_timed_posts_df(spark, history + posts_to_score), "2024-03-01 00:00:00"
    )
    assert_same_rows(estimates.select("predicted_likes"), [(estimate,)] * 4)


def test_risk_ranks_mismatched_windows_first(spark, sample_dir):
    result = predictions.window_error_risk(spark, sample_dir).toArrow()
    assert_same_rows(
        result.drop_columns("risk"),
        run_sql(sample_dir, predictions_sql.HELD_OUT_MISMATCHES),
    )

    windows = to_pandas(result)
    num_positives = windows.mismatch.sum()
    num_negatives = (~windows.mismatch).sum()
    mann_whitney_u = (
        windows.risk.rank()[windows.mismatch].sum()
        - num_positives * (num_positives + 1) / 2
    )
    assert windows.risk.between(0, 1).all()
    assert mann_whitney_u / (num_positives * num_negatives) >= 0.7


def test_risk_uses_smoothed_base_rate_for_single_class_training_data(spark):
    messages = create_df(
        spark,
        [message(0, 0, post(-20)), message(1, 0, post(-1)), message(2, 0, post(0))],
        MESSAGE,
    )
    risks = window_risk(
        messages,
        create_timed_posts_df(spark, [post(-20), post(-1)]),
        "2024-03-01 00:00:00",
    )
    assert collect_rows(risks) == [("A", at(0), 1, True, 0.25)]


def test_segments_are_converged_compact_and_deterministic(spark, data_dir):
    result = predictions.account_segments(spark, data_dir).toArrow()
    accounts = to_pandas(result).sort_values(["log_followers", "team"])
    points = accounts[list(FEATURE_COLUMNS)].to_numpy()
    centroids = accounts.groupby("segment")[list(FEATURE_COLUMNS)].mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    assert_same_rows(
        result.drop("segment"), run_sql(data_dir, predictions_sql.ACCOUNT_COORDINATES)
    )

    distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), accounts.segment]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.98
    assert assigned_distances.sum() <= sum(
        ((quartile - quartile.mean(axis=0)) ** 2).sum()
        for quartile in np.array_split(points, 4)
    )
    assert_same_rows(predictions.account_segments(spark, data_dir), result)


@pytest.mark.parametrize("kinds", [1, 3, 4])
def test_equal_follower_counts_yield_one_segment_per_distinct_point(spark, kinds):
    posts = [post(0, likes=10 ** min(i, kinds - 1), team=str(i)) for i in range(12)]
    accounts = to_pandas(account_segments(create_df(spark, posts, POST)))
    assert (
        accounts.segment.nunique()
        == len(accounts.groupby(["segment", "log_likes"]))
        == kinds
    )


def test_injected_anomalies_are_flagged_with_expected_reasons(spark):
    normal_posts = [
        post(0, 200 + 10 * n, 20 + n % 7, 10_000, f"honest{n}") for n in range(20)
    ]
    anomalous_posts = [
        post(0, 3, 0, 10_000, "idle"),
        post(0, 300, 0, 10_000, "mute"),
        post(0, 9000, 800, 10_000, "loud"),
    ]
    follower_readings = {
        "jumper": (0.5, 15_000),
        "grower": (30, 15_000),
        "honest0": (1, 10_050),
        "glitch": (1, 0),
        "dipper": (0.25, 100),
        "": (0.5, 900_000),
    }
    profiles = [(0, "dipper", "dipper", 10_010, at(SECONDS_PER_DAY / 2))]
    for team, (days, followers) in follower_readings.items():
        profiles.append((len(profiles), team, team, 10_000, at(0)))
        profiles.append(
            (len(profiles), team, team, followers, at(days * SECONDS_PER_DAY))
        )

    edge_case_posts = [
        post(0, team=None),
        post(0, likes=2**31 - 1, team="honest1"),
        post(0, followers=0, team="honest2"),
    ]
    scores = suspicious_engagement(
        create_df(spark, normal_posts + anomalous_posts + edge_case_posts, POST),
        create_df(spark, profiles, PROFILE),
    )
    assert collect_rows(scores.where("pooled").select("team")) == [("",)]
    assert dict(
        collect_rows(scores.where("suspicion_score >= 0.5").select("team", "reasons"))
    ) == {
        "": "follower_jump",
        "jumper": "follower_jump",
        "idle": "idle_audience",
        "mute": "likes_without_comments",
        "loud": "inflated_engagement",
    }


def test_every_account_gets_one_bounded_suspicion_score(spark, data_dir):
    scores = to_pandas(predictions.suspicious_engagement(spark, data_dir))
    assert scores.team.is_unique and scores.suspicion_score.between(0, 1).all()
