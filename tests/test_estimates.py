"""Validate approximate and sampled results against exact values."""

import math

import pandas as pd
import pytest

from feedpulse.operators.sketches import distinct_posts, post_summaries
from feedpulse.plans import accuracy, insights, insights_sql, live, live_sql
from tests.support import (
    assert_same_rows,
    get_reference_sql,
    to_pandas,
    post,
    collect_rows,
    run_sql,
    create_timed_posts_df,
)


def test_approx_distinct_posts_within_tolerance_at_every_level(spark, data_dir):
    exact_counts = {
        row[:4]: row[4]
        for row in collect_rows(run_sql(data_dir, insights_sql.EXACT_DISTINCT_POSTS))
    }
    estimates = {
        row[:4]: row[4]
        for row in collect_rows(insights.approx_distinct_posts(spark, data_dir))
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_post_sketch_has_bounded_size_and_ignores_duplicates(spark):
    summaries = post_summaries(
        create_timed_posts_df(
            spark, [post(0, post_id=str(n)) for n in range(50_000)] * 2
        )
    )
    assert len(summaries.first().sketch) < 17_000
    for *_, observations, estimate in collect_rows(distinct_posts(summaries)):
        assert observations == 100_000 and estimate == pytest.approx(50_000, rel=0.03)


def test_approx_quantiles_have_bounded_rank_error(spark, data_dir):
    windows = to_pandas(run_sql(data_dir, get_reference_sql("windowed_engagement")))
    windows = windows.dropna(subset=["team", "engagement_rate"])
    rates_by_day = dict(
        list(windows.groupby(windows.window_start.dt.date).engagement_rate)
    )
    quantiles = collect_rows(insights.approx_rate_quantiles(spark, data_dir))
    assert len(quantiles) == 5 * len(rates_by_day)
    for day, percent, count, rate in quantiles:
        rates = rates_by_day[day]
        epsilon = 1e-9 * abs(rate)
        rank_tolerance = 0.002 * count + 1
        min_rank = (rates < rate - epsilon).sum() + 1
        max_rank = (rates <= rate + epsilon).sum()
        assert count == len(rates) and min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= count * percent / 100
            <= max_rank + rank_tolerance
        )


def test_finds_all_heavy_hitter_accounts(spark, data_dir):
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_rows(live.approx_heavy_accounts(spark, data_dir))
    }
    for day, team, count, total in collect_rows(
        run_sql(data_dir, live_sql.DAILY_MESSAGE_COUNTS)
    ):
        if (day, team) in heavy_hitters:
            estimate, day_messages = heavy_hitters.pop((day, team))
            assert count >= 0.008 * total and day_messages == total
            assert abs(estimate - count) <= 0.002 * total
        else:
            assert 100 * count < total
    assert not heavy_hitters


def test_watermark_drops_only_late_posts(spark, data_dir):
    windows = {
        row[:2]: row
        for row in collect_rows(live.stream_bounded_upsert(spark, data_dir))
    }
    exact_windows = collect_rows(
        run_sql(data_dir, live_sql.WINDOWS_WITHOUT_FUTURE_POSTS)
    )
    late_counts = {
        row[:2]: row[2]
        for row in collect_rows(run_sql(data_dir, live_sql.OVERTAKEN_POSTS))
    }
    for row in exact_windows:
        actual_count = windows[row[:2]][2] if row[:2] in windows else 0
        assert row[2] - late_counts.get(row[:2], 0) <= actual_count <= row[2]
    assert_same_rows(
        [row for key, row in windows.items() if key not in late_counts],
        [row for row in exact_windows if row[:2] not in late_counts],
    )


def test_sample_is_accurate_uniform_and_deterministic(spark, data_dir):
    valid = to_pandas(run_sql(data_dir, get_reference_sql("stream_batch_comparison")))
    valid = valid[valid.engagement_rate > 0].sort_values("window_start")
    valid["windows"] = valid.groupby("team").team.transform("size")
    valid["position"] = (valid.groupby("team").cumcount() + 0.5) / valid.windows

    sample = accuracy.sampled_reconciliation(spark, data_dir).toArrow()
    joined = to_pandas(sample).merge(
        valid, "left", ["team", "window_start"], validate="1:1"
    )
    pd.testing.assert_series_equal(
        joined.groupby("team").size(), valid.groupby("team").size().clip(upper=10)
    )
    assert list(joined.stream_rate) == pytest.approx(list(joined.engagement_rate))
    assert list(joined.batch_rate) == pytest.approx(list(joined.batch_engagement_rate))
    assert list(joined.weight) == pytest.approx(
        list(joined.windows / joined.windows.clip(upper=10))
    )
    assert abs(joined.position.mean() - 0.5) <= 1.5 / math.sqrt(len(joined))
    assert_same_rows(accuracy.sampled_reconciliation(spark, data_dir), sample)
