"""Test the streaming and batch formulas and their reconciliation against hand-computed results."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from feedpulse.operators import reconcile
from feedpulse.operators.engagement import (
    MEASURES,
    WINDOW_KEY,
    batch_engagement,
    windowed_engagement,
)
from feedpulse.plans.inputs import archived
from feedpulse.schemas import ACCOUNT
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    post,
    collect_rows,
    create_timed_posts_df,
)

POSTS = [
    post(0, 10, 0, 1000),
    post(14.999999, 15, 5, 3000),
    post(15, 25, 5, 2000),
    post(15.999999, 30, 10, 2000),
    post(16, 45, 5, 2000),
    post(1, 10, None, 1000, "B"),
    post(2, 15, 5, 1000, "B"),
    post(20, 0, 0, 1000, "B"),
    post(35, 5, 5, 0, "B"),
    post(50, 5, 5, None, "B"),
    post(5, 5, 5, 100, "C"),
    post(5, 5, 5, 100, "C"),
    post("bad", 1, 1, 100, "C"),
    post(5, 5, 5, -100, "D"),
]


@pytest.fixture(scope="module")
def posts(spark):
    return create_timed_posts_df(spark, POSTS)


@pytest.fixture(scope="module")
def comparison(posts):
    return reconcile.compare(windowed_engagement(posts), posts)


def test_streaming_engagement_formula(posts):
    assert_same_rows(
        windowed_engagement(posts).select(*WINDOW_KEY, *MEASURES),
        [
            ("A", at(0), 30, 2000.0, 1.5),
            ("A", at(15), 120, 2000.0, 6.0),
            ("B", at(0), 20, 1000.0, 2.0),
            ("B", at(15), 0, 1000.0, 0.0),
            ("B", at(30), 10, 0.0, None),
            ("B", at(45), 10, None, None),
            ("C", at(0), 20, 100.0, 20.0),
            ("D", at(0), 10, -100.0, -10.0),
        ],
    )


def test_batch_rates_and_errors(comparison):
    assert_same_rows(
        comparison.drop("window_end", "engagement_rate"),
        [
            ("A", at(0), 5.0, 3.5, 3.5 / 1.5),
            ("A", at(15), 6.0, 0.0, 0.0),
            ("B", at(0), 3.0, 1.0, 0.5),
            ("B", at(15), 0.0, None, None),
            ("B", at(30), 0.0, None, None),
            ("B", at(45), 0.0, None, None),
            ("C", at(0), 20.0, 0.0, 0.0),
            ("D", at(0), 0.0, None, None),
        ],
    )


def test_error_metrics(comparison):
    assert_same_rows(
        reconcile.error_metrics(comparison),
        [
            ("A", 2, 1.75, 3.5 / math.sqrt(2), 7 / 6, 700 / 6, 5.5),
            ("B", 1, 1.0, 1.0, 0.5, 50.0, 3.0),
            ("C", 1, 0.0, 0.0, 0.0, 0.0, 20.0),
            ("D", 0, None, None, None, None, 0.0),
        ],
    )


def test_metrics_report(spark, comparison):
    accounts = create_df(
        spark, [("A", "Ariel", "a"), ("D", "Dione", "d"), ("E", "Eris", "e")], ACCOUNT
    )
    assert_same_rows(
        reconcile.metrics_report(reconcile.error_metrics(comparison), accounts),
        [
            ("A", "Ariel", "1.75", "2.47", "1.17%", "5.50%"),
            ("D", "Dione", None, None, None, "0.00%"),
        ],
    )


@pytest.mark.parametrize("seconds", [1, 15, 7200])
def test_lossless_stream_has_zero_error_when_formulas_match(
    spark, awkward_dir, seconds
):
    posts = archived(spark, awkward_dir).filter("followers > 0")
    snapshot = windowed_engagement(posts, seconds)
    comparison = reconcile.compare(
        snapshot, posts, seconds, bounds="half_open", nulls="per_row"
    )
    assert collect_rows(comparison.agg(F.max("absolute_error"))) == [(0.0,)]


def test_equal_ratios_have_exactly_zero_error(spark):
    stream_posts = [post(1, 1, 0, followers) for followers in (3, 3, 4)]
    batch_posts = [post(1, 7, 0, followers) for followers in (23, 23, 24)]
    comparison = reconcile.compare(
        windowed_engagement(create_timed_posts_df(spark, stream_posts)),
        create_timed_posts_df(spark, batch_posts),
    )
    assert collect_rows(comparison.select("absolute_error")) == [(0.0,)]


def test_totals_do_not_overflow(spark):
    max_values_df = create_timed_posts_df(
        spark, [post(1, 2**31 - 1, 2**31 - 1, 2**63 - 1)] * 3
    )
    totals = windowed_engagement(max_values_df).select(
        "interactions", "average_followers"
    )
    assert_same_rows(totals, [(6 * (2**31 - 1), 2.0**63)])


def test_rejects_snapshot_with_mismatched_window_duration(posts):
    with pytest.raises(PySparkException, match="do not last 15 seconds"):
        reconcile.compare(windowed_engagement(posts, 60), posts).collect()


@pytest.mark.parametrize("option", [{"bounds": "open"}, {"nulls": "zero"}])
def test_rejects_unknown_option_values(posts, option):
    with pytest.raises(ValueError):
        batch_engagement(posts, **option)
