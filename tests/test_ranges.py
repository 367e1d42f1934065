import pytest

from feedpulse.operators.ranges import posts_in_range, range_engagement
from feedpulse.schemas import REPORT_RANGE
from tests.support import assert_same_rows, create_df, post, create_timed_posts_df

IN_RANGE_TIMESTAMPS = [
    "2024-03-01 00:00:00",
    "2024-02-29 06:00:00-18:00",
    "2024-03-01T23:59:59.999999",
    "2024-03-02T17:59:59.999999+18:00",
]
OUT_OF_RANGE_TIMESTAMPS = [
    "2024-02-29T23:59:59.999999",
    "2024-03-02T00:00:00",
    "2024-03-01T12:00:00+12:01",
]


def test_range_includes_last_second_and_applies_utc_offsets(spark):
    posts = create_timed_posts_df(
        spark, map(post, IN_RANGE_TIMESTAMPS + OUT_OF_RANGE_TIMESTAMPS)
    )
    in_range_df = posts_in_range(posts, "2024-03-01 00:00:00", "2024-03-01 23:59:59")
    assert_same_rows(in_range_df.select("timestamp"), zip(IN_RANGE_TIMESTAMPS))
    assert (
        posts_in_range(posts, "0001-01-01 00:00:00", "9999-12-31 23:59:59").count() == 7
    )


def test_rejects_invalid_date_bound(spark):
    with pytest.raises(ValueError):
        posts_in_range(
            create_timed_posts_df(spark, []),
            "2024-03-01 00:00:00",
            "2024-02-30 00:00:00",
        )


def test_short_range_keeps_precision_after_large_historical_totals(spark):
    history = [
        post(-second, 2**31 - 1, 2**31 - 1, 2**63 - 1) for second in range(1, 200)
    ]
    posts = create_timed_posts_df(spark, [*history, post(0.5, 1, None, 3), post(1)])
    requests = create_df(
        spark, [(1, "A", "2024-03-01 00:00:00", "2024-03-01 00:00:00")], REPORT_RANGE
    )
    assert_same_rows(
        range_engagement(requests, posts), [(1, "A", True, 1, 1, 3.0, 100 / 3)]
    )
