"""Validate operators that split a key's rows across tasks against pure Python references."""

import random
import statistics
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

from feedpulse.catalog import JOBS
from feedpulse.functions.columns import repeat_rows
from feedpulse.operators import lookup, ordered, quantiles, ranking, skew
from feedpulse.operators.clipping import clipped_baseline
from feedpulse.operators.links import connected_components
from feedpulse.operators.posts import post_growth
from feedpulse.operators.series import smoothed_engagement
from feedpulse.operators.spans import merge_spans
from feedpulse.schemas import POST
from tests.support import (
    assert_same_rows,
    at,
    get_reference_sql,
    create_df,
    post,
    run_sql,
    create_timed_posts_df,
)

SECONDS_PER_DAY = 86400


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_running_aggregates_are_independent_of_block_size(spark, block_size):
    rng = random.Random(2)
    rows = [
        (rng.choice("aaab"), step, rng.choice([None, rng.randrange(-50, 50)]))
        for step in range(-100, 100)
    ]
    history_by_key, expected = defaultdict(list), []
    for key, step, value in rows:
        preceding = history_by_key[key]
        expected.append(
            (
                key,
                step,
                value,
                sum(preceding),
                max(preceding, default=None),
                preceding[-1] if preceding else None,
            ),
        )
        if value is not None:
            preceding.append(value)

    result = ordered.with_preceding_aggregates(
        create_df(spark, rows, "key string, step int, value int"),
        ["key"],
        ["step"],
        floor(col("step") / block_size),
        total=ordered.preceding_sum("value"),
        peak=ordered.preceding_max("value"),
        last=ordered.preceding_value("value"),
    )
    assert_same_rows(result, expected)


@pytest.mark.parametrize("hot_key", [-1, None])
def test_flags_all_hot_key_rows_with_few_false_positives(spark, hot_key):
    key = when(col("id") % 3 == 0, hot_key).otherwise(col("id"))
    df = spark.range(30_000).select(key.alias("key"))
    is_hot = skew.has_hot_key(df, ["key"])
    flagged_counts = dict(df.filter(is_hot).groupBy("key").count().collect())
    assert flagged_counts.pop(hot_key) == 10_000 and len(flagged_counts) < 400
    assert df.filter(~is_hot).count() == 20_000 - len(flagged_counts)


@pytest.mark.parametrize(
    "ordinary_rows", [0, 8, 1000], ids=["all hot", "one hot", "none hot"]
)
def test_growth_is_independent_of_hot_posts(spark, monkeypatch, ordinary_rows):
    monkeypatch.setattr(skew, "HOT_SHARE", 0)
    monkeypatch.setattr(skew, "ALWAYS_ORDINARY_ROWS", ordinary_rows)
    observations = [
        (0, 5),
        (0, 10),
        (0, 10),
        (30, 8),
        (59, 20),
        (60, 19),
        (60, 3),
        (90, 19),
        (1800, 40),
    ]
    max_int = 2**31 - 1
    posts = [post(time, likes) for time, likes in observations]
    posts += [
        post(0, max_int, max_int, team=""),
        post(3600, 0, team=""),
        post(3600, 0, team=""),
    ]
    posts += [post(5, 1, post_id="seen once"), post(5, 2, post_id="seen once")]
    invalid_fields = [
        {"team": None},
        {"post_id": None},
        {"likes": None},
        {"comments": -1},
    ]
    posts += [
        post(time, **overrides) for overrides in invalid_fields for time in (10, 9000)
    ]
    posts += [post(None), post("soon")]
    assert_same_rows(
        post_growth(create_timed_posts_df(spark, posts[::-1])),
        [
            ("A", "p", 6, at(0), at(1800), 30, 60.0, 2),
            ("", "p", 2, at(0), at(3600), -2 * max_int, -2.0 * max_int, 1),
        ],
    )
    assert post_growth(create_timed_posts_df(spark, [])).isEmpty()


VALUES_BY_KEY = {
    "single": [4.0],
    "pair": [1.0, 1e12],
    "ties": [0.0] * 50 + [-0.0, 3.0],
    "crowded": [1e9 + step for step in range(200)],
    "signed": [(-1.7) ** step for step in range(61)],
}


@pytest.fixture(scope="module")
def values(spark):
    rows = [(key, value) for key, group in VALUES_BY_KEY.items() for value in group]
    return create_df(spark, rows, "key string, value double")


@pytest.mark.parametrize("max_sorted_rows", [1, 1000])
def test_medians_are_exact(values, monkeypatch, max_sorted_rows):
    monkeypatch.setattr(quantiles, "MAX_SORTED_ROWS", max_sorted_rows)
    monkeypatch.setattr(quantiles, "PARTS_PER_SPLIT", 6)
    with_nulls = values.unionByName(values.select("key"), allowMissingColumns=True)
    expected = [
        (key, len(group), statistics.median(group))
        for key, group in VALUES_BY_KEY.items()
    ]
    assert_same_rows(
        quantiles.medians(with_nulls, ["key"], "value", "median"), expected
    )


@pytest.mark.parametrize("hot_keys", [[], ["ties", "crowded"], list(VALUES_BY_KEY)])
def test_percentiles_are_independent_of_hot_keys(spark, values, hot_keys):
    nulls_df = create_df(
        spark, [(None, 1.0), ("pair", None), ("no value", None)], values.schema
    )
    percents = (1, 50, 99, 100)
    positions = {
        f"p{percent}": quantiles.percentile_position(percent) for percent in percents
    }
    result = quantiles.order_statistics(
        values.union(nulls_df),
        ["key"],
        "value",
        is_hot=col("key").isin(hot_keys),
        **positions,
    )
    expected = [
        (
            key,
            len(group),
            *(sorted(group)[(len(group) * p - 1) // 100] for p in percents),
        )
        for key, group in VALUES_BY_KEY.items()
    ]
    assert_same_rows(result, expected)


def test_tied_values_share_a_rank(values):
    expected = [
        (key, value, 1 + sum(other > value for other in group))
        for key, group in VALUES_BY_KEY.items()
        for value in group
    ]
    assert_same_rows(ranking.with_rank(values, ["key"], col("value"), "rank"), expected)


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_n_below_and_above_pushdown_threshold(spark, limit):
    steps = sorted([*range(1500), *range(0, 1500, 2)])
    df = create_df(
        spark, [("hot", step) for step in steps] + [("cold", 9)], "key string, step int"
    )
    expected = [
        ("hot", step, row_number) for row_number, step in enumerate(steps[:limit], 1)
    ]
    result = ranking.top_n_per_key(df, ["key"], ["step"], limit, "place")
    assert_same_rows(result, [*expected, ("cold", 9, 1)])


@pytest.mark.parametrize("gap", [0, 3600, 2 * SECONDS_PER_DAY])
def test_spans_merge_across_day_boundaries(spark, gap):
    rng = random.Random(3)
    starts = [3600 * rng.randrange(-500, 1000) for _ in range(150)]
    spans = sorted(
        (start, start + 3600 * rng.choice([0, 1, 1, 2, 3, 60])) for start in starts
    )
    merged = []
    for start, end in spans:
        if merged and start <= merged[-1][1] + gap:
            prev_start, prev_end, count = merged.pop()
            merged.append((prev_start, max(prev_end, end), count + 1))
        else:
            merged.append((start, end, 1))

    rows = [("A", at(start), at(end), 1) for start, end in spans]
    spans_df = create_df(
        spark, rows, "team string, start timestamp, end timestamp, spans int"
    )
    assert_same_rows(
        merge_spans(spans_df, ["team"], "start", "end", gap, {"spans": F.sum}),
        [("A", at(start), at(end), count) for start, end, count in merged],
    )


@pytest.mark.parametrize("weight", [0.3, 0.001, 0.999])
def test_exponential_smoothing_matches_recurrence_on_dense_and_sparse_data(
    spark, weight
):
    rng = random.Random(4)
    starts = [15 * step for step in range(3000)] + [
        2 * SECONDS_PER_DAY * step for step in range(1, 2500)
    ]
    likes = [
        rng.choices([rng.randrange(1, 100), 2**31 - 1], [500, 1])[0] for _ in starts
    ]
    ewma, expected = None, []
    for start, count in zip(starts, likes):
        prev_ewma, rate = ewma, count / 10
        ewma = rate if prev_ewma is None else weight * rate + (1 - weight) * prev_ewma
        expected.append(("A", at(start), rate, prev_ewma, ewma))
    posts = create_timed_posts_df(spark, map(post, starts, likes))
    assert_same_rows(smoothed_engagement(posts, weight), expected)


def clip(values: list[int]) -> tuple:
    remaining, passes = values, 0
    while True:
        mean = Fraction(sum(remaining), len(remaining))
        variance = sum((value - mean) ** 2 for value in remaining) / len(remaining)
        inliers = [
            value
            for value in remaining
            if (value - mean) ** 2 <= Fraction(49, 4) * variance
        ]
        if inliers == remaining:
            return (
                len(remaining),
                len(values) - len(remaining),
                passes,
                float(mean),
                float(variance) ** 0.5,
            )
        remaining, passes = inliers, passes + 1


@pytest.mark.parametrize("values_per_end", [1, 2, 1000])
def test_clipping_is_independent_of_collected_tail_size(spark, values_per_end):
    likes_by_team = {
        "single": [7],
        "equal": [2**31 - 1] * 5,
        "on the limit": [2_000_000_000] * 49 + [2_000_000_003] * 4,
        "past the limit": [0] * 50 + [3] * 4,
        "both tails": [0, 900, *range(1000, 1040), 2000, 10**5, 2**31 - 1],
    }
    posts = create_df(
        spark,
        [
            post(0, value, team=team)
            for team in likes_by_team
            for value in likes_by_team[team]
        ],
        POST,
    )
    assert_same_rows(
        clipped_baseline(posts, values_per_end=values_per_end),
        [(team, *clip(values)) for team, values in likes_by_team.items()],
    )


def test_connected_components_on_long_chains_and_star_graphs(spark):
    shuffled = random.Random(5).sample(range(1000, 1300), 300)
    edges = [
        *zip(range(299), range(1, 300)),
        *zip(shuffled, shuffled[1:]),
        *((2300, leaf) for leaf in range(2000, 2300)),
        (5000, 5000),
        (1, 0),
    ]
    components = [range(300), range(1000, 1300), range(2000, 2301)]
    assert_same_rows(
        connected_components(create_df(spark, edges, "one int, other int")),
        [(node, component[0]) for component in components for node in component[1:]],
    )


def test_repeat_rows_handles_counts_above_chunk_size(spark):
    df = create_df(spark, [("a", 1), ("b", 3), ("c", 7)], "key string, copies long")
    assert_same_rows(repeat_rows(df, "copies", chunk=3), zip("abbbccccccc"))


def test_account_posts_match_reference_above_filter_key_limit(
    spark, awkward_dir, monkeypatch
):
    job = "account_posts"
    monkeypatch.setattr(lookup, "MAX_FILTER_KEYS", 1)
    assert_same_rows(
        JOBS[job](spark, awkward_dir), run_sql(awkward_dir, get_reference_sql(job))
    )
