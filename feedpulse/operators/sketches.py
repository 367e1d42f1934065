"""Approximate distinct counts and quantiles from bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from feedpulse.functions.times import utc_day
from feedpulse.operators.engagement import filter_by_team
from feedpulse.operators.posts import POST_KEY, filter_identified_posts

# 2 ** 14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
SKETCH_PRECISION = 14

# The quantile rank error is at most 1 / QUANTILE_ACCURACY of a day's window count.
QUANTILE_ACCURACY = 5_000

CHART_PERCENTS = (10, 50, 90, 95, 99)


def post_summaries(posts: DataFrame) -> DataFrame:
    """Compute the observation count and a HyperLogLog sketch of post keys per account and day."""
    sketch = hll_sketch_agg(xxhash64(*POST_KEY), SKETCH_PRECISION)
    grouped = filter_identified_posts(posts).groupBy(
        "team", utc_day("event_time").alias("day")
    )
    return grouped.agg(count("*").alias("observation_count"), sketch.alias("sketch"))


def distinct_posts(summaries: DataFrame) -> DataFrame:
    """Estimate distinct post counts per account and day, per account, per day and overall."""
    level = array(*map(lit, ("team_day", "team", "day", "all")))[grouping_id()]
    merged = summaries.groupingSets([["team"], ["day"], []], "team", "day").agg(
        level.alias("level"),
        F.sum("observation_count").alias("observation_count"),
        hll_union_agg("sketch").alias("sketch"),
    )
    all_levels = summaries.withColumn("level", lit("team_day")).unionByName(merged)
    estimate = hll_sketch_estimate("sketch").alias("distinct_posts")
    return all_levels.select("level", "team", "day", "observation_count", estimate)


def rate_quantiles(
    snapshot: DataFrame, percents: Sequence[int] = CHART_PERCENTS
) -> DataFrame:
    """Compute approximate daily percentiles of window rates across all accounts."""
    probabilities = [percent / 100 for percent in percents]
    return (
        filter_by_team(snapshot)
        .filter(col("engagement_rate").isNotNull())
        .groupBy(utc_day("window_start").alias("day"))
        .agg(
            count("*").alias("window_count"),
            percentile_approx(
                "engagement_rate", probabilities, QUANTILE_ACCURACY
            ).alias("rate"),
        )
        .withColumn("percent", lit(list(percents)))
        .select("day", "window_count", inline(arrays_zip("percent", "rate")))
        .select("day", "percent", "window_count", "rate")
    )
