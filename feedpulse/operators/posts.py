"""Performance metrics for individual posts, keyed by ``team`` and ``post_id``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    first,
    lag,
    lead,
    length,
    lit,
    struct,
    try_divide,
)

from feedpulse.functions.rates import (
    has_valid_followers,
    has_valid_counts,
    interactions,
    post_engagement_rate,
)
from feedpulse.functions.times import HOUR, MICROS, MINUTE, floor_time, micros_between
from feedpulse.operators.engagement import filter_by_team
from feedpulse.operators.lookup import skew_aware_join
from feedpulse.operators.quantiles import medians
from feedpulse.operators.ranking import top_n_per_key, with_rank
from feedpulse.operators.skew import has_hot_key
from feedpulse.workspace import materialize

POST_KEY = ["team", "post_id"]


def filter_identified_posts(posts: DataFrame) -> DataFrame:
    """Keep observations with a non-null ``team`` and ``post_id``."""
    return filter_by_team(posts).filter(col("post_id").isNotNull())


def filter_valid_rate_inputs(posts: DataFrame) -> DataFrame:
    """Keep observations with a team and the valid counts and followers needed for a per-post rate."""
    return filter_by_team(posts).filter(has_valid_counts() & has_valid_followers())


def audience_tier(followers: Column) -> Column:
    """Return the audience tier, defined as the number of digits in the follower count."""
    return length(followers.cast("string"))


def top_posts(posts: DataFrame, count: int = 10) -> DataFrame:
    """Return each account's top ``count`` posts by latest interactions, with their share of its total."""
    latest = (
        _readings(posts)
        .groupBy(*POST_KEY)
        .agg(F.max(struct("event_time", "interactions")).alias("latest"))
        .select(
            *POST_KEY,
            col("latest.event_time").alias("observed_at"),
            "latest.interactions",
        )
    )
    totals = latest.groupBy("team").agg(F.sum("interactions").alias("total"))
    top_ranked = top_n_per_key(
        latest, ["team"], [desc("interactions"), "post_id"], count, "place"
    )
    share = try_divide("interactions", "total").alias("share")
    return top_ranked.join(totals, "team").select(
        "team", "place", "post_id", "observed_at", "interactions", share
    )


def post_growth(posts: DataFrame) -> DataFrame:
    """Compute the interaction growth rate and decline count for posts observed at multiple timestamps.

    Readings for non-skewed posts need a single shuffle. Hot keys are detected by a counting pass
    over ``posts``, and their readings are pre-aggregated into one segment per minute.
    """
    readings = _readings(posts)
    is_hot = has_hot_key(readings, POST_KEY)
    regular_segments = _merge_segments(
        _segments_per_timestamp(readings.filter(~is_hot)), POST_KEY
    )
    hot_segments = _merge_segments(
        _segments_per_minute(readings.filter(is_hot)), POST_KEY
    )
    gain = col("closing") - col("opening")
    hours = micros_between("first_seen", "last_seen") / (HOUR * MICROS)
    return (
        regular_segments.unionByName(hot_segments)
        .filter(col("reading_count") > 1)
        .select(
            *POST_KEY,
            "reading_count",
            "first_seen",
            "last_seen",
            gain.alias("gain"),
            (gain / hours).alias("gain_per_hour"),
            "decline_count",
        )
    )


def viral_posts(
    posts: DataFrame, mad_threshold: float = 6.0, min_posts: int = 10
) -> DataFrame:
    """Return posts whose peak interactions are high outliers for their account.

    A peak must exceed the account's median by more than ``mad_threshold`` times the median
    absolute deviation (MAD).
    """
    peak = F.max("interactions").alias("interactions")
    peaks = materialize(_readings(posts).groupBy(*POST_KEY).agg(peak))
    team_medians = medians(peaks, ["team"], "interactions", "team_median")
    deviation = col("interactions") - col("team_median")
    team_medians = team_medians.filter(col("value_count") >= min_posts).drop(
        "value_count"
    )
    peaks_with_median = materialize(skew_aware_join(peaks, team_medians, "team"))
    abs_deviations = peaks_with_median.withColumn("distance", F.abs(deviation))
    team_mads = medians(abs_deviations, ["team"], "distance", "team_deviation")
    mad = col("team_deviation")
    return (
        skew_aware_join(
            peaks_with_median.filter(deviation > 0), team_mads.filter(mad > 0), "team"
        )
        .filter(deviation > mad_threshold * mad)
        .select(
            *POST_KEY,
            "interactions",
            "team_median",
            mad,
            (deviation / mad).alias("score"),
        )
    )


def follower_tier_benchmark(posts: DataFrame) -> DataFrame:
    """Rank accounts within their audience tier by median per-post engagement rate."""
    rates = filter_valid_rate_inputs(posts).select(
        "team", "followers", post_engagement_rate().alias("rate")
    )
    tiers = rates.groupBy("team").agg(audience_tier(F.max("followers")).alias("tier"))
    team_medians = medians(rates, ["team"], "rate", "typical_rate").drop("value_count")
    teams = materialize(tiers.join(team_medians, "team"))
    tier_medians = medians(teams, ["tier"], "typical_rate", "tier_median_rate")
    # Round so that floating-point error does not give equal rates different ranks.
    ranked = with_rank(teams, ["tier"], F.round("typical_rate", 9), "tier_rank")
    # Safe to broadcast: a 64-bit count has at most 19 digits, so there are at most 19 tiers.
    return ranked.join(broadcast(tier_medians), "tier").select(
        "team",
        "tier",
        "typical_rate",
        col("value_count").alias("tier_accounts"),
        "tier_median_rate",
        "tier_rank",
    )


def _readings(posts: DataFrame) -> DataFrame:
    valid_posts = filter_identified_posts(posts).filter(has_valid_counts())
    return valid_posts.select(
        *POST_KEY, "event_time", interactions().alias("interactions")
    )


def _segments_per_timestamp(readings: DataFrame) -> DataFrame:
    """Build a segment from the maximum reading per post and timestamp, reusing the per-post sort."""
    window = Window.partitionBy(*POST_KEY).orderBy("event_time", "interactions")
    is_superseded = lead("event_time").over(window).eqNullSafe(col("event_time"))
    return _to_segments(
        readings.withColumn("outdone", is_superseded).filter(~col("outdone"))
    )


def _segments_per_minute(readings: DataFrame) -> DataFrame:
    """Build one segment per post and minute. Duplicate readings are combined before any shuffle."""
    max_interactions = F.max("interactions").alias("interactions")
    segments = _to_segments(
        readings.groupBy(*POST_KEY, "event_time").agg(max_interactions)
    )
    by_minute = segments.withColumn("minute", floor_time("first_seen", MINUTE))
    return _merge_segments(by_minute, [*POST_KEY, "minute"]).drop("minute")


def _to_segments(readings: DataFrame) -> DataFrame:
    event_time = col("event_time")
    value = col("interactions")
    return readings.select(
        *POST_KEY,
        lit(1).alias("reading_count"),
        event_time.alias("first_seen"),
        event_time.alias("last_seen"),
        value.alias("opening"),
        value.alias("closing"),
        lit(0).alias("decline_count"),
    )


def _merge_segments(segments: DataFrame, keys: list[str]) -> DataFrame:
    """Merge consecutive segments into one segment per key.

    Keeping the last row's running totals avoids building a hash table in addition to the sort.
    """
    window = Window.partitionBy(*keys).orderBy("first_seen")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flags = {
        "fell": col("opening") < lag("closing").over(window),
        "is_last": lead("first_seen").over(window).isNull(),
    }
    totals = {
        "reading_count": F.sum("reading_count").over(running_window),
        "first_seen": F.min("first_seen").over(running_window),
        "opening": first("opening").over(running_window),
        "decline_count": F.sum("decline_count").over(running_window)
        + count_if("fell").over(running_window),
    }
    return (
        segments.withColumns(flags).withColumns(totals).filter("is_last").drop(*flags)
    )
