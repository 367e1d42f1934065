"""Anomaly detection for accounts that may have bought followers or likes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    concat_ws,
    count,
    exp,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    when,
)

from feedpulse.functions.rates import interactions, is_saturated
from feedpulse.functions.times import DAY, MICROS, MINUTE, floor_time, micros_between
from feedpulse.operators.followers import follower_readings
from feedpulse.operators.ordered import (
    preceding_max,
    preceding_value,
    with_preceding_aggregates,
)
from feedpulse.operators.posts import audience_tier, filter_valid_rate_inputs
from feedpulse.workspace import materialize

# Signals are normalized by these thresholds so that 1 or more is suspicious: the percentage of
# follower growth in a day, and the robust z-score of a ratio relative to the account's peers.
JUMP_PERCENT = 10.0
OUTLIER_Z_SCORE = 3.0

# Minimum number of accounts in a tier for a meaningful peer baseline.
MIN_PEERS = 5

# Lower bound on the spread, so tiny differences among near-identical peers are not outliers.
MIN_LOG_SPREAD = 0.1

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_QUARTILES = [0.25, 0.5, 0.75]


def suspicious_engagement(posts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute a ``suspicion_score`` from 0 to 1 per account, with its metrics and ``reasons``.

    Bought followers appear as ``follower_jump`` or ``idle_audience``; bought likes as
    ``inflated_engagement`` or ``likes_without_comments``. Positive signals are combined as a sum of
    squares, and a single signal at its threshold gives a score of 0.5. The score ranks accounts for
    review; it is not a probability. The empty team code is flagged as ``pooled`` because it
    aggregates misattributed rows from many accounts and therefore tends to look suspicious.
    """
    engagement_z = col("engagement_z")
    likes_per_comment_z = col("likes_per_comment_z")
    signals = {
        "follower_jump": col("max_daily_jump_pct") / JUMP_PERCENT,
        "idle_audience": -engagement_z / OUTLIER_Z_SCORE,
        "inflated_engagement": engagement_z / OUTLIER_Z_SCORE,
        "likes_without_comments": likes_per_comment_z / OUTLIER_Z_SCORE,
    }
    sum_of_squares = sum(greatest(signal, lit(0.0)) ** 2 for signal in signals.values())
    reasons = concat_ws(
        ",", *(when(signal >= 1, name) for name, signal in signals.items())
    )
    accounts = _compare_ratios_to_peers(posts).join(
        _max_follower_jumps(profiles), "team", "full"
    )
    score = sum_of_squares / (1 + sum_of_squares)
    is_pooled = col("team") == ""
    return accounts.withColumns(
        {"suspicion_score": score, "reasons": reasons, "pooled": is_pooled}
    )


def _max_follower_jumps(profiles: DataFrame) -> DataFrame:
    """Return each account's maximum daily follower growth percentage between consecutive visits.

    Growth is measured from the running maximum, so recovering from a dip does not count.
    """
    time_bucket = floor_time("fetched_at", MINUTE)
    aggregates = {
        "last_visit": preceding_value("fetched_at"),
        "peak": preceding_max("followers"),
    }
    visits = with_preceding_aggregates(
        follower_readings(profiles), ["team"], ["fetched_at"], time_bucket, **aggregates
    )
    growth_pct = 100 * (col("followers") / col("peak") - 1)
    elapsed_days = micros_between("last_visit", "fetched_at") / (DAY * MICROS)
    daily_growth_pct = growth_pct / greatest(elapsed_days, lit(1.0))
    return visits.groupBy("team").agg(
        F.max(daily_growth_pct).alias("max_daily_jump_pct")
    )


def _compare_ratios_to_peers(posts: DataFrame) -> DataFrame:
    """Compute each account's geometric mean ratios and their robust z-scores within its tier."""
    log_ratios = {
        "engagement": log1p(interactions()) - log("followers"),
        "likes_per_comment": log1p("likes") - log1p("comments"),
    }
    accounts = materialize(
        filter_valid_rate_inputs(posts)
        .filter(~is_saturated())
        .groupBy("team")
        .agg(
            audience_tier(F.max("followers")).alias("tier"),
            count("*").alias("post_count"),
            *(avg(ratio).alias(name) for name, ratio in log_ratios.items()),
        )
    )
    tier_stats = accounts.groupBy("tier").agg(
        count("*").alias("peers"),
        *(
            percentile_approx(name, _QUARTILES).alias(f"{name}_quartiles")
            for name in log_ratios
        ),
    )

    def robust_z_score(name: str) -> Column:
        q1, median, q3 = (col(f"{name}_quartiles")[i] for i in range(3))
        spread = greatest((q3 - q1) / _NORMAL_IQR, lit(MIN_LOG_SPREAD))
        has_enough_peers = col("peers") >= MIN_PEERS
        return when(has_enough_peers, (col(name) - median) / spread).alias(f"{name}_z")

    # Safe to broadcast: a 64-bit count has at most 19 digits, so there are at most 19 tiers.
    return accounts.join(broadcast(tier_stats), "tier").select(
        "team",
        "tier",
        "post_count",
        (100 * exp("engagement")).alias("typical_rate"),
        exp("likes_per_comment").alias("likes_per_comment"),
        *map(robust_z_score, log_ratios),
    )
