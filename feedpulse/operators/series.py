"""Per-account engagement time series for charts."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    explode,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    unix_seconds,
    when,
)

from feedpulse.functions.rates import TOTALS, Totals, has_valid_followers
from feedpulse.functions.times import (
    add_seconds,
    format_bound,
    day_number,
    floor_time,
    utc_day,
)
from feedpulse.operators.engagement import (
    WINDOW_BOUNDS,
    WINDOW_KEY,
    WINDOW_SECONDS,
    window_totals,
    windowed_engagement,
    filter_by_team,
)
from feedpulse.operators.ordered import (
    preceding_sum,
    preceding_value,
    with_preceding_aggregates,
)
from feedpulse.operators.ranking import top_n_per_key
from feedpulse.operators.spans import explode_days
from feedpulse.workspace import materialize

# In double precision, e ** 500 is well below overflow and e ** -746 underflows to exactly 0.
_SAFE_EXPONENT = 500
_UNDERFLOW_EXPONENT = 746


def account_series(snapshot: DataFrame, team: str | None = None) -> DataFrame:
    """Return windows with formatted bounds, numbered chronologically within each account.

    If ``team`` is given, return only its windows, sorted by time.
    """
    windows = materialize(
        filter_by_team(snapshot, team).select(*WINDOW_BOUNDS, "engagement_rate")
    )
    day = day_number("window_start")
    numbered = with_preceding_aggregates(
        windows, ["team"], ["window_start"], day, earlier=preceding_sum(lit(1))
    )
    series = numbered.select(
        "team",
        (col("earlier") + 1).alias("series_position"),
        format_bound("window_start").alias("window_start"),
        format_bound("window_end").alias("window_end"),
        "engagement_rate",
    )
    return series if team is None else series.orderBy("series_position")


def engagement_trend(posts: DataFrame, trailing_seconds: int = 300) -> DataFrame:
    """Compute the current, previous and trailing rates and cumulative interactions per window."""
    if trailing_seconds < WINDOW_SECONDS or trailing_seconds % WINDOW_SECONDS:
        raise ValueError(
            f"the trailing period must be a multiple of {WINDOW_SECONDS} seconds"
        )
    lookback_seconds = trailing_seconds - WINDOW_SECONDS
    trailing = Totals("trailing_")
    day_window = Window.partitionBy("team", "day").orderBy(unix_seconds("window_start"))

    # Trailing sums are partitioned by day, so replicate windows just before midnight to the next day.
    windows = (
        materialize(window_totals(filter_by_team(posts)))
        .withColumn(
            "day",
            explode_days("window_start", add_seconds("window_start", lookback_seconds)),
        )
        .withColumns(
            trailing.added_over(TOTALS, day_window.rangeBetween(-lookback_seconds, 0))
        )
        .filter(col("day") == day_number("window_start"))
        .withColumn("engagement_rate", TOTALS.stream_rate())
    )
    preceding_aggs = {
        "last": preceding_value(struct("engagement_rate")),
        "so_far": preceding_sum("interactions"),
    }
    return with_preceding_aggregates(
        windows, ["team"], ["window_start"], col("day"), **preceding_aggs
    ).select(
        *WINDOW_KEY,
        "engagement_rate",
        col("last.engagement_rate").alias("previous_rate"),
        trailing.stream_rate().alias("trailing_rate"),
        (col("so_far") + coalesce("interactions", lit(0))).alias(
            "running_interactions"
        ),
    )


def smoothed_engagement(posts: DataFrame, weight: float = 0.3) -> DataFrame:
    """Apply exponential smoothing to each account's positive window rates over its full history.

    The recurrence is linear, so a block of windows maps its initial level to
    ``decay * level + offset`` (the ``kept`` and ``gained`` columns). The coefficients are computed
    per block in parallel, then composed per account to obtain each block's initial level.
    """
    if not 0 < weight < 1:
        raise ValueError(f"the weight must lie between 0 and 1, not {weight}")
    decay_rate = -math.log1p(-weight)
    block_seconds = WINDOW_SECONDS * min(int(_SAFE_EXPONENT / decay_rate), 10_000)
    rate = col("engagement_rate")
    decay = col("kept")
    block_window = Window.partitionBy("team", "block").orderBy("window_start")

    rates = (
        windowed_engagement(filter_by_team(posts))
        .filter(rate > 0)
        .select(*WINDOW_KEY, rate)
    )
    coefficients = (
        materialize(rates)
        .withColumn("block", floor_time("window_start", block_seconds))
        .withColumn("kept", F.pow(lit(1 - weight), row_number().over(block_window)))
        .withColumn("gained", decay * F.sum(weight * rate / decay).over(block_window))
    )
    blocks = coefficients.groupBy("team", "block").agg(
        min_by(rate, "window_start").alias("first_rate"),
        F.min(decay).alias("kept"),
        max_by("gained", "window_start").alias("gained"),
    )
    initial_levels = _compute_initial_levels(
        blocks, memory=_UNDERFLOW_EXPONENT / decay_rate
    )

    level = decay * coalesce("level_before", "first_rate") + col("gained")
    expected_rate = coalesce(lag(level).over(block_window), "level_before")
    smoothed_rate = when(col("expected_rate").isNull(), rate).otherwise(level)
    return (
        coefficients.join(initial_levels, ["team", "block"])
        .withColumn("expected_rate", expected_rate)
        .select(
            *WINDOW_KEY, rate, "expected_rate", smoothed_rate.alias("smoothed_rate")
        )
    )


def _compute_initial_levels(blocks: DataFrame, memory: float) -> DataFrame:
    """Compute the smoothed level before each block, or null for an account's first block.

    This is a prefix scan whose lookback doubles on each pass. Beyond ``memory`` preceding blocks,
    the decay factor underflows to exactly 0, so further passes would not change the result.
    """
    team_window = Window.partitionBy("team").orderBy("block")
    decay, offset = col("kept"), col("gained")
    initial_level = when(
        row_number().over(team_window) == 1, col("first_rate")
    ).otherwise(0.0)
    composed = blocks.withColumn("gained", decay * initial_level + offset)
    for step in range(math.ceil(math.log2(memory))):
        stride = 2**step
        composed = composed.withColumns(
            {
                "kept": decay * lag(decay, stride, 0.0).over(team_window),
                "gained": decay * lag(offset, stride, 0.0).over(team_window) + offset,
            }
        )
    level_before = lag(offset).over(team_window).alias("level_before")
    return composed.select("team", "block", "first_rate", level_before)


def daily_account_series(posts: DataFrame) -> DataFrame:
    """Return one row per day from each account's first to last post, forward-filling followers."""
    latest_followers = F.max(
        when(has_valid_followers(), struct("event_time", "followers"))
    )["followers"]
    active_days = (
        filter_by_team(posts)
        .groupBy("team", utc_day("event_time").alias("active_day"))
        .agg(*TOTALS.of_posts(), latest_followers.alias("closing"))
    )
    team_window = Window.partitionBy("team").orderBy("active_day")
    followers = col("closing_followers")
    fill_end_date = coalesce(
        date_sub(lead("active_day").over(team_window), 1), "active_day"
    )
    is_active = col("day") == col("active_day")
    follower_change = when(is_active, col("change")).when(followers.isNotNull(), 0)
    return (
        active_days.withColumn(
            "closing_followers", last("closing", ignorenulls=True).over(team_window)
        )
        .withColumn("change", followers - lag(followers).over(team_window))
        .withColumn("quiet_until", fill_end_date)
        .withColumn("day", explode(sequence("active_day", "quiet_until")))
        .select(
            "team",
            "day",
            when(is_active, col("post_count")).otherwise(0).alias("post_count"),
            when(is_active, TOTALS.stream_rate()).alias("engagement_rate"),
            followers,
            follower_change.alias("follower_change"),
        )
    )


def daily_leaderboard(
    posts: DataFrame, accounts: DataFrame, size: int = 10
) -> DataFrame:
    """Return each day's top ``size`` registered accounts by rate, with their previous-day rank.

    To avoid sorting a full day, the previous rank is the count of accounts ranked at or above it.
    """
    rates = materialize(
        filter_by_team(posts)
        .groupBy("team", utc_day("event_time").alias("day"))
        .agg(*TOTALS.of_posts())
        .select("team", "day", TOTALS.stream_rate().alias("engagement_rate"))
        .dropna()
        .join(accounts.select("team", "name"), "team")
    )
    rate = col("engagement_rate")
    top_accounts = top_n_per_key(rates, ["day"], [rate.desc(), "team"], size, "place")

    previous_day_rates = rates.select(
        date_add("day", 1).alias("day"), "team", rate.alias("old_rate")
    )
    peer_rates = previous_day_rates.toDF("day", "rival", "rival_rate")
    previous_rate = col("old_rate")
    peer_rate = col("rival_rate")
    # Safe to broadcast: there are at most ``size`` top accounts per calendar day.
    previous_ranks = (
        broadcast(previous_day_rates.join(top_accounts, ["day", "team"], "left_semi"))
        .join(peer_rates, "day")
        .filter(
            (peer_rate > previous_rate)
            | ((peer_rate == previous_rate) & (col("rival") <= col("team")))
        )
        .groupBy("day", "team")
        .agg(count("*").alias("previous_place"))
    )
    leaderboard = top_accounts.join(previous_ranks, ["day", "team"], "left")
    return leaderboard.select("day", "place", "team", "name", rate, "previous_place")
