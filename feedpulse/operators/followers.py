"""Follower count history derived from the collector's profile scrapes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    max_by,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from feedpulse.functions.columns import repeat_rows
from feedpulse.functions.rates import has_valid_followers
from feedpulse.functions.times import MINUTE, floor_time
from feedpulse.operators.engagement import filter_by_team
from feedpulse.operators.ordered import preceding_value, with_preceding_aggregates
from feedpulse.operators.spans import merge_spans
from feedpulse.schemas import POST_FACT_COLUMNS
from feedpulse.workspace import materialize


def follower_readings(profiles: DataFrame) -> DataFrame:
    """Deduplicate positive follower counts by account and fetch time, keeping the highest ``scrape_id``."""
    return (
        filter_by_team(profiles)
        .filter(has_valid_followers())
        .groupBy("team", "fetched_at")
        .agg(
            F.max("scrape_id").alias("scrape_id"),
            max_by("followers", "scrape_id").alias("followers"),
        )
    )


def follower_periods(readings: DataFrame) -> DataFrame:
    """Build each account's follower count history (SCD Type 2), without gaps or overlaps.

    A reading is valid until the next one. Consecutive readings with equal counts form one period.
    """
    with_sort_key = readings.withColumn("_age", -unix_micros("fetched_at"))
    block = -unix_seconds(floor_time("fetched_at", MINUTE))
    with_next = with_preceding_aggregates(
        with_sort_key, ["team"], ["_age"], block, next_at=preceding_value("fetched_at")
    )
    spans = with_next.select(
        "team",
        "followers",
        col("fetched_at").alias("valid_from"),
        coalesce("next_at", "fetched_at").alias("valid_to"),
        lit(1).alias("reading_count"),
        col("next_at").isNull().alias("is_current"),
    )
    aggregates = {"reading_count": F.sum, "is_current": F.max}
    return merge_spans(
        spans, ["team", "followers"], "valid_from", "valid_to", 0, aggregates
    ).select(
        "team",
        "valid_from",
        when(~col("is_current"), col("valid_to")).alias("valid_to"),
        "followers",
        *aggregates,
    )


def fill_followers(posts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Fill null or non-positive follower counts with the account's latest reading as of event time.

    Only the affected posts are shuffled, and exact duplicates only once. Their distinct event times
    are unioned with the readings into one timeline per account, which is then forward-filled.
    """
    valid_posts = posts.filter(has_valid_followers()).select(
        *POST_FACT_COLUMNS, "followers", lit("post").alias("followers_source")
    )
    posts_to_fill = posts.filter(isnull("followers") | ~has_valid_followers())
    posts_to_fill = materialize(
        posts_to_fill.groupBy(*POST_FACT_COLUMNS).agg(count("*").alias("copies"))
    )
    as_of_readings = _readings_as_of(
        posts_to_fill.select("team", "event_time"), profiles
    )
    filled_posts = repeat_rows(
        posts_to_fill.join(as_of_readings, ["team", "event_time"], "left"), "copies"
    ).select(
        *POST_FACT_COLUMNS,
        "reading.followers",
        when(isnull("reading"), "none").otherwise("profile").alias("followers_source"),
        col("reading.fetched_at").alias("reading_at"),
    )
    return valid_posts.unionByName(filled_posts, allowMissingColumns=True)


def _readings_as_of(event_times: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the latest valid ``reading`` at or before each distinct ``(team, event_time)``."""
    readings = profiles.filter(has_valid_followers()).select(
        "team",
        col("fetched_at").alias("event_time"),
        struct("scrape_id", "followers", "fetched_at").alias("reading"),
    )
    timeline = materialize(
        filter_by_team(readings.unionByName(event_times, allowMissingColumns=True))
        .groupBy("team", "event_time")
        .agg(F.max("reading").alias("reading"))
    )
    block = floor_time("event_time", MINUTE)
    with_previous = with_preceding_aggregates(
        timeline, ["team"], ["event_time"], block, earlier=preceding_value("reading")
    )
    return with_previous.select(
        "team", "event_time", coalesce("reading", "earlier").alias("reading")
    )
