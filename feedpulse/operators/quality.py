"""Data quality checks for issues in messages and archived posts that would distort engagement rates."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from feedpulse.functions.columns import sum_or_zero
from feedpulse.functions.rates import has_valid_followers, has_valid_counts
from feedpulse.operators.accounts import with_registered
from feedpulse.operators.messages import decode_posts, with_event_time
from feedpulse.schemas import MESSAGE_KEY, POST, TIMED_POST_COLUMNS


def validate_messages(messages: DataFrame, accounts: DataFrame) -> DataFrame:
    """Decode and validate each message, adding an ``accepted`` flag.

    A rejected message records its first failed check in ``reason`` and keeps its raw payload.
    """
    reason = (
        when(~col("is_object"), "not_json")
        .when(col("event_time").isNull(), "bad_time")
        .when(~col("registered"), "unknown_team")
        .when(_fails_check(has_valid_counts()), "bad_counts")
        .when(_fails_check(has_valid_followers()), "bad_followers")
    )
    posts = with_registered(with_event_time(decode_posts(messages)), accounts)
    is_accepted = col("reason").isNull()
    return posts.withColumn("reason", reason).select(
        *MESSAGE_KEY,
        "received_at",
        *TIMED_POST_COLUMNS,
        "reason",
        when(~is_accepted, col("value")).alias("value"),
        is_accepted.alias("accepted"),
    )


def archive_quality(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count the archived rows that fail each data quality check, per team.

    ``conflicts`` counts the ``(post_id, event_time)`` pairs recorded with inconsistent counts.
    """
    likes = col("likes")
    comments = col("comments")
    row_count = col("count")
    violations = {
        "bad_times": col("event_time").isNull(),
        "missing_counts": likes.isNull() | comments.isNull(),
        "negative_counts": (likes < 0) | (comments < 0),
        "bad_followers": _fails_check(has_valid_followers()),
    }
    has_key = col("post_id").isNotNull() & col("event_time").isNotNull()
    has_conflict = reduce(
        or_, map(_has_multiple_values, ("likes", "comments", "followers"))
    )
    observation_stats = (
        with_event_time(posts.groupBy(*POST.names).count())
        .groupBy("team", "post_id", "event_time")
        .agg(
            F.sum(row_count).alias("row_count"),
            *(
                sum_or_zero(when(condition, row_count)).alias(name)
                for name, condition in violations.items()
            ),
            F.sum(row_count - 1).alias("repeated_rows"),
            (has_key & has_conflict).cast("int").alias("conflicts"),
        )
    )
    metric_cols = ["row_count", *violations, "repeated_rows", "conflicts"]
    team_stats = observation_stats.groupBy("team").agg(
        *(sum_or_zero(name).alias(name) for name in metric_cols)
    )
    return with_registered(team_stats, accounts).select(
        "team", "registered", *metric_cols
    )


def _fails_check(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)


def _has_multiple_values(name: str) -> Column:
    """Return an aggregate that checks for multiple distinct values in a column, counting null as a value."""
    return (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)
