"""Engagement per account and window, computed with the live and batch formulas.

The formulas differ intentionally, and reconciliation measures the difference:

* A live window is ``[start, end)``. A post with a missing count adds no interactions, and the rate
  is null where it is undefined.
* A batch window also covers the second that begins at ``end``. Likes and comments are summed
  separately, and the rate is 0 unless the mean follower count is positive.

Input posts must have an ``event_time`` column.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    pmod,
    struct,
    unix_seconds,
    when,
)

from feedpulse.functions.rates import TOTALS, NullRule
from feedpulse.functions.times import (
    DAY,
    FIRST_MONDAY,
    HOUR,
    MINUTE,
    WEEK,
    add_seconds,
    floor_time,
)

WINDOW_SECONDS = 15
WINDOW_KEY = ["team", "window_start"]
WINDOW_BOUNDS = [*WINDOW_KEY, "window_end"]
MEASURES = ["interactions", "average_followers", "engagement_rate"]

Bounds = Literal["inclusive", "half_open"]

# Period length in seconds and alignment origin in epoch seconds for each reporting grain.
GRAINS = {
    "minute": (MINUTE, 0),
    "hour": (HOUR, 0),
    "day": (DAY, 0),
    "week": (WEEK, FIRST_MONDAY),
}


def filter_by_team(df: DataFrame, team: str | None = None) -> DataFrame:
    """Return the rows for ``team``, or all rows with a non-null team if it is omitted."""
    return df.filter(col("team").isNotNull() if team is None else col("team") == team)


def window_start(seconds: int = WINDOW_SECONDS) -> Column:
    """Return the start of the live window containing a post."""
    return floor_time("event_time", seconds).alias("window_start")


def covering_windows(seconds: int = WINDOW_SECONDS) -> Column:
    """Return the start times of the batch windows that cover a post.

    A post in the first second of its window also belongs to the previous window. Listing the
    windows per post replaces a range join of windows and posts with a simple aggregation.
    """
    start = floor_time("event_time", seconds)
    in_first_second = pmod(unix_seconds("event_time"), seconds) == 0
    return when(in_first_second, array(start, add_seconds(start, -seconds))).otherwise(
        array(start)
    )


def window_totals(posts: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Aggregate batch or streaming posts by team and live window. Null teams form their own group."""
    return posts.groupBy("team", window_start(seconds)).agg(*TOTALS.of_posts())


def with_rates(totals: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Add ``window_end``, ``average_followers`` and ``engagement_rate`` to window totals."""
    return totals.select(
        "*",
        add_seconds("window_start", seconds).alias("window_end"),
        TOTALS.mean_followers().alias("average_followers"),
        TOTALS.stream_rate().alias("engagement_rate"),
    )


def windowed_engagement(posts: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Return the engagement snapshot, with one row per team and non-empty live window."""
    return with_rates(window_totals(posts, seconds), seconds)


def batch_engagement(
    posts: DataFrame,
    seconds: int = WINDOW_SECONDS,
    bounds: Bounds = "inclusive",
    nulls: NullRule = "per_column",
) -> DataFrame:
    """Compute the batch engagement rate for each account and non-empty window.

    ``bounds="half_open"`` and ``nulls="per_row"`` each remove one difference from the live formula.
    """
    if bounds not in ("inclusive", "half_open"):
        raise ValueError(f"bounds must be 'inclusive' or 'half_open', not {bounds!r}")
    inclusive = bounds == "inclusive"
    start = explode(covering_windows(seconds)) if inclusive else window_start(seconds)
    windowed_posts = filter_by_team(posts).withColumn("window_start", start)
    return (
        windowed_posts.groupBy(*WINDOW_KEY)
        .agg(*TOTALS.of_posts(nulls=nulls))
        .select(
            *WINDOW_KEY,
            add_seconds("window_start", seconds).alias("window_end"),
            "post_count",
            "interactions",
            TOTALS.mean_followers().alias("average_followers"),
            TOTALS.batch_rate().alias("batch_engagement_rate"),
        )
    )


def engagement_rollup(posts: DataFrame) -> DataFrame:
    """Roll up minute totals into engagement per account by minute, hour, day and week."""
    periods = [
        struct(
            lit(grain).alias("grain"),
            floor_time("window_start", *period).alias("period_start"),
        )
        for grain, period in GRAINS.items()
    ]
    return (
        window_totals(filter_by_team(posts), MINUTE)
        .select("team", inline(array(*periods)), *TOTALS.names)
        .groupBy("grain", "team", "period_start")
        .agg(*TOTALS.added())
        .withColumn("average_followers", TOTALS.mean_followers())
        .withColumn("engagement_rate", TOTALS.stream_rate())
        .select("grain", "team", "period_start", "post_count", *MEASURES)
    )
