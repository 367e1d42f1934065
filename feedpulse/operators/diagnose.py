"""Diagnostics for stream and archive discrepancies. Both inputs are posts with an ``event_time``."""

from collections.abc import Sequence
from math import gcd, lcm

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    struct,
    unix_seconds,
    when,
)

from feedpulse.functions.errors import error_scores
from feedpulse.functions.rates import TOTALS, Totals
from feedpulse.functions.times import floor_time
from feedpulse.operators.engagement import (
    WINDOW_KEY,
    covering_windows,
    window_start,
    windowed_engagement,
    filter_by_team,
)
from feedpulse.operators.reconcile import is_valid_window, with_errors

SWEEP_SECONDS = (5, 15, 60, 300, 3600)


def window_coverage(streamed: DataFrame, archived: DataFrame) -> DataFrame:
    """Compare every window in the stream or archive, applying the live formula to both.

    Since the formula is the same, any status other than ``equal`` indicates a delivery error.
    """
    stream = Totals("stream_")
    archive = Totals("archive_")
    stream_windows, archive_windows = (
        filter_by_team(posts).groupBy("team", window_start()).agg(*totals.of_posts())
        for posts, totals in ((streamed, stream), (archived, archive))
    )
    status = (
        when(archive["post_count"].isNull(), "stream_only")
        .when(stream["post_count"].isNull(), "archive_only")
        .when(struct(*stream.names) == struct(*archive.names), "equal")
        .otherwise("different")
    )
    return stream_windows.join(archive_windows, WINDOW_KEY, "full").select(
        *WINDOW_KEY,
        coalesce(stream["post_count"], lit(0)).alias("stream_posts"),
        coalesce(archive["post_count"], lit(0)).alias("archive_posts"),
        stream.stream_rate().alias("stream_rate"),
        archive.stream_rate().alias("archive_rate"),
        status.alias("status"),
    )


def error_attribution(streamed: DataFrame, archived: DataFrame) -> DataFrame:
    """Break down each account's mean absolute error by stepping from the stream rate to the batch rate.

    ``delivery_error`` comes from replacing the messages with the archived posts, ``formula_error``
    from then applying batch null handling, and ``boundary_error`` from the batch window's extra second.
    """
    by_row = Totals("row_")
    by_column = Totals("column_")
    extended = Totals("extended_")
    in_live_window = col("window_start") == window_start()
    recomputed = (
        filter_by_team(archived)
        .withColumn("window_start", explode(covering_windows()))
        .groupBy(*WINDOW_KEY)
        .agg(
            *by_row.of_posts(in_live_window),
            *by_column.of_posts(in_live_window, "per_column"),
            *extended.of_posts(nulls="per_column"),
        )
        .select(
            *WINDOW_KEY,
            by_row.stream_rate().alias("as_archived"),
            by_column.batch_rate().alias("by_batch_rules"),
            extended.batch_rate().alias("with_extra_second"),
        )
    )

    def mean_absolute_error(left_col: str, right_col: str) -> Column:
        return avg(F.abs(col(left_col) - col(right_col)))

    return (
        windowed_engagement(filter_by_team(streamed))
        .filter(is_valid_window())
        .join(recomputed, WINDOW_KEY, "left")
        .fillna(0.0)
        .groupBy("team")
        .agg(
            count("*").alias("valid_windows"),
            mean_absolute_error("engagement_rate", "with_extra_second").alias("mae"),
            mean_absolute_error("engagement_rate", "as_archived").alias(
                "delivery_error"
            ),
            mean_absolute_error("as_archived", "by_batch_rules").alias("formula_error"),
            mean_absolute_error("by_batch_rules", "with_extra_second").alias(
                "boundary_error"
            ),
        )
    )


def window_length_sweep(
    streamed: DataFrame, archived: DataFrame, lengths: Sequence[int] = SWEEP_SECONDS
) -> DataFrame:
    """Compute each account's error metrics for several window lengths in one pass over each input.

    Posts are pre-aggregated into time buckets sized to the GCD of the lengths. The buckets are then
    repartitioned by periods sized to the LCM, so windows of any length need no further shuffle.
    """
    if not lengths or min(lengths) < 1:
        raise ValueError(f"window lengths must be positive, not {lengths}")
    bucket_seconds = gcd(*lengths)
    length = col("window_seconds")
    part = col("part")
    event_bucket = floor_time("event_time", bucket_seconds)
    stream_buckets = (
        filter_by_team(streamed)
        .groupBy("team", event_bucket.alias("cell"), lit("stream").alias("part"))
        .agg(*TOTALS.of_posts())
    )
    # Aggregate the second after each bucket separately, as it only counts when the bucket ends a window.
    archive_buckets = (
        filter_by_team(archived)
        .withColumn("cell", explode(covering_windows(bucket_seconds)))
        .withColumn(
            "part",
            when(col("cell") == event_bucket, "archive").otherwise("second_after"),
        )
        .groupBy("team", "cell", "part")
        .agg(*TOTALS.of_posts(nulls="per_column"))
    )
    ends_window = pmod(unix_seconds("cell") + bucket_seconds, length) == 0
    in_batch_window = (part == "archive") | ((part == "second_after") & ends_window)
    stream = Totals("stream_")
    batch = Totals("batch_")
    windows = (
        stream_buckets.unionByName(archive_buckets)
        .withColumn("period", floor_time("cell", lcm(*lengths)))
        .repartition("team", "period")
        .withColumn("window_seconds", explode(lit(sorted(set(lengths)))))
        .groupBy("team", "period", length, floor_time("cell", length))
        .agg(
            *stream.added_where(TOTALS, part == "stream"),
            *batch.added_where(TOTALS, in_batch_window),
        )
        .withColumn("engagement_rate", stream.stream_rate())
        .withColumn("batch_engagement_rate", batch.batch_rate())
    )
    return (
        with_errors(windows.filter(is_valid_window()))
        .groupBy(length, "team")
        .agg(*error_scores())
    )
