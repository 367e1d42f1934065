"""Streaming window aggregations that accept arbitrarily late posts.

State grows without bound; ``streaming.bounded`` limits it at the cost of dropping late posts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from feedpulse.functions.rates import TOTALS, Totals
from feedpulse.functions.times import add_seconds
from feedpulse.operators.engagement import (
    WINDOW_KEY,
    WINDOW_SECONDS,
    window_start,
    window_totals,
    windowed_engagement,
    with_rates,
)
from feedpulse.operators.messages import decode_valid_posts
from feedpulse.schemas import TIMED_POST_COLUMNS
from feedpulse.sources.sinks import RunConfig, start_foreach_batch, upsert_stream
from feedpulse.sources.snapshot import Snapshot, merge_with_stored_totals
from feedpulse.sources.stored import LoadId, StoredTable
from feedpulse.workspace import cached, materialize

# Interval at which a dashboard reloads the snapshot.
REFRESH_SECONDS = 2


def start_engagement(
    messages: DataFrame, output: str, run: RunConfig, seconds: int = WINDOW_SECONDS
) -> StreamingQuery:
    """Start the consumer that maintains the engagement snapshot at ``output``."""
    return Snapshot(messages.sparkSession, output).follow(
        decode_valid_posts(messages), run, seconds
    )


def start_sliding_engagement(
    messages: DataFrame,
    output: str,
    run: RunConfig,
    seconds: int = 60,
    step_seconds: int = WINDOW_SECONDS,
) -> StreamingQuery:
    """Maintain engagement rates over windows of length ``seconds``, sliding by ``step_seconds``."""
    window = F.window("event_time", f"{seconds} seconds", f"{step_seconds} seconds")
    totals = (
        decode_valid_posts(messages)
        .groupBy("team", window)
        .agg(*TOTALS.of_posts())
        .select("team", col("window.start").alias("window_start"), *TOTALS.names)
    )
    metadata = {"window_seconds": seconds, "step_seconds": step_seconds}
    return upsert_stream(
        with_rates(totals, seconds), window_table(messages, output), run, metadata
    )


def start_late_revisions(
    messages: DataFrame,
    output: str,
    run: RunConfig,
    refresh_seconds: int = REFRESH_SECONDS,
) -> StreamingQuery:
    """Track initial and final rates of windows revised by late posts after first being displayed."""
    start = window_start()
    initial_totals = Totals("shown_")
    is_on_time = col("received_at") <= add_seconds(
        start, WINDOW_SECONDS + refresh_seconds
    )
    revised_windows = (
        decode_valid_posts(messages)
        .groupBy("team", start)
        .agg(
            *TOTALS.of_posts(),
            *initial_totals.of_posts(is_on_time),
            F.max("received_at").alias("settled_at"),
        )
        .select(
            *WINDOW_KEY,
            (TOTALS["post_count"] - initial_totals["post_count"]).alias("late_posts"),
            TOTALS["post_count"].alias("final_posts"),
            initial_totals.stream_rate().alias("first_rate"),
            TOTALS.stream_rate().alias("final_rate"),
            "settled_at",
        )
        .filter(col("late_posts") > 0)
    )
    metadata = {"refresh_seconds": refresh_seconds}
    return upsert_stream(revised_windows, window_table(messages, output), run, metadata)


def start_deduplicated_engagement(
    messages: DataFrame, output: str, run: RunConfig
) -> StreamingQuery:
    """Maintain an engagement snapshot of posts deduplicated across the entire stream.

    Streaming ``dropDuplicates`` would shuffle every duplicate of a hot key to one task, whereas an
    aggregation combines them before the shuffle. A post is new if seen in only one micro-batch.
    """
    first_batch_time = F.min("batch_time")
    last_batch_time = F.max("batch_time")
    new_posts = (
        decode_valid_posts(messages)
        .withColumn("batch_time", current_timestamp())
        .groupBy(*TIMED_POST_COLUMNS)
        .agg((first_batch_time == last_batch_time).alias("is_new"))
        .filter("is_new")
    )
    table = window_table(messages, output)
    table.begin(run.name, windowed_engagement(new_posts).schema)

    def merge_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        # Caching alone is not enough: Spark recomputes a stateful batch that one plan reads twice.
        with cached(materialize(window_totals(batch_df))) as totals:
            table.upsert(with_rates(merge_with_stored_totals(table, totals)), load_id)

    return start_foreach_batch(new_posts, merge_batch, table, run)


def window_table(stream: DataFrame, path: str) -> StoredTable:
    """Return a day-partitioned table keyed by team and window, using the stream's SparkSession."""
    return StoredTable(stream.sparkSession, path, key=WINDOW_KEY, day_of="window_start")
