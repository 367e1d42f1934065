"""Ingest the message stream into a typed archive partitioned by day."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, when
from pyspark.sql.streaming import StreamingQuery

from feedpulse.functions.columns import sum_or_zero
from feedpulse.functions.times import utc_day
from feedpulse.operators.messages import decode_posts, with_event_time
from feedpulse.schemas import MESSAGE_KEY, TIMED_POST_COLUMNS
from feedpulse.sources.sinks import RunConfig, append_stream
from feedpulse.sources.stored import StoredTable


def start_ingest(messages: DataFrame, output: str, run: RunConfig) -> StreamingQuery:
    """Write each message exactly once as a typed post, partitioned by UTC day.

    Messages without a valid timestamp go to the ``rejected=true`` partition with their raw payload.
    Valid and rejected rows are committed atomically, so the partitions stay consistent.
    """
    is_rejected = col("event_time").isNull()
    posts = with_event_time(decode_posts(messages)).select(
        *MESSAGE_KEY,
        *TIMED_POST_COLUMNS,
        when(is_rejected, col("value")).alias("value"),
        is_rejected.alias("rejected"),
        utc_day("event_time").alias("day"),
    )
    table = StoredTable(messages.sparkSession, output, partition_by=["rejected", "day"])
    return append_stream(posts, table, run)


def ingest_summary(ingested_posts: DataFrame) -> DataFrame:
    """Summarize the typed archive by day. Rejected rows are grouped under a null day."""
    return ingested_posts.groupBy("day").agg(
        count("*").alias("row_count"),
        count_distinct("team").alias("team_count"),
        sum_or_zero("likes").alias("likes_total"),
        sum_or_zero("comments").alias("comments_total"),
    )
