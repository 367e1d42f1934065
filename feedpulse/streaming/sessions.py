"""Sessionize each account's posts by inactivity gap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from feedpulse.functions.rates import TOTALS
from feedpulse.functions.times import DAY, add_seconds, floor_time
from feedpulse.operators.engagement import filter_by_team
from feedpulse.operators.messages import decode_valid_posts
from feedpulse.operators.spans import explode_days, merge_spans
from feedpulse.schemas import RATE_INPUT_COLUMNS
from feedpulse.sources.sinks import RunConfig, start_foreach_batch
from feedpulse.sources.stored import NO_DAY, LoadId, StoredTable
from feedpulse.workspace import cached

SESSION_KEY = ["team", "first_seen"]


def start_sessions(
    messages: DataFrame, output: str, run: RunConfig, gap_seconds: int = 60
) -> StreamingQuery:
    """Maintain per-account sessions, split at gaps longer than ``gap_seconds``.

    Spark's built-in session windows shuffle each account to a single task and cannot update emitted
    results. This job merges each micro-batch with nearby stored sessions instead, so an arbitrarily
    late post can extend a session or merge two sessions.
    """
    posts = filter_by_team(decode_valid_posts(messages)).select(*RATE_INPUT_COLUMNS)
    # Partition by start day. Sessions longer than a day go to the NO_DAY partition.
    partition_time = when(
        col("last_seen") <= add_seconds("first_seen", DAY), col("first_seen")
    )
    table = StoredTable(
        messages.sparkSession, output, key=SESSION_KEY, day_of=partition_time
    )
    schema = _with_rate(_aggregate_time_buckets(posts, gap_seconds)).schema
    table.begin(run.name, schema, {"gap_seconds": gap_seconds})
    aggregations = dict.fromkeys(TOTALS.names, F.sum)

    def merge_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        with cached(_aggregate_time_buckets(batch_df, gap_seconds)) as buckets:
            candidates = _read_candidate_sessions(table, buckets, gap_seconds)
            spans = candidates.unionByName(buckets)
            merged = merge_spans(
                spans, ["team"], "first_seen", "last_seen", gap_seconds, aggregations
            )
            # Tombstone every candidate session; the merged rows reinsert those that still exist.
            tombstones = candidates.select(*SESSION_KEY, "last_seen")
            changes = merged.unionByName(tombstones, allowMissingColumns=True)
            table.upsert(
                _with_rate(changes), load_id, removed=col("post_count").isNull()
            )

    return start_foreach_batch(posts, merge_batch, table, run)


def _aggregate_time_buckets(posts: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate posts by account and ``gap_seconds`` bucket. A bucket never spans two sessions."""
    return (
        posts.groupBy("team", floor_time("event_time", gap_seconds).alias("cell"))
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            *TOTALS.of_posts(),
        )
        .drop("cell")
    )


def _read_candidate_sessions(
    table: StoredTable, buckets: DataFrame, gap_seconds: int
) -> DataFrame:
    """Read sessions that share an account and day with a bucket padded by ``gap_seconds``."""
    padded_bounds = add_seconds("first_seen", -gap_seconds), add_seconds(
        "last_seen", gap_seconds
    )
    active_days = buckets.select(
        "team", explode_days(*padded_bounds).alias("day")
    ).distinct()
    days = {day for (day,) in active_days.select("day").distinct().collect()}
    return (
        table.read({NO_DAY, *days, *(day - 1 for day in days)})
        .withColumn("day", explode_days("first_seen", "last_seen"))
        .join(active_days, ["team", "day"], "left_semi")
        .select(*buckets.columns)
        .distinct()
    )


def _with_rate(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("engagement_rate", TOTALS.stream_rate())
