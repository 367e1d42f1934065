"""Streaming jobs. Each processes all available input and returns its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from feedpulse import workflows
from feedpulse.functions.times import timestamp_literal
from feedpulse.operators.engagement import (
    MEASURES,
    WINDOW_BOUNDS,
    WINDOW_KEY,
    WINDOW_SECONDS,
)
from feedpulse.plans.inputs import archived
from feedpulse.sources.backlog import HOURS_PER_BATCH, in_arrival_order
from feedpulse.sources.sinks import RunConfig, await_queries
from feedpulse.sources.snapshot import Snapshot
from feedpulse.sources.stored import StoredTable
from feedpulse.sources.tables import DataFolder
from feedpulse.sources.topics import FolderTopics
from feedpulse.streaming import (
    accounts,
    alerts,
    bounded,
    ingest,
    monitors,
    sessions,
    windows,
)
from feedpulse.workspace import output_folder


def stream_engagement(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Aggregate messages into a snapshot of engagement rates per account and window."""
    snapshot = _run_until_caught_up(
        spark, data_dir, store, windows.start_engagement, seconds=window_seconds
    )
    return snapshot.select(*WINDOW_BOUNDS, *MEASURES)


def replay_to_snapshot(
    spark: SparkSession, data_dir: str, store: str | None = None, run: str | None = None
) -> DataFrame:
    """Replay pending posts through the topics to the archive and the engagement snapshot."""
    data = DataFolder(spark, data_dir)
    store = output_folder(spark, store)
    source_path = data.location("original_posts")
    registry_path = data.location("accounts")
    workflows.replay_and_consume(spark, source_path, registry_path, store, run=run)
    return (
        StoredTable(spark, f"{store}/snapshot").read().select(*WINDOW_BOUNDS, *MEASURES)
    )


def stream_late_revisions(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return windows updated by late-arriving posts, with their initial and final rates."""
    return _run_until_caught_up(spark, data_dir, store, windows.start_late_revisions)


def stream_sliding_engagement(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute each account's engagement rate over a one-minute window sliding every 15 seconds."""
    rates = _run_until_caught_up(
        spark, data_dir, store, windows.start_sliding_engagement
    )
    return rates.select(*WINDOW_BOUNDS, "post_count", *MEASURES)


def stream_dedup_engagement(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Build the engagement snapshot after deduplicating redelivered and repeated posts."""
    snapshot = _run_until_caught_up(
        spark, data_dir, store, windows.start_deduplicated_engagement
    )
    return snapshot.select(*WINDOW_KEY, "post_count", *MEASURES)


def stream_closed_windows(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    hours: int = HOURS_PER_BATCH,
) -> DataFrame:
    """Append each finalized window once, ten minutes after it ends."""
    closed_windows = _run_in_arrival_order(
        spark, data_dir, store, hours, bounded.start_closed_windows
    )
    return closed_windows.select(*WINDOW_BOUNDS, "post_count", *MEASURES)


def stream_bounded_upsert(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    hours: int = HOURS_PER_BATCH,
) -> DataFrame:
    """Upsert the engagement snapshot, using a ten-minute watermark to bound streaming state."""
    snapshot = _run_in_arrival_order(
        spark, data_dir, store, hours, bounded.start_watermarked_engagement
    )
    return snapshot.select(*WINDOW_KEY, "post_count", *MEASURES)


def stream_sessions(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Sessionize each account's collected posts and compute the engagement rate per session."""
    account_sessions = _run_until_caught_up(
        spark, data_dir, store, sessions.start_sessions
    )
    return account_sessions.select(
        "team", "first_seen", "last_seen", "post_count", "engagement_rate"
    )


def stream_latest_posts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the latest streamed observation of each post."""
    return _run_until_caught_up(spark, data_dir, store, accounts.start_latest_posts)


def stream_account_totals(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return running totals and the latest window's engagement rate for each registered account."""
    registry = DataFolder(spark, data_dir).read("accounts")
    totals = _run_until_caught_up(
        spark, data_dir, store, accounts.start_account_totals, accounts=registry
    )
    return totals.select(
        "team",
        "name",
        "post_count",
        "interactions",
        "latest_window_start",
        "latest_rate",
    )


def approx_heavy_accounts(
    spark: SparkSession, data_dir: str, store: str | None = None, share: float = 0.01
) -> DataFrame:
    """Find heavy-hitter accounts (at least ``share`` of daily messages) with a bounded sketch."""
    return _run_until_caught_up(
        spark, data_dir, store, accounts.start_heavy_accounts, share=share
    )


def stream_follower_alerts(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    percent: float = 2.0,
    hours: int = HOURS_PER_BATCH,
) -> DataFrame:
    """Emit alerts when a follower count increases or decreases by more than ``percent``."""
    return _run_in_arrival_order(
        spark, data_dir, store, hours, alerts.start_follower_alerts, percent=percent
    )


def stream_archive_ingest(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Ingest messages into a typed archive partitioned by day and summarize its contents."""
    return ingest.ingest_summary(
        _run_until_caught_up(spark, data_dir, store, ingest.start_ingest)
    )


def stream_delivery_match(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return archived posts with no matching message received within ten minutes."""
    archive = DataFolder(spark, data_dir).stream("posts")
    return _run_until_caught_up(
        spark, data_dir, store, monitors.start_delivery_match, archive=archive
    )


def stream_error_monitor(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Update hourly error metrics across all accounts as messages and archived posts arrive."""
    archive = DataFolder(spark, data_dir).stream("posts")
    return _run_until_caught_up(
        spark, data_dir, store, monitors.start_error_monitor, archive=archive
    )


def stream_day_close(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    cutoffs: str = "2024-03-02,2024-03-07",
) -> DataFrame:
    """Consume messages, finalize earlier days at each of ``cutoffs``, and return a daily report."""
    data = DataFolder(spark, data_dir)
    store = output_folder(spark, store)
    topics_path = f"{store}/topics"
    snapshot_path = f"{store}/snapshot"
    pending_messages = data.messages()
    topics = FolderTopics(spark, topics_path)
    topics.publish(pending_messages.limit(0))
    for cutoff in sorted(cutoffs.split(",")):
        has_arrived = col("received_at") < timestamp_literal(f"{cutoff} 00:00:00")
        topics.send(pending_messages.filter(has_arrived), cutoff)
        workflows.consume(spark, topics_path, snapshot_path)
        workflows.close_days(spark, data.location("posts"), snapshot_path, cutoff)
        pending_messages = pending_messages.filter(~has_arrived)
    topics.send(pending_messages, "rest")
    workflows.consume(spark, topics_path, snapshot_path)
    return Snapshot(spark, snapshot_path).day_report(archived(spark, data_dir))


def resend_lost_posts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Resend archived posts missing from the log and report each account's MAE before and after."""
    data = DataFolder(spark, data_dir)
    store = output_folder(spark, store)
    FolderTopics(spark, f"{store}/topics").publish(data.messages())
    input_paths = data.location("posts"), data.location("accounts")
    return workflows.resend(spark, *input_paths, f"{store}/topics", f"{store}/snapshot")


def _run_in_arrival_order(
    spark: SparkSession,
    data_dir: str,
    store: str | None,
    hours: int,
    start: Callable[..., StreamingQuery],
    **arguments: object,
) -> DataFrame:
    """Like ``_run_until_caught_up``, but batch by ``hours`` of arrival time, not by file layout."""
    output_path = output_folder(spark, store)
    run_config = RunConfig("backlog")
    message_stream = DataFolder(spark, data_dir).stream("post_messages")
    for messages in in_arrival_order(
        message_stream, f"{output_path}/backlog", run_config, hours
    ):
        await_queries(start(messages, output=output_path, run=run_config, **arguments))
    return StoredTable(spark, output_path).read()


def _run_until_caught_up(
    spark: SparkSession,
    data_dir: str,
    store: str | None,
    start: Callable[..., StreamingQuery],
    **arguments: object,
) -> DataFrame:
    """Run a streaming query over all available messages and return its output table."""
    output_path = output_folder(spark, store)
    messages = DataFolder(spark, data_dir).stream("post_messages")
    await_queries(start(messages, output=output_path, run=RunConfig(), **arguments))
    return StoredTable(spark, output_path).read()
