"""Jobs that compute engagement rates and maintain the stored snapshot."""

from pyspark.sql import DataFrame, SparkSession

from feedpulse import workflows
from feedpulse.functions.times import DAY, floor_time
from feedpulse.operators import engagement, ranges, series
from feedpulse.operators.engagement import MEASURES, WINDOW_BOUNDS, WINDOW_SECONDS
from feedpulse.operators.messages import filter_valid_event_time
from feedpulse.operators.spans import get_time_bounds
from feedpulse.plans.inputs import archived, streamed
from feedpulse.sources.archive import Archive
from feedpulse.sources.snapshot import Snapshot
from feedpulse.sources.tables import DataFolder
from feedpulse.workspace import output_folder


def windowed_engagement(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Backfill the engagement snapshot from the archive using the streaming rate formula."""
    snapshot = Snapshot(spark, output_folder(spark, store))
    snapshot.backfill(archived(spark, data_dir), window_seconds)
    return snapshot.read().select(*WINDOW_BOUNDS, "post_count", *MEASURES)


def batch_engagement(
    spark: SparkSession, data_dir: str, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute the batch rate for each window with archived posts, including its end second."""
    return engagement.batch_engagement(archived(spark, data_dir), window_seconds)


def range_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute batch engagement for each requested account and time range."""
    requests = DataFolder(spark, data_dir).read("report_ranges")
    return ranges.range_engagement(requests, archived(spark, data_dir))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write the archive and snapshot, then query each request's account name, rate and accuracy."""
    data = DataFolder(spark, data_dir)
    store = output_folder(spark, store)
    archive_path = f"{store}/archive"
    snapshot_path = f"{store}/snapshot"
    Archive(spark, archive_path).create(data.read("posts"))
    Snapshot(spark, snapshot_path).backfill(streamed(spark, data_dir), source="stream")
    input_paths = data.location("report_ranges"), data.location("accounts")
    return workflows.dashboard(spark, *input_paths, archive_path, snapshot_path)


def snapshot_upsert(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Backfill the snapshot from the archive, then merge pending posts into their windows."""
    snapshot = Snapshot(spark, output_folder(spark, store))
    snapshot.backfill(archived(spark, data_dir))
    snapshot.merge(
        filter_valid_event_time(DataFolder(spark, data_dir).read("original_posts")),
        load_number=2,
    )
    merged = snapshot.outcomes(load_number=2)
    return merged.select(*WINDOW_BOUNDS, "post_count", *MEASURES, "outcome")


def snapshot_repair(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Backfill the snapshot from messages, then overwrite completed days from the archive.

    A day is complete once the broker has received a message on a later day.
    """
    snapshot = Snapshot(spark, output_folder(spark, store))
    snapshot.backfill(streamed(spark, data_dir), source="stream")
    _, max_received_at = get_time_bounds(
        DataFolder(spark, data_dir).read("post_messages"), "received_at"
    )
    snapshot.repair(archived(spark, data_dir), cutoff=floor_time(max_received_at, DAY))
    return snapshot.read().select(*WINDOW_BOUNDS, *MEASURES, "source")


def engagement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate engagement per account by minute, hour, day and week."""
    return engagement.engagement_rollup(archived(spark, data_dir))


def account_series(
    spark: SparkSession, data_dir: str, team: str | None = None
) -> DataFrame:
    """Return streamed rates as a numbered series for charts, for all accounts or only ``team``."""
    return series.account_series(
        engagement.windowed_engagement(streamed(spark, data_dir)), team
    )


def engagement_trend(
    spark: SparkSession, data_dir: str, trailing_seconds: int = 300
) -> DataFrame:
    """Compute the previous rate, trailing rate and cumulative interactions per archived window."""
    return series.engagement_trend(archived(spark, data_dir), trailing_seconds)


def smoothed_engagement(
    spark: SparkSession, data_dir: str, weight: float = 0.3
) -> DataFrame:
    """Exponentially smooth each account's rate and derive the expected rate for each window."""
    return series.smoothed_engagement(archived(spark, data_dir), weight)


def daily_account_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series of engagement, followers and follower growth per account."""
    return series.daily_account_series(archived(spark, data_dir))


def daily_leaderboard(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return each day's top registered accounts by rate, with their previous day's rank."""
    accounts = DataFolder(spark, data_dir).read("accounts")
    return series.daily_leaderboard(archived(spark, data_dir), accounts, size)
