"""Ingestion jobs that collect, publish, replay, archive and query posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedpulse import workflows
from feedpulse.operators import accounts, collect, feeds, ranges
from feedpulse.operators.collect import VISIT_LIMIT
from feedpulse.operators.messages import (
    decode_posts,
    encode_posts,
    filter_valid_event_time,
    with_event_time,
)
from feedpulse.schemas import MESSAGE_KEY, POST, TIMED_POST_COLUMNS
from feedpulse.sources.archive import Archive
from feedpulse.sources.loads import apply_load
from feedpulse.sources.snapshot import Snapshot
from feedpulse.sources.stored import StoredTable
from feedpulse.sources.tables import DataFolder
from feedpulse.sources.topics import FolderTopics
from feedpulse.streaming import replay
from feedpulse.workspace import output_folder


def collect_posts(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    limit: int = VISIT_LIMIT,
) -> DataFrame:
    """Write the first ``limit`` feed entries of each scrape as posts and return the table."""
    data = DataFolder(spark, data_dir)
    store = output_folder(spark, store)
    workflows.collect(
        spark, data.location("profiles"), data.location("raw_posts"), store, limit
    )
    return StoredTable(spark, store).read()


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into a typed post, with nulls for fields that cannot be parsed."""
    posts = with_event_time(decode_posts(DataFolder(spark, data_dir).messages()))
    return posts.select(*MESSAGE_KEY, *TIMED_POST_COLUMNS)


def publish_posts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Repopulate the topics from the archive and return each message with its decoded post."""
    data = DataFolder(spark, data_dir)
    store = output_folder(spark, store)
    workflows.publish(spark, data.location("posts"), data.location("accounts"), store)
    published = decode_posts(FolderTopics(spark, store).read())
    return published.select("topic", col("value").cast("string"), *POST.names)


def replay_posts(
    spark: SparkSession, data_dir: str, store: str | None = None, run: str | None = None
) -> DataFrame:
    """Replay pending posts to the topics and archive, and return the rows in each ``sink``."""
    data = DataFolder(spark, data_dir)
    store = output_folder(spark, store)
    topics_path = f"{store}/topics"
    archive_path = f"{store}/archive"
    source_path = data.location("original_posts")
    registry_path = data.location("accounts")
    workflows.replay(spark, source_path, registry_path, topics_path, archive_path, run)
    return _union_sinks(FolderTopics(spark, topics_path), Archive(spark, archive_path))


def replay_accounts(
    spark: SparkSession, data_dir: str, store: str | None = None, first: str = "KVX"
) -> DataFrame:
    """Seed both sinks from the archive, replay ``first``, then other teams with pending posts."""
    data = DataFolder(spark, data_dir)
    store = output_folder(spark, store)
    topics = FolderTopics(spark, f"{store}/topics")
    archive = Archive(spark, f"{store}/archive")
    registry = data.read("accounts")
    pending_posts = data.read("original_posts")
    archive.create(data.read("posts"))
    topics.publish(encode_posts(data.read("posts"), registry))

    is_first = col("team") == first
    other_accounts = registry.filter(~is_first).join(
        pending_posts.select("team").distinct(), "team", "left_semi"
    )
    for selected_accounts in (registry.filter(is_first), other_accounts):
        replay.replay_accounts(pending_posts, selected_accounts, topics, archive)
    return _union_sinks(topics, archive)


def apply_loads(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load archived, pending and newly collected posts in order and report changes per load."""
    data = DataFolder(spark, data_dir)
    store = output_folder(spark, store)
    archive = Archive(spark, f"{store}/archive")
    snapshot = Snapshot(spark, f"{store}/snapshot")
    collected = collect.collect_posts(data.read("profiles"), data.read("raw_posts"))
    for load_number, posts in enumerate(
        [data.read("posts"), data.read("original_posts"), collected], 1
    ):
        apply_load(posts, load_number, archive, snapshot)
    # Loads are idempotent, so resubmitting one is a no-op.
    return apply_load(data.read("original_posts"), 2, archive, snapshot)


def archive_append(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Create the archive and idempotently append the pending posts as load 2."""
    data = DataFolder(spark, data_dir)
    archive = Archive(spark, output_folder(spark, store))
    archive.create(data.read("posts"))
    pending_posts = data.read("original_posts")
    for _attempt in ("first try", "retry"):
        archive.append(pending_posts, load_number=2)
    return archive.read()


def archive_reload_accounts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Create the archive, then overwrite the rows of accounts that have pending posts."""
    data = DataFolder(spark, data_dir)
    archive = Archive(spark, output_folder(spark, store))
    archive.create(data.read("posts"))
    archive.reload_accounts(data.read("original_posts"), load_number=2)
    return archive.read().select(
        *POST.names, (col("load_number") == 2).alias("reloaded")
    )


def merge_feeds(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Merge pending, archived and streamed posts into a deduplicated history table.

    Rows with an invalid timestamp are quarantined in the table's ``readable=false`` partition.
    """
    data = DataFolder(spark, data_dir)
    sources = {
        "original": data.read("original_posts"),
        "archive": data.read("posts"),
        "stream": decode_posts(data.messages()),
    }
    history = StoredTable(spark, output_folder(spark, store), partition_by=["readable"])
    history.replace(feeds.merge_feeds(sources))
    return history.read().filter("readable").drop("readable", "timestamp")


def account_posts(
    spark: SparkSession, data_dir: str, name: str = "Kelvorax Athletic"
) -> DataFrame:
    """Return all archived posts for accounts with display name ``name``."""
    data = DataFolder(spark, data_dir)
    return accounts.account_posts(data.read("accounts"), data.read("posts"), name)


def posts_in_range(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-03-01 06:00:00",
    end: str = "2024-03-04 18:00:00",
) -> DataFrame:
    """Return archived posts with an event time in ``[start, end]``, at second precision."""
    posts = filter_valid_event_time(DataFolder(spark, data_dir).read("posts"))
    return ranges.posts_in_range(posts, start, end).select(*TIMED_POST_COLUMNS)


def _union_sinks(topics: FolderTopics, archive: Archive) -> DataFrame:
    published = decode_posts(topics.read()).withColumn("sink", lit("topic"))
    archived = archive.read().withColumn("sink", lit("archive"))
    combined = published.unionByName(archived, allowMissingColumns=True)
    return combined.select("sink", "topic", *POST.names)
