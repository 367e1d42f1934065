"""Producers that replay stored posts to their topics and to the archive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedpulse.operators.messages import decode_posts, encode_posts
from feedpulse.schemas import POST
from feedpulse.sources.archive import Archive
from feedpulse.sources.sinks import RunConfig
from feedpulse.sources.topics import Topics


def start_replay(
    posts: DataFrame,
    accounts: DataFrame,
    topics: Topics,
    archive: Archive,
    run: RunConfig,
) -> list[StreamingQuery]:
    """Start queries that archive all posts and publish those from registered accounts.

    Each sink has its own query and checkpoint, so a failure in one cannot cause data loss or
    duplicates in the other.
    """
    archive_query = archive.create_from_stream(posts, run)
    try:
        messages = encode_posts(posts, accounts)
        return [
            archive_query,
            topics.publish_stream(messages, run, archive.table.run_folder()),
        ]
    except BaseException:
        archive_query.stop()
        raise


def replay_accounts(
    posts: DataFrame, accounts: DataFrame, topics: Topics, archive: Archive
) -> None:
    """Overwrite the topics and archived rows of ``accounts`` with their ``posts``.

    Each sink is updated atomically without rewriting other accounts' rows, so runs are idempotent
    and can execute in any order. Consumers reprocess the topics from the start on their next run.
    """
    topics.reset(accounts, encode_posts(posts, accounts))
    archive.reset_accounts(accounts, posts)


def resend_lost(archived_posts: DataFrame, accounts: DataFrame, topics: Topics) -> None:
    """Republish archived posts of ``accounts`` missing from the topics, preserving duplicates."""
    delivered_posts = decode_posts(topics.read()).select(*POST.names)
    missing_posts = archived_posts.select(*POST.names).exceptAll(delivered_posts)
    topics.send(encode_posts(missing_posts, accounts), "resend")
