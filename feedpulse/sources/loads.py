"""Incremental loads of posts that keep an archive and its snapshot in sync."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, lit

from feedpulse.functions.times import utc_day
from feedpulse.operators.messages import filter_valid_event_time, with_event_time
from feedpulse.sources.archive import Archive
from feedpulse.sources.snapshot import Snapshot
from feedpulse.sources.stored import LoadId, StoredTable


def apply_load(
    posts: DataFrame, load_number: int, archive: Archive, snapshot: Snapshot
) -> DataFrame:
    """Load ``posts`` into the archive and snapshot, and return the full audit log by load and day.

    All three writes are idempotent per ``load_number``, so an interrupted load can be retried. Only
    the affected day partitions are read. The audit log is stored under the snapshot in ``loads``.
    """
    audit_table = StoredTable(posts.sparkSession, f"{snapshot.table.location}/loads")
    load_id = LoadId(f"load-{load_number}")
    is_new = not snapshot.table.holds(load_id)
    archive.append(posts, load_number)
    snapshot.merge(filter_valid_event_time(posts), load_number)
    if is_new and audit_table.holds(load_id):
        # The archive and snapshot have been reset since this load number was last used.
        audit_table.replace(
            _summarize_load_changes(posts, load_number, archive, snapshot), load_id
        )
    elif not audit_table.holds(load_id):
        audit_table.append(
            _summarize_load_changes(posts, load_number, archive, snapshot), load_id
        )
    return audit_table.read()


def _summarize_load_changes(
    posts: DataFrame, load_number: int, archive: Archive, snapshot: Snapshot
) -> DataFrame:
    affected_days = archive.table.days_of(posts)
    archived_posts = with_event_time(archive.read(affected_days)).select(
        "event_time", "load_number"
    )
    windows = snapshot.outcomes(load_number, affected_days).select(
        col("window_start").alias("event_time"), "outcome", "engagement_rate"
    )
    return (
        archived_posts.unionByName(windows, allowMissingColumns=True)
        .groupBy(utc_day("event_time").alias("day"))
        .agg(
            count_if(col("load_number") == load_number).alias("loaded_rows"),
            count_if(col("outcome") == "inserted").alias("inserted_windows"),
            count_if(col("outcome") == "updated").alias("updated_windows"),
            count("load_number").alias("archive_rows"),
            avg("engagement_rate").alias("mean_rate"),
        )
        .select(lit(load_number).cast("int").alias("load_number"), "*")
    )
