"""Check that the archive and snapshot are partitioned by day, so jobs touch only relevant days."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import rand, sha2

from feedpulse import workflows
from feedpulse.functions.times import timestamp_literal
from feedpulse.schemas import POST
from feedpulse.session import using_defaults
from feedpulse.sources import stored
from feedpulse.sources.archive import Archive
from feedpulse.sources.sinks import RunConfig, await_queries
from feedpulse.sources.snapshot import Snapshot
from feedpulse.sources.tables import stream_table
from tests.awkward import SECONDS_PER_DAY
from tests.support import (
    BASE_EPOCH_DAY,
    assert_same_rows,
    at,
    create_df,
    post,
    create_timed_posts_df,
)

HISTORY_POSTS = [post(day * SECONDS_PER_DAY) for day in range(5)]


def count_layers_by_day(df) -> dict[int, int]:
    """Count the layers ``df`` reads per day partition, keyed by offset from ``BASE_EPOCH_DAY``."""
    partitions = {
        re.search(r"_layer=(.*)/_day=(\d+)", file).groups() for file in df.inputFiles()
    }
    return dict(Counter(int(day) - BASE_EPOCH_DAY for _, day in partitions))


def has_join(df) -> bool:
    return "Join" in df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture
def snapshot(spark, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path))
    snapshot.backfill(create_timed_posts_df(spark, HISTORY_POSTS), source="stream")
    return snapshot


def test_only_changed_partitions_are_joined_and_compacted(spark, snapshot, monkeypatch):
    monkeypatch.setattr(stored, "MAX_CHANGE_LAYERS", 2)
    unchanged_files = set(
        snapshot.read(range(BASE_EPOCH_DAY, BASE_EPOCH_DAY + 4)).inputFiles()
    )
    snapshot.merge(create_timed_posts_df(spark, HISTORY_POSTS[4:]), load_number=2)
    assert has_join(snapshot.read([BASE_EPOCH_DAY + 4])) and not has_join(
        snapshot.read([BASE_EPOCH_DAY, BASE_EPOCH_DAY + 3])
    )

    snapshot.merge(create_timed_posts_df(spark, HISTORY_POSTS[4:]), load_number=3)
    assert not has_join(snapshot.read()) and unchanged_files < set(
        snapshot.read().inputFiles()
    )
    counts = snapshot.read().select("window_start", "post_count")
    assert_same_rows(
        counts, [(at(day * SECONDS_PER_DAY), 3 if day == 4 else 1) for day in range(5)]
    )


def test_repaired_snapshot_has_one_layer_per_partition(spark, snapshot):
    snapshot.repair(
        create_timed_posts_df(spark, HISTORY_POSTS[1:] * 2),
        timestamp_literal("2024-03-03 00:00:00"),
    )
    unchanged_files = set(
        snapshot.read([BASE_EPOCH_DAY + 1, BASE_EPOCH_DAY + 4]).inputFiles()
    )
    snapshot.repair(
        create_timed_posts_df(spark, HISTORY_POSTS * 3),
        timestamp_literal("2024-03-05 00:00:00"),
    )
    windows = snapshot.read()
    assert count_layers_by_day(windows) == dict.fromkeys(
        range(1, 5), 1
    ) and not has_join(windows)
    assert unchanged_files < set(windows.inputFiles())
    assert_same_rows(windows.select("post_count"), zip([2, 3, 3, 1]))


def test_stream_writes_one_file_per_small_partition_and_splits_large_ones(
    spark, tmp_path
):
    posts = create_df(spark, HISTORY_POSTS * 16 + HISTORY_POSTS[:1] * 8000, POST)
    posts = posts.withColumn("post_id", sha2(rand(0).cast("string"), 256))
    posts.repartition(8).write.parquet(source := str(tmp_path / "posts"))
    archive = Archive(spark, str(tmp_path / "archive"))
    with using_defaults(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    ):
        await_queries(
            archive.create_from_stream(stream_table(spark, source, POST), RunConfig())
        )

    days = (re.search(r"_day=(\d+)", file)[1] for file in archive.read().inputFiles())
    file_counts = Counter(int(day) - BASE_EPOCH_DAY for day in days)
    assert file_counts.pop(0) > 1 and file_counts == dict.fromkeys(range(1, 5), 1)
    assert archive.read().count() == 8080


def test_time_range_query_prunes_archive_partitions(spark, tmp_path):
    non_utc_post = post("2024-03-01T23:00:00-02:00")
    Archive(spark, str(tmp_path)).create(
        create_df(spark, [*HISTORY_POSTS, non_utc_post, post("soon")], POST)
    )
    period = "2024-03-02 00:00:00", "2024-03-03 23:59:59"
    result = workflows.posts_between(spark, str(tmp_path), *period)
    assert count_layers_by_day(result) == {1: 1, 2: 1}
    assert_same_rows(result.drop("event_time"), [*HISTORY_POSTS[1:3], non_utc_post])
