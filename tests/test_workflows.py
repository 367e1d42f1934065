"""Test workflow entry points and stored tables across incremental loads, reruns and failures."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from feedpulse import workflows
from feedpulse.functions.times import timestamp_literal
from feedpulse.plans import accuracy, ingest, insights, live
from feedpulse.schemas import ACCOUNT, POST
from feedpulse.sources.archive import Archive
from feedpulse.sources.sinks import RunConfig, await_queries, stopping
from feedpulse.sources.snapshot import Snapshot
from feedpulse.sources.tables import DataFolder
from feedpulse.sources.topics import FolderTopics
from feedpulse.streaming.replay import start_replay
from feedpulse.streaming.views import VIEWS
from feedpulse.streaming.windows import start_engagement
from tests.awkward import ACCOUNTS, generate_edge_case_tables
from tests.support import (
    Crash,
    add_file,
    assert_same_rows,
    at,
    crash_on_publish,
    get_reference_sql,
    create_df,
    message,
    post,
    collect_rows,
    run_sql,
    create_timed_posts_df,
    write_tables,
)


@pytest.fixture
def store(tmp_path) -> str:
    return str(tmp_path / "store")


def test_collect_posts_overwrites_table_on_rerun(spark, awkward_dir, store):
    ingest.collect_posts(spark, awkward_dir, store, limit=1)
    expected = run_sql(awkward_dir, get_reference_sql("collect_posts"))
    assert_same_rows(ingest.collect_posts(spark, awkward_dir, store), expected)


def test_replay_resumes_same_run_and_resets_for_new_run(spark, tmp_path, store):
    data_dir = write_tables(
        tmp_path / "data", accounts=ACCOUNTS, original_posts=[post(1), post(1)]
    )
    initial_files = set(
        ingest.replay_posts(spark, data_dir, store, run="monday").inputFiles()
    )

    # Delete the checkpoint commits so each query reprocesses a batch already written to its sink.
    for commit_file in (tmp_path / "store").glob("*/runs/*/checkpoint/commits/*"):
        commit_file.unlink()
    add_file(
        tmp_path / "data", "original_posts", [post(2, team="B"), post(3, team=None)]
    )
    resumed_df = ingest.replay_posts(spark, data_dir, store, run="monday")
    assert_same_rows(resumed_df, run_sql(data_dir, get_reference_sql("replay_posts")))
    assert initial_files < set(resumed_df.inputFiles())

    other_dir = write_tables(
        tmp_path / "other", accounts=ACCOUNTS, original_posts=[post(4)]
    )
    assert_same_rows(
        ingest.replay_posts(spark, other_dir, store),
        run_sql(other_dir, get_reference_sql("replay_posts")),
    )


def test_new_run_starts_with_empty_snapshot(spark, tmp_path, awkward_dir, store):
    live.replay_to_snapshot(spark, awkward_dir, store)
    data_dir = write_tables(
        tmp_path / "data", accounts=ACCOUNTS, original_posts=[post(4)]
    )
    assert_same_rows(
        live.replay_to_snapshot(spark, data_dir, store),
        [("A", at(0), at(15), 10, 1000.0, 1.0)],
    )


def test_consumer_can_start_before_producers(spark, tmp_path, store):
    data_folder = DataFolder(spark, write_tables(tmp_path / "data"))
    for second in (1, 2, 20):
        add_file(tmp_path / "data", "original_posts", [post(second)])
    topics = FolderTopics(spark, f"{store}/topics")
    archive = Archive(spark, f"{store}/archive")
    topics.begin(RunConfig("early"))

    consumer = start_engagement(
        topics.subscribe(), f"{store}/snapshot", RunConfig("early", every="1 second")
    )
    with stopping(consumer):
        posts_df = data_folder.stream("original_posts", files_per_batch=1)
        await_queries(
            *start_replay(
                posts_df,
                create_df(spark, ACCOUNTS, ACCOUNT),
                topics,
                archive,
                RunConfig("early"),
            )
        )
        # The first call may return after a trigger that began before the last message was sent.
        consumer.processAllAvailable()
        consumer.processAllAvailable()
    snapshot_df = workflows.show(spark, f"{store}/snapshot")
    assert_same_rows(
        snapshot_df.select("window_start", "post_count"), [(at(0), 2), (at(15), 1)]
    )


def test_pipeline_recovers_from_crash_at_every_stage(spark, awkward_dir, store):
    crash_count = 0
    while True:
        try:
            with crash_on_publish(published=True):
                result_df = accuracy.collect_to_metrics(
                    spark, awkward_dir, store, run="nightly"
                )
            break
        except (Crash, StreamingQueryException) as error:
            assert "Crash" in repr(error) + str(error)
            crash_count += 1
    assert crash_count == 5 and not spark.streams.active
    assert_same_rows(
        result_df, run_sql(awkward_dir, get_reference_sql("collect_to_metrics"))
    )


def test_single_account_is_reconciled_from_stored_tables(spark, store):
    archive_path = f"{store}/archive"
    snapshot_path = f"{store}/snapshot"
    Archive(spark, archive_path).create(
        create_df(spark, [post(130), post(60), post(1), post(1, team="B")], POST)
    )
    workflows.backfill(spark, archive_path, snapshot_path, window_seconds=60)

    comparison_df = workflows.compare(spark, snapshot_path, archive_path, team="A")
    expected_errors = [(at(0), 1.0), (at(60), 0.0), (at(120), 0.0)]
    assert (
        collect_rows(comparison_df.select("window_start", "absolute_error"))
        == expected_errors
    )
    assert [
        row[1:3]
        for row in collect_rows(workflows.series(spark, snapshot_path, team="A"))
    ] == [
        (1, "2024-03-01 00:00:00"),
        (2, "2024-03-01 00:01:00"),
        (3, "2024-03-01 00:02:00"),
    ]
    assert_same_rows(
        workflows.metrics(spark, snapshot_path, archive_path, team="B"),
        [("B", 1, 0.0, 0.0, 0.0, 0.0, 1.0)],
    )
    assert_same_rows(
        workflows.metrics(spark, snapshot_path, archive_path, team="nobody"), []
    )


def test_reload_accounts_is_idempotent_and_preserves_existing_files(spark, store):
    archive = Archive(spark, store)
    archive.create(
        create_df(
            spark, [post(1), post(2), post(3, team="B"), post(4, team=None)], POST
        )
    )
    initial_files = set(archive.read().inputFiles())
    reload_df = create_df(spark, [post(5), post(5), post(6, team=None)], POST)
    with crash_on_publish(), pytest.raises(Crash):
        archive.reload_accounts(reload_df, load_number=2)
    assert archive.read().count() == 4
    for load_number in (2, 2, 3):
        archive.reload_accounts(reload_df, load_number)
    assert_same_rows(
        archive.read().drop("load_number"),
        [post(5), post(5), post(3, team="B"), post(4, team=None)],
    )
    assert initial_files < set(archive.read().inputFiles())


def test_snapshot_merge_applies_each_load_exactly_once(spark, store):
    snapshot = Snapshot(spark, store)
    snapshot.backfill(create_timed_posts_df(spark, [post(1, team=None), post(20)]))
    for _ in range(2):
        snapshot.merge(
            create_timed_posts_df(spark, [post(40), post(60)]), load_number=2
        )
    snapshot.merge(
        create_timed_posts_df(
            spark, [post(2, followers=3000, team=None), post(41), post(80)]
        ),
        load_number=3,
    )
    assert_same_rows(
        snapshot.outcomes(3).select("window_start", "engagement_rate", "outcome"),
        [
            (at(0), 1.0, "updated"),
            (at(15), 1.0, "unchanged"),
            (at(30), 2.0, "updated"),
            (at(60), 1.0, "unchanged"),
            (at(75), 1.0, "inserted"),
        ],
    )


def test_snapshot_repair_is_idempotent(spark, store):
    snapshot = Snapshot(spark, store)
    snapshot.backfill(
        create_timed_posts_df(spark, [post(-40), post(-1), post(0)]), source="stream"
    )
    for _ in range(2):
        snapshot.repair(
            create_timed_posts_df(spark, [post(-20), post(-2), post(-1), post(20)]),
            timestamp_literal("2024-03-01 00:00:00"),
        )
        assert_same_rows(
            snapshot.read().select("window_start", "post_count", "source"),
            [(at(-30), 1, "archive"), (at(-15), 2, "archive"), (at(0), 1, "stream")],
        )


def test_follower_history_handles_out_of_order_and_overlapping_loads(
    spark, tmp_path, awkward_dir, store
):
    profiles = generate_edge_case_tables()["profiles"]
    random.Random(8).shuffle(profiles)
    for batch_index, batch in enumerate(
        [profiles[:70], profiles[70:-3], profiles[-3:], profiles[60:80]]
    ):
        history_df = insights.follower_history(
            spark, write_tables(tmp_path / str(batch_index), profiles=batch), store
        )
    assert_same_rows(
        history_df, run_sql(awkward_dir, get_reference_sql("follower_history"))
    )
    readings_df = workflows.show(spark, f"{store}/readings")
    assert (
        readings_df.count()
        == readings_df.select("team", "fetched_at").distinct().count()
    )


def test_follow_runs_named_view_with_one_file_per_batch(spark, tmp_path, store):
    data_folder = DataFolder(spark, write_tables(tmp_path, posts=[post(1), post(2)]))
    add_file(
        tmp_path,
        "post_messages",
        [message(0, 601, post(1)), message(1, 602.001, post(2))],
    )
    log_path = data_folder.location("post_messages")
    archive_path = data_folder.location("posts")
    with pytest.raises(ValueError, match="reads archive"):
        workflows.follow(spark, "delivery_match", log_path, store)
    workflows.follow(
        spark,
        "delivery_match",
        log_path,
        store,
        archive=archive_path,
        files_per_batch=1,
    )
    assert_same_rows(workflows.show(spark, store), [("A", "p", at(2), 1)])


def test_consumer_resets_when_topics_are_republished(spark, tmp_path, store):
    data_folder = DataFolder(
        spark, write_tables(tmp_path, accounts=ACCOUNTS, posts=[post(1)])
    )
    topics_path = f"{store}/topics"
    snapshot_path = f"{store}/snapshot"
    for _ in range(2):
        workflows.publish(
            spark,
            data_folder.location("posts"),
            data_folder.location("accounts"),
            topics_path,
        )
        workflows.consume(spark, topics_path, snapshot_path)
    assert_same_rows(workflows.show(spark, snapshot_path).select("post_count"), [(1,)])


def test_catch_up_processes_unordered_log_in_arrival_order(spark, awkward_dir, store):
    log_path = DataFolder(spark, awkward_dir).location("post_messages")
    with crash_on_publish(survive=8), pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        workflows.catch_up(
            spark, "follower_alerts", log_path, store, hours_per_batch=96
        )
    workflows.catch_up(spark, "follower_alerts", log_path, store, hours_per_batch=96)
    expected = run_sql(awkward_dir, get_reference_sql("stream_follower_alerts"))
    assert_same_rows(workflows.show(spark, store), expected)


def test_leftovers_lists_unreferenced_folders_after_compaction(spark, tmp_path, store):
    data_dir = write_tables(
        tmp_path / "data", accounts=ACCOUNTS, original_posts=[post(1)]
    )
    ingest.replay_posts(spark, data_dir, store, run="monday")
    archive = Archive(spark, f"{store}/archive")
    archive.append(create_df(spark, [post(2)], POST), load_number=2)
    assert collect_rows(workflows.leftovers(spark, f"{store}/archive")) == []

    workflows.compact(spark, f"{store}/archive")
    unreferenced_folders = [
        folder
        for (folder,) in collect_rows(workflows.leftovers(spark, f"{store}/archive"))
    ]
    assert len(unreferenced_folders) == 2
    assert not any(
        folder in file
        for folder in unreferenced_folders
        for file in archive.read().inputFiles()
    )
    assert_same_rows(archive.read(), [(1, *post(1)), (2, *post(2))])

    with pytest.raises(ValueError, match="compacted"):
        ingest.replay_posts(spark, data_dir, store, run="monday")
    assert archive.read().count() == 2


def test_every_view_runs_on_replayed_topics(spark, tmp_path, store):
    posts = [post(1), post(1), post(2, followers=2000)]
    data_folder = DataFolder(
        spark, write_tables(tmp_path, accounts=ACCOUNTS, original_posts=posts)
    )
    topics_path = f"{store}/topics"
    archive_path = f"{store}/archive"
    accounts_path = data_folder.location("accounts")
    workflows.replay(
        spark,
        data_folder.location("original_posts"),
        accounts_path,
        topics_path,
        archive_path,
    )

    def run_view_and_count_rows(view: str) -> int:
        inputs = {"accounts": accounts_path} if view == "account_totals" else {}
        inputs |= (
            {"archive": archive_path}
            if view in ("delivery_match", "error_monitor")
            else {}
        )
        workflows.follow(spark, view, topics_path, f"{store}/{view}", **inputs)
        return workflows.show(spark, f"{store}/{view}").count()

    with ThreadPoolExecutor(4) as pool:
        row_counts = dict(zip(VIEWS, pool.map(run_view_and_count_rows, VIEWS)))
    # The event times are years old, so the posts arrive after their windows have closed.
    assert [view for view, row_count in row_counts.items() if not row_count] == [
        "closed_windows"
    ]
    assert workflows.show(spark, f"{store}/closed_windows/too_late").count() == len(
        posts
    )


def test_resend_after_crash_produces_no_duplicates(spark, tmp_path, store):
    data_folder = DataFolder(
        spark, write_tables(tmp_path, accounts=ACCOUNTS[:1], posts=[post(1)] * 3)
    )
    topics = FolderTopics(spark, f"{store}/topics")
    topics.publish(
        create_df(spark, [message(0, 1, post(1))[::4]], "topic string, value binary")
    )
    paths = (
        data_folder.location("posts"),
        data_folder.location("accounts"),
        f"{store}/topics",
        f"{store}/out",
    )
    with crash_on_publish(survive=2), pytest.raises(Crash):
        workflows.resend(spark, *paths)
    workflows.resend(spark, *paths)
    assert topics.read().count() == 3
    assert collect_rows(workflows.resend(spark, *paths)) == [("A", 0, 1, 0.0, 1, 0.0)]
