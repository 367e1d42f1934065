"""Test streaming jobs under restarts, crashes and micro-batch edge cases."""

import os
import random
from collections import Counter
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from feedpulse import workflows
from feedpulse.catalog import JOBS
from feedpulse.operators.engagement import windowed_engagement
from feedpulse.operators.messages import decode_valid_posts
from feedpulse.plans import live
from feedpulse.schemas import MESSAGE
from feedpulse.sources import stored
from feedpulse.sources.backlog import in_arrival_order
from feedpulse.sources.files import Folder
from feedpulse.sources.sinks import RunConfig, await_queries, stopping
from feedpulse.sources.snapshot import Snapshot
from feedpulse.sources.stored import NO_DAY, StoredTable
from feedpulse.sources.tables import DataFolder, stream_table
from feedpulse.streaming.bounded import start_watermarked_engagement
from feedpulse.streaming.windows import start_engagement
from tests.awkward import ACCOUNTS, SECONDS_PER_DAY, generate_edge_case_tables
from tests.support import (
    BASE_EPOCH_DAY,
    add_file,
    assert_same_rows,
    at,
    crash_on_publish,
    get_reference_sql,
    message,
    post,
    collect_rows,
    run_sql,
    write_tables,
)

# Map each job to the number of table versions it publishes per micro-batch.
ORDER_INDEPENDENT_JOBS = {
    "stream_engagement": 1,
    "stream_late_revisions": 1,
    "stream_sliding_engagement": 1,
    "stream_dedup_engagement": 1,
    "stream_sessions": 1,
    "stream_latest_posts": 1,
    "stream_account_totals": 1,
    "stream_delivery_match": 1,
    "stream_error_monitor": 3,
    "stream_archive_ingest": 0,
}
ORDER_DEPENDENT_JOBS = {"stream_closed_windows": 4, "stream_follower_alerts": 3}


class IncrementalFeed:
    """An input directory that receives new files between runs of a job."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.data = base_dir / "data"
        self.store = base_dir / "store"
        write_tables(self.data, accounts=ACCOUNTS)

    def run(self, job, messages=(), posts=()):
        add_file(self.data, "post_messages", messages)
        add_file(self.data, "posts", posts)
        return job(self.spark, str(self.data), str(self.store))

    def side_table(self, name: str):
        return StoredTable(self.spark, str(self.store / name)).read()


@pytest.fixture
def feed(spark, tmp_path):
    # Use few shuffle partitions: each opens and commits its own state store in every micro-batch.
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return IncrementalFeed(session, tmp_path)


def split_into_thirds(rows: list) -> list[list]:
    size = len(rows) // 3 + 1
    return [rows[start : start + size] for start in range(0, 3 * size, size)]


@pytest.mark.parametrize(
    ("name", "versions"), (ORDER_INDEPENDENT_JOBS | ORDER_DEPENDENT_JOBS).items()
)
def test_restarts_and_crashes_do_not_change_the_result(feed, name, versions):
    tables = generate_edge_case_tables(seed=1)
    job = JOBS[name]
    messages = tables["post_messages"]
    if name in ORDER_DEPENDENT_JOBS:
        # Preserve arrival order across runs. Out-of-order input within a run is tested below.
        job = partial(job, hours=7 * 24)
        messages.sort(key=lambda row: (row[3], *row[:3]))
    first, second, third = zip(
        split_into_thirds(messages), split_into_thirds(tables["posts"])
    )

    feed.run(job, *first)
    if versions:
        # Crash just before the batch's last table is published, then just after.
        with crash_on_publish(versions - 1), pytest.raises(
            StreamingQueryException, match="Crash"
        ):
            feed.run(job, *second)
        with crash_on_publish(published=True), pytest.raises(
            StreamingQueryException, match="Crash"
        ):
            feed.run(job)
    else:
        feed.run(job, *second)
    assert_same_rows(feed.run(job, *third), run_sql(feed.data, get_reference_sql(name)))


def test_late_post_updates_only_its_window(feed):
    before = feed.run(
        live.stream_engagement, [message(0, 1, post(1)), message(1, 9000, post(9000))]
    )
    after = feed.run(
        live.stream_engagement, [message(2, 9001, post(2)), message(3, 9002, b"junk")]
    )
    assert_same_rows(
        before.select("window_start", "interactions"), [(at(0), 10), (at(9000), 10)]
    )
    assert_same_rows(
        after.select("window_start", "interactions"), [(at(0), 20), (at(9000), 10)]
    )
    assert (
        feed.spark.read.parquet(
            *set(after.inputFiles()) - set(before.inputFiles())
        ).count()
        == 1
    )


def test_late_post_merges_two_sessions(feed):
    initial_sessions = feed.run(
        live.stream_sessions, [message(0, 0, post(-60)), message(1, 0, post(60))]
    )
    assert initial_sessions.count() == 2
    merged_sessions = feed.run(
        live.stream_sessions, [message(2, 0, post(0)), message(3, 0, post(120.000001))]
    )
    assert_same_rows(
        merged_sessions,
        [("A", at(-60), at(60), 3, 3.0), ("A", at(120.000001), at(120.000001), 1, 1.0)],
    )


def test_closed_windows_are_evicted_from_state_and_never_rewritten(feed):
    job = live.stream_closed_windows
    assert (
        feed.run(job, [message(0, 1, post(1)), message(1, 614.999, post(2))]).count()
        == 0
    )
    closed_df = feed.run(job, [message(2, 615, post(3)), message(3, 615, post(600))])
    assert_same_rows(closed_df.select("window_start", "post_count"), [(at(0), 2)])
    assert_same_rows(feed.side_table("open").select("window_start"), [(at(600),)])

    out_of_order = message(4, 5, post(4))
    final_df = feed.run(job, [out_of_order, message(5, 5000, b"junk")])
    assert_same_rows(
        final_df.select("window_start", "post_count"), [(at(0), 2), (at(600), 1)]
    )
    assert set(closed_df.inputFiles()) <= set(final_df.inputFiles())
    assert_same_rows(feed.side_table("too_late").select("log_offset"), [(2,), (4,)])
    assert feed.side_table("open").count() == 0


def test_error_monitor_deletes_hour_with_no_remaining_valid_windows(feed):
    assert_same_rows(
        feed.run(live.stream_error_monitor, [message(0, 1, post(1))]),
        [(at(0), 1, 1.0, 1.0, 1.0)],
    )
    assert_same_rows(
        feed.run(live.stream_error_monitor, posts=[post(1)]),
        [(at(0), 1, 0.0, 0.0, 0.0)],
    )
    assert_same_rows(
        feed.run(live.stream_error_monitor, [message(1, 2, post(2, likes=-10))]), []
    )


def test_ingest_partitions_by_day_and_preserves_rejected_payloads(feed):
    # The undecodable payload is synthetic test data.
    messages = [message(0, 0, post(-1)), message(1, 0, post(0)), message(2, 0, b"\xff")]
    feed.run(live.stream_archive_ingest, messages)
    ingested_df = StoredTable(feed.spark, str(feed.store)).read()
    assert collect_rows(
        ingested_df.filter("rejected").select("log_offset", "value")
    ) == [(2, b"\xff")]
    (partition_dir,) = feed.store.rglob("day=2024-03-01")
    assert collect_rows(
        feed.spark.read.parquet(str(partition_dir)).select("log_offset")
    ) == [(1,)]


def test_watermark_drops_only_posts_ten_minutes_late_and_bounds_state(feed):
    future_dated_message = message(100, 1000, post(90_000))
    batches = [
        [message(step, 15 * step, post(15 * step)) for step in range(67)]
        + [future_dated_message],
        [message(101, 1001, post(391))],
        [
            message(102, 1002, post(1)),
            message(103, 1002, post(392)),
            message(104, 5000, post(5060)),
        ],
    ]
    for batch in batches:
        add_file(feed.data, "post_messages", batch)
    messages = DataFolder(feed.spark, str(feed.data)).stream(
        "post_messages", files_per_batch=1
    )
    query = start_watermarked_engagement(messages, str(feed.store), RunConfig())
    await_queries(query)
    evicted = sum(
        batch["stateOperators"][0]["numRowsRemoved"] for batch in query.recentProgress
    )
    assert evicted == 67, "of the 68 windows, only the newest is still held"

    add_file(feed.data, "post_messages", [message(105, 5061, post(5061))])
    await_queries(start_watermarked_engagement(messages, str(feed.store), RunConfig()))
    resumed = workflows.show(feed.spark, str(feed.store))
    expected = {at(15 * step): 1 for step in range(67)} | {at(390): 3, at(5055): 2}
    assert_same_rows(resumed.select("window_start", "post_count"), expected.items())


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(feed):
    counts = Counter({"huge": 9000, "heavy": 300, "light": 239})
    counts.update(f"rare{i}" for i in range(30_000 - 50 - counts.total()))
    teams = random.Random(7).sample(list(counts.elements()), counts.total())
    counts["early"] = 50
    for batch in [["early"] * 50, *split_into_thirds(teams)]:
        heavy_hitters = feed.run(
            live.approx_heavy_accounts,
            [message(0, 0, post(0, team=team)) for team in batch],
        )
    estimates = {
        team: (estimate, total)
        for _, team, estimate, total in collect_rows(heavy_hitters)
    }
    assert set(estimates) == {"huge", "heavy"}
    assert all(
        total == 30_000 and abs(estimate - counts[team]) <= 60
        for team, (estimate, total) in estimates.items()
    )


def test_new_file_with_old_modification_time_is_processed(feed):
    feed.run(live.stream_engagement, [message(0, 1, post(1))])
    add_file(feed.data, "post_messages", [message(1, 2, post(2))])
    os.utime(max((feed.data / "post_messages.parquet").iterdir()), (86400, 86400))
    assert_same_rows(feed.run(live.stream_engagement).select("interactions"), [(20,)])


@pytest.mark.parametrize("view", ["account_totals", "sessions"])
def test_multiple_micro_batches_in_one_run(feed, monkeypatch, view):
    monkeypatch.setattr(stored, "MAX_CHANGE_LAYERS", 2)
    for batch in split_into_thirds(generate_edge_case_tables(seed=2)["post_messages"]):
        add_file(feed.data, "post_messages", batch)
    data = DataFolder(feed.spark, str(feed.data))
    output_path = str(feed.store)
    accounts_path = data.location("accounts") if view == "account_totals" else None
    log_path = data.location("post_messages")
    workflows.follow(
        feed.spark, view, log_path, output_path, accounts_path, files_per_batch=1
    )
    expected = run_sql(feed.data, get_reference_sql(f"stream_{view}"))
    assert_same_rows(
        workflows.show(feed.spark, output_path).select(*expected.column_names), expected
    )


def test_windowed_engagement_supports_complete_output_mode(feed):
    add_file(
        feed.data, "post_messages", [message(0, 1, post(1)), message(1, 20, post(20))]
    )
    add_file(feed.data, "post_messages", [message(2, 9000, post(2))])
    messages = DataFolder(feed.spark, str(feed.data)).stream(
        "post_messages", files_per_batch=1
    )
    windows = windowed_engagement(decode_valid_posts(messages)).select(
        "window_start", "post_count"
    )
    writer = (
        windows.writeStream.outputMode("complete").format("memory").queryName("windows")
    )
    await_queries(RunConfig().start(writer, Folder(feed.spark, str(feed.store))))
    assert_same_rows(feed.spark.table("windows"), [(at(0), 2), (at(15), 1)])


def test_concurrent_reader_sees_only_committed_batches(feed):
    num_batches = stored.MAX_CHANGE_LAYERS + 2
    seconds = range(0, 300, 15)
    for _ in range(num_batches):
        add_file(
            feed.data,
            "post_messages",
            [message(0, 0, post(second)) for second in seconds],
        )
    messages = DataFolder(feed.spark, str(feed.data)).stream(
        "post_messages", files_per_batch=1
    )
    query = start_engagement(messages, str(feed.store), RunConfig())

    def read_post_counts() -> list[tuple]:
        return collect_rows(
            workflows.show(feed.spark, str(feed.store)).select("post_count")
        )

    valid_snapshots = [
        [],
        *([(count,)] * len(seconds) for count in range(1, num_batches + 1)),
    ]
    with stopping(query):
        while query.isActive:
            assert read_post_counts() in valid_snapshots
    assert read_post_counts() == valid_snapshots[-1]


def test_alerts_resume_after_table_compaction(feed):
    job = live.stream_follower_alerts
    readings = enumerate([1000, 1020, 2040, 1020])
    messages = [
        message(step, step, post(step, followers=count)) for step, count in readings
    ]
    feed.run(job, messages[:3])
    workflows.compact(feed.spark, str(feed.store))
    expected_alerts = [("A", at(2), 1020, 2040, 100.0), ("A", at(3), 2040, 1020, -50.0)]
    assert_same_rows(feed.run(job, messages[3:]), expected_alerts)


def test_unordered_log_is_processed_in_arrival_order_with_bounded_state(feed):
    messages = [message(step, step * 1800, post(step * 1800)) for step in range(4 * 48)]
    random.Random(3).shuffle(messages)
    for batch in split_into_thirds(messages):
        add_file(feed.data, "post_messages", batch)
    stream_df = stream_table(
        feed.spark, f"{feed.data}/post_messages.parquet", MESSAGE, None, 1
    )
    state_rows = peak_state_rows = 0
    for period in in_arrival_order(
        stream_df, f"{feed.store}/backlog", RunConfig(), hours=24
    ):
        await_queries(
            query := start_watermarked_engagement(period, str(feed.store), RunConfig())
        )
        for state in (
            progress["stateOperators"][0] for progress in query.recentProgress
        ):
            peak_state_rows = max(peak_state_rows, state_rows + state["numRowsUpdated"])
            state_rows += state["numRowsUpdated"] - state["numRowsRemoved"]
    assert peak_state_rows <= 49 and workflows.show(
        feed.spark, str(feed.store)
    ).count() == len(messages)


@pytest.mark.parametrize(
    ("name", "also_read"),
    [
        ("stream_dedup_engagement", set()),
        ("stream_error_monitor", set()),
        ("stream_sessions", {BASE_EPOCH_DAY + 2, BASE_EPOCH_DAY + 12, NO_DAY}),
    ],
)
def test_micro_batch_reads_only_affected_day_partitions(
    feed, monkeypatch, name, also_read
):
    feed.run(
        JOBS[name],
        [
            message(day, day * SECONDS_PER_DAY, post(day * SECONDS_PER_DAY + 900))
            for day in range(14)
        ],
    )
    original_read = StoredTable.read
    requested_days = set()

    def read_spy(table: StoredTable, days=None):
        if days is not None:
            requested_days.update(days)
            input_files = original_read(table, days).inputFiles()
            assert all(
                any(f"_day={day}/" in file for day in days) for file in input_files
            )
        return original_read(table, days)

    monkeypatch.setattr(StoredTable, "read", read_spy)
    late_messages = [
        message(20 + day, 13 * SECONDS_PER_DAY, post(day * SECONDS_PER_DAY + 901))
        for day in (3, 13)
    ]
    assert_same_rows(
        feed.run(JOBS[name], late_messages), run_sql(feed.data, get_reference_sql(name))
    )
    assert requested_days == {BASE_EPOCH_DAY + 3, BASE_EPOCH_DAY + 13, *also_read}


def test_multi_day_session_is_extended_across_runs(feed):
    for start, stop in (
        (0, SECONDS_PER_DAY // 2),
        (SECONDS_PER_DAY // 2, 3 * SECONDS_PER_DAY),
        (3 * SECONDS_PER_DAY, 3 * SECONDS_PER_DAY + 60),
    ):
        messages = [
            message(second, second, post(second)) for second in range(start, stop, 60)
        ]
        sessions = feed.run(live.stream_sessions, messages).drop("engagement_rate")
        assert collect_rows(sessions) == [("A", at(0), at(stop - 60), stop // 60)]


def test_late_message_is_quarantined_without_overwriting_repaired_window(feed):
    feed.run(
        live.stream_engagement,
        [message(0, -9, post(-9))],
        [post(-9), post(-8), post(-7)],
    )
    workflows.close_days(
        feed.spark, f"{feed.data}/posts.parquet", str(feed.store), "2024-03-01"
    )
    late_messages = [
        message(1, 5, post(-8)),
        message(2, 6, post(-8)),
        message(3, 7, post(7)),
    ]
    with crash_on_publish(survive=1), pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        feed.run(live.stream_engagement, late_messages)
    windows = feed.run(live.stream_engagement).select("window_start", "interactions")
    assert_same_rows(windows, [(at(-15), 30), (at(0), 10)])
    quarantined_df = Snapshot(feed.spark, str(feed.store)).held.read()
    assert collect_rows(quarantined_df) == [
        ("A", at(-15), late_messages[0][-1].decode(), 2)
    ]
