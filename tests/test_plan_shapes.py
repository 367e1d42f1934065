"""Test physical plan properties that determine whether a job scales."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when, xxhash64

from feedpulse import workflows
from feedpulse.catalog import JOBS
from feedpulse.models.likes import estimate_likes
from feedpulse.operators import posts as post_operators
from feedpulse.operators import quantiles
from feedpulse.operators.accounts import with_registered
from feedpulse.operators.delivery import lateness_profile
from feedpulse.operators.lookup import skew_aware_join
from feedpulse.operators.messages import encode_posts, filter_valid_event_time
from feedpulse.operators.ranking import top_n_per_key
from feedpulse.sources.tables import DataFolder
from feedpulse.streaming.alerts import ARRIVAL_ORDER, filter_newer_than_state
from feedpulse.workspace import cached, materialize


def get_final_plan(df) -> str:
    """Execute the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values: dict[str, str]):
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    """Disable automatic broadcast joins to get the plans used for large tables."""
    metadata_conf = {"spark.sql.maxMetadataStringLength": "2000"}
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", **metadata_conf}
    ):
        yield


@pytest.mark.parametrize(
    ("job", "shuffles", "scans"),
    [
        ("decode_messages", 0, 1),
        ("posts_in_range", 0, 1),
        ("batch_engagement", 1, 1),
        ("engagement_rollup", 2, 1),
        ("window_coverage_audit", 2, 2),
        ("error_metrics", 3, 2),
        ("error_attribution", 3, 2),
        ("worst_windows", 3, 2),
        ("top_posts", 3, 1),
        ("window_length_sweep", 4, 2),
        ("sampled_reconciliation", 6, 2),
        ("range_engagement", 9, 3),
        ("collect_to_metrics", 3, 2),
        ("daily_account_series", 2, 1),
        ("stream_batch_comparison", 2, 2),
        ("delivery_audit", 2, 2),
        ("error_metrics_by_day", 3, 2),
        ("error_incidents", 4, 2),
        ("offset_gaps", 4, 2),
        ("metrics_report", 4, 3),
        ("collection_audit", 5, 3),
        ("topic_routing_audit", 5, 3),
        ("dashboard_refresh", 15, 7),
    ],
)
def test_inputs_are_read_once_and_joined_on_keys(spark, tiny_dir, job, shuffles, scans):
    plan = get_final_plan(JOBS[job](spark, tiny_dir))
    assert len(re.findall(r"- Exchange ", plan)) <= shuffles
    assert plan.count("FileScan") == scans
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


def test_filters_do_not_duplicate_parse_expressions(spark, tiny_dir):
    plan = get_final_plan(JOBS["error_metrics"](spark, tiny_dir))
    assert plan.count("from_json(") == 2, "the plain parse and its fallback"
    assert (
        plan.count("RLIKE(") == 4 + 3
    ), "two layouts of time on each side, and three text fields"
    assert plan.count("(?!0000)") == 4, "the layouts of time alone"


def test_account_filter_pushdown_and_column_pruning_apply_to_both_scans(
    spark, tiny_dir, tmp_path
):
    archive_path = DataFolder(spark, tiny_dir).location("posts")
    workflows.backfill(spark, archive_path, str(tmp_path))
    plan = get_final_plan(
        workflows.metrics(spark, str(tmp_path), archive_path, team="KVX")
    )
    assert plan.count("EqualTo(team,KVX)") == 2
    assert "post_id" not in plan


def test_window_group_limit_is_applied_before_shuffle(spark, tiny_dir):
    assert re.search(
        r"WindowGroupLimit .*, 5, Partial",
        get_final_plan(JOBS["worst_windows"](spark, tiny_dir)),
    )


def test_post_growth_shuffles_and_sorts_once_without_skew(spark, tiny_dir):
    plan = get_final_plan(JOBS["post_growth"](spark, tiny_dir))
    assert plan.count("- Exchange ") == plan.count(" Sort [") == 1
    assert "Aggregate" not in plan


def test_hot_post_is_preaggregated_and_partitioned_by_minute(spark, sample_dir):
    posts = filter_valid_event_time(DataFolder(spark, sample_dir).read("posts"))
    is_hot = xxhash64("timestamp") % 2 == 0
    skewed_key = {
        name: when(is_hot, "hot").otherwise(col(name))
        for name in post_operators.POST_KEY
    }
    plan = get_final_plan(post_operators.post_growth(posts.withColumns(skewed_key)))
    assert "partial_max(interactions" in plan
    assert re.search(r"Exchange hashpartitioning\(team#\d+, post_id#\d+, minute#", plan)


def test_delay_histogram_is_built_only_for_hot_topics(spark, sample_dir, monkeypatch):
    histograms = []

    def materialize_spy(df):
        histograms.append(materialize(df))
        return histograms[-1]

    monkeypatch.setattr(quantiles, "materialize", materialize_spy)
    topic = when(col("log_offset") % 2 == 0, "hot").otherwise(col("topic"))
    profile = lateness_profile(
        DataFolder(spark, sample_dir).messages().withColumn("topic", topic)
    )
    binned_topics = {row.topic for row in histograms[0].collect()}
    assert "hot" in binned_topics and len(binned_topics) < len(profile.collect()) / 10
    assert re.search(
        r"BroadcastHashJoin \[_bin#\w+\], \[_bin#\w+\], LeftSemi",
        get_final_plan(profile),
    )


@pytest.fixture
def plain(spark):
    """Yield a session not configured by ``build_session``, with a 10 KB skew threshold."""
    session = spark.newSession()
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(session, skew_conf):
        yield session


@pytest.fixture
def lopsided_posts(plain, sample_dir):
    """Yield posts with valid event times, skewed so one account has over a third of the rows."""
    posts = filter_valid_event_time(
        DataFolder(plain, sample_dir).read("posts")
    ).repartition(8)
    team = when(xxhash64("post_id") % 3 == 0, "KVX").otherwise(col("team"))
    with settings(plain, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield posts.withColumn("team", team)


def test_skew_join_optimization_applies_in_any_session(plain, sample_dir):
    data = DataFolder(plain, sample_dir)
    posts = data.read("posts").repartition(8)
    accounts = data.read("accounts")
    joins = [
        encode_posts(posts, accounts),
        with_registered(posts, accounts)
        .groupBy("team", "registered")
        .agg(F.max("post_id")),
        skew_aware_join(posts, posts.groupBy("team").count(), "team"),
        estimate_likes(filter_valid_event_time(posts), "2024-02-28 00:00:00"),
    ]
    assert ["skew=true" in get_final_plan(joined) for joined in joins] == [True] * len(
        joins
    )


def test_viral_posts_handles_skew_in_both_joins(lopsided_posts, monkeypatch):
    captured_dfs = []

    def materialize_spy(df):
        captured_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(post_operators, "materialize", materialize_spy)
    viral_df = post_operators.viral_posts(lopsided_posts)
    assert "skew=true" in get_final_plan(captured_dfs[-1]), "the join with the medians"
    assert "skew=true" in get_final_plan(viral_df), "the join with the deviations"


def test_alerts_handle_join_skew_when_readings_are_cached(lopsided_posts):
    arrival_columns = (col("event_time").alias(name) for name in ARRIVAL_ORDER)
    reading = struct("event_time", "followers").alias("reading")
    readings = lopsided_posts.select("team", *arrival_columns, reading)
    state_df = materialize(
        readings.groupBy("team").agg(F.min("reading").alias("remembered"))
    )
    with cached(filter_newer_than_state(readings, state_df)) as candidates:
        assert "skew=true" in get_final_plan(candidates)


@pytest.mark.parametrize("limit", [3, 5000])
def test_top_n_applies_any_limit_before_single_shuffle(spark, tiny_dir, limit):
    posts = DataFolder(spark.newSession(), tiny_dir).read("posts")
    plan = get_final_plan(top_n_per_key(posts, ["team"], ["likes"], limit, "place"))
    assert f"{limit}, Partial" in plan and plan.count("- Exchange ") == 1


def test_larger_log_is_decoded_without_shuffle(spark, data_root):
    decoded = JOBS["decode_messages"](spark, str(data_root / "sf0.1"))
    assert "Exchange" not in decoded._jdf.queryExecution().executedPlan().toString()


def test_account_lookup_pushes_down_filter_without_shuffle(spark, tiny_dir):
    plan = get_final_plan(JOBS["account_posts"](spark, tiny_dir))
    assert "EqualTo(team,KVX)" in plan and "- Exchange " not in plan


def test_time_range_filter_is_pushed_down(spark, tiny_dir):
    plan = get_final_plan(JOBS["posts_in_range"](spark, tiny_dir))
    assert "GreaterThanOrEqual(timestamp,2024-02-29 00)" in plan


def test_reloaded_archive_is_read_without_shuffling_posts(spark, sample_dir):
    reloaded = JOBS["archive_reload_accounts"](spark, sample_dir)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "5k"}):
        plan = reloaded._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
