"""Entry points to collect, replay, consume and reconcile posts using explicit locations.

An input location is a file, a directory or a table written by another job. A topic location is a
directory or a ``kafka://`` address.

A stream tracks the files it has processed and would double-count rows from a rewritten input. To
prevent this, the run name used to resume it includes the generation of each stored input table.
"""

import inspect
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit
from pyspark.sql.streaming import StreamingQuery

from feedpulse.functions.rates import NullRule
from feedpulse.functions.times import DAY, timestamp_literal, parse_bound
from feedpulse.operators import ranges, reconcile
from feedpulse.operators.accounts import account_posts
from feedpulse.operators.collect import VISIT_LIMIT, collect_posts
from feedpulse.operators.engagement import WINDOW_SECONDS, Bounds, filter_by_team
from feedpulse.operators.messages import encode_posts, filter_valid_event_time
from feedpulse.operators.series import account_series
from feedpulse.schemas import ACCOUNT, FEED_ENTRY, MESSAGE, POST, PROFILE, REPORT_RANGE
from feedpulse.sources import loads
from feedpulse.sources.archive import Archive
from feedpulse.sources.backlog import HOURS_PER_BATCH, in_arrival_order
from feedpulse.sources.sinks import RunConfig, await_queries, stopping
from feedpulse.sources.snapshot import Snapshot
from feedpulse.sources.stored import LoadId, StoredTable
from feedpulse.sources.tables import BATCH_BYTES, read_table, stream_table
from feedpulse.sources.topics import open_topics
from feedpulse.streaming.replay import replay_accounts, resend_lost, start_replay
from feedpulse.streaming.views import VIEWS, OrderedView, View
from feedpulse.streaming.windows import start_engagement
from feedpulse.workspace import materialize

# Interval between consumer catch-up runs while the producers are active.
CATCH_UP_SECONDS = 30


def collect(
    spark: SparkSession,
    profiles: str,
    raw_posts: str,
    output: str,
    limit: int = VISIT_LIMIT,
    run: str | None = None,
) -> None:
    """Overwrite the post table at ``output`` with the first ``limit`` feed entries of each scrape.

    This is a no-op if ``run`` has already written the table.
    """
    table = StoredTable(spark, output)
    load_id = LoadId(run or _new_run_name())
    if not table.holds(load_id):
        scrapes = read_table(spark, profiles, PROFILE)
        feed_entries = read_table(spark, raw_posts, FEED_ENTRY)
        table.replace(collect_posts(scrapes, feed_entries, limit), load_id)


def publish(spark: SparkSession, archive: str, accounts: str, topics: str) -> None:
    """Bulk-reload the topics with the archived posts of registered accounts."""
    messages = encode_posts(
        read_table(spark, archive, POST), read_table(spark, accounts, ACCOUNT)
    )
    open_topics(spark, topics).publish(messages)


def replay(
    spark: SparkSession,
    source: str,
    accounts: str,
    topics: str,
    archive: str,
    run: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Replay the posts at ``source``, unchanged, to their accounts' topics and to the archive.

    A replay starts with empty topics and an empty archive, unless ``run`` names a run to resume.
    """
    run = run or _new_run_name()
    await_queries(
        *_start_senders(spark, source, accounts, topics, archive, run, files_per_batch)
    )


def replay_only(
    spark: SparkSession,
    source: str,
    accounts: str,
    topics: str,
    archive: str,
    teams: str | None = None,
) -> None:
    """Replay selected accounts into the existing topics and archive, overwriting only their data.

    ``teams`` is a comma-separated list of team codes and defaults to all registered accounts with
    posts at ``source``. An unregistered code raises ``ValueError``.
    """
    posts = read_table(spark, source, POST)
    registry = read_table(spark, accounts, ACCOUNT)
    if teams is None:
        selected_accounts = registry.join(
            posts.select("team").distinct(), "team", "left_semi"
        )
    else:
        selected_accounts = registry.filter(col("team").isin(teams.split(",")))
        if unknown_teams := set(teams.split(",")) - {
            account.team for account in selected_accounts.collect()
        }:
            raise ValueError(f"no account is registered as {sorted(unknown_teams)}")
    replay_accounts(
        posts, selected_accounts, open_topics(spark, topics), Archive(spark, archive)
    )


def resend(
    spark: SparkSession,
    archive: str,
    accounts: str,
    topics: str,
    snapshot: str,
    run: str = RunConfig.name,
) -> DataFrame:
    """Republish archived posts missing from the topics and return per-account MAE before and after.

    The consumer ``run`` catches up before and after the resend. Repeated calls publish nothing.
    """
    registry = read_table(spark, accounts, ACCOUNT)
    message_log = open_topics(spark, topics)
    window_seconds = Snapshot(spark, snapshot).window_seconds()

    def consume_and_measure(phase: str) -> DataFrame:
        consume(spark, topics, snapshot, window_seconds, run)
        account_metrics = metrics(spark, snapshot, archive).select(
            "team", "valid_windows", "mae"
        )
        message_counts = message_log.read().groupBy("topic").count()
        joined = registry.join(message_counts, "topic", "left").join(
            account_metrics, "team", "left"
        )
        stats = joined.fillna(0, ["count", "valid_windows"]).select(
            "count", *account_metrics.columns
        )
        return materialize(stats.toDF(phase, "team", f"valid_{phase}", f"mae_{phase}"))

    stats_before = consume_and_measure("before")
    resend_lost(read_table(spark, archive, POST), registry, message_log)
    resent_count = (col("after") - col("before")).alias("resent_posts")
    return stats_before.join(consume_and_measure("after"), "team").select(
        "team", resent_count, "valid_before", "mae_before", "valid_after", "mae_after"
    )


def consume(
    spark: SparkSession,
    topics: str,
    snapshot: str,
    window_seconds: int = WINDOW_SECONDS,
    run: str = RunConfig.name,
    every: str | None = None,
    files_per_batch: int | None = None,
    bytes_per_batch: int = BATCH_BYTES,
) -> None:
    """Update the engagement snapshot from the topics, resuming from the checkpoint of ``run``.

    If ``every`` sets a trigger interval, such as ``"2 seconds"``, run until interrupted. The
    snapshot is rebuilt if the topics have been reloaded since the previous run.
    """
    messages, run_config = _subscribe(
        spark, topics, run, every, files_per_batch, bytes_per_batch
    )
    await_queries(start_engagement(messages, snapshot, run_config, window_seconds))


def follow(
    spark: SparkSession,
    view: View,
    topics: str,
    output: str,
    accounts: str | None = None,
    archive: str | None = None,
    run: str = RunConfig.name,
    every: str | None = None,
    files_per_batch: int | None = None,
    bytes_per_batch: int = BATCH_BYTES,
) -> None:
    """Update a named streaming view from Kafka topics or a stored message log, like ``consume``.

    ``account_totals`` requires ``accounts``; ``delivery_match`` and ``error_monitor`` require
    ``archive``.
    """
    start_view, inputs = VIEWS[view], {}
    if accounts:
        inputs["accounts"] = read_table(spark, accounts, ACCOUNT)
    if archive:
        inputs["archive"] = stream_table(
            spark, archive, POST, files_per_batch, bytes_per_batch
        )
        run += StoredTable(spark, archive).generation()
    required_inputs = {"accounts", "archive"} & set(
        inspect.signature(start_view).parameters
    )
    if required_inputs != set(inputs):
        raise ValueError(
            f"besides the topics, {view} reads {' and '.join(required_inputs) or 'nothing'}"
        )
    messages, run_config = _subscribe(
        spark, topics, run, every, files_per_batch, bytes_per_batch
    )
    await_queries(start_view(messages, output=output, run=run_config, **inputs))


def catch_up(
    spark: SparkSession,
    view: OrderedView,
    log: str,
    output: str,
    hours_per_batch: int = HOURS_PER_BATCH,
    run: str = RunConfig.name,
) -> None:
    """Process a stored log's backlog through a streaming view that requires arrival order.

    The log may be unsorted. Rows are processed oldest first, ``hours_per_batch`` at a time, so the
    view's state stays as small as it would during real-time processing.
    """
    messages = stream_table(spark, log, MESSAGE)
    run_config = RunConfig(f"{run}-backlog")
    for stream in in_arrival_order(
        messages, f"{output}/backlog", run_config, hours_per_batch
    ):
        await_queries(VIEWS[view](stream, output=output, run=run_config))


def backfill(
    spark: SparkSession,
    archive: str,
    snapshot: str,
    window_seconds: int = WINDOW_SECONDS,
) -> None:
    """Rebuild the engagement snapshot from the archive."""
    posts = filter_valid_event_time(read_table(spark, archive, POST))
    Snapshot(spark, snapshot).backfill(posts, window_seconds)


def append(spark: SparkSession, source: str, load_number: int, archive: str) -> None:
    """Append the posts at ``source`` to the archive. Idempotent per ``load_number``."""
    Archive(spark, archive).append(read_table(spark, source, POST), load_number)


def reload_accounts(
    spark: SparkSession, source: str, load_number: int, archive: str
) -> None:
    """Overwrite archived posts only for the accounts that have posts at ``source``."""
    Archive(spark, archive).reload_accounts(
        read_table(spark, source, POST), load_number
    )


def merge(spark: SparkSession, source: str, load_number: int, snapshot: str) -> None:
    """Merge the posts at ``source`` into the snapshot's windows. Idempotent per ``load_number``."""
    Snapshot(spark, snapshot).merge(
        filter_valid_event_time(read_table(spark, source, POST)), load_number
    )


def apply_load(
    spark: SparkSession, source: str, load_number: int, archive: str, snapshot: str
) -> DataFrame:
    """Run ``append`` and ``merge`` for one load and return the audit log of changes per load."""
    stores = Archive(spark, archive), Snapshot(spark, snapshot)
    return loads.apply_load(read_table(spark, source, POST), load_number, *stores)


def close_days(spark: SparkSession, archive: str, snapshot: str, before: str) -> None:
    """Repair the snapshot's open days from the archive, up to the UTC day ``before`` (yyyy-MM-dd).

    Stop the consumer first. Once restarted, it withholds messages for the closed days.
    """
    snapshot_store = Snapshot(spark, snapshot)
    cutoff = f"{before} 00:00:00"
    # The last window that starts before the cutoff may extend past it.
    last_day = _day_of(cutoff) + snapshot_store.window_seconds() // DAY
    posts = read_table(
        spark, archive, POST, range(snapshot_store.first_open_day(), last_day + 1)
    )
    snapshot_store.repair(filter_valid_event_time(posts), timestamp_literal(cutoff))


def series(spark: SparkSession, snapshot: str, team: str | None = None) -> DataFrame:
    """Return stored rates as a chart series, filtered and sorted by time if ``team`` is given."""
    return account_series(Snapshot(spark, snapshot).read(), team)


def compare(
    spark: SparkSession,
    snapshot: str,
    archive: str,
    team: str | None = None,
    bounds: Bounds = "inclusive",
    nulls: NullRule = "per_column",
) -> DataFrame:
    """Compare stored and recomputed windows, filtered and sorted by time if ``team`` is given."""
    snapshot_store = Snapshot(spark, snapshot)
    windows = filter_by_team(snapshot_store.read(), team)
    archived_posts = filter_valid_event_time(
        filter_by_team(read_table(spark, archive, POST), team)
    )
    comparison = reconcile.compare(
        windows, archived_posts, snapshot_store.window_seconds(), bounds, nulls
    )
    return comparison if team is None else comparison.orderBy("window_start")


def metrics(
    spark: SparkSession,
    snapshot: str,
    archive: str,
    team: str | None = None,
    bounds: Bounds = "inclusive",
    nulls: NullRule = "per_column",
) -> DataFrame:
    """Return MAE, RMSE, MAPE and overall batch rate for ``team`` or each account with windows."""
    return reconcile.error_metrics(
        compare(spark, snapshot, archive, team, bounds, nulls)
    )


def report(
    spark: SparkSession,
    snapshot: str,
    archive: str,
    accounts: str,
    team: str | None = None,
) -> DataFrame:
    """Return a formatted report of the four ``metrics`` for ``team`` or each registered account."""
    registry = read_table(spark, accounts, ACCOUNT)
    return reconcile.metrics_report(metrics(spark, snapshot, archive, team), registry)


def posts_of(spark: SparkSession, archive: str, accounts: str, name: str) -> DataFrame:
    """Return all archived posts for the accounts with display name ``name``."""
    registry = read_table(spark, accounts, ACCOUNT)
    return account_posts(registry, read_table(spark, archive, POST), name)


def posts_between(spark: SparkSession, archive: str, start: str, end: str) -> DataFrame:
    """Return archived posts from second ``start`` through ``end``, pruning other day partitions."""
    posts = read_table(spark, archive, POST, range(_day_of(start), _day_of(end) + 1))
    return ranges.posts_in_range(filter_valid_event_time(posts), start, end)


def period_rates(spark: SparkSession, requests: str, archive: str) -> DataFrame:
    """Compute batch engagement from the archive for each account and period in ``requests``."""
    posts = filter_valid_event_time(read_table(spark, archive, POST))
    return ranges.range_engagement(read_table(spark, requests, REPORT_RANGE), posts)


def dashboard(
    spark: SparkSession, requests: str, accounts: str, archive: str, snapshot: str
) -> DataFrame:
    """Return display name, engagement and streaming accuracy per request, from stored data only."""
    return ranges.range_dashboard(
        read_table(spark, requests, REPORT_RANGE),
        read_table(spark, accounts, ACCOUNT),
        filter_valid_event_time(read_table(spark, archive, POST)),
        compare(spark, snapshot, archive),
    )


def show(spark: SparkSession, table: str, team: str | None = None) -> DataFrame:
    """Return the current rows of a stored table, optionally filtered by ``team``."""
    df = StoredTable(spark, table).read()
    return df if team is None else filter_by_team(df, team)


def compact(spark: SparkSession, table: str) -> None:
    """Rewrite a stored table to remove superseded rows. Not safe with concurrent writers."""
    StoredTable(spark, table).compact()


def leftovers(spark: SparkSession, table: str) -> DataFrame:
    """List a table's orphaned directories, which can be deleted once no job has the table open."""
    orphaned_dirs = lit(StoredTable(spark, table).leftovers()).cast("array<string>")
    return spark.range(1).select(explode(orphaned_dirs).alias("folder"))


def replay_and_consume(
    spark: SparkSession,
    source: str,
    accounts: str,
    output: str,
    window_seconds: int = WINDOW_SECONDS,
    run: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Run the producers and the consumer concurrently until every post has been consumed.

    Writes the ``topics``, ``archive`` and ``snapshot`` directories under ``output``. They start
    empty, unless ``run`` names a run to resume.
    """
    run = run or _new_run_name()
    topics = f"{output}/topics"
    archive = f"{output}/archive"
    producers = _start_senders(
        spark, source, accounts, topics, archive, run, files_per_batch
    )
    with stopping(*producers):
        producers_done = False
        while not producers_done:
            producers_done = all(
                producer.awaitTermination(CATCH_UP_SECONDS) for producer in producers
            )
            consume(spark, topics, f"{output}/snapshot", window_seconds, run)


def collect_and_reconcile(
    spark: SparkSession,
    profiles: str,
    raw_posts: str,
    accounts: str,
    output: str,
    limit: int = VISIT_LIMIT,
    window_seconds: int = WINDOW_SECONDS,
    run: str | None = None,
) -> DataFrame:
    """Collect, replay, consume and reconcile posts, returning error metrics per registered account.

    Each stage writes its result under ``output``. Calling again with the same ``run`` resumes the
    pipeline where it stopped.
    """
    run = run or _new_run_name()
    collected_path = f"{output}/collected"
    snapshot_path = f"{output}/snapshot"
    collect(spark, profiles, raw_posts, collected_path, limit, run)
    replay_and_consume(spark, collected_path, accounts, output, window_seconds, run)
    archived_posts = filter_valid_event_time(
        read_table(spark, f"{output}/archive", POST)
    )
    comparison = reconcile.compare(
        show(spark, snapshot_path),
        archived_posts,
        window_seconds,
        carried=["post_count"],
    )
    count_aggregates = F.sum("post_count").alias("post_count"), count("*").alias(
        "window_count"
    )
    return reconcile.error_metrics(comparison, *count_aggregates).drop("mape_pct")


def _start_senders(
    spark: SparkSession,
    source: str,
    accounts: str,
    topics: str,
    archive: str,
    run: str,
    files_per_batch: int | None,
) -> list[StreamingQuery]:
    posts = stream_table(spark, source, POST, files_per_batch)
    registry = read_table(spark, accounts, ACCOUNT)
    sinks = open_topics(spark, topics), Archive(spark, archive)
    return start_replay(
        posts,
        registry,
        *sinks,
        RunConfig(run + StoredTable(spark, source).generation()),
    )


def _subscribe(
    spark: SparkSession,
    topics: str,
    run: str,
    every: str | None,
    *batch_limits: int | None,
) -> tuple[DataFrame, RunConfig]:
    source = open_topics(spark, topics)
    return source.subscribe(*batch_limits), RunConfig(run + source.generation(), every)


def _day_of(bound: str) -> int:
    return int(parse_bound(bound).timestamp()) // DAY


def _new_run_name() -> str:
    return uuid.uuid4().hex
