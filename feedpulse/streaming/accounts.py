"""Streaming aggregations of accounts and their posts."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline_outer,
    lit,
    max_by,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from feedpulse.functions.rates import Totals
from feedpulse.functions.times import utc_day
from feedpulse.operators.engagement import window_start, filter_by_team
from feedpulse.operators.messages import decode_posts, decode_valid_posts
from feedpulse.operators.posts import POST_KEY, filter_identified_posts
from feedpulse.schemas import MESSAGE_KEY, RATE_INPUT_COLUMNS
from feedpulse.sources.sinks import RunConfig, start_foreach_batch, upsert_stream
from feedpulse.sources.stored import LoadId, StoredTable
from feedpulse.workspace import cached

# Each overview row contains these lifetime sums and the totals for the latest window.
_LIFETIME_COLUMNS = ["post_count", "interactions"]
_LATEST_TOTALS = Totals("latest_")


def start_latest_posts(
    messages: DataFrame, output: str, run: RunConfig
) -> StreamingQuery:
    """Upsert the latest observation of each post, breaking event-time ties by latest arrival."""
    metric_columns = ["likes", "comments", "followers"]
    latest_record = F.max(
        struct("event_time", "received_at", *MESSAGE_KEY, *metric_columns)
    )
    latest_posts = (
        filter_identified_posts(decode_valid_posts(messages))
        .groupBy(*POST_KEY)
        .agg(
            latest_record["event_time"].alias("observed_at"),
            *(latest_record[name].alias(name) for name in metric_columns),
            F.min("event_time").alias("first_seen"),
            count("*").alias("message_count"),
        )
    )
    return upsert_stream(
        latest_posts, StoredTable(messages.sparkSession, output, key=POST_KEY), run
    )


def start_account_totals(
    messages: DataFrame, accounts: DataFrame, output: str, run: RunConfig
) -> StreamingQuery:
    """Maintain one row per registered account with its lifetime and latest-window totals.

    That row is the only state: a post for an older window updates just the lifetime totals. The
    first micro-batch after each start syncs the table with the account registry; later ones upsert
    only the affected accounts.
    """
    posts = filter_by_team(decode_valid_posts(messages)).select(*RATE_INPUT_COLUMNS)
    table = StoredTable(messages.sparkSession, output, key=["team"])
    table.begin(run.name, _build_overview(accounts, _account_windows(posts)).schema)
    registry_synced = False

    def process_batch(batch: DataFrame, load_id: LoadId) -> None:
        nonlocal registry_synced
        if registry_synced:
            with cached(_account_windows(batch)) as windows:
                affected_rows = table.read().join(
                    windows.select("team").distinct(), "team", "left_semi"
                )
                table.upsert(
                    _build_overview(affected_rows, windows, affected_rows), load_id
                )
        else:
            table.replace(
                _build_overview(accounts, _account_windows(batch), table.read()),
                load_id,
            )
            registry_synced = True

    return start_foreach_batch(posts, process_batch, table, run)


def _account_windows(posts: DataFrame) -> DataFrame:
    """Aggregate posts into one partial overview row per account and window."""
    start = window_start().alias("latest_window_start")
    windows = posts.groupBy("team", start).agg(*_LATEST_TOTALS.of_posts())
    return windows.withColumns(
        {name: _LATEST_TOTALS[name] for name in _LIFETIME_COLUMNS}
    )


def _build_overview(
    accounts: DataFrame, windows: DataFrame, existing_rows: DataFrame | None = None
) -> DataFrame:
    """Merge new ``windows`` with ``existing_rows`` into one row per account in ``accounts``."""
    if existing_rows is not None:
        windows = windows.unionByName(existing_rows.select(*windows.columns))
    lifetime_aggs = [F.sum(name).alias(name) for name in _LIFETIME_COLUMNS]
    latest_aggs = [
        max_by(name, "latest_window_start").alias(name) for name in _LATEST_TOTALS.names
    ]
    team_totals = (
        windows.groupBy("team", "latest_window_start")
        .agg(*lifetime_aggs, *_LATEST_TOTALS.added())
        .groupBy("team")
        .agg(
            *lifetime_aggs,
            F.max("latest_window_start").alias("latest_window_start"),
            *latest_aggs,
        )
    )
    overview = (
        accounts.select("team", "name")
        .join(team_totals, "team", "left")
        .fillna(0, _LIFETIME_COLUMNS)
    )
    return overview.withColumn("latest_rate", _LATEST_TOTALS.stream_rate())


def start_heavy_accounts(
    messages: DataFrame, output: str, run: RunConfig, share: float = 0.01
) -> StreamingQuery:
    """Track heavy hitters: accounts that sent at least ``share`` of the messages received in a day.

    Each day's state is a frequent-items sketch. With ``40 / share`` counters it overestimates by
    less than a tenth of ``share`` and never underestimates, so there are no false negatives.
    """
    if not 0 < share <= 1:
        raise ValueError(f"the share must lie above 0 and at most at 1, not {share}")
    top_k, max_items_tracked = (lit(math.ceil(factor / share)) for factor in (2, 40))
    daily_counts = (
        filter_by_team(decode_posts(messages))
        .groupBy(utc_day("received_at").alias("day"))
        .agg(
            count("*").alias("day_messages"),
            call_function("approx_top_k", col("team"), top_k, max_items_tracked).alias(
                "top"
            ),
        )
    )
    heavy_hitters = F.filter(
        "top", lambda entry: entry["count"] / col("day_messages") >= share
    )
    entries = inline_outer(heavy_hitters).alias("team", "estimated_messages")
    rows = daily_counts.select("day", entries, "day_messages")
    table = StoredTable(messages.sparkSession, output, key=["day"])
    return upsert_stream(
        rows, table, run, {"share": share}, removed=col("team").isNull()
    )
