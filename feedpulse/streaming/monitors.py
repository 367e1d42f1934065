"""Streaming monitors that reconcile the message stream with the archive.

Both jobs union the two streams and aggregate by a shared key. Unlike a stream-stream join, this
needs no watermark, so either stream can lag arbitrarily far behind the other.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from feedpulse.functions.errors import (
    partial_error_aggregates,
    error_metrics_from_partials,
)
from feedpulse.functions.rates import Totals
from feedpulse.functions.times import HOUR, MINUTE, add_seconds, floor_time
from feedpulse.operators.engagement import (
    WINDOW_KEY,
    covering_windows,
    window_start,
    filter_by_team,
)
from feedpulse.operators.messages import decode_valid_posts, filter_valid_event_time
from feedpulse.operators.posts import POST_KEY, filter_identified_posts
from feedpulse.operators.reconcile import with_errors
from feedpulse.sources.sinks import RunConfig, start_foreach_batch, upsert_stream
from feedpulse.sources.stored import LoadId, StoredTable
from feedpulse.workspace import cached


def start_delivery_match(
    messages: DataFrame,
    archive: DataFrame,
    output: str,
    run: RunConfig,
    within_seconds: int = 10 * MINUTE,
) -> StreamingQuery:
    """Track archived observations with no matching message received within ``within_seconds``.

    An observation is inserted once it is archived and deleted if a matching message is read later.
    """
    key_columns = [*POST_KEY, "event_time"]
    is_on_time = col("received_at") <= add_seconds("event_time", within_seconds)
    delivered_posts = filter_identified_posts(decode_valid_posts(messages)).filter(
        is_on_time
    )
    delivered_keys = delivered_posts.select(*key_columns, lit(0).alias("copies"))
    archived_keys = filter_identified_posts(filter_valid_event_time(archive)).select(
        *key_columns, lit(1).alias("copies")
    )
    undelivered_copies = when(F.min("copies") > 0, F.sum("copies"))
    observations = (
        archived_keys.unionByName(delivered_keys)
        .groupBy(*key_columns)
        .agg(
            undelivered_copies.alias("archived_copies"), F.sum("copies").alias("copies")
        )
        .filter(col("copies") > 0)
        .drop("copies")
    )
    table = StoredTable(messages.sparkSession, output, key=key_columns)
    is_delivered = col("archived_copies").isNull()
    return upsert_stream(
        observations, table, run, {"within_seconds": within_seconds}, is_delivered
    )


def start_error_monitor(
    messages: DataFrame, archive: DataFrame, output: str, run: RunConfig
) -> StreamingQuery:
    """Maintain hourly MAE, RMSE and MAPE across all accounts.

    Per-window errors are stored in ``output/windows`` and their sums per account and hour in
    ``output/sums``. Each micro-batch recomputes only the affected sums from their day partitions.
    Subtracting a window's previous error instead would accumulate floating-point error.
    """
    stream_totals = Totals("stream_")
    batch_totals = Totals("batch_")
    input_columns = ["team", "likes", "comments", "followers"]
    is_streamed = col("streamed")
    streamed_posts = decode_valid_posts(messages).select(
        *input_columns, window_start(), lit(True).alias("streamed")
    )
    archived_posts = filter_valid_event_time(archive).select(
        *input_columns,
        explode(covering_windows()).alias("window_start"),
        lit(False).alias("streamed"),
    )
    errors = with_errors(
        filter_by_team(streamed_posts.unionByName(archived_posts))
        .groupBy(*WINDOW_KEY)
        .agg(
            *stream_totals.of_posts(is_streamed),
            *batch_totals.of_posts(~is_streamed, "per_column"),
        )
        .select(
            floor_time("window_start", HOUR).alias("hour_start"),
            *WINDOW_KEY,
            stream_totals.stream_rate().alias("engagement_rate"),
            batch_totals.batch_rate().alias("batch_engagement_rate"),
        )
    )
    spark = messages.sparkSession
    account_hour_key = ["hour_start", "team"]
    windows_table = StoredTable(
        spark, f"{output}/windows", key=WINDOW_KEY, day_of="hour_start"
    )
    sums_table = StoredTable(
        spark, f"{output}/sums", key=account_hour_key, day_of="hour_start"
    )
    hourly_table = StoredTable(spark, output, key=["hour_start"])
    windows_table.begin(run.name, errors.schema)
    sums_table.begin(
        run.name,
        windows_table.read([])
        .groupBy(*account_hour_key)
        .agg(*partial_error_aggregates())
        .schema,
    )
    hourly_table.begin(
        run.name,
        sums_table.read([])
        .groupBy("hour_start")
        .agg(*error_metrics_from_partials())
        .schema,
    )

    def update_metrics(changed_windows: DataFrame, load_id: LoadId) -> None:
        with cached(changed_windows):
            affected_days = windows_table.days_of(changed_windows)

            def group_affected_rows(
                table: StoredTable, key_columns: list[str]
            ) -> GroupedData:
                changed_keys = (
                    changed_windows.select(*key_columns).distinct().hint("rebalance")
                )
                return (
                    table.read(affected_days)
                    .join(changed_keys, key_columns, "left_semi")
                    .groupBy(*key_columns)
                )

            windows_table.upsert(changed_windows, load_id)
            sums_table.upsert(
                group_affected_rows(windows_table, account_hour_key).agg(
                    *partial_error_aggregates()
                ),
                load_id,
            )
            hourly_metrics = group_affected_rows(sums_table, ["hour_start"]).agg(
                *error_metrics_from_partials()
            )
            hourly_table.upsert(
                hourly_metrics, load_id, removed=col("valid_windows") == 0
            )

    return start_foreach_batch(errors, update_metrics, hourly_table, run)
