"""Windowed aggregations with bounded state, for streams that run indefinitely."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_seconds,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from feedpulse.functions.columns import repeat_rows
from feedpulse.functions.rates import TOTALS
from feedpulse.functions.times import MINUTE, add_seconds, from_micros
from feedpulse.operators.engagement import (
    WINDOW_KEY,
    WINDOW_SECONDS,
    window_start,
    window_totals,
    windowed_engagement,
    with_rates,
)
from feedpulse.operators.messages import (
    decode_posts,
    decode_valid_posts,
    with_event_time,
)
from feedpulse.schemas import MESSAGE_KEY, TIMED_POST_COLUMNS
from feedpulse.sources.sinks import RunConfig, start_foreach_batch, upsert_stream
from feedpulse.sources.stored import LoadId, StoredTable
from feedpulse.streaming.windows import window_table
from feedpulse.workspace import cached

WATERMARK_DELAY_SECONDS = 10 * MINUTE

# How far event time may be ahead of arrival time before the producer's clock is considered wrong.
MAX_CLOCK_SKEW_SECONDS = MINUTE


def start_watermarked_engagement(
    messages: DataFrame,
    output: str,
    run: RunConfig,
    grace_seconds: int = WATERMARK_DELAY_SECONDS,
) -> StreamingQuery:
    """Upsert changed windows, evicting state for those ``grace_seconds`` behind the latest post.

    Late posts for an evicted window are dropped. So are future-dated posts, which would otherwise
    advance the watermark past valid data.
    """
    # Spark's watermark starts at the epoch and would drop older windows even from the first batch.
    watermark_time = greatest(window_start(), timestamp_seconds(lit(1)))
    totals = (
        decode_valid_posts(messages)
        .filter(col("event_time") <= add_seconds("received_at", MAX_CLOCK_SKEW_SECONDS))
        .withColumn("progress", watermark_time)
        .withWatermark("progress", f"{WINDOW_SECONDS + grace_seconds} seconds")
        .groupBy("team", window_start(), "progress")
        .agg(*TOTALS.of_posts())
        .drop("progress")
    )
    return upsert_stream(with_rates(totals), window_table(messages, output), run)


def start_closed_windows(
    messages: DataFrame,
    output: str,
    run: RunConfig,
    grace_seconds: int = WATERMARK_DELAY_SECONDS,
) -> StreamingQuery:
    """Append each window to ``output`` once, when broker time is ``grace_seconds`` past its end.

    Late posts go to ``output/too_late``. The only state is the open windows' totals, stored in
    ``output/open``. Unlike a watermark, which advances once per batch, lateness is evaluated per post
    from ``received_at``, so batch boundaries have no effect if messages are processed in arrival
    order. If they are out of order, closed windows are not reopened and their posts count as late.
    """
    post_columns = [*MESSAGE_KEY, "received_at", *TIMED_POST_COLUMNS]
    posts = with_event_time(decode_posts(messages)).select(*post_columns)
    closed_table = window_table(messages, output)
    open_table = window_table(messages, f"{output}/open")
    late_table = StoredTable(
        messages.sparkSession, f"{output}/too_late", day_of="received_at"
    )
    closed_table.begin(
        run.name, windowed_engagement(posts).schema, {"grace_seconds": grace_seconds}
    )
    late_table.begin(run.name, posts.schema)
    open_table.begin(run.name, window_totals(posts).schema)
    closes_at = add_seconds("window_start", WINDOW_SECONDS + grace_seconds)

    def close_windows(batch: DataFrame, load_id: LoadId) -> None:
        previous_broker_time = from_micros(open_table.notes().get("clock"))
        seen_at = greatest("received_at", previous_broker_time)
        late_post = when(seen_at >= closes_at, struct(*post_columns)).alias("straggler")
        # In a single pass, aggregate on-time posts by window and keep late posts as separate rows.
        groups = (
            batch.withColumn("window_start", window_start())
            .groupBy(*WINDOW_KEY, late_post)
            .agg(*TOTALS.of_posts(), F.max(seen_at).alias("seen_at"))
        )
        with cached(groups):
            broker_time = greatest(F.max("seen_at"), previous_broker_time)
            broker_time_micros = groups.agg(unix_micros(broker_time)).first()[0]
            on_time_totals = groups.filter(
                isnull("straggler") & isnotnull("window_start")
            )
            combined_totals = open_table.read().unionByName(
                on_time_totals.drop("straggler", "seen_at")
            )
            windows = combined_totals.groupBy(*WINDOW_KEY).agg(*TOTALS.added())
            is_closed = closes_at <= from_micros(broker_time_micros)
            late_posts = repeat_rows(
                groups.filter(isnotnull("straggler")), "post_count"
            )
            late_table.append(late_posts.select("straggler.*"), load_id)
            closed_table.append(with_rates(windows.filter(is_closed)), load_id)
            open_table.replace(
                windows.filter(~is_closed), load_id, {"clock": broker_time_micros}
            )

    return start_foreach_batch(posts, close_windows, open_table, run)
