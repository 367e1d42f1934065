"""Message log audits for lost, duplicated, misrouted and late messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    least,
    lit,
    shiftright,
    struct,
    when,
)

from feedpulse.functions.columns import sum_or_zero
from feedpulse.functions.rates import interactions
from feedpulse.functions.times import HOUR, MICROS, floor_time, micros_between
from feedpulse.operators.engagement import WINDOW_KEY, WINDOW_SECONDS, window_start
from feedpulse.operators.feeds import union_feeds
from feedpulse.operators.messages import decode_posts, decode_valid_posts
from feedpulse.operators.ordered import (
    PrecedingAggregate,
    preceding_max,
    preceding_value,
    with_preceding_aggregates,
)
from feedpulse.operators.quantiles import order_statistics, percentile_position
from feedpulse.operators.skew import has_hot_key
from feedpulse.schemas import MESSAGE_KEY, POST
from feedpulse.workspace import materialize

LATENESS_LIMITS = (0, 15, 60, 600, 3600, 86400)

# Offsets are unique within a topic partition, so a block holds at most 2 ** OFFSET_BLOCK_BITS messages.
OFFSET_BLOCK_BITS = 16


def with_running_log_metrics(
    messages: DataFrame, **aggregates: PrecedingAggregate
) -> DataFrame:
    """Add aggregates over the messages with lower offsets in the same topic and partition."""
    block = shiftright("log_offset", OFFSET_BLOCK_BITS)
    return with_preceding_aggregates(
        messages, ["topic", "partition_id"], ["log_offset"], block, **aggregates
    )


def audit_delivery(archived: DataFrame, messages: DataFrame) -> DataFrame:
    """Reconcile archived posts with delivered messages per team, counting each duplicate."""
    sent, received = col("sent"), col("received")
    metrics = {
        "archived": sent,
        "delivered": received,
        "matched": least(sent, received),
        "lost": when(sent > received, sent - received),
        "redelivered": when((received > sent) & (sent > 0), received - sent),
        "unarchived": when(sent == 0, received),
    }
    feeds = {"sent": archived, "received": decode_posts(messages)}
    return (
        union_feeds(feeds)
        .groupBy(*POST.names)
        .agg(*(count_if(col("source") == name).alias(name) for name in feeds))
        .groupBy("team")
        .agg(*(sum_or_zero(metric).alias(name) for name, metric in metrics.items()))
    )


def audit_routing(messages: DataFrame, accounts: DataFrame) -> DataFrame:
    """Report whether the team owns the topic for each observed (topic, team) pair."""
    routes = (
        decode_posts(messages)
        .groupBy("topic", "team")
        .agg(
            count("*").alias("message_count"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    # If accounts share a topic, each is the owner for its own messages. For all other messages,
    # the owner is the team that sorts first.
    topic_owners = accounts.groupBy("topic").agg(F.min("team").alias("least_owner"))
    team_topics = accounts.select("team", col("topic").alias("home_topic"))
    owns_topic = col("home_topic") == col("topic")
    status = (
        when(col("least_owner").isNull(), "unknown_topic")
        .when(col("team").isNull(), "no_team")
        .when(owns_topic, "ok")
        .when(col("home_topic").isNotNull(), "misrouted")
        .otherwise("unknown_team")
    )
    resolved = routes.join(topic_owners, "topic", "left").join(
        team_topics, "team", "left"
    )
    return resolved.select(
        "topic",
        "team",
        when(owns_topic, col("team")).otherwise(col("least_owner")).alias("owner_team"),
        status.alias("status"),
        "message_count",
        "first_received_at",
        "last_received_at",
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the offset ranges missing between consecutive messages in each topic partition."""
    with_previous = with_running_log_metrics(
        messages, lower=preceding_value(struct("log_offset", "received_at"))
    )
    previous_offset = col("lower.log_offset")
    current_offset = col("log_offset")
    return with_previous.filter(current_offset > previous_offset + 1).select(
        "topic",
        "partition_id",
        (previous_offset + 1).alias("first_missing"),
        (current_offset - 1).alias("last_missing"),
        (current_offset - previous_offset - 1).alias("missing_count"),
        col("lower.received_at").alias("received_before"),
        col("received_at").alias("received_after"),
    )


def lateness_profile(messages: DataFrame) -> DataFrame:
    """Compute exact delay percentiles and counts of early and out-of-order messages per topic."""
    delay = micros_between("event_time", "received_at").alias("delay")
    arrivals = materialize(
        decode_valid_posts(messages).select(*MESSAGE_KEY, "event_time", delay)
    )
    counts = (
        with_running_log_metrics(arrivals, newest=preceding_max("event_time"))
        .groupBy("topic")
        .agg(
            count("*").alias("message_count"),
            count_if(col("delay") < 0).alias("early_count"),
            count_if(col("event_time") < col("newest")).alias("out_of_order_count"),
        )
    )
    delay_percentiles = order_statistics(
        arrivals,
        ["topic"],
        "delay",
        is_hot=has_hot_key(arrivals, ["topic"]),
        median_delay_us=percentile_position(50),
        p99_delay_us=percentile_position(99),
        max_delay_us=percentile_position(100),
    )
    return counts.join(delay_percentiles.drop("value_count"), "topic")


def lateness_loss_curve(
    messages: DataFrame, limits: Sequence[int] = LATENESS_LIMITS
) -> DataFrame:
    """Compute the data dropped at each watermark delay, assuming the watermark advances per message.

    The watermark tracks event time but is capped at arrival time, so a single future timestamp
    does not cause all later messages to be dropped. ``limits`` are delays in whole seconds.
    """
    if not limits or min(limits) < 0:
        raise ValueError(f"limits on lateness must be at least 0, not {limits}")
    arrivals = materialize(aggregate_arrivals(decode_valid_posts(messages)))
    arrival_times = arrivals.groupBy("received_at").agg(F.max("mark").alias("mark"))
    hour = floor_time("received_at", HOUR)
    watermarks = with_preceding_aggregates(
        arrival_times, [], ["received_at"], hour, progress=preceding_max("mark")
    )

    def explode_limits(df: DataFrame) -> DataFrame:
        return df.withColumn("limit_seconds", explode(lit(sorted(set(limits)))))

    sums = [F.sum(name).alias(name) for name in ("messages", "interactions")]
    late_arrivals = arrivals.filter(isnotnull("late")).select(
        "late.*", "messages", "interactions"
    )
    losses = (
        explode_limits(late_arrivals.join(watermarks.drop("mark"), "received_at"))
        .filter(_is_window_expired("progress", col("limit_seconds").cast("long")))
        .groupBy("limit_seconds", *WINDOW_KEY)
        .agg(*sums)
        .groupBy("limit_seconds")
        .agg(
            F.sum("messages").alias("dropped_messages"),
            F.sum("interactions").alias("dropped_interactions"),
            count("*").alias("affected_windows"),
        )
    )
    totals = explode_limits(
        arrivals.agg(sum_or_zero("messages").alias("message_count"))
    )
    return totals.join(losses, "limit_seconds", "left").fillna(0)


def aggregate_arrivals(posts: DataFrame) -> DataFrame:
    """Pre-aggregate ``posts`` into the much smaller input needed to compute watermark losses.

    The watermark lags arrival time, so only posts received after their window ends can be dropped.
    These keep their team, window and arrival time in ``late``. Other posts only advance the
    watermark, so only the earliest arrival is needed for each second of ``mark``.
    """
    late_key = when(
        _is_window_expired("received_at", 0), struct(*WINDOW_KEY, "received_at")
    )
    capped_event_time = floor_time(least("event_time", "received_at"), 1)
    return (
        posts.withColumn("window_start", window_start())
        .groupBy(late_key.alias("late"), capped_event_time.alias("mark"))
        .agg(
            F.min("received_at").alias("received_at"),
            count("*").alias("messages"),
            F.sum(interactions()).alias("interactions"),
        )
    )


def _is_window_expired(time_col: str, limit_seconds: Column | int) -> Column:
    return (
        micros_between("window_start", time_col)
        >= (limit_seconds + WINDOW_SECONDS) * MICROS
    )
