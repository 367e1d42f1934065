"""Alerts on sudden changes in an account's follower count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedpulse.functions.rates import has_valid_followers
from feedpulse.functions.times import MINUTE, floor_time
from feedpulse.operators.engagement import filter_by_team
from feedpulse.operators.messages import decode_valid_posts
from feedpulse.operators.ordered import preceding_max, with_preceding_aggregates
from feedpulse.schemas import MESSAGE_KEY
from feedpulse.sources.sinks import RunConfig, start_foreach_batch
from feedpulse.sources.stored import LoadId, StoredTable
from feedpulse.workspace import cached

ARRIVAL_ORDER = ["received_at", *MESSAGE_KEY]

_ALERT_SCHEMA = """
    team string, event_time timestamp, previous_followers bigint, followers bigint,
    change_pct double
"""


def start_follower_alerts(
    messages: DataFrame, output: str, run: RunConfig, percent: float = 2.0
) -> StreamingQuery:
    """Append an alert whenever an account's follower count changes by more than ``percent``.

    A reading is accepted only if its event time is later than all those already received for the
    account. Each account's last accepted reading is stored in ``output/last_readings``. Results are
    independent of batch boundaries only if micro-batches are processed in arrival order.
    """
    posts = filter_by_team(decode_valid_posts(messages)).filter(has_valid_followers())
    reading = struct("event_time", "followers").alias("reading")
    readings = posts.select("team", *ARRIVAL_ORDER, reading)
    alerts_table = StoredTable(messages.sparkSession, output, day_of="event_time")
    state_table = StoredTable(
        messages.sparkSession, f"{output}/last_readings", key=["team"]
    )
    alerts_table.begin(run.name, StructType.fromDDL(_ALERT_SCHEMA))
    state_table.begin(run.name, _latest_readings(readings).schema)

    def process_batch(batch: DataFrame, load_id: LoadId) -> None:
        with cached(filter_newer_than_state(batch, state_table.read())) as candidates:
            alerts_table.append(_detect_alerts(candidates, percent), load_id)
            state_table.upsert(_latest_readings(candidates), load_id)

    return start_foreach_batch(readings, process_batch, state_table, run)


def filter_newer_than_state(readings: DataFrame, state: DataFrame) -> DataFrame:
    """Join ``readings`` to ``state`` and keep those newer than the stored reading, if there is one."""
    # Deduplicate by account and event time: only the first arrival can be accepted.
    first_arrival = F.min(struct(*ARRIVAL_ORDER, "reading")).alias("first")
    deduplicated = (
        readings.groupBy("team", "reading.event_time")
        .agg(first_arrival)
        .select("team", "first.*")
    )
    return state.join(deduplicated, "team", "right").filter(
        _is_newer_than("remembered")
    )


def _is_newer_than(column: str) -> Column:
    return col(column).isNull() | (
        col("reading.event_time") > col(f"{column}.event_time")
    )


def _latest_readings(readings: DataFrame) -> DataFrame:
    return readings.groupBy("team").agg(F.max("reading").alias("remembered"))


def _detect_alerts(readings: DataFrame, percent: float) -> DataFrame:
    time_bucket = floor_time("received_at", MINUTE)
    previous = col("last_fresh.followers")
    current = col("reading.followers")
    # Use decimals so rounding error cannot trigger an alert for a change exactly at the threshold.
    threshold = previous * lit(percent).cast("decimal(12,6)")
    exceeds_threshold = (
        F.abs(current - previous).cast("decimal(20,0)") * 100 > threshold
    )
    # Event time breaks ties between messages with the same arrival time and no offsets.
    order_by = [*ARRIVAL_ORDER, "reading"]
    return (
        with_preceding_aggregates(
            readings, ["team"], order_by, time_bucket, newest=preceding_max("reading")
        )
        .withColumn("last_fresh", coalesce("newest", "remembered"))
        .filter(_is_newer_than("last_fresh") & exceeds_threshold)
        .select(
            "team",
            "reading.event_time",
            previous.alias("previous_followers"),
            current.alias("followers"),
            (100.0 * (current - previous) / previous).alias("change_pct"),
        )
    )
