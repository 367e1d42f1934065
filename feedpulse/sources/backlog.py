"""Replay a stored message log as a stream in arrival order, regardless of file order."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, timestamp_seconds, unix_seconds

from feedpulse.functions.times import DAY, HOUR
from feedpulse.sources.sinks import RunConfig, start_foreach_batch, await_queries
from feedpulse.sources.stored import LoadId, StoredTable

HOURS_PER_BATCH = 72


def in_arrival_order(
    messages: DataFrame, staging_path: str, run: RunConfig, hours: int
) -> Iterator[DataFrame]:
    """Yield new ``messages`` as one stream per arrival period of ``hours``, oldest first.

    Processing each stream fully before requesting the next gives a job one micro-batch per period,
    so it can close windows and evict state as it would in a live run. A single pass partitions the
    input stream by period into a table at ``staging_path``, and each partition is deleted once
    consumed. If there are no new messages, one empty stream is yielded.
    """
    if hours < 1:
        raise ValueError(f"a batch must cover at least an hour, not {hours}")
    # The table partitions by day, so map each period to its own synthetic day.
    period = floor(unix_seconds("received_at") / (hours * HOUR))
    staging_table = StoredTable(
        messages.sparkSession, staging_path, day_of=timestamp_seconds(period * DAY)
    )
    staging_table.begin(run.name, messages.schema, {"hours": hours})

    def stage_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        if not batch_df.isEmpty():
            staging_table.append(batch_df, load_id)

    await_queries(start_foreach_batch(messages, stage_batch, staging_table, run))
    if not staging_table.days():
        yield staging_table.read_stream(days=[])
    for pending_period in staging_table.days():
        yield staging_table.read_stream(days=[pending_period])
        staging_table.replace_days([pending_period])
