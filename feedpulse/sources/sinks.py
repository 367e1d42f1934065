"""Exactly-once streaming writes to stored tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedpulse.session import using_defaults
from feedpulse.sources.files import Folder
from feedpulse.sources.stored import PARQUET_DEFAULTS, LoadId, StoredTable

# Without a watermark, state grows unbounded, so keep it off the JVM heap in RocksDB.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the keys would cost a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class RunConfig:
    """Run name and trigger configuration for a streaming job.

    Restarting with the same ``name`` resumes from the checkpoint; a different name starts a new run
    with empty outputs. If ``every`` sets a trigger interval, such as ``"2 seconds"``, the job runs
    until stopped. Otherwise it terminates after processing all available input.
    """

    name: str = "default"
    every: str | None = None

    def start(self, writer: DataStreamWriter, run_folder: Folder) -> StreamingQuery:
        """Start ``writer`` with its checkpoint in ``run_folder``."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        # A query copies the session's settings when it starts.
        with using_defaults(run_folder.spark, STATE_DEFAULTS | PARQUET_DEFAULTS):
            checkpoint_path = f"{run_folder.location}/checkpoint"
            return writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)


@contextmanager
def stopping(*queries: StreamingQuery) -> Iterator[None]:
    """Stop all ``queries`` when the block exits, even on error."""
    try:
        yield
    finally:
        for query in queries:
            query.stop()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate. If one fails or the wait is interrupted, stop them all."""
    with stopping(*queries):
        for query in queries:
            query.awaitTermination()


def append_stream(
    stream_df: DataFrame, table: StoredTable, run: RunConfig
) -> StreamingQuery:
    """Start appending a stateless stream to ``table`` through Spark's transactional file sink.

    Rows are first rebalanced on the partition columns to avoid writing one file per task per day.
    Adaptive query execution splits large day partitions across multiple tasks.
    """
    table.begin(run.name, stream_df.schema, file_sink=True)
    run_folder, (stream_df, partition_columns) = table.run_folder(), table.filed(
        stream_df
    )
    if partition_columns:
        stream_df = stream_df.hint("rebalance", *partition_columns)
    writer = stream_df.writeStream.format("parquet").option(
        "path", f"{run_folder.location}/rows"
    )
    return run.start(writer.partitionBy(*partition_columns), run_folder)


def upsert_stream(
    stream_df: DataFrame,
    table: StoredTable,
    run: RunConfig,
    metadata: dict | None = None,
    removed: Column | None = None,
) -> StreamingQuery:
    """Start upserting a streaming aggregate into ``table``, writing only changed rows."""
    table.begin(run.name, stream_df.schema, metadata)
    return start_foreach_batch(
        stream_df, partial(table.upsert, removed=removed), table, run
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, LoadId], None],
    commit_table: StoredTable,
    run: RunConfig,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch's new or changed rows.

    ``process_batch`` must pass the batch's load ID to every write and write to ``commit_table``
    last. If Spark replays a batch after a crash, it is skipped if already committed to that table.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        load_id = LoadId(run.name, batch_id)
        if commit_table.holds(load_id):
            # The batch must still be evaluated so that the state store is updated.
            batch_df.write.format("noop").mode("append").save()
        else:
            process_batch(batch_df, load_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch_once)
    return run.start(writer, commit_table.run_folder())
