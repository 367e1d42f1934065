"""Message topics backed by Kafka or by the file system.

Both backends accept and return DataFrames with a ``topic`` and a binary ``value`` column.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedpulse.schemas import MESSAGE
from feedpulse.sources.files import Folder
from feedpulse.sources.sinks import RunConfig, append_stream
from feedpulse.sources.stored import LoadId, StoredTable
from feedpulse.sources.tables import BATCH_BYTES, stream_table

_RECORD_SCHEMA = StructType([MESSAGE["topic"], MESSAGE["value"]])
_RECEIVED_SCHEMA = StructType([*_RECORD_SCHEMA, MESSAGE["received_at"]])


class FolderTopics:
    """Topics backed by a ``StoredTable``, with exactly-once delivery.

    There is one topic per account, so cardinality is too high to partition by topic. Instead, bulk
    writes sort files by the topic column, so reading one topic skips the other topics' pages.
    ``received_at`` defaults to the current timestamp if the column is missing.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._table = StoredTable(spark, location, key=["topic"])

    def begin(self, run: RunConfig) -> None:
        """Initialize the topics for ``run`` so consumers can subscribe before a producer starts."""
        self._table.begin(run.name, _RECEIVED_SCHEMA, file_sink=True)

    def publish(self, messages: DataFrame) -> None:
        """Overwrite all topics with ``messages``."""
        self._table.replace(_select_received_columns(messages))

    def send(self, messages: DataFrame, load_name: str) -> None:
        """Append ``messages`` atomically. Retrying an interrupted ``load_name`` adds no duplicates."""
        self._table.append(
            _select_received_columns(messages), LoadId(load_name, self._table.version())
        )

    def reset(self, topics: DataFrame, messages: DataFrame) -> None:
        """Overwrite only the given ``topics`` with ``messages``, which may be empty."""
        self._table.replace_groups(_select_received_columns(messages), keys=topics)

    def publish_stream(
        self, messages: DataFrame, run: RunConfig, run_folder: Folder
    ) -> StreamingQuery:
        """Start publishing a stream, checkpointed in the table. A new run starts with empty topics."""
        return append_stream(_select_received_columns(messages), self._table, run)

    def read(self, topic: str | None = None) -> DataFrame:
        """Read the messages in ``topic``, or in all topics by default."""
        messages = self._table.read().select(*_RECORD_SCHEMA.names)
        return messages if topic is None else messages.filter(col("topic") == topic)

    def subscribe(
        self, files_per_batch: int | None = None, bytes_per_batch: int = BATCH_BYTES
    ) -> DataFrame:
        """Stream all topics from the earliest message, using the message log schema.

        File-backed topics have no partition IDs or offsets, so those columns are null. The location
        may also be a Parquet export of a broker's message log, which does include them.
        """
        table = self._table
        batch_limits = (files_per_batch, bytes_per_batch)
        if not table.exists():
            return stream_table(table.spark, table.location, MESSAGE, *batch_limits)
        messages = stream_table(
            table.spark, table.location, _RECEIVED_SCHEMA, *batch_limits
        )
        null_columns = dict.fromkeys(
            ("partition_id", "log_offset"), lit(None).cast("long")
        )
        return messages.withColumns(null_columns).select(*MESSAGE.names)

    def generation(self) -> str:
        """Return an ID that changes on overwrite, which invalidates consumer checkpoints."""
        return self._table.generation()


def _select_received_columns(messages: DataFrame) -> DataFrame:
    if "received_at" not in messages.columns:
        messages = messages.withColumn("received_at", current_timestamp())
    return messages.select(*_RECEIVED_SCHEMA.names)


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster. Requires Spark's Kafka connector on the classpath.

    Delivery is at-least-once, and topics can only be purged with Kafka's admin tools.
    """

    spark: SparkSession
    servers: str
    names: Sequence[str] = ()
    options: Sequence[tuple[str, str]] = ()

    def publish(self, messages: DataFrame) -> None:
        writer = messages.select(*_RECORD_SCHEMA.names).write.format("kafka")
        writer.options(**self.sink_options()).save()

    def send(self, messages: DataFrame, load_name: str) -> None:
        self.publish(messages)

    def reset(self, topics: DataFrame, messages: DataFrame) -> None:
        raise ValueError("only the broker's own tools can empty a Kafka topic")

    def publish_stream(
        self, messages: DataFrame, run: RunConfig, run_folder: Folder
    ) -> StreamingQuery:
        """Start publishing a stream, checkpointed under ``run_folder``."""
        writer = messages.select(*_RECORD_SCHEMA.names).writeStream.format("kafka")
        return run.start(
            writer.options(**self.sink_options()), run_folder.child("kafka")
        )

    def read(self, topic: str | None = None) -> DataFrame:
        options = self.source_options([topic] if topic else self.names)
        return as_message_log(self.spark.read.format("kafka").options(**options).load())

    def subscribe(
        self, files_per_batch: int | None = None, bytes_per_batch: int = BATCH_BYTES
    ) -> DataFrame:
        if files_per_batch or bytes_per_batch != BATCH_BYTES:
            raise ValueError(
                "size Kafka batches with the maxOffsetsPerTrigger option instead"
            )
        options = self.source_options(self.names)
        return as_message_log(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def generation(self) -> str:
        """Return a constant, since the Kafka connector reports missing offsets itself."""
        return ""

    def sink_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **dict(self.options)}

    def source_options(self, topic_names: Sequence[str]) -> dict[str, str]:
        """Build options to read ``topic_names``, or else ``subscribePattern``, from the earliest offsets."""
        if not topic_names and "subscribePattern" not in dict(self.options):
            raise ValueError(
                "name the topics to read, or give the option subscribePattern"
            )
        subscription = {"subscribe": ",".join(topic_names)} if topic_names else {}
        # Without minPartitions, the busiest account's partition would be read by a single task.
        parallelism = {"minPartitions": str(self.spark.sparkContext.defaultParallelism)}
        return {
            **subscription,
            **parallelism,
            "startingOffsets": "earliest",
            **self.sink_options(),
        }


def as_message_log(records: DataFrame) -> DataFrame:
    """Map Kafka records to the message log schema."""
    return records.select(
        "topic",
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("log_offset"),
        col("timestamp").alias("received_at"),
        "value",
    )


Topics = FolderTopics | KafkaTopics


def open_topics(spark: SparkSession, location: str) -> Topics:
    """Open topics at a directory or at ``kafka://host:port[/topic,...][?option=value&...]``."""
    url = urlsplit(location)
    if url.scheme != "kafka":
        return FolderTopics(spark, location)
    topic_names = [name for name in url.path.strip("/").split(",") if name]
    return KafkaTopics(spark, url.netloc, topic_names, parse_qsl(url.query))
