"""Batch and streaming readers for the input tables, using their declared schemas."""

from collections.abc import Collection
from dataclasses import dataclass
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from feedpulse import schemas
from feedpulse.session import HOT_KEY_DEFAULTS, apply_defaults
from feedpulse.sources.files import Folder
from feedpulse.sources.stored import StoredTable

Reader = DataFrameReader | DataStreamReader

TABLE_SCHEMAS = {
    "accounts": schemas.ACCOUNT,
    "profiles": schemas.PROFILE,
    "raw_posts": schemas.FEED_ENTRY,
    "original_posts": schemas.POST,
    "posts": schemas.POST,
    "post_messages": schemas.MESSAGE,
    "report_ranges": schemas.REPORT_RANGE,
}

# Approximate micro-batch size used while a stream processes a backlog.
BATCH_BYTES = 32 << 30

# Format and reader options by file extension. All other inputs are read as Parquet.
OTHER_FORMATS = {
    ".orc": ("orc", {}),
    ".json": ("json", {}),
    ".jsonl": ("json", {}),
    ".csv": ("csv", {"header": "true", "enforceSchema": "false", "escape": '"'}),
}


def read_table(
    spark: SparkSession,
    location: str,
    schema: StructType,
    days: Collection[int] | None = None,
) -> DataFrame:
    """Read the ``schema`` columns from a file, a directory or a ``StoredTable``.

    ``days`` prunes the partitions of a day-partitioned ``StoredTable`` and is otherwise ignored.
    """
    apply_defaults(spark, HOT_KEY_DEFAULTS)
    table = StoredTable(spark, location)
    if table.exists():
        return table.read(days).select(*schema.names)
    return (
        _configure_reader(spark.read, location, schema)
        .load(location)
        .select(*schema.names)
    )


def stream_table(
    spark: SparkSession,
    location: str,
    schema: StructType,
    files_per_batch: int | None = None,
    bytes_per_batch: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the same sources as ``read_table``, processing the oldest files first."""
    apply_defaults(spark, HOT_KEY_DEFAULTS)
    options = _file_source_options(files_per_batch, bytes_per_batch)
    table = StoredTable(spark, location)
    if table.exists():
        return table.read_stream(options).select(*schema.names)
    reader = _configure_reader(spark.readStream, location, schema).options(**options)
    if Folder(spark, location).is_file():
        # The file source requires a directory or a glob, so express the file path as a glob.
        parent, slash, filename = location.rpartition("/")
        location = f"{parent}{slash}{{{filename}}}"
    return reader.load(location).select(*schema.names)


def _configure_reader(reader: Reader, location: str, schema: StructType) -> Reader:
    file_format, options = OTHER_FORMATS.get(
        PurePosixPath(location).suffix, ("parquet", {})
    )
    return reader.format(file_format).options(**options).schema(schema)


def _file_source_options(
    files_per_batch: int | None, bytes_per_batch: int
) -> dict[str, str]:
    """Build options that limit each micro-batch by file count if given, otherwise by bytes."""
    # By default Spark skips new files whose modification time is over a week behind the latest.
    options = {"maxFileAge": "36500d"}
    if files_per_batch:
        return options | {"maxFilesPerTrigger": str(files_per_batch)}
    return options | {"maxBytesPerTrigger": str(bytes_per_batch)}


@dataclass(frozen=True)
class DataFolder:
    """A directory containing each input table as ``<name>.parquet``."""

    spark: SparkSession
    root: str

    def location(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.location(name), TABLE_SCHEMAS[name])

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        return stream_table(
            self.spark, self.location(name), TABLE_SCHEMAS[name], files_per_batch
        )

    def messages(self) -> DataFrame:
        return self.read("post_messages")
