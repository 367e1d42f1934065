"""The archive of raw posts, including duplicates."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from feedpulse.functions.times import parse_iso_timestamp
from feedpulse.schemas import POST
from feedpulse.sources.sinks import RunConfig, append_stream
from feedpulse.sources.stored import LoadId, StoredTable


class Archive:
    """Posts from all accounts, each tagged with the ``load_number`` that ingested it.

    Loads are atomic and idempotent per load number. Posts are partitioned by the UTC day of their
    timestamp; those with an unparseable timestamp go to the ``NO_DAY`` partition.
    """

    def __init__(self, spark: SparkSession, location: str):
        observed_at = parse_iso_timestamp(col("timestamp"))
        self.table = StoredTable(spark, location, key=["team"], day_of=observed_at)

    def read(self, days: Collection[int] | None = None) -> DataFrame:
        return self.table.read(days)

    def create(self, posts: DataFrame) -> None:
        """Overwrite the archive with ``posts`` as load 1."""
        self.table.replace(*_prepare_load(posts, 1))

    def create_from_stream(self, posts: DataFrame, run: RunConfig) -> StreamingQuery:
        """Start ingesting a stream of posts as load 1. A new run starts with an empty archive."""
        load_df, _ = _prepare_load(posts, 1)
        return append_stream(load_df, self.table, run)

    def append(self, posts: DataFrame, load_number: int) -> None:
        """Append a load without modifying earlier loads."""
        self.table.append(*_prepare_load(posts, load_number))

    def reload_accounts(self, posts: DataFrame, load_number: int) -> None:
        """Replace all rows for the accounts in ``posts`` without rewriting other accounts.

        Posts with a null ``team`` belong to no account, so they are neither loaded nor replaced.
        """
        self.table.replace_groups(
            *_prepare_load(posts.filter(isnotnull("team")), load_number)
        )

    def reset_accounts(self, accounts: DataFrame, posts: DataFrame) -> None:
        """Replace all rows for ``accounts`` with their ``posts`` (possibly none) as load 1."""
        load_df, _ = _prepare_load(
            posts.join(accounts.select("team"), "team", "left_semi"), 1
        )
        self.table.replace_groups(load_df, keys=accounts)


def _prepare_load(posts: DataFrame, load_number: int) -> tuple[DataFrame, LoadId]:
    load_df = posts.select(
        lit(load_number).cast("int").alias("load_number"), *POST.names
    )
    return load_df, LoadId(f"load-{load_number}")
