"""Union and deduplication of posts from multiple feeds."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from feedpulse.operators.messages import with_event_time
from feedpulse.schemas import POST, TIMED_POST_COLUMNS


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union batch or streaming feeds, keeping duplicates and adding the feed name as ``source``."""
    tagged_feeds = (
        feeds[name].select(*POST.names, lit(name).alias("source")) for name in feeds
    )
    return reduce(DataFrame.unionByName, tagged_feeds)


def merge_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Deduplicate observations across feeds, adding a ``<feed>_copies`` count for each feed.

    Timestamps are compared as instants, regardless of format. Observations with an unparseable
    timestamp have ``readable`` set to false and keep the raw string in ``timestamp``.
    """
    is_unparseable = col("event_time").isNull()
    return (
        with_event_time(union_feeds(feeds))
        .groupBy(
            *TIMED_POST_COLUMNS,
            when(is_unparseable, col("timestamp")).alias("timestamp"),
        )
        .agg(
            *(count_if(col("source") == name).alias(f"{name}_copies") for name in feeds)
        )
        .withColumn("readable", ~is_unparseable)
    )
