"""Hot key detection, so that only skewed keys incur the cost of being split across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod, xxhash64

from feedpulse.session import shuffle_partitions

# Number of hash buckets per shuffle partition used to count rows.
BUCKETS_PER_PARTITION = 16

# A bucket is hot if its row count exceeds this fraction of an average shuffle partition.
HOT_SHARE = 0.25

# Spark's window operator buffers this many rows per key in a plain array; keys this small are
# never worth splitting.
ALWAYS_ORDINARY_ROWS = 4096


def has_hot_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Build a non-null predicate that is true for every key with too many rows for one task.

    Scans ``rows`` once and collects one count per hash bucket, regardless of key cardinality.
    The few keys that share a bucket with a hot key are also treated as hot.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    bucket = pmod(xxhash64(*keys), num_partitions * BUCKETS_PER_PARTITION)
    bucket_counts = dict(rows.groupBy(bucket).count().collect())
    threshold = max(
        HOT_SHARE * sum(bucket_counts.values()) / num_partitions, ALWAYS_ORDINARY_ROWS
    )
    return bucket.isin(
        [bucket_id for bucket_id, count in bucket_counts.items() if count > threshold]
    )
