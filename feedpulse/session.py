"""Spark session setup and default configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Read once, when Spark starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Beyond 2,000 partitions Spark records only average block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
}

# Applied to any session that reads a table, unless already set by the cluster or the caller.
HOT_KEY_DEFAULTS = {
    # One account can have a large share of all rows, so splitting skewed joins is worth a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Have each task keep only the top N rows per key before the shuffle, for any N.
    "spark.sql.optimizer.windowGroupLimitThreshold": str(2**31 - 1),
}

# Results do not depend on the session time zone; it only affects how timestamps are displayed.
DISPLAY_DEFAULTS = {"spark.sql.session.timeZone": "UTC"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("feedpulse")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_defaults(spark, HOT_KEY_DEFAULTS | DISPLAY_DEFAULTS)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def using_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Apply ``defaults`` to unset session config keys for the duration of the block."""
    applied_keys = apply_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply ``defaults`` to unset session config keys and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys
