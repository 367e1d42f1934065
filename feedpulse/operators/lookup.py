"""Lookup joins between a large, possibly skewed table and a table with one row per key."""

from pyspark.sql import DataFrame

# Maximum number of keys to collect to the driver and push down as a scan filter.
MAX_FILTER_KEYS = 500


def collect_keys_if_small(df: DataFrame, key: str) -> list | None:
    """Return the distinct non-null values of ``key``, or ``None`` if there are too many for a filter."""
    key_rows = df.select(key).dropna().distinct().take(MAX_FILTER_KEYS + 1)
    return (
        [value for (value,) in key_rows] if len(key_rows) <= MAX_FILTER_KEYS else None
    )


def skew_aware_join(
    rows: DataFrame, summary: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``summary``, an aggregate by ``key``, so that hot keys are split across tasks.

    AQE splits a skewed partition only if both sides of the join come directly from a shuffle. An
    aggregate is already partitioned by the join key and would be joined in place, leaving all rows
    for a hot key in one task. Rebalancing the summary first is cheap and prevents this.
    """
    return rows.join(summary.hint("rebalance"), key, how)
