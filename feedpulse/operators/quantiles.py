"""Exact order statistics per key, without sorting or collecting all values of a hot key.

A histogram per key locates the value intervals that contain the target positions. Oversized
intervals are split repeatedly, and only the remaining candidate values are sorted.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    floor,
    isnotnull,
    lit,
    row_number,
    shiftright,
    when,
)

from feedpulse.functions.columns import log_bin
from feedpulse.session import shuffle_partitions
from feedpulse.workspace import materialize

# Maps a key's value count to a 1-based position in its sorted values.
Position = Callable[[Column], Column]

# Intervals above the row limit are split into equal-width parts, unless all their values are equal.
MAX_SORTED_ROWS = 100_000
PARTS_PER_SPLIT = 1024


def percentile_position(percent: int) -> Position:
    """Return a function that computes the nearest-rank position ``ceil(count * percent / 100)``."""
    return lambda count: call_function("div", count * percent + 99, lit(100))


def medians(rows: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Compute ``value_count`` and the exact median per key.

    For an even count, the median is the mean of the two middle values.
    """
    middle_values = order_statistics(
        rows,
        keys,
        value,
        _lower=lambda count: shiftright(count + 1, 1),
        _upper=lambda count: shiftright(count, 1) + 1,
    )
    median = (col("_lower").cast("double") + col("_upper")) / 2
    return middle_values.select(*keys, "value_count", median.alias(name))


def order_statistics(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    is_hot: Column | None = None,
    **positions: Position,
) -> DataFrame:
    """Return each key's non-null count as ``value_count`` and its values at ``positions``.

    A histogram does not reduce the data for a small key. If ``is_hot``, a non-null predicate on the
    keys, is given, only hot keys use a histogram and all others are sorted in a single shuffle.

    Null keys are excluded. ``rows`` is read at least twice, so materialize it if it is expensive.
    """
    values = rows.select(*keys, value).filter(
        reduce(and_, map(isnotnull, [*keys, value]))
    )
    if is_hot is None:
        return _order_statistics_by_histogram(values, keys, value, positions)
    hot_stats = _order_statistics_by_histogram(
        values.filter(is_hot), keys, value, positions
    )
    return hot_stats.unionByName(
        _order_statistics_by_sort(values.filter(~is_hot), keys, value, positions)
    )


def _order_statistics_by_sort(
    values: DataFrame,
    keys: Sequence[str],
    value: str,
    positions: Mapping[str, Position],
) -> DataFrame:
    key_window = Window.partitionBy(*keys).orderBy(value)
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_columns = {
        "value_count": F.count("*").over(unbounded_window),
        "_below": row_number().over(key_window) - 1,
        "count": lit(1),
    }
    # AQE coalesces partitions by compressed size, which would sort these narrow rows in one task.
    repartitioned = values.repartition(shuffle_partitions(values.sparkSession), *keys)
    return _select_at_positions(
        repartitioned.withColumns(rank_columns), keys, value, positions
    )


def _order_statistics_by_histogram(
    values: DataFrame,
    keys: Sequence[str],
    value: str,
    positions: Mapping[str, Position],
) -> DataFrame:
    bin_key = [*keys, "_bin"]
    binned = values.withColumn("_bin", log_bin(value))
    bound_aggs = [F.min(value).alias("_low"), F.max(value).alias("_high")]
    low, high = col("_low"), col("_high")

    def with_rank_offsets(df: DataFrame, order_col: str) -> DataFrame:
        """Increment ``_below`` by the count of preceding values in the same parent interval."""
        interval_window = Window.partitionBy(*keys, "_below").orderBy(order_col)
        preceding_count = F.sum("count").over(interval_window) - col("count")
        return df.withColumn("_below", col("_below") + preceding_count)

    def filter_target_intervals(df: DataFrame) -> DataFrame:
        return with_rank_offsets(df, "_low").filter(
            reduce(or_, map(_holds, positions.values()))
        )

    def get_interval_values(intervals: DataFrame) -> DataFrame:
        return value_counts.join(intervals.drop("count"), bin_key).filter(
            col(value).between(low, high)
        )

    def split_intervals(intervals: DataFrame) -> DataFrame:
        split_index = floor((col(value) - low) / (high - low) * PARTS_PER_SPLIT).alias(
            "_part"
        )
        grouped = get_interval_values(intervals).groupBy(
            *bin_key, "value_count", "_below", split_index
        )
        return grouped.agg(F.sum("count").alias("count"), *bound_aggs).drop("_part")

    histogram = (
        binned.groupBy(*bin_key)
        .agg(F.count("*").alias("count"), *bound_aggs, lit(0).alias("_below"))
        .withColumn("value_count", F.sum("count").over(Window.partitionBy(*keys)))
    )
    intervals = materialize(filter_target_intervals(histogram))
    # Safe to broadcast: the value's type bounds the number of bins, regardless of row or key count.
    bins = broadcast(intervals.select("_bin").distinct())
    value_counts = (
        binned.join(bins, "_bin", "left_semi").groupBy(*bin_key, value).count()
    )
    needs_split = (col("count") > MAX_SORTED_ROWS) & (low < high)
    while not intervals.filter(needs_split).isEmpty():
        subintervals = filter_target_intervals(
            split_intervals(intervals.filter(needs_split))
        )
        intervals = materialize(
            intervals.filter(~needs_split).unionByName(subintervals)
        )

    return _select_at_positions(
        with_rank_offsets(get_interval_values(intervals), value), keys, value, positions
    )


def _select_at_positions(
    ranked: DataFrame,
    keys: Sequence[str],
    value: str,
    positions: Mapping[str, Position],
) -> DataFrame:
    aggs = (
        F.max(when(_holds(pos), col(value))).alias(name)
        for name, pos in positions.items()
    )
    return ranked.groupBy(*keys, "value_count").agg(*aggs)


def _holds(position: Position) -> Column:
    """Check whether ``position`` is in the rank range ``(_below, _below + count]``."""
    return (position(col("value_count")) - col("_below")).between(1, col("count"))
