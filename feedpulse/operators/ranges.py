"""Posts and engagement over arbitrary time ranges, inclusive of the first and last second."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    col,
    explode,
    lit,
    struct,
    unix_seconds,
    when,
)

from feedpulse.functions.columns import sum_or_zero
from feedpulse.functions.errors import (
    partial_error_aggregates,
    error_metrics_from_partials,
)
from feedpulse.functions.rates import TOTALS
from feedpulse.functions.times import (
    add_seconds,
    timestamp_literal,
    parse_bound,
    parse_bound_column,
)
from feedpulse.operators.lookup import skew_aware_join
from feedpulse.schemas import RATE_INPUT_COLUMNS

# Totals are pre-aggregated in blocks of 1, 64, 4,096 and 262,144 seconds (about three days).
_STEP_BITS = 6
_BLOCK_BITS = [0, 6, 12, 18]


def posts_in_range(posts: DataFrame, start: str, end: str) -> DataFrame:
    """Return posts with ``event_time`` from ``start`` through the whole second of ``end``.

    Raises ``ValueError`` unless both bounds are valid UTC times in ``yyyy-MM-dd HH:mm:ss`` format.
    """
    event_time = col("event_time")
    raw_timestamp = col("timestamp")
    # UTC offsets are less than a day, so the raw date string can prune the scan before parsing.
    first_day = date.fromordinal(max(parse_bound(start).toordinal() - 1, 1))
    last_day = date.fromordinal(
        min(parse_bound(end).toordinal() + 1, date.max.toordinal())
    )
    date_filter = raw_timestamp.between(f"{first_day} 00", f"{last_day}T24")
    return posts.filter(
        date_filter
        & (event_time >= timestamp_literal(start))
        & (event_time < add_seconds(timestamp_literal(end), 1))
    )


def range_engagement(ranges: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute batch engagement per requested range, with null measures if a bound fails to parse.

    Ranges join to pre-aggregated blocks rather than individual posts, so a ten-year range costs
    little more than a one-minute range and overlapping requests share aggregates.
    """
    blocks = _group_blocks_by_range(
        _parse_range_bounds(ranges), posts, TOTALS.of_posts(nulls="per_column")
    )
    totals = blocks.agg(*(sum_or_zero(name).alias(name) for name in TOTALS.names))
    measures = {
        "post_count": TOTALS["post_count"],
        "interactions": TOTALS["interactions"],
        "average_followers": TOTALS.mean_followers(),
        "batch_engagement_rate": TOTALS.batch_rate(),
    }
    bounds_ok = col("first").isNotNull() & col("last").isNotNull()
    measure_columns = (
        when(bounds_ok, value).alias(name) for name, value in measures.items()
    )
    return totals.select(
        "range_id", "team", bounds_ok.alias("bounds_ok"), *measure_columns
    )


def range_dashboard(
    ranges: DataFrame, accounts: DataFrame, posts: DataFrame, comparison: DataFrame
) -> DataFrame:
    """Return name, batch rate and streaming accuracy per parseable range of a registered account.

    Accuracy is computed over the windows in ``comparison`` that start within the range.
    """
    requests = (
        _parse_range_bounds(ranges)
        .dropna()
        .join(accounts.select("team", "name"), "team")
    )
    errors = comparison.select(
        "team",
        col("window_start").alias("event_time"),
        "absolute_error",
        "relative_error",
    )
    events = posts.select(*RATE_INPUT_COLUMNS).unionByName(
        errors, allowMissingColumns=True
    )
    blocks = _group_blocks_by_range(
        requests,
        events,
        [*TOTALS.of_posts(nulls="per_column"), *partial_error_aggregates()],
    )
    rate = TOTALS.batch_rate().alias("period_rate")
    return blocks.agg(*TOTALS.added(), *error_metrics_from_partials()).select(
        "range_id", "team", "name", rate, "valid_windows", "mae", "rmse", "mape"
    )


def _parse_range_bounds(ranges: DataFrame) -> DataFrame:
    first, last = (
        unix_seconds(parse_bound_column(col(name)))
        for name in ("range_start", "range_end")
    )
    return ranges.select("range_id", "team", first.alias("first"), last.alias("last"))


def _group_blocks_by_range(
    requests: DataFrame, events: DataFrame, partial_aggs: Sequence[Column]
) -> GroupedData:
    """Aggregate ``events`` by team and time block, then group the largest blocks within each range.

    Blocks below the top level are only needed within the two parent blocks that contain the range's
    endpoints. Sums are never subtracted, so a large value outside a range causes no precision loss.
    """
    bits = col("bits")
    first = col("first")
    last = col("last")
    is_top_level = bits == _BLOCK_BITS[-1]

    def get_block_id(epoch_seconds: Column, size_bits: Column) -> Column:
        return call_function("shiftright", epoch_seconds, size_bits)

    def get_parent_id(epoch_seconds: Column) -> Column:
        return when(is_top_level, 0).otherwise(
            get_block_id(epoch_seconds, bits + _STEP_BITS)
        )

    def is_within_range(block_col: str, size_bits: Column) -> Column:
        block_before = get_block_id(first - 1, size_bits)
        block_after = get_block_id(last + 1, size_bits)
        return (col(block_col) > block_before) & (col(block_col) < block_after)

    epoch_seconds = unix_seconds("event_time")
    exploded_bits = explode(lit(_BLOCK_BITS))
    join_key = struct(
        "team", "bits", get_parent_id(epoch_seconds).alias("parent")
    ).alias("place")
    blocks = (
        skew_aware_join(events, requests.select("team").distinct(), "team", "left_semi")
        .withColumn("bits", exploded_bits)
        .groupBy(join_key, get_block_id(epoch_seconds, bits).alias("block"))
        .agg(*partial_aggs)
        .hint("rebalance")
    )
    endpoint_parents = array_distinct(array(get_parent_id(first), get_parent_id(last)))
    probes = requests.withColumn("bits", exploded_bits).withColumn(
        "parent", explode(endpoint_parents)
    )
    is_maximal_block = is_within_range("block", bits) & (
        is_top_level | ~is_within_range("parent", bits + _STEP_BITS)
    )
    keys_match = col("place") == struct("team", "bits", "parent")
    return probes.join(blocks, keys_match & is_maximal_block, "left").groupBy(
        *requests.columns
    )
