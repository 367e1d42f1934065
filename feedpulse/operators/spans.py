"""Merging of overlapping or adjacent time intervals."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    least,
    sequence,
    timestamp_seconds,
    unix_micros,
    when,
)

from feedpulse.functions.times import DAY, add_seconds, day_number, from_micros


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap_seconds: int,
    measures: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Transitively merge each key's spans that are at most ``gap_seconds`` apart (gaps and islands).

    ``measures`` maps the other columns to their aggregate functions. Spans are merged within each
    day first. Only those within ``gap_seconds`` of midnight are then merged across days, so a window
    partition holds either one day of a key's spans or its day-boundary spans.
    """
    day_window = Window.partitionBy(*keys, "_day").orderBy(start_col)
    max_preceding_end = F.max(end_col).over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_span = col(start_col) > add_seconds(max_preceding_end, gap_seconds)
    measure_aggs = [agg_func(name).alias(name) for name, agg_func in measures.items()]

    def merge_by_day(segments: DataFrame) -> DataFrame:
        return (
            segments.withColumn("_breaks", starts_new_span)
            .withColumn("_chain", count_if("_breaks").over(day_window))
            .groupBy(*keys, "_day", "_chain")
            .agg(
                F.min(start_col).alias(start_col),
                F.max(end_col).alias(end_col),
                *measure_aggs,
            )
            .drop("_chain")
        )

    day_start = timestamp_seconds(col("_day") * DAY)
    day_end = add_seconds(day_start, DAY)
    is_first_segment = col("_day") == day_number(start_col)
    daily_segments = spans.withColumn("_day", explode_days(start_col, end_col)).select(
        *keys,
        "_day",
        greatest(start_col, day_start).alias(start_col),
        least(end_col, day_end).alias(end_col),
        *(when(is_first_segment, col(name)).alias(name) for name in measures),
    )
    has_leading_gap = add_seconds(start_col, -gap_seconds) > day_start
    has_trailing_gap = add_seconds(end_col, gap_seconds) < day_end
    day_if_interior = when(has_leading_gap & has_trailing_gap, col("_day"))
    return merge_by_day(
        merge_by_day(daily_segments).withColumn("_day", day_if_interior)
    ).drop("_day")


def explode_days(start: Column | str, end: Column | str) -> Column:
    """Generate one row per UTC day number from ``start`` to ``end``, inclusive."""
    return explode(sequence(day_number(start), day_number(end)))


def get_time_bounds(
    df: DataFrame, start_col: str, end_col: str | None = None
) -> tuple[Column, Column]:
    """Return the earliest and latest timestamps in ``df`` as literals for scan pruning."""
    bounds = df.agg(
        unix_micros(F.min(start_col)), unix_micros(F.max(end_col or start_col))
    ).first()
    return from_micros(bounds[0]), from_micros(bounds[1])
