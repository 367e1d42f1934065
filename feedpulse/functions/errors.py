"""Per-window and aggregate error metrics comparing streaming rates with batch rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    format_string,
    lit,
    sqrt,
    try_divide,
    when,
)


def absolute_error(stream_rate: Column, batch_rate: Column) -> Column:
    """Return the absolute difference of the rates, or null unless ``stream_rate`` is positive."""
    return when(stream_rate > 0, F.abs(stream_rate - batch_rate))


def relative_error(stream_rate: Column, batch_rate: Column) -> Column:
    """Return the absolute error as a fraction of the streaming rate."""
    return try_divide(absolute_error(stream_rate, batch_rate), stream_rate)


def error_scores(count_alias: str = "valid_windows") -> list[Column]:
    """Return count, MAE, RMSE and MAPE aggregates over rows with a non-null ``absolute_error``.

    MAPE is the mean ``relative_error``, a fraction rather than a percentage.
    """
    error = col("absolute_error")
    return [
        F.count(error).alias(count_alias),
        avg(error).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
        avg("relative_error").alias("mape"),
    ]


def partial_error_aggregates() -> list[Column]:
    """Return additive partial aggregates for the error metrics.

    Merging them with ``error_metrics_from_partials`` gives the same result as ``error_scores``.
    """
    error = col("absolute_error")
    return [
        F.count(error).alias("error_count"),
        F.sum(error).alias("error_sum"),
        F.sum(error * error).alias("error_squares"),
        F.sum("relative_error").alias("relative_error_sum"),
    ]


def error_metrics_from_partials() -> list[Column]:
    """Merge ``partial_error_aggregates`` rows into the valid window count, MAE, RMSE and MAPE."""
    count = coalesce(F.sum("error_count"), lit(0))
    return [
        count.alias("valid_windows"),
        try_divide(F.sum("error_sum"), count).alias("mae"),
        sqrt(try_divide(F.sum("error_squares"), count)).alias("rmse"),
        try_divide(F.sum("relative_error_sum"), count).alias("mape"),
    ]


def format_two_decimals(value: Column, suffix: str = "") -> Column:
    """Format ``value`` with two decimal places and no thousands separators, preserving nulls."""
    return when(value.isNotNull(), concat(format_string("%.2f", value), lit(suffix)))
