"""Reconciliation of the streaming snapshot against a batch recomputation from the archive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    greatest,
    grouping,
    lit,
    raise_error,
    when,
    xxhash64,
)

from feedpulse.functions.errors import (
    absolute_error,
    error_scores,
    relative_error,
    format_two_decimals,
)
from feedpulse.functions.rates import NullRule
from feedpulse.functions.times import add_seconds, utc_day
from feedpulse.operators.engagement import (
    WINDOW_BOUNDS,
    WINDOW_KEY,
    WINDOW_SECONDS,
    Bounds,
    batch_engagement,
    filter_by_team,
)
from feedpulse.operators.ranking import top_n_per_key
from feedpulse.operators.spans import merge_spans


def is_valid_window() -> Column:
    """Check whether a window has a positive streaming rate; only these windows are scored."""
    return col("engagement_rate") > 0


def compare(
    snapshot: DataFrame,
    archived: DataFrame,
    seconds: int = WINDOW_SECONDS,
    bounds: Bounds = "inclusive",
    nulls: NullRule = "per_column",
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return streaming and batch rates and their errors for each account window in ``snapshot``.

    ``archived`` contains posts with an ``event_time``. Windows found only in the archive are
    excluded. The job fails if the snapshot's window duration differs from ``seconds``. ``carried``
    lists additional snapshot columns to pass through.
    """
    duration_error = raise_error(
        f"the snapshot's windows do not last {seconds} seconds"
    )
    has_expected_duration = col("window_end") == add_seconds("window_start", seconds)
    rate = when(has_expected_duration, col("engagement_rate")).otherwise(duration_error)
    streamed = filter_by_team(snapshot).select(
        *WINDOW_BOUNDS, *carried, rate.alias("engagement_rate")
    )
    batch = batch_engagement(archived, seconds, bounds, nulls)
    joined = streamed.join(
        batch.select(*WINDOW_KEY, "batch_engagement_rate"), WINDOW_KEY, "left"
    )
    return with_errors(joined.fillna(0.0, "batch_engagement_rate"))


def with_errors(windows: DataFrame) -> DataFrame:
    """Add the errors between ``engagement_rate`` and ``batch_engagement_rate``."""
    rates = col("engagement_rate"), col("batch_engagement_rate")
    return windows.withColumns(
        {
            "absolute_error": absolute_error(*rates),
            "relative_error": relative_error(*rates),
        }
    )


def error_metrics(comparison: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute MAE, RMSE, MAPE and the mean batch rate over each account's valid windows.

    An account without valid windows keeps its row, with null errors and a batch rate of 0.
    ``extra_aggs`` are additional aggregates to compute in the same pass.
    """
    mean_batch_rate = coalesce(
        avg(when(is_valid_window(), col("batch_engagement_rate"))), lit(0.0)
    )
    return comparison.groupBy("team").agg(
        *extra_aggs,
        *error_scores(),
        (100 * avg("relative_error")).alias("mape_pct"),
        mean_batch_rate.alias("overall_batch_engagement"),
    )


def metrics_report(metrics: DataFrame, accounts: DataFrame) -> DataFrame:
    """Format the metrics of registered accounts for display.

    ``mape_text`` appends a percent sign to the unscaled fraction because report consumers expect
    that format. The true percentage is ``mape_pct`` in the metrics.
    """
    return metrics.join(accounts.select("team", "name"), "team").select(
        "team",
        "name",
        format_two_decimals(col("mae")).alias("mae_text"),
        format_two_decimals(col("rmse")).alias("rmse_text"),
        format_two_decimals(col("mape"), "%").alias("mape_text"),
        format_two_decimals(col("overall_batch_engagement"), "%").alias("overall_text"),
    )


def error_metrics_by_day(comparison: DataFrame) -> DataFrame:
    """Roll up error metrics per account and day, per day and overall, weighting windows equally."""
    level = when(grouping("day") == 1, "all").when(grouping("team") == 1, "day")
    return (
        comparison.filter(is_valid_window())
        .withColumn("day", utc_day("window_start"))
        .rollup("day", "team")
        .agg(level.otherwise("team_day").alias("level"), *error_scores())
        .select("level", "team", "day", "valid_windows", "mae", "rmse", "mape")
    )


def worst_windows(comparison: DataFrame, count: int = 5) -> DataFrame:
    """Return each account's top ``count`` windows by absolute error, earliest first on ties."""
    # Round so that floating-point noise does not affect the ordering.
    errors = comparison.withColumn("_size", F.round("absolute_error", 9)).filter(
        col("_size") > 0
    )
    top_errors = top_n_per_key(
        errors, ["team"], [desc("_size"), "window_start"], count, "error_rank"
    )
    return top_errors.select(
        "team", "error_rank", "window_start", *_aliased_rate_columns(), "absolute_error"
    )


def error_incidents(
    comparison: DataFrame, tolerance: float = 0.1, min_windows: int = 2
) -> DataFrame:
    """Find runs of consecutive windows whose relative error exceeds ``tolerance``.

    Runs shorter than ``min_windows`` are excluded.
    """
    violations = comparison.filter(F.round("relative_error", 6) > tolerance).select(
        "team",
        col("window_start").alias("incident_start"),
        col("window_end").alias("incident_end"),
        lit(1).alias("window_count"),
        col("relative_error").alias("max_relative_error"),
    )
    measures = {"window_count": F.sum, "max_relative_error": F.max}
    incidents = merge_spans(
        violations, ["team"], "incident_start", "incident_end", 0, measures
    )
    return incidents.filter(col("window_count") >= min_windows)


def sampled_comparison(
    snapshot: DataFrame, archived: DataFrame, sample_size: int = 10, seed: int = 0
) -> DataFrame:
    """Compare rates on a uniform sample of ``sample_size`` valid windows per account.

    Sampling uses a seeded hash, so it is deterministic across reruns and task retries. ``weight``
    is the number of valid windows that each sampled window represents.
    """
    valid_windows = (
        filter_by_team(snapshot)
        .filter(is_valid_window())
        .select(*WINDOW_BOUNDS, "engagement_rate")
    )
    hashed = valid_windows.withColumn("_lot", xxhash64(lit(seed), *WINDOW_KEY))
    sampled = top_n_per_key(
        hashed, ["team"], ["_lot", "window_start"], sample_size, "_place"
    )
    weights = valid_windows.groupBy("team").agg(
        greatest(F.count("*") / sample_size, lit(1.0)).alias("weight")
    )
    weighted = compare(sampled, archived).join(weights, "team")
    return weighted.select(*WINDOW_KEY, *_aliased_rate_columns(), "weight")


def _aliased_rate_columns() -> list[Column]:
    return [
        col("engagement_rate").alias("stream_rate"),
        col("batch_engagement_rate").alias("batch_rate"),
    ]
