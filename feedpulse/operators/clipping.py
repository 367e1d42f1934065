"""Baseline interactions per post for each account, computed by iterative sigma clipping.

Posts are first aggregated into a histogram of distinct values per account. Clipping only removes
values from the two tails, so a bounded number of tail bins is collected into one row, alongside
exact sums over the full histogram, and clipped iteratively within that row. If an account exhausts
either collected tail, the process repeats on the rest of its histogram.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from feedpulse.functions.columns import evaluate_once
from feedpulse.functions.rates import has_valid_counts, interactions
from feedpulse.operators.engagement import filter_by_team
from feedpulse.operators.ranking import top_n_per_key
from feedpulse.workspace import materialize

# Number of distinct values collected at a time from each tail of an account's histogram.
VALUES_PER_END = 1000

# Bounds are inclusive; this relative margin keeps rounding error from clipping a boundary value.
_ROUNDING_MARGIN = 1e-12

_EXACT_DECIMAL_TYPE = "decimal(38,0)"


def clipped_baseline(
    posts: DataFrame, num_stddevs: float = 3.5, values_per_end: int = VALUES_PER_END
) -> DataFrame:
    """Return each account's mean and population stddev after sigma clipping at ``num_stddevs``."""
    if num_stddevs < 1:
        raise ValueError("a limit below one deviation could remove every value")
    grouped = (
        filter_by_team(posts)
        .filter(has_valid_counts())
        .groupBy("team", interactions().alias("value"))
    )
    histogram = materialize(grouped.agg(count("*").alias("rows")))
    post_counts = histogram.groupBy("team").agg(F.sum("rows").alias("total"))

    stats, bounds = col("kept"), col("limits")
    has_converged = (stats["least"] >= bounds["low"]) & (
        stats["greatest"] <= bounds["high"]
    )
    is_in_bounds = col("value").between(
        greatest(stats["least"], bounds["low"]),
        least(stats["greatest"], bounds["high"]),
    )
    remaining = histogram.withColumn("removals", lit(0))
    converged_dfs = []
    while True:
        clipped = materialize(_clip_tails(remaining, num_stddevs, values_per_end))
        converged_dfs.append(clipped.filter(has_converged))
        if clipped.filter(~has_converged).isEmpty():
            break
        remaining = histogram.join(clipped.filter(~has_converged), "team").filter(
            is_in_bounds
        )
        remaining = remaining.select(
            *histogram.columns, (col("removals") + 1).alias("removals")
        )

    shifted_mean, stddev = _mean_and_stddev(stats)
    results = reduce(DataFrame.unionByName, converged_dfs).join(post_counts, "team")
    return results.select(
        "team",
        stats["rows"].alias("kept_rows"),
        (col("total") - stats["rows"]).alias("removed_rows"),
        col("removals").alias("rounds"),
        (stats["least"] + shifted_mean).alias("baseline_mean"),
        stddev.alias("baseline_stddev"),
    )


def _struct(**fields: Column) -> Column:
    return struct(*(field.alias(name) for name, field in fields.items()))


def _summarize_histogram() -> Column:
    """Aggregate a histogram into its min, max, row count, and exact sum and sum of squares."""
    weighted_value = col("rows").cast(_EXACT_DECIMAL_TYPE) * col("value")
    return _struct(
        least=F.min("value"),
        greatest=F.max("value"),
        rows=F.sum("rows"),
        total=F.sum(weighted_value),
        squares=F.sum(weighted_value * col("value")),
    ).alias("kept")


def _mean_and_stddev(stats: Column) -> tuple[Column, Column]:
    """Return the mean and stddev of values shifted by their minimum to limit cancellation error."""
    shifted_total = (
        stats["total"] - stats["rows"].cast(_EXACT_DECIMAL_TYPE) * stats["least"]
    )
    shifted_squares = stats["squares"] - stats["least"] * (
        stats["total"] + shifted_total
    )
    total = shifted_total.cast("double")
    squares = shifted_squares.cast("double")
    return (
        total / stats["rows"],
        sqrt(stats["rows"] * squares - total * total) / stats["rows"],
    )


def _clip_bounds(stats: Column, num_stddevs: float) -> Column:
    """Return the inclusive lower and upper bounds for one clipping pass."""
    shifted_mean, stddev = _mean_and_stddev(stats)
    radius = num_stddevs * (1 + _ROUNDING_MARGIN) * stddev
    min_value = stats["least"]
    return _struct(
        low=min_value + ceil(shifted_mean - radius),
        high=min_value + floor(shifted_mean + radius),
    )


def _clip_tails(histogram: DataFrame, num_stddevs: float, tail_size: int) -> DataFrame:
    """Clip outliers within each histogram's collected tails, subtracting them from the sums."""
    bins = col("cells")
    innermost_index = {"least": tail_size - 1, "greatest": tail_size}

    def drop_outer_bin(state: Column, tail: str, direction: int) -> Column:
        outer_bin = bins[state[tail]]
        stats = state["kept"]
        weighted_value = (
            outer_bin["rows"].cast(_EXACT_DECIMAL_TYPE) * outer_bin["value"]
        )
        updated_stats = (
            stats.withField(tail, bins[state[tail] + direction]["value"])
            .withField("rows", stats["rows"] - outer_bin["rows"])
            .withField("total", stats["total"] - weighted_value)
            .withField(
                "squares", stats["squares"] - weighted_value * outer_bin["value"]
            )
        )
        updated_state = state.withField(tail, state[tail] + direction).withField(
            "kept", updated_stats
        )
        is_tail_exhausted = (size(bins) == 2 * tail_size) & (
            state[tail] == innermost_index[tail]
        )
        return when(is_tail_exhausted, state).otherwise(updated_state)

    def advance_state(state: Column, _: Column) -> Column:
        stats, bounds = state["kept"], state["limits"]
        next_pass = (
            state.withField("limits", _clip_bounds(stats, num_stddevs))
            .withField("rows_before", stats["rows"])
            .withField("removals", state["removals"] + 1)
        )
        return (
            when(stats["least"] < bounds["low"], drop_outer_bin(state, "least", 1))
            .when(
                stats["greatest"] > bounds["high"],
                drop_outer_bin(state, "greatest", -1),
            )
            .when(stats["rows"] < state["rows_before"], next_pass)
            .otherwise(state)
        )

    initial_state = _struct(
        kept=col("kept"),
        limits=_clip_bounds(col("kept"), num_stddevs),
        least=lit(0),
        greatest=size(bins) - 1,
        rows_before=col("kept.rows"),
        removals=col("removals"),
    )
    # Each step drops a bin or starts a new pass after a drop, so two steps per bin always suffice.
    final_state = aggregate(
        sequence(lit(1), 2 * size(bins)), initial_state, advance_state
    )
    bins_by_side = histogram.withColumn("side", explode(lit([1, -1])))
    tail_bins = top_n_per_key(
        bins_by_side, ["team", "side"], [col("side") * col("value")], tail_size, "_n"
    )
    sorted_bins = sort_array(collect_set(struct("value", "rows"))).alias("cells")
    return (
        histogram.groupBy("team")
        .agg(_summarize_histogram(), F.max("removals").alias("removals"))
        .join(tail_bins.groupBy("team").agg(sorted_bins), "team")
        .select("team", evaluate_once(final_state).alias("final"))
        .select("team", "final.kept", "final.limits", "final.removals")
    )
