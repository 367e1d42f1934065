"""Skew-tolerant top-N selection and ranking per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedpulse.functions.columns import log_bin
from feedpulse.operators.ordered import preceding_sum, with_preceding_aggregates


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so fewer rows of a hot key are shuffled.
    ``session.HOT_KEY_DEFAULTS`` enables this optimization for limits of any size.
    """
    if limit < 1:
        raise ValueError(f"the limit must be at least 1, not {limit}")
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def with_rank(
    df: DataFrame, keys: Sequence[str], value: Column, rank_col: str
) -> DataFrame:
    """Add ``rank_col``, the rank per key by descending ``value``, with gaps after ties."""
    df = df.withColumn("_negated", 0 - value)
    value_counts = df.groupBy(*keys, "_negated").count()
    block = log_bin("_negated", resolution=4096)
    preceding_counts = with_preceding_aggregates(
        value_counts, keys, ["_negated"], block, _ahead=preceding_sum("count")
    )
    ranks = preceding_counts.select(
        *keys, "_negated", (col("_ahead") + 1).alias(rank_col)
    )
    return df.join(ranks, [*keys, "_negated"]).drop("_negated")
