"""Small general-purpose column helpers."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    log1p,
    sequence,
    signum,
)


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator expression so that it is evaluated once per row.

    The optimizer inlines a projected expression into every filter that uses it, which would repeat
    an expensive parse. Generator output is not inlined.
    """
    return explode(array(value))


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> Column:
    """Build a join condition on ``join_keys`` that treats nulls as equal."""
    return reduce(and_, (left[key].eqNullSafe(right[key]) for key in join_keys))


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 10_000) -> DataFrame:
    """Repeat each row ``count_col`` times (must be positive), capping array sizes at ``chunk``."""
    offsets = sequence(lit(0), col(count_col) - 1, lit(chunk))
    chunks = df.withColumn("_done", explode(offsets))
    copies = sequence(lit(1), least(col(count_col) - col("_done"), lit(chunk)))
    return chunks.withColumn("_copy", explode(copies)).drop("_done", "_copy", count_col)


def log_bin(value: str, resolution: int = 256) -> Column:
    """Return a log-scale bin index that is non-decreasing in ``value``.

    Each bin has a relative width of about ``1 / resolution``, so few bins cover a wide range.
    """
    number = col(value).cast("double")
    return floor(signum(number) * log1p(F.abs(number)) * resolution)
