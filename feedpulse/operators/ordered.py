"""Skew-resistant running aggregates that avoid shuffling all rows for a key to one task.

A window partitioned by account sorts the largest account in a single task. Here each key's rows are
split into consecutive blocks. One window runs within each block, and a second, small window over
one summary row per block supplies the aggregate of the preceding blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    last,
    lit,
    max_by,
    struct,
    when,
)


@dataclass(frozen=True)
class PrecedingAggregate:
    """An associative aggregate of ``value`` over the rows preceding the current row."""

    value: Column | str
    # Aggregates ordered rows.
    fold: Callable[[Column | str], Column]
    # Computes the same aggregate over unordered rows, given each row's sort key.
    summarize: Callable[[Column | str, Column], Column]
    # Merges the partial aggregates of two consecutive ranges; null represents an empty range.
    combine: Callable[[Column, Column], Column]


def preceding_sum(value: Column | str) -> PrecedingAggregate:
    """Build an aggregate for the sum of the preceding values, or 0 if there are none."""
    return PrecedingAggregate(
        value,
        fold=F.sum,
        summarize=lambda column, _: F.sum(column),
        combine=lambda left, right: coalesce(left, lit(0)) + coalesce(right, lit(0)),
    )


def preceding_max(value: Column | str) -> PrecedingAggregate:
    """Build an aggregate for the maximum preceding value, or null if there is none."""
    return PrecedingAggregate(
        value, fold=F.max, summarize=lambda column, _: F.max(column), combine=greatest
    )


def preceding_value(value: Column | str) -> PrecedingAggregate:
    """Build an aggregate for the last non-null preceding value. Wrap the value in a struct to include nulls."""
    return PrecedingAggregate(
        value,
        fold=lambda column: last(column, ignorenulls=True),
        summarize=lambda column, sort_key: max_by(
            column, when(isnotnull(column), sort_key)
        ),
        combine=lambda left, right: coalesce(right, left),
    )


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    **aggregates: PrecedingAggregate,
) -> DataFrame:
    """Add a column per aggregate, computed over the preceding rows with the same key, sorted by ``order``.

    ``keys`` and ``block`` must not be null, ``order`` must have no ties within a key, and ``block``
    must be non-decreasing in ``order``. ``rows`` is read twice, so materialize it if it is expensive.
    """
    rows = rows.withColumn("_block", block)
    block_key = [*keys, "_block"]
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    row_window = preceding_frame.partitionBy(*block_key).orderBy(*order)
    block_window = preceding_frame.partitionBy(*keys).orderBy("_block")
    sort_key = struct(*order) if len(order) > 1 else col(order[0])

    summary_cols = []
    prefix_cols = []
    in_block_cols = {}
    combined_cols = {}
    for name, aggregate in aggregates.items():
        summary_cols.append(aggregate.summarize(aggregate.value, sort_key).alias(name))
        prefix_cols.append(
            aggregate.fold(name).over(block_window).alias(f"_carried_{name}")
        )
        in_block_cols[name] = aggregate.fold(aggregate.value).over(row_window)
        combined_cols[name] = aggregate.combine(col(f"_carried_{name}"), col(name))

    block_prefixes = (
        rows.groupBy(*block_key).agg(*summary_cols).select(*block_key, *prefix_cols)
    )
    joined = (
        rows.withColumns(in_block_cols)
        .join(block_prefixes, block_key)
        .withColumns(combined_cols)
    )
    return joined.drop("_block", *(f"_carried_{name}" for name in aggregates))
