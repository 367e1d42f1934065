"""Mixing sources to target weights that change over a training run. Built-in functions only.

A source's schedule lists its weight at evenly spaced moments from the start of training to the end,
with straight lines between them. The integral of the schedule sets the source's share of the
budget. Its running integral is the source's cumulative demand for words, and the inverse of that
tells at which moment each document is due. Sorting by this position gives the training order.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    element_at,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from feedpulse.llm.frames import shuffle_partitions, materialize_to_parquet

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


class Mix(NamedTuple):
    # One row per source: source, source_size, weight, target.
    targets: DataFrame
    # One row per use of a document, in training order.
    draws: DataFrame


def word_count(text: Column | str) -> Column:
    """How many runs of anything but ASCII white space ``text`` has; 0 if it is null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Deal ``schedules`` out to the sources of ``docs``, taken by code point with null last."""
    choices = array(
        *(lit([float(weight) for weight in weights]) for weights in schedules)
    )
    place = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return (
        docs.select("source")
        .distinct()
        .withColumn("schedule", choices[place % len(schedules)])
    )


def mix_sources(
    docs: DataFrame,
    schedules: DataFrame,
    size: Column,
    budget: float = 1.5,
    max_epochs: float = 2.0,
    whole_documents: bool = False,
    seed: int = 0,
) -> Mix:
    """Draw from ``docs`` (doc_id, source) according to ``schedules`` (source, schedule).

    The sources share ``budget`` times the sum of all ``size``, by the integrals of their schedules.
    No target exceeds ``max_epochs`` times its source; the excess goes to the others by weight.

    Each source is read in an order that ``seed`` shuffles, epoch after epoch, until its rounded
    target is met. A draw has the columns of ``docs`` and also ``epoch`` (from 0), ``position``
    (0 to 1) and ``words``, which replace columns of those names. ``words`` is the document's size,
    except that a source's last draw takes only what the target still needs. With
    ``whole_documents`` it takes the whole document instead, if more than half of it is needed.

    Null is a source like any other. A source without schedule or weight, and a document of null or
    zero size, is never drawn. Null and negative weights count as 0. Repeated rows and rows without
    id are documents of their own; the latter are shuffled by their content, which also breaks ties.
    No rows give no draws. The result does not depend on partitions.
    """
    # Each source is cut into blocks by the leading bits of the shuffling hash, so that even the
    # largest is summed up in parallel. The number of blocks does not change the order.
    block_bits = (4 * shuffle_partitions(docs.sparkSession)).bit_length()
    size = greatest(size.cast("long"), lit(0))
    content = xxhash64(struct("*").cast("string"), lit(seed))
    lot = when(isnull("doc_id"), content).otherwise(xxhash64("doc_id", lit(seed)))
    rows = docs.select(
        struct("source").alias("origin"),
        shiftright(lot, 64 - block_bits).alias("block"),
        lot.alias("lot"),
        size.alias("size"),
        content.alias("content"),
        struct("*").alias("doc"),
    )
    blocks = materialize_to_parquet(
        rows.groupBy("origin", "block").agg(F.sum("size").alias("size"))
    )
    targets = materialize_to_parquet(
        _compute_source_targets(blocks, schedules, budget, max_epochs)
    )

    earlier_blocks = (
        Window.partitionBy("origin").orderBy("block").rowsBetween(*_PRECEDING_ROWS)
    )
    carried = F.sum("size").over(earlier_blocks).alias("carried")
    plans = blocks.select("origin", "block", carried).join(targets, "origin")
    earlier_rows = Window.partitionBy("origin", "block").orderBy(
        "lot", "size", "content"
    )
    within = F.sum("size").over(earlier_rows.rowsBetween(*_PRECEDING_ROWS))
    placed = rows.withColumn("within", within).join(plans, ["origin", "block"])
    first = coalesce("carried", lit(0)) + coalesce("within", lit(0))

    quota = least(F.round("target"), floor(max_epochs * col("source_size"))).cast(
        "long"
    )
    room = quota - first - 1 - (floor(col("size") / 2) if whole_documents else 0)
    epochs = sequence(lit(0), call_function("div", room, col("source_size")))
    is_drawn = (col("size") > 0) & (room >= 0)
    drawn = placed.withColumn("epoch", explode(when(is_drawn, epochs)))
    start = first + col("epoch") * col("source_size")
    needed = least("size", quota - start)
    share = (start + needed / 2) / quota
    draw = (
        col("doc")
        .withField("epoch", col("epoch"))
        .withField("words", col("size") if whole_documents else needed)
        .withField(
            "position", inverse_cumulative_demand(col("schedule"), col("demand"), share)
        )
    )
    draws = (
        drawn.select(draw.alias("doc"))
        .select("doc.*")
        .orderBy("position", "source", "doc_id")
    )
    return Mix(
        targets.select("origin.source", "source_size", "weight", "target"), draws
    )


def cumulative_demand(schedule: Column) -> Column:
    """The integral of ``schedule`` from the start of training up to each of its moments."""

    def integral(weight: Column, moment: Column) -> Column:
        total = aggregate(
            F.slice(schedule, 1, moment + 1), lit(0.0), lambda a, b: a + b
        )
        return (total - (schedule[0] + weight) / 2) / (F.size(schedule) - 1)

    return transform(schedule, integral)


def inverse_cumulative_demand(
    schedule: Column, demand: Column, share: Column
) -> Column:
    """When, from 0 to 1, the cumulative ``demand`` reaches the positive ``share`` of its total."""
    steps = F.size(schedule) - 1
    wanted = share * element_at(demand, -1)
    step = least(F.size(F.filter(demand, lambda reached: reached < wanted)), steps) - 1
    level = schedule[step]
    rise = schedule[step + 1] - schedule[step]
    area = (wanted - demand[step]) * steps
    # The root of level * x + rise * x^2 / 2 = area, in a form that also holds without a rise.
    root = sqrt(greatest(level * level + 2 * rise * area, lit(0.0)))
    return (step + least(try_divide(2 * area, level + root), lit(1.0))) / steps


def _compute_source_targets(
    blocks: DataFrame, schedules: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Each source's size, schedule, demand, weight and target. The windows see a row per source.

    Sources reach their caps in the order of cap over weight. If those before a source are capped,
    the others share what is left at a certain rate per unit of weight. Resharing until no target
    is above its cap ends at the highest of these rates.
    """
    given = transform(
        "schedule", lambda weight: greatest(weight.cast("double"), lit(0.0))
    )
    level = coalesce(get(given, 0), lit(0.0))
    schedules = schedules.groupBy(struct("source").alias("origin")).agg(
        F.max("schedule").alias("schedule")
    )
    sources = (
        blocks.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(schedules, "origin", "left")
        .withColumn(
            "schedule", when(F.size(given) > 1, given).otherwise(array(level, level))
        )
        .withColumn("demand", cumulative_demand(col("schedule")))
        .withColumn("weight", element_at("demand", -1))
    )
    cap = max_epochs * col("source_size")
    filling = Window.orderBy(try_divide(cap, "weight").asc_nulls_last(), "origin")
    everything = filling.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def rest(total: Column, part: Column) -> Column:
        used = F.sum(part).over(filling.rowsBetween(*_PRECEDING_ROWS))
        return total - coalesce(used, lit(0.0))

    words_left = rest(budget * F.sum("source_size").over(everything), cap)
    weight_left = rest(F.sum("weight").over(everything), col("weight"))
    rate = when(col("weight") > 0, try_divide(words_left, weight_left))
    share = coalesce(F.max("rate").over(everything), lit(0.0)) * col("weight")
    return (
        sources.withColumn("rate", rate)
        .withColumn("target", least(cap, share))
        .drop("rate")
    )
