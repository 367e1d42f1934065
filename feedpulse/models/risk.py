"""Predict per-window count mismatches between the stream and the archive from the message log."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    exp,
    floor,
    lit,
    log2,
    struct,
    when,
    xxhash64,
)

from feedpulse.functions.columns import sum_or_zero
from feedpulse.functions.times import timestamp_literal
from feedpulse.operators.delivery import with_running_log_metrics
from feedpulse.operators.engagement import WINDOW_KEY, window_start, filter_by_team
from feedpulse.operators.messages import decode_posts, with_event_time
from feedpulse.operators.ordered import preceding_value
from feedpulse.schemas import MESSAGE_KEY, POST
from feedpulse.workspace import materialize

FEATURE_COLUMNS = [
    "has_repeats",
    "follows_gap",
    "follows_broken",
    "is_stray",
    "size_class",
]

REGULARIZATION = 1e-3


def window_risk(
    messages: DataFrame, archived: DataFrame, train_before: str
) -> DataFrame:
    """Predict the ``risk`` of a post count mismatch for streamed windows from ``train_before`` on.

    A logistic regression is trained on the message log features of earlier windows. The archive is
    used only for ``mismatch``: the training label before the cutoff and the actual outcome after it.
    """
    archive_counts = filter_by_team(archived).groupBy("team", window_start()).count()
    windows = materialize(
        build_window_features(messages)
        .join(archive_counts, WINDOW_KEY, "left")
        .withColumn("mismatch", ~col("message_count").eqNullSafe(col("count")))
    )
    is_training = col("window_start") < timestamp_literal(train_before)
    risk = _fit_risk(windows.filter(is_training)).alias("risk")
    return windows.filter(~is_training).select(
        *WINDOW_KEY, "message_count", "mismatch", risk
    )


def build_window_features(messages: DataFrame) -> DataFrame:
    """Compute the message count and delivery fault features for each streamed window.

    Duplicates suggest redelivery. An offset gap or an invalid message immediately before one of the
    window's messages suggests data loss. ``is_stray`` flags windows in which no message directly
    follows another from the same team.
    """
    log = materialize(
        with_event_time(decode_posts(messages)).select(
            *MESSAGE_KEY,
            when(col("event_time").isNotNull(), col("team")).alias("team"),
            window_start(),
            xxhash64(*POST.names).alias("content"),
        )
    )
    previous = col("before")
    features = {
        "has_repeats": count_distinct("content") < F.count("*"),
        "follows_gap": count_if(previous["log_offset"] + 1 < col("log_offset")) > 0,
        "follows_broken": count_if(previous.isNotNull() & previous["team"].isNull())
        > 0,
        "is_stray": count_if(previous["team"] == col("team")) == 0,
        "size_class": floor(log2(F.count("*"))),
    }
    return (
        filter_by_team(
            with_running_log_metrics(
                log, before=preceding_value(struct("log_offset", "team"))
            )
        )
        .groupBy(*WINDOW_KEY)
        .agg(
            F.count("*").alias("message_count"),
            *(features[name].cast("int").alias(name) for name in FEATURE_COLUMNS),
        )
    )


def _fit_risk(training_windows: DataFrame) -> Column:
    """Fit the model and return the mismatch probability as an expression over the feature columns.

    The features have low cardinality, so windows are aggregated losslessly into weighted examples.
    """
    label = col("mismatch").cast("double").alias("label")
    example_counts = materialize(
        training_windows.groupBy(*FEATURE_COLUMNS, label).count()
    )
    count = col("count")
    total, mismatched = example_counts.agg(
        *map(sum_or_zero, (count, count * col("label")))
    ).first()
    if mismatched in (0, total):
        return lit((mismatched + 1) / (total + 2))
    regression = LogisticRegression(
        weightCol="count", regParam=REGULARIZATION, tol=1e-4
    )
    examples = VectorAssembler(
        inputCols=FEATURE_COLUMNS, outputCol="features"
    ).transform(example_counts)
    model = regression.fit(examples)
    weights = model.coefficients.toArray().tolist()
    log_odds = model.intercept + sum(
        w * col(name) for w, name in zip(weights, FEATURE_COLUMNS)
    )
    return 1 / (1 + exp(-log_odds))
