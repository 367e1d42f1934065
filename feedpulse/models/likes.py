"""Imputation of hidden or missing like counts."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expm1,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
)

from feedpulse.functions.columns import sum_or_zero
from feedpulse.functions.rates import has_valid_followers, is_saturated
from feedpulse.functions.times import timestamp_literal
from feedpulse.operators.engagement import filter_by_team
from feedpulse.operators.lookup import skew_aware_join
from feedpulse.schemas import POST_FACT_COLUMNS
from feedpulse.workspace import materialize

# Shrink each account's offset toward zero by adding this many pseudo-posts with zero residual.
PRIOR_POSTS = 2

# Cap predictions at the range of the ``likes`` column.
_MAX_LOG_LIKES = float(np.log(2.0**31))


def estimate_likes(posts: DataFrame, train_before: str) -> DataFrame:
    """Return ``predicted_likes`` for posts with hidden likes and all posts from ``train_before`` on.

    Log likes are modelled as linear in log comments and log followers, plus a per-account offset.
    Both parts are fitted from per-account sums, so training takes a single pass over the earlier
    posts with visible likes.
    """
    valid_posts = filter_by_team(posts).filter(
        (col("comments") >= 0) & has_valid_followers()
    )
    has_visible_likes = isnotnull("likes") & (col("likes") >= 0)
    is_training = has_visible_likes & (
        col("event_time") < timestamp_literal(train_before)
    )
    features = [lit(1.0), log1p("comments"), log("followers")]
    terms = [*features, log1p("likes")]
    products = {
        f"sum_{i}_{j}": x * y
        for i, x in enumerate(features)
        for j, y in enumerate(terms)
    }
    sums = materialize(
        valid_posts.filter(is_training & ~is_saturated())
        .groupBy("team")
        .agg(*(F.sum(product).alias(name) for name, product in products.items()))
    )

    global_sums = sums.agg(*map(sum_or_zero, products)).first()
    normal_equations = np.reshape(global_sums, (len(features), len(terms)))
    weights = np.linalg.lstsq(
        normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-10
    )[0]

    def predict(values: list[Column]) -> Column:
        return sum(float(weight) * value for weight, value in zip(weights, values))

    *feature_sums, target_sum = (col(f"sum_0_{j}") for j in range(len(terms)))
    offset = (target_sum - predict(feature_sums)) / (feature_sums[0] + PRIOR_POSTS)
    log_likes = predict(features) + coalesce("offset", lit(0.0))
    predicted = expm1(least(greatest(log_likes, lit(0.0)), lit(_MAX_LOG_LIKES)))
    return (
        skew_aware_join(
            valid_posts.filter(~is_training),
            sums.select("team", offset.alias("offset")),
            "team",
            "left",
        )
        .withColumn("predicted_likes", predicted)
        .select(*POST_FACT_COLUMNS, "followers", "predicted_likes")
    )
