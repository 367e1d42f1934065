"""Account segmentation using k-means clustering."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count_if,
    expr,
    floor,
    least,
    lit,
    log1p,
    struct,
)

from feedpulse.operators.posts import filter_valid_rate_inputs
from feedpulse.operators.quantiles import order_statistics
from feedpulse.workspace import materialize

FEATURE_COLUMNS = {
    "log_followers": "followers",
    "log_likes": "likes",
    "log_comments": "comments",
}

# Clustering has converged when at most this fraction of accounts would be reassigned.
CONVERGENCE_TOLERANCE = 0.005

# Round coordinates so that floating-point summation order across tasks cannot affect assignments.
_DECIMALS = 10

Point = list[float]


def account_segments(posts: DataFrame, num_segments: int = 4) -> DataFrame:
    """Cluster accounts by their mean log followers, likes and comments using k-means.

    Clusters are initialized from equal-frequency follower buckets instead of random seeds. Results
    are therefore deterministic under any partitioning, and each iteration can only improve on the
    initial buckets.
    """
    if num_segments < 2:
        raise ValueError(f"at least two segments are needed, not {num_segments}")
    means = [
        avg(log1p(source_column)).alias(name)
        for name, source_column in FEATURE_COLUMNS.items()
    ]
    point = array(*(F.round(name, _DECIMALS) for name in FEATURE_COLUMNS))
    accounts = materialize(
        filter_valid_rate_inputs(posts)
        .groupBy("team")
        .agg(*means)
        .withColumn("point", point)
    )

    segment = _follower_bucket(accounts, num_segments)
    centroids, _ = _update_centroids(accounts, segment, segment)
    while centroids:
        reseeded_centroids = _reseed_empty_clusters(accounts, centroids, num_segments)
        distances = _squared_distances(reseeded_centroids)
        nearest_segment = array_position(distances, array_min(distances)) - 1
        new_centroids, reassigned_fraction = _update_centroids(
            accounts, segment, nearest_segment
        )
        if (
            reassigned_fraction <= CONVERGENCE_TOLERANCE
            and reseeded_centroids == centroids
        ):
            break
        segment = nearest_segment
        centroids = new_centroids
    return accounts.select(
        "team", *FEATURE_COLUMNS, segment.cast("int").alias("segment")
    )


def _follower_bucket(accounts: DataFrame, num_buckets: int) -> Column:
    """Return each account's equal-frequency follower bucket; earlier buckets take any remainder."""

    def make_boundary_rank_fn(bucket: int) -> Callable[[Column], Column]:
        return lambda count: floor(count / num_buckets) * bucket + least(
            count % num_buckets, lit(bucket)
        )

    log_followers = col("point")[0]
    boundary_ranks = {
        f"edge_{bucket}": make_boundary_rank_fn(bucket)
        for bucket in range(1, num_buckets)
    }
    audiences = accounts.select(log_followers.alias("audience"))
    boundaries = order_statistics(audiences, [], "audience", **boundary_ranks).first()
    above_boundary = (
        [(log_followers > boundaries[name]).cast("int") for name in boundary_ranks]
        if boundaries
        else []
    )
    return sum(above_boundary, lit(0))


def _update_centroids(
    accounts: DataFrame, old_segment: Column, new_segment: Column
) -> tuple[list[Point], float]:
    """Return the centroids of the non-empty new segments and the fraction of accounts reassigned."""
    means = (avg(col("point")[axis]) for axis in range(len(FEATURE_COLUMNS)))
    centroid = array(*(F.round(mean, _DECIMALS) for mean in means)).alias("centre")
    clusters = sorted(
        accounts.groupBy(new_segment.alias("segment"))
        .agg(
            centroid,
            F.count("*").alias("size"),
            count_if(old_segment != new_segment).alias("moved"),
        )
        .collect()
    )
    total = sum(cluster.size for cluster in clusters)
    return [cluster.centre for cluster in clusters], sum(
        cluster.moved for cluster in clusters
    ) / max(total, 1)


def _reseed_empty_clusters(
    accounts: DataFrame, centroids: list[Point], num_clusters: int
) -> list[Point]:
    """Reseed empty clusters with the points farthest from any centroid, while distinct ones remain."""
    while len(centroids) < num_clusters:
        min_distance = array_min(_squared_distances(centroids)).alias("gap")
        farthest = accounts.agg(F.max(struct(min_distance, "point"))).first()[0]
        if farthest.gap == 0:
            break
        centroids = [*centroids, farthest.point]
    return centroids


def _squared_distances(centroids: list[Point]) -> Column:
    """Return an array of squared Euclidean distances from an account to each centroid."""
    distance_exprs = (
        " + ".join(
            f"pow(point[{axis}] - {value!r}D, 2)" for axis, value in enumerate(centroid)
        )
        for centroid in centroids
    )
    return array(*map(expr, distance_exprs))
