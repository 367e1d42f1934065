"""Groups of usernames linked by shared posts, due to co-authoring or account renames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    nullif,
    posexplode,
    when,
)

from feedpulse.functions.columns import sum_or_zero
from feedpulse.functions.rates import interactions
from feedpulse.operators.lookup import skew_aware_join
from feedpulse.workspace import materialize


def linked_accounts(entries: DataFrame) -> DataFrame:
    """Return each username with its group's name, size, distinct post count and interactions.

    A group is named after its minimum username. Each post is attributed to the minimum username
    it appears under, and its other usernames are linked to that one. A widely shared post therefore
    creates one edge per username rather than one per pair.
    """
    shortcode = nullif("shortcode", lit("")).alias("shortcode")
    peak = F.max(interactions()).alias("peak")
    user_posts = materialize(entries.groupBy("username", shortcode).agg(peak))
    identified_posts = user_posts.filter(col("shortcode").isNotNull())
    posts = identified_posts.groupBy("shortcode").agg(
        F.min("username").alias("owner"), F.max("peak").alias("peak")
    )
    edges = skew_aware_join(identified_posts, posts.drop("peak"), "shortcode").select(
        "username", "owner"
    )

    owner_totals = posts.groupBy(col("owner").alias("username")).agg(
        count("*").alias("posts"), F.sum("peak").alias("interactions")
    )
    members = materialize(
        user_posts.select("username")
        .distinct()
        .join(connected_components(edges).toDF("username", "root"), "username", "left")
        .join(owner_totals, "username", "left")
        .withColumn("group_name", coalesce("root", "username"))
    )
    groups = members.groupBy("group_name").agg(
        count("*").alias("group_size"),
        sum_or_zero("posts").alias("group_posts"),
        sum_or_zero("interactions").alias("group_interactions"),
    )
    return skew_aware_join(members, groups, "group_name").select(
        "username", *groups.columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, parent)`` for each non-root node, where ``parent`` is its component's minimum node.

    ``edges`` has two node columns. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): chain length halves with
    each iteration, the edge count never grows, and adjacency lists are never collected.
    """
    node_cols = edges.columns
    edges = edges.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("parent")
    )
    edges = materialize(edges.filter(col("node") != col("parent")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_relink_to_min_parent(_compress_paths(edges)).distinct())
    return edges


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _compress_paths(edges: DataFrame) -> DataFrame:
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = skew_aware_join(edges, grandparents, "parent", "left")
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _relink_to_min_parent(edges: DataFrame) -> DataFrame:
    """Keep each node's minimum parent and relink its other parents to that one."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    joined = skew_aware_join(edges, _min_parents(edges), "node")
    return joined.select(child.alias("node"), col("least").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("has_parent", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("has_parent").alias("has_parent"), count("*").alias("links")
    )
    return degrees.filter((col("has_parent") == 1) & (col("links") > 1)).isEmpty()
