"""Analytics jobs for accounts, followers and posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from feedpulse.operators import clipping, followers, links, posts, sketches
from feedpulse.operators.engagement import windowed_engagement
from feedpulse.plans.inputs import archived
from feedpulse.sources.follower_history import FollowerHistory
from feedpulse.sources.stored import StoredTable
from feedpulse.sources.tables import DataFolder
from feedpulse.workspace import output_folder


def follower_history(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Merge profile scrapes into the SCD Type 2 history of each account's follower count.

    Scrapes are split into two loads that both span the full time range, so the second contains many
    late-arriving records. Rerun with the same ``store`` to merge more scrapes, in any order.
    """
    history = FollowerHistory(spark, output_folder(spark, store))
    profiles = DataFolder(spark, data_dir).read("profiles")
    in_first_load = xxhash64("scrape_id") < 0
    history.merge(profiles.filter(in_first_load))
    history.merge(profiles.filter(~in_first_load))
    return history.read()


def followers_asof_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing or invalid follower counts in archived posts via an as-of join to profiles."""
    profiles = DataFolder(spark, data_dir).read("profiles")
    return followers.fill_followers(archived(spark, data_dir), profiles)


def top_posts(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return each account's top posts by interactions, with their share of the account total."""
    return posts.top_posts(archived(spark, data_dir), count)


def post_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's interaction growth rate across its observations."""
    return posts.post_growth(archived(spark, data_dir))


def viral_posts(
    spark: SparkSession, data_dir: str, deviations: float = 6.0
) -> DataFrame:
    """Return posts whose interaction counts are outliers above their account's median."""
    return posts.viral_posts(archived(spark, data_dir), deviations)


def follower_tier_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each account's median engagement rate per post against its follower tier."""
    return posts.follower_tier_benchmark(DataFolder(spark, data_dir).read("posts"))


def clipped_baseline(
    spark: SparkSession, data_dir: str, deviations: float = 3.5
) -> DataFrame:
    """Compute mean interactions per post by account, sigma-clipping viral and corrupt values."""
    return clipping.clipped_baseline(
        DataFolder(spark, data_dir).read("posts"), deviations
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group usernames connected by shared posts and count each group's distinct posts."""
    return links.linked_accounts(DataFolder(spark, data_dir).read("raw_posts"))


def approx_distinct_posts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Store a sketch per account and day, then estimate distinct posts at each grouping level."""
    sketch_table = StoredTable(spark, output_folder(spark, store), key=["team", "day"])
    sketch_table.replace(sketches.post_summaries(archived(spark, data_dir)))
    return sketches.distinct_posts(sketch_table.read())


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of window engagement rates for chart scales and alert thresholds."""
    return sketches.rate_quantiles(windowed_engagement(archived(spark, data_dir)))
