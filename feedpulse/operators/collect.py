"""Build posts from the collector's profile visits and feed entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, struct

from feedpulse.functions.times import format_iso_timestamp
from feedpulse.operators.ranking import top_n_per_key

# Maximum number of feed entries kept per visit.
VISIT_LIMIT = 700


def collect_posts(
    profiles: DataFrame, entries: DataFrame, limit: int = VISIT_LIMIT
) -> DataFrame:
    """Convert each visit's first ``limit`` entries to posts, adding its team and follower count."""
    top_entries = top_n_per_key(
        entries, ["scrape_id"], ["feed_position"], limit, "_place"
    )
    return top_entries.join(
        profiles.select("scrape_id", "followers", "team"), "scrape_id"
    ).select(
        format_iso_timestamp("fetched_at").alias("timestamp"),
        col("shortcode").alias("post_id"),
        "likes",
        "comments",
        "followers",
        "team",
    )


def audit_visits(
    profiles: DataFrame, entries: DataFrame, limit: int = VISIT_LIMIT
) -> DataFrame:
    """Count entries, duplicates, missing positions, entries over ``limit`` and new posts per visit."""
    entry_count = F.sum("count")
    distinct_positions = count("*")
    expected_positions = F.max("feed_position") - F.min("feed_position") + 1
    entry_stats = (
        entries.groupBy("scrape_id", "feed_position")
        .count()
        .groupBy("scrape_id")
        .agg(
            entry_count.alias("entry_count"),
            (entry_count - distinct_positions).alias("repeated_entries"),
            (expected_positions - distinct_positions).alias("missing_positions"),
            greatest(entry_count - limit, lit(0)).alias("over_limit"),
        )
    )
    new_post_counts = (
        entries.filter(col("shortcode").isNotNull())
        .groupBy("username", "shortcode")
        .agg(F.min(struct("fetched_at", "scrape_id"))["scrape_id"].alias("scrape_id"))
        .groupBy("scrape_id")
        .agg(count("*").alias("new_posts"))
    )
    visits = profiles.select("scrape_id", lit(True).alias("has_profile"))
    counts = entry_stats.join(new_post_counts, "scrape_id", "left")
    return visits.join(counts, "scrape_id", "full").fillna(False).fillna(0)
