"""Account registry lookups.

The registry grows with the data, so the full table never gets a broadcast hint. Spark broadcasts it
automatically while it is small enough, and otherwise splits skewed account partitions adaptively.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from feedpulse.operators.lookup import collect_keys_if_small
from feedpulse.schemas import POST


def account_posts(accounts: DataFrame, posts: DataFrame, name: str) -> DataFrame:
    """Return all posts by accounts with display name ``name``, adding the account name and topic."""
    matching_accounts = accounts.filter(col("name") == name)
    teams = collect_keys_if_small(matching_accounts, "team")
    if teams is not None:
        posts = posts.filter(col("team").isin(teams))
        matching_accounts = broadcast(matching_accounts)
    return posts.join(matching_accounts, "team").select("name", "topic", *POST.names)


def with_registered(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add a ``registered`` flag that is true when the row's team exactly matches an account code."""
    registered_teams = accounts.select("team", lit(True).alias("registered"))
    return df.join(registered_teams, "team", "left").fillna(False, "registered")
