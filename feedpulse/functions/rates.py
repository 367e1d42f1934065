"""Engagement rate formulas.

A rate is ``100 * interactions / mean followers`` over a group of posts. Rates cannot be rolled up
by averaging, so jobs keep four additive totals and divide at the end. The totals are exact
integers, so the result is independent of aggregation order across tasks, batches and loads.
"""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, try_divide, when

NullRule = Literal["per_row", "per_column"]


def interactions(nulls: NullRule = "per_row") -> Column:
    """Return a post's likes plus comments, computed as a long to avoid integer overflow.

    With ``per_row``, the result is null if either count is null; ``per_column`` treats nulls as 0.
    """
    likes = col("likes").cast("long")
    comments = col("comments")
    if nulls == "per_row":
        return likes + comments
    if nulls == "per_column":
        return coalesce(likes, lit(0)) + coalesce(comments, lit(0))
    raise ValueError(f"nulls must be 'per_row' or 'per_column', not {nulls!r}")


def has_valid_counts() -> Column:
    """Check that likes and comments are both non-null and non-negative (negative means hidden)."""
    return (col("likes") >= 0) & (col("comments") >= 0)


def is_saturated() -> Column:
    """Check whether likes or comments equals the int32 maximum, which indicates a corrupt value."""
    return greatest("likes", "comments") == 2**31 - 1


def has_valid_followers() -> Column:
    """Check that the follower count is positive, so it can be used as a denominator."""
    return col("followers") > 0


def post_engagement_rate() -> Column:
    """Return a single post's interactions per 100 followers."""
    return try_divide(100.0 * interactions(), col("followers"))


@dataclass(frozen=True)
class Totals:
    """The four additive columns used to compute a rate. ``prefix`` allows several sets per row."""

    prefix: str = ""

    @property
    def names(self) -> list[str]:
        fields = ("post_count", "interactions", "follower_sum", "follower_readings")
        return [self.prefix + field for field in fields]

    def __getitem__(self, field: str) -> Column:
        return col(self.prefix + field)

    def of_posts(
        self, where: Column | None = None, nulls: NullRule = "per_row"
    ) -> list[Column]:
        """Return aggregates that compute totals from posts, optionally filtered by ``where``."""
        values = [lit(1), interactions(nulls), col("followers")]
        if where is not None:
            values = [when(where, value) for value in values]
        post_flag, interaction_count, followers = values
        # Use a decimal: large follower counts summed over billions of posts overflow 64 bits.
        follower_sum = F.sum(followers.cast("decimal(38,0)"))
        totals = (
            count(post_flag),
            F.sum(interaction_count),
            follower_sum,
            count(followers),
        )
        return [total.alias(name) for total, name in zip(totals, self.names)]

    def added(self) -> list[Column]:
        """Return aggregates that sum pre-aggregated totals."""
        return [F.sum(name).alias(name) for name in self.names]

    def added_where(self, source: "Totals", where: Column) -> list[Column]:
        """Return aggregates that sum ``source`` into these totals for rows matching ``where``."""
        pairs = zip(self.names, source.names)
        return [F.sum(when(where, col(src_col))).alias(name) for name, src_col in pairs]

    def added_over(self, source: "Totals", frame: WindowSpec) -> dict[str, Column]:
        """Return these totals as sums of ``source`` over a window frame, keyed by column name."""
        return {
            name: F.sum(src_col).over(frame)
            for name, src_col in zip(self.names, source.names)
        }

    def mean_followers(self) -> Column:
        """Return the mean of the non-null follower counts, weighting each post equally."""
        return try_divide(
            self["follower_sum"].cast("double"), self["follower_readings"]
        )

    def stream_rate(self) -> Column:
        """Return the streaming engagement rate.

        The rate is null if interactions or followers are missing, or the mean follower count is 0.
        It uses a single division so that equal ratios produce identical doubles.
        """
        numerator = 100.0 * self["interactions"] * self["follower_readings"]
        return try_divide(numerator, self["follower_sum"].cast("double"))

    def batch_rate(self) -> Column:
        """Return the batch rate: never null, and 0 unless the mean follower count is positive."""
        return coalesce(when(self["follower_sum"] > 0, self.stream_rate()), lit(0.0))


TOTALS = Totals()
