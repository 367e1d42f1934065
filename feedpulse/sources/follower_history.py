"""The stored history of follower counts."""

from pyspark.sql import DataFrame, SparkSession

from feedpulse.operators.followers import follower_periods, follower_readings
from feedpulse.operators.lookup import skew_aware_join
from feedpulse.sources.stored import StoredTable

_READING_KEY = ["team", "fetched_at"]


class FollowerHistory:
    """Periods of constant follower count per account.

    A late-arriving scrape can split a period at any point, so the readings are stored as well.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._readings = StoredTable(spark, f"{location}/readings", key=_READING_KEY)
        self._periods = StoredTable(spark, f"{location}/periods", key=["team"])

    def read(self) -> DataFrame:
        return self._periods.read()

    def merge(self, profiles: DataFrame) -> None:
        """Upsert profile scrapes and recompute periods for the affected accounts only.

        Scrapes may arrive out of order. The merge is idempotent, so an interrupted load can be
        retried.
        """
        readings = follower_readings(profiles)
        if self._readings.exists():
            existing_readings = self._readings.read().join(
                readings, _READING_KEY, "left_semi"
            )
            readings = follower_readings(readings.unionByName(existing_readings))
        self._readings.upsert(readings)
        teams = profiles.select("team").distinct()
        affected_readings = skew_aware_join(
            self._readings.read(), teams, "team", "left_semi"
        )
        self._periods.upsert(follower_periods(affected_readings))
