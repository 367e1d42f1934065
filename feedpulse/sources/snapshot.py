"""The stored engagement snapshot: one row per team and window."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    timestamp_seconds,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from feedpulse.functions.columns import null_safe_join_condition, sum_or_zero
from feedpulse.functions.rates import TOTALS
from feedpulse.functions.times import DAY, day_number, utc_day
from feedpulse.operators.engagement import (
    WINDOW_KEY,
    WINDOW_SECONDS,
    window_start,
    window_totals,
    windowed_engagement,
    with_rates,
)
from feedpulse.sources.sinks import RunConfig, start_foreach_batch
from feedpulse.sources.stored import NO_DAY, LoadId, StoredTable
from feedpulse.workspace import cached

_DEFERRED_KEY = [*WINDOW_KEY, "message"]


class Snapshot:
    """Windowed engagement rates with their underlying totals and lineage.

    ``source`` is ``stream`` or ``archive``. ``first_load`` and ``last_load`` identify the loads
    that inserted and last updated a window. All methods expect posts with an ``event_time`` column.

    Windows are partitioned by day. The ``held`` table stores late messages for closed days, and
    the ``closings`` table records the changes made when each day was closed.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.table = StoredTable(spark, location, key=WINDOW_KEY, day_of="window_start")
        self.held = StoredTable(
            spark, f"{location}/held", key=_DEFERRED_KEY, day_of="window_start"
        )
        self._closings = StoredTable(spark, f"{location}/closings", key=["day"])

    def read(self, days: Collection[int] | None = None) -> DataFrame:
        return self.table.read(days)

    def cutoffs(self) -> list[int]:
        """Return the repair cutoffs as epoch days. Each cutoff closed the days before it."""
        return self.table.notes().get("cutoffs", [])

    def first_open_day(self) -> int:
        return max(self.cutoffs(), default=-NO_DAY)

    def window_seconds(self) -> int:
        return self.table.notes().get("window_seconds", WINDOW_SECONDS)

    def follow(
        self, posts: DataFrame, run: RunConfig, seconds: int = WINDOW_SECONDS
    ) -> StreamingQuery:
        """Start streaming decoded messages into the snapshot.

        A post for an open day updates its window no matter how late it arrives. Messages for closed
        days are written to ``held`` instead, with their occurrence count in ``copies``.
        """
        schema = _with_lineage(windowed_engagement(posts, seconds), "stream").schema
        self.table.begin(run.name, schema, {"window_seconds": seconds})
        cutoffs = self.cutoffs()
        start = window_start(seconds)
        late_message = when(
            day_number(start) < self.first_open_day(), col("value").cast("string")
        )
        totals = posts.groupBy("team", start, late_message.alias("message")).agg(
            *TOTALS.of_posts()
        )

        def upsert_windows(batch_df: DataFrame, load_id: LoadId) -> None:
            open_totals = batch_df.filter(isnull("message")).drop("message")
            self.table.upsert(
                _with_lineage(with_rates(open_totals, seconds), "stream"), load_id
            )

        def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
            if self.cutoffs() != cutoffs:
                raise RuntimeError(
                    "days were closed while the consumer ran; start it again"
                )
            if not cutoffs:
                return upsert_windows(batch_df, load_id)
            with cached(batch_df):
                self.held.upsert(
                    _to_deferred_rows(batch_df.filter(isnotnull("message")))
                )
                upsert_windows(batch_df, load_id)

        return start_foreach_batch(totals, process_batch, self.table, run)

    def backfill(
        self, posts: DataFrame, seconds: int = WINDOW_SECONDS, source: str = "archive"
    ) -> None:
        """Overwrite the snapshot with windows computed from ``posts``, as load 1."""
        windows = _with_lineage(windowed_engagement(posts, seconds), source, 1, 1)
        self.table.replace(windows, LoadId("load-1"), {"window_seconds": seconds})

    def merge(self, posts: DataFrame, load_number: int) -> None:
        """Merge a load of posts into the affected windows. Idempotent per ``load_number``."""
        load_id = LoadId(f"load-{load_number}")
        seconds = self.window_seconds()
        if self.table.holds(load_id):
            return
        if not self.table.exists():
            self.table.begin(
                "loads", _with_lineage(windowed_engagement(posts), "archive").schema
            )
        with cached(window_totals(posts, seconds)) as new_totals:
            merged = merge_with_stored_totals(
                self.table, new_totals, F.max("first_load").alias("first_load")
            )
            first_load = coalesce("first_load", lit(load_number))
            windows = _with_lineage(
                with_rates(merged, seconds), "archive", first_load, load_number
            )
            self.table.upsert(windows, load_id)

    def outcomes(
        self, load_number: int, days: Collection[int] | None = None
    ) -> DataFrame:
        """Return the snapshot with each window's upsert ``outcome`` for the latest load."""
        inserted = when(col("first_load") == load_number, "inserted")
        outcome = inserted.when(col("last_load") == load_number, "updated").otherwise(
            "unchanged"
        )
        return self.read(days).withColumn("outcome", outcome)

    def repair(self, archived_posts: DataFrame, cutoff: Column) -> None:
        """Close the open days that end by ``cutoff``, rebuilding their windows from the archive.

        The days are replaced atomically. Days that stay open or were already closed are neither
        read nor written, and later messages cannot undo the repair. A null ``cutoff`` is a no-op.
        """
        (cutoff_day,) = self.table.spark.range(1).select(day_number(cutoff)).first()
        cutoffs = self.cutoffs()
        first_day = self.first_open_day()
        seconds = self.window_seconds()
        if cutoff_day is None or cutoff_day <= first_day:
            return
        days = range(first_day, cutoff_day)
        posts = archived_posts.filter(
            day_number(window_start(seconds)).between(first_day, cutoff_day - 1)
        )
        with cached(
            _with_lineage(windowed_engagement(posts, seconds), "archive")
        ) as windows:
            changes = _changes_by_day(self.read(days), windows)
            if cutoffs:
                self._closings.upsert(changes)
            else:
                self._closings.replace(changes)
                self.held.replace(
                    _to_deferred_rows(windows.withColumn("message", lit("")).limit(0))
                )
            self.table.replace_days(days, windows, {"cutoffs": [*cutoffs, cutoff_day]})

    def day_report(self, archived_posts: DataFrame) -> DataFrame:
        """Report closing details and current totals for each day with messages or archived posts."""
        day = utc_day("window_start").alias("day")
        window_count = lit(1).alias("window_count")
        combined = self.read().select(day, window_count, "post_count", "interactions")
        zero_counts = dict.fromkeys(
            ("added_windows", "removed_windows", "held_messages"), lit(0)
        )
        extra_dfs = [
            archived_posts.select(utc_day("event_time").alias("day")).withColumns(
                zero_counts
            )
        ]
        if self.cutoffs():
            deferred_counts = self.held.read().select(
                day, col("copies").alias("held_messages")
            )
            extra_dfs += [self._closings.read(), deferred_counts]
        for df in extra_dfs:
            combined = combined.unionByName(df, allowMissingColumns=True)

        cutoffs = lit(self.cutoffs()).cast("array<long>")
        closing_day = array_min(
            F.filter(cutoffs, lambda cutoff: cutoff > unix_date("day"))
        )
        count_columns = [*zero_counts, "window_count", "post_count", "interactions"]
        daily_totals = combined.groupBy("day").agg(
            *(sum_or_zero(name).alias(name) for name in count_columns)
        )
        return daily_totals.select(
            "day",
            timestamp_seconds(closing_day * DAY).alias("closed_at"),
            *count_columns,
        )


def _to_deferred_rows(totals: DataFrame) -> DataFrame:
    return totals.select(*_DEFERRED_KEY, col("post_count").alias("copies"))


def _changes_by_day(old_windows: DataFrame, new_windows: DataFrame) -> DataFrame:
    combined = old_windows.withColumn("side", lit(-1)).unionByName(
        new_windows.withColumn("side", lit(1))
    )
    window_deltas = combined.groupBy(*WINDOW_KEY).agg(F.sum("side").alias("side"))
    return window_deltas.groupBy(utc_day("window_start").alias("day")).agg(
        count_if(col("side") > 0).alias("added_windows"),
        count_if(col("side") < 0).alias("removed_windows"),
    )


def merge_with_stored_totals(
    table: StoredTable, new_totals: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return ``new_totals`` summed with the totals stored in ``table`` for the same windows.

    Only the affected day partitions are read. ``extra_aggs`` are aggregate expressions that
    preserve additional columns from the stored rows.
    """
    stored_totals = table.read(table.days_of(new_totals))
    matched_totals = stored_totals.join(
        new_totals,
        null_safe_join_condition(stored_totals, new_totals, WINDOW_KEY),
        "left_semi",
    )
    combined = matched_totals.unionByName(new_totals, allowMissingColumns=True)
    return combined.groupBy(*WINDOW_KEY).agg(*TOTALS.added(), *extra_aggs)


def _with_lineage(
    windows: DataFrame, source: str, first_load: Column | int = 0, last_load: int = 0
) -> DataFrame:
    lineage = {"source": source, "first_load": first_load, "last_load": last_load}
    return windows.withColumns({name: lit(value) for name, value in lineage.items()})
