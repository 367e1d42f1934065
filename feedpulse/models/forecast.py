"""Follower count and engagement rate forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    expm1,
    least,
    lit,
    log1p,
    min_by,
    posexplode,
    regr_slope,
    try_divide,
    unix_micros,
    when,
)

from feedpulse.functions.errors import error_scores
from feedpulse.functions.rates import (
    has_valid_followers,
    is_saturated,
    post_engagement_rate,
)
from feedpulse.functions.times import (
    DAY,
    MICROS,
    timestamp_literal,
    micros_between,
    utc_day,
)
from feedpulse.operators.engagement import filter_by_team
from feedpulse.operators.posts import filter_valid_rate_inputs

# Slopes below this magnitude are floating-point noise and are treated as zero.
FLAT_SLOPE_TOLERANCE = 1e-9

# Exponential decay applied to a day's weight per day of age, and the age at which decay stops.
DAILY_DECAY = 0.7
MAX_DECAY_AGE_DAYS = 1000


def follower_forecast(profiles: DataFrame, days_ahead: float = 7.0) -> DataFrame:
    """Project each account's least-squares follower trend ``days_ahead`` past its last reading.

    Accounts whose readings span less than a day are excluded.
    """
    epoch_days = unix_micros("fetched_at") / (DAY * MICROS)
    raw_slope = regr_slope("followers", epoch_days)
    slope = when(F.abs(raw_slope) < FLAT_SLOPE_TOLERANCE, 0.0).otherwise(raw_slope)
    projected = avg("followers") + slope * (
        F.max(epoch_days) - avg(epoch_days) + days_ahead
    )
    return (
        filter_by_team(profiles)
        .filter(has_valid_followers())
        .groupBy("team")
        .agg(
            count("*").alias("reading_count"),
            F.min("fetched_at").alias("first_reading_at"),
            F.max("fetched_at").alias("last_reading_at"),
            slope.alias("followers_per_day"),
            projected.alias("projected_followers"),
        )
        .filter(micros_between("first_reading_at", "last_reading_at") >= DAY * MICROS)
        .drop("first_reading_at")
    )


def engagement_forecast(posts: DataFrame, first_day: str, days: int = 4) -> DataFrame:
    """Return each account's forecast and actual mean post rate for ``days`` days from ``first_day``.

    The forecast is a constant level fitted only on earlier days: the mean of their log engagement
    rates, weighted by post count and recency. The log transform keeps a single viral day from
    dominating. ``last_rate``, the rate on the last training day, is the naive baseline.
    """
    if days < 1:
        raise ValueError(f"a forecast needs at least one day, not {days}")
    start_date = utc_day(timestamp_literal(f"{first_day} 00:00:00"))
    unsaturated_rate = when(~is_saturated(), post_engagement_rate())
    daily_rates = (
        filter_valid_rate_inputs(posts)
        .withColumn("age", datediff(start_date, utc_day("event_time")))
        .filter(col("age") > -days)
        .groupBy("team", "age")
        .agg(
            avg(post_engagement_rate()).alias("rate"),
            log1p(avg(unsaturated_rate)).alias("log_rate"),
            count(unsaturated_rate).alias("posts"),
        )
    )
    age = col("age")
    decay = F.pow(DAILY_DECAY, least(age, lit(MAX_DECAY_AGE_DAYS)))
    weight = when(age > 0, col("posts") * decay)
    level = expm1(try_divide(F.sum(weight * col("log_rate")), F.sum(weight)))
    actual_rates = array(
        *(F.max(when(age == -days_ahead, col("rate"))) for days_ahead in range(days))
    )
    return (
        daily_rates.groupBy("team")
        .agg(
            F.max(age).alias("oldest"),
            coalesce(level, lit(0.0)).alias("forecast_rate"),
            actual_rates.alias("actual_rates"),
            min_by("rate", when(age > 0, age)).alias("last_rate"),
        )
        .filter(col("oldest") > 0)
        .select("*", posexplode("actual_rates").alias("ahead", "actual_rate"))
        .withColumn("day", date_add(start_date, "ahead"))
        .select("team", "day", "forecast_rate", "actual_rate", "last_rate")
    )


def score_forecast(forecast: DataFrame) -> DataFrame:
    """Compute MAE, RMSE and MAPE per forecast day, plus an overall row with a null day.

    Rows without an actual rate are not scored, and actual rates of 0 are excluded from MAPE. A
    single corrupt count can dominate all three metrics. ``log_mae``, the MAE of log(1 + rate), is
    robust to such outliers; ``baseline_log_mae`` is the same metric for the naive last-day forecast.
    """
    error = F.abs(col("forecast_rate") - col("actual_rate"))
    error_columns = {
        "absolute_error": error,
        "relative_error": try_divide(error, "actual_rate"),
    }
    log_errors = (
        avg(F.abs(log1p(rate) - log1p("actual_rate"))).alias(name)
        for rate, name in (
            ("forecast_rate", "log_mae"),
            ("last_rate", "baseline_log_mae"),
        )
    )
    return (
        forecast.withColumns(error_columns)
        .rollup("day")
        .agg(*error_scores("scored_rows"), *log_errors)
    )
