"""Jobs that fit models for forecasting, estimation, segmentation and scoring."""

from pyspark.sql import DataFrame, SparkSession

from feedpulse.models import forecast, likes, risk, segments, suspicion
from feedpulse.plans.inputs import archived
from feedpulse.sources.stored import StoredTable
from feedpulse.sources.tables import DataFolder
from feedpulse.workspace import output_folder

# Models are trained on the UTC days before this date and evaluated on the rest.
HOLDOUT_DAY = "2024-03-07"


def follower_forecast(
    spark: SparkSession, data_dir: str, days_ahead: float = 7.0
) -> DataFrame:
    """Fit each account's follower trend and project its follower count."""
    return forecast.follower_forecast(
        DataFolder(spark, data_dir).read("profiles"), days_ahead
    )


def engagement_forecast(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    first_day: str = HOLDOUT_DAY,
    days: int = 4,
) -> DataFrame:
    """Forecast each account's daily per-post engagement rate and return it with the actuals.

    The forecast is stored in ``store/forecast`` and its MAE, RMSE and MAPE in ``store/scores``.
    """
    store = output_folder(spark, store)
    forecast_table = StoredTable(spark, f"{store}/forecast")
    forecast_table.replace(
        forecast.engagement_forecast(archived(spark, data_dir), first_day, days)
    )
    forecast_df = forecast_table.read()
    StoredTable(spark, f"{store}/scores").replace(forecast.score_forecast(forecast_df))
    return forecast_df.drop("last_rate")


def engagement_forecast_scores(
    spark: SparkSession, data_dir: str, first_day: str = HOLDOUT_DAY, days: int = 4
) -> DataFrame:
    """Compute daily and overall errors for the engagement forecast and a last-day baseline."""
    forecast_df = forecast.engagement_forecast(
        archived(spark, data_dir), first_day, days
    )
    return forecast.score_forecast(forecast_df)


def hidden_likes_model(
    spark: SparkSession, data_dir: str, first_day: str = HOLDOUT_DAY
) -> DataFrame:
    """Estimate likes for posts with hidden like counts and for all posts from ``first_day`` on."""
    return likes.estimate_likes(archived(spark, data_dir), f"{first_day} 00:00:00")


def window_error_risk(
    spark: SparkSession, data_dir: str, first_day: str = HOLDOUT_DAY
) -> DataFrame:
    """Predict the archive mismatch probability of each streamed window from ``first_day`` on."""
    messages = DataFolder(spark, data_dir).messages()
    return risk.window_risk(
        messages, archived(spark, data_dir), f"{first_day} 00:00:00"
    )


def account_segments(spark: SparkSession, data_dir: str, count: int = 4) -> DataFrame:
    """Cluster accounts into ``count`` segments by followers, likes and comments."""
    return segments.account_segments(DataFolder(spark, data_dir).read("posts"), count)


def suspicious_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts for signs of purchased followers or likes."""
    data = DataFolder(spark, data_dir)
    return suspicion.suspicious_engagement(data.read("posts"), data.read("profiles"))
