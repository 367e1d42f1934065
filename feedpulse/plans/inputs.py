"""Readers for archived and streamed posts, the inputs to most jobs."""

from pyspark.sql import DataFrame, SparkSession

from feedpulse.operators.messages import decode_valid_posts, filter_valid_event_time
from feedpulse.sources.tables import DataFolder


def archived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived posts that have a valid event time."""
    return filter_valid_event_time(DataFolder(spark, data_dir).read("posts"))


def streamed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts from the message log that have a valid event time."""
    return decode_valid_posts(DataFolder(spark, data_dir).messages())
