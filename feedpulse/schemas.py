"""Input table schemas. ``team`` is the account code throughout."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


# One post observation, in storage and in message payloads. ``timestamp`` is the observation time.
POST = _struct(
    timestamp=StringType(),
    post_id=StringType(),
    likes=IntegerType(),
    comments=IntegerType(),
    followers=LongType(),
    team=StringType(),
)

# Post columns after ``timestamp`` is parsed into ``event_time``.
TIMED_POST_COLUMNS = ["event_time", "post_id", "likes", "comments", "followers", "team"]

# Columns that describe the post itself, and columns required to compute an engagement rate.
POST_FACT_COLUMNS = ["team", "event_time", "post_id", "likes", "comments"]
RATE_INPUT_COLUMNS = ["team", "event_time", "likes", "comments", "followers"]

ACCOUNT = _struct(team=StringType(), name=StringType(), topic=StringType())

# One scrape of an account's profile.
PROFILE = _struct(
    scrape_id=LongType(),
    username=StringType(),
    team=StringType(),
    followers=LongType(),
    fetched_at=TimestampType(),
)

# One feed entry captured during a scrape.
FEED_ENTRY = _struct(
    scrape_id=LongType(),
    username=StringType(),
    feed_position=LongType(),
    shortcode=StringType(),
    likes=IntegerType(),
    comments=IntegerType(),
    fetched_at=TimestampType(),
)

MESSAGE = _struct(
    topic=StringType(),
    partition_id=LongType(),
    log_offset=LongType(),
    received_at=TimestampType(),
    value=BinaryType(),
)

MESSAGE_KEY = ["topic", "partition_id", "log_offset"]

# A request for one account's engagement over an inclusive time range, at second precision.
REPORT_RANGE = _struct(
    range_id=LongType(),
    team=StringType(),
    range_start=StringType(),
    range_end=StringType(),
)
