from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from feedpulse.functions import times
from tests.support import create_df, collect_rows

VALID_TIMESTAMPS = {
    "2024-03-01T14:19:25": datetime(2024, 3, 1, 14, 19, 25),
    "2024-03-01 14:19:25.3": datetime(2024, 3, 1, 14, 19, 25, 300000),
    "2024-03-01T14:19:25.000001Z": datetime(2024, 3, 1, 14, 19, 25, 1),
    "2024-03-01T00:00:00+05:30": datetime(2024, 2, 29, 18, 30),
    "2024-03-01T00:00:00-18:00": datetime(2024, 3, 1, 18),
    "2024-03-01T00:00:00-00:00": datetime(2024, 3, 1),
    "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
    "1582-10-10T00:00:00": datetime(1582, 10, 10),
    "0001-01-01T00:00:00": datetime.min,
    "9999-12-31T23:59:59.999999": datetime.max,
}

INVALID_TIMESTAMPS = [
    None,
    "",
    "now",
    "2024-03-01",
    "2024-03-01T14:19",
    "2024-3-1T14:19:25",
    " 2024-03-01T14:19:25",
    "2024-03-01T14:19:25\n",
    "2024-03-01t14:19:25",
    "2024-03-01T14:19:25.",
    "2024-03-01T14:19:25.1234567",
    "2024-03-01T14:19:25+0530",
    "2024-03-01T14:19:25+18:01",
    "2024-03-01T14:19:25+05:60",
    "2024-03-01T14:19:25 UTC",
    "2024-03-01T24:00:00",
    "2024-03-01T23:59:60",
    "2023-02-29T00:00:00",
    "0000-01-01T00:00:00",
    "２０２４-03-01T14:19:25",
]


def test_parse_iso_timestamp_accepts_only_supported_formats(spark):
    expected = VALID_TIMESTAMPS | dict.fromkeys(INVALID_TIMESTAMPS)
    input_df = create_df(spark, [(text,) for text in expected], "text string")
    assert (
        dict(
            collect_rows(
                input_df.select("text", times.parse_iso_timestamp(col("text")))
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "text",
    [
        None,
        "2024-03-01T06:00:00",
        "2024-3-1 6:00:00",
        "2024-02-30 06:00:00",
        "2024-03-01 06:00:60",
    ],
)
def test_bound_parsers_reject_invalid_input(spark, text):
    with pytest.raises(ValueError):
        times.parse_bound(text)
    assert collect_rows(
        create_df(spark, [(text,)], "text string").select(
            times.parse_bound_column(col("text"))
        )
    ) == [(None,)]


def test_pre_epoch_timestamps_floor_to_period_start(spark):
    input_df = create_df(
        spark, [(datetime(1969, 12, 31, 23, 59, 59, 500000),)], "time timestamp"
    )
    periods_df = input_df.select(
        times.floor_time("time", 15),
        times.floor_time("time", times.WEEK, times.FIRST_MONDAY),
        times.utc_day("time"),
    )
    assert collect_rows(periods_df) == [
        (datetime(1969, 12, 31, 23, 59, 45), datetime(1969, 12, 29), date(1969, 12, 31))
    ]


def test_floor_time_rejects_zero_length_period(spark):
    with pytest.raises(ValueError):
        times.floor_time("time", 0)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.datetimes(), min_size=20, max_size=50))
def test_formatted_timestamps_match_isoformat_and_round_trip(spark, timestamps):
    iso_col = times.format_iso_timestamp("time")
    result_df = create_df(spark, zip(timestamps), "time timestamp").select(
        iso_col, times.parse_iso_timestamp(iso_col)
    )
    assert collect_rows(result_df) == [
        (timestamp.isoformat(), timestamp) for timestamp in timestamps
    ]
