"""Tests for message log audits, with hand-computed expected results."""

import pytest

from feedpulse.operators import skew
from feedpulse.operators.delivery import (
    audit_delivery,
    audit_routing,
    aggregate_arrivals,
    lateness_loss_curve,
    lateness_profile,
)
from feedpulse.operators.messages import decode_valid_posts
from feedpulse.schemas import ACCOUNT, MESSAGE, POST
from tests.support import assert_same_rows, at, create_df, message, post


def test_duplicates_are_matched_one_to_one(spark):
    archived = create_df(spark, [post(1)] * 3 + [post(2)], POST)
    delivered = [post(1), post(2), post(2), post(3), None]
    messages = create_df(
        spark, [message(n, 0, payload) for n, payload in enumerate(delivered)], MESSAGE
    )
    assert_same_rows(
        audit_delivery(archived, messages),
        [("A", 4, 4, 2, 2, 1, 1), (None, 0, 1, 0, 0, 0, 1)],
    )


def test_shared_topic_does_not_duplicate_messages(spark):
    accounts = create_df(
        spark, [("A", "Ariel", "a"), ("B", "Bia", "a"), ("C", "Ceres", "c")], ACCOUNT
    )
    messages = create_df(
        spark, [message(0, 0, post(1, team=team)) for team in "ABCD"], MESSAGE
    )
    assert_same_rows(
        audit_routing(messages, accounts).select("team", "owner_team", "status"),
        [
            ("A", "A", "ok"),
            ("B", "B", "ok"),
            ("C", "A", "misrouted"),
            ("D", "A", "unknown_team"),
        ],
    )


@pytest.mark.parametrize(
    "ordinary_rows", [0, 4, 1000], ids=["all hot", "one hot", "none hot"]
)
def test_lateness_is_independent_of_hot_topics(spark, monkeypatch, ordinary_rows):
    monkeypatch.setattr(skew, "HOT_SHARE", 0)
    monkeypatch.setattr(skew, "ALWAYS_ORDINARY_ROWS", ordinary_rows)
    # The malformed payloads are synthetic.
    payloads = [
        post(9),
        post(12),
        post(7),
        post(7),
        post(3),
        post("soon"),
        b"junk",
        None,
    ]
    messages = [message(offset, 10, payload) for offset, payload in enumerate(payloads)]
    messages += [message(0, 10, post(6), topic="b")] * 2
    messages += [
        message(0, 10, post(1), topic=None),
        message(0, 10, post(1), "b", partition=None),
    ]
    messages += [
        (topic, 0, 5, None, messages[0][-1]) for topic in ("b", "never received")
    ]
    assert_same_rows(
        lateness_profile(create_df(spark, messages, MESSAGE)),
        [
            ("a", 5, 1, 3, 3_000_000, 7_000_000, 7_000_000),
            ("b", 3, 0, 0, 4_000_000, 9_000_000, 9_000_000),
        ],
    )


def test_watermark_uses_only_earlier_arrivals_and_is_capped_at_arrival_time(spark):
    future_dated = (30, post(9000))
    same_time_arrival = (30, post(1))
    later_arrival = (31, post(2))
    arrivals = enumerate([future_dated, same_time_arrival, later_arrival])
    messages = create_df(
        spark, [message(offset, *arrival) for offset, arrival in arrivals], MESSAGE
    )
    assert_same_rows(
        lateness_loss_curve(messages, [15, 16]), [(15, 3, 1, 10, 1), (16, 3, 0, 0, 0)]
    )


def test_on_time_messages_aggregate_to_first_arrival_per_second(spark):
    arrivals = [(5 + n / 8, post(1 + n / 8)) for n in range(16)] + [(15, post(1))]
    messages = create_df(
        spark, [message(n, *arrival) for n, arrival in enumerate(arrivals)], MESSAGE
    )
    aggregated = aggregate_arrivals(decode_valid_posts(messages))
    assert_same_rows(
        aggregated.select("late.team", "mark", "received_at", "messages"),
        [(None, at(1), at(5), 8), (None, at(2), at(6), 8), ("A", at(1), at(15), 1)],
    )
