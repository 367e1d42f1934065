import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from feedpulse.operators.messages import decode_posts, encode_posts
from feedpulse.schemas import ACCOUNT, POST
from tests.support import assert_same_rows, create_df, post, collect_rows

# Synthetic, deliberately corrupted payloads.
INVALID_PAYLOADS = [
    None,
    b"",
    b"null",
    b"12",
    b'"text"',
    b'"}',
    b"null}",
    b'[{"likes": 1}]',
    b'[{"likes": 1}',
    b'{"likes": 1, "team": "A"',
    b'{"likes": 1} trailing',
    b'{"likes": 1}}',
    b'{"likes": 1}{"likes": 2}',
    b'{"likes": 1},{"likes": 2}',
    b'{"likes": 1}]}',
    b'{"likes":1,"team":"A"}],"closed":true} junk',
    b'{"likes":1,"team":"A"}],"closed":"~~"} junk',
    b'{1: 2, "likes": 1}',
    b'{"likes": 1.}',
    b'{"likes": 1,}',
    b"{'likes': 1}",
    b'{"likes": 01}',
    b'{"likes": NaN, "team": "A"}',
    b'{"team": "a\tb"}',
    b'{"team": "a\\q, "likes": 1}',
    b'{"team": "a\xffb", "likes": 1}',
    '{"likes": 1}'.encode("utf-16-le"),
]

VALID_PAYLOADS = {
    b"{}": {},
    b' {\n"team" : "A" , "likes":-1 }\r\n': {"team": "A", "likes": -1},
    b'{"te\\u0061m": "\\ud83d\\ude00}"}': {"team": "😀}"},
    b'{"Team": "A", "extra": {"likes": 5}, "comments": 2}': {"comments": 2},
    b'{"likes": "7", "comments": 1.0, "followers": 1e3, "team": "A"}': {"team": "A"},
    b'{"likes": 2147483648, "comments": 2147483647, "followers": 2147483648}': {
        "comments": 2147483647,
        "followers": 2147483648,
    },
    b'{"followers": 9223372036854775808, "likes": [1], "comments": true, "team": ""}': {
        "team": ""
    },
    b'{"post_id": 12, "team": true, "timestamp": null}': {
        "post_id": "12",
        "team": "true",
    },
    b'{"likes": 1, "likes": 2, "team": "A", "team": null}': {"likes": 2},
    b'{"likes": 1, "likes": "x", "comments": "x", "comments": 2}': {"comments": 2},
    b'{"likes":{"a":1,"a":2},"comments":3,"team":"A"}': {"comments": 3, "team": "A"},
    b'{"post_id": 1.50, "team": 1e3, "likes": -0}': {
        "post_id": "1.50",
        "team": "1e3",
        "likes": 0,
    },
    b'{"post_id": [1.50,"2"], "team": "1.5"}': {"post_id": '[1.50,"2"]', "team": "1.5"},
    b'{"likes": ' + b"9" * 1200 + b', "comments": 4}': {"comments": 4},
}


def decoded(spark, payloads) -> list[tuple]:
    posts = decode_posts(create_df(spark, zip(payloads), "value binary"))
    return collect_rows(posts.select(*POST.names, "is_object"))


def test_invalid_payloads_decode_to_nulls(spark):
    for payload, row in zip(
        INVALID_PAYLOADS, decoded(spark, INVALID_PAYLOADS), strict=True
    ):
        assert row == (None,) * 6 + (False,), payload


def test_invalid_field_does_not_affect_other_fields(spark):
    assert decoded(spark, VALID_PAYLOADS) == [
        (*map(fields.get, POST.names), True) for fields in VALID_PAYLOADS.values()
    ]


def test_decoding_corrupted_messages_matches_stdlib_json(spark):
    # Fuzz a valid synthetic message by deleting, inserting or replacing a few bytes.
    rng = random.Random(1)
    payloads = []
    for _ in range(5000):
        payload = bytearray(
            json.dumps(dict(zip(POST.names, post(1, 123, 45)))).encode()
        )
        for _ in range(rng.randrange(1, 4)):
            offset = rng.randrange(len(payload) + 1)
            payload[offset : offset + rng.randrange(2)] = rng.choices(
                b'{}[]",:\\ 0.-e\n\xc3', k=rng.randrange(2)
            )
        payloads.append(bytes(payload))

    def decode_with_stdlib(payload: bytes) -> tuple:
        try:
            likes = json.loads(payload.decode()).get("likes")
        except (ValueError, AttributeError):
            return (None, False)
        return (likes if isinstance(likes, int) else None, True)

    for payload, row in zip(payloads, decoded(spark, payloads)):
        assert (row[2], row[-1]) == decode_with_stdlib(payload), payload


texts = st.none() | st.text()
counts = st.none() | st.integers(-(2**31), 2**31 - 1)
follower_counts = st.none() | st.integers(-(2**63), 2**63 - 1)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(texts, texts, counts, counts, follower_counts, st.just("A")),
        min_size=30,
    )
)
def test_encode_decode_round_trip(spark, posts):
    messages = encode_posts(
        create_df(spark, posts, POST), create_df(spark, [("A", "Ariel", "a")], ACCOUNT)
    )
    assert_same_rows(decode_posts(messages).select(*POST.names), posts)


def test_encoding_preserves_nulls_and_field_order(spark):
    posts = create_df(
        spark,
        [post(None, likes=None), post(0, team="unregistered"), post(0, team=None)],
        POST,
    )
    expected = b'{"timestamp":null,"post_id":"p","likes":null,"comments":0,"followers":1000,"team":"A"}'
    accounts = create_df(spark, [("A", "Ariel", "a")], ACCOUNT)
    assert collect_rows(encode_posts(posts, accounts)) == [("a", expected)]
