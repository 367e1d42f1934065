"""A small synthetic dataset with many ties, nulls, extreme values and malformed records.

Timestamps cluster around window and day boundaries. One skewed account holds a third of all rows.
"""

import random

from tests.support import at, message, post

SECONDS_PER_DAY = 86400
TEAMS = ["A"] * 6 + ["B", "B", "C", "D", "a", "A ", "", "É", "😀", "ghost", None]
ACCOUNTS = [
    ("A", "Kelvorax Athletic", "a"),
    ("B", "Kelvorax Athletic", "b/with=odd chars%"),
    ("C", "Ceres", ""),
    ("D", "Dione", "007"),
    ("É", "Éris", "é"),
    ("😀", "Smile", "smile"),
    ("idle", "Idle", "idle"),
]
BASE_TIME_OFFSETS = [
    -SECONDS_PER_DAY - 20,
    -20,
    40,
    3590,
    SECONDS_PER_DAY - 40,
    3 * SECONDS_PER_DAY - 10,
    6 * SECONDS_PER_DAY - 20,
    9 * SECONDS_PER_DAY + 19790,
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2024-02-30T10:00:00",
    "2024-03-01T10:00",
    "2024-03-01T24:00:00",
]
EDGE_CASE_TIMESTAMPS = [
    "2024-03-01 05:30:15+05:30",
    "2024-02-29T21:00:00.5-03:00",
    "1969-12-31T23:59:59.25Z",
]

# Synthetic, deliberately corrupted message payloads.
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"{}",
    b"[]",
    b"\xff\xfe",
    b'{"team": "A", "likes": 1',
    b'{"timestamp": "2024-03-01T00:00:01", "likes": "7", "comments": 1.5, "team": "A"}',
    b'{"timestamp": "2024-03-01T00:00:01", "post_id": 12, "followers": 10, "Team": "A"}',
]


def generate_edge_case_tables(seed: int = 0, size: int = 900) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    posts = [_post(rng) for _ in range(size)]
    posts += rng.choices(posts, k=size // 10)
    original_posts = [_post(rng, TEAMS[7:]) for _ in range(size // 5)] + [
        post(1, team="B")
    ] * 2
    profiles = [_random_profile(rng, scrape_id) for scrape_id in range(size // 6)]
    return {
        "accounts": ACCOUNTS,
        "posts": posts,
        "original_posts": original_posts,
        "post_messages": _random_messages(rng, posts),
        "profiles": profiles,
        "raw_posts": _random_feed_entries(rng, len(profiles)),
        "report_ranges": [
            _random_range(rng, range_id) for range_id in range(size // 5)
        ],
    }


def _random_seconds(rng: random.Random) -> float:
    jitter = rng.choice([5 * rng.randrange(16), rng.randrange(80), rng.randrange(400)])
    return (
        rng.choice(BASE_TIME_OFFSETS)
        + jitter
        + rng.choice([0, 0, 0.000001, 0.5, 0.999999])
    )


def _random_count(rng: random.Random) -> int | None:
    typical_count = int(rng.paretovariate(1.2) * 5)
    return rng.choices([typical_count, 0, -1, None, 2**31 - 1], [80, 8, 4, 7, 0.3])[0]


def _random_followers(rng: random.Random) -> int | None:
    return rng.choices(
        [1000, 1020, 1021, 97_531, 0, -1, None], [40, 20, 10, 10, 6, 6, 8]
    )[0]


def _post(rng: random.Random, teams: list = TEAMS) -> tuple:
    timestamp_options = [
        _random_seconds(rng),
        rng.choice(INVALID_TIMESTAMPS),
        rng.choice(EDGE_CASE_TIMESTAMPS),
    ]
    timestamp = rng.choices(timestamp_options, [93, 5, 2])[0]
    post_id = rng.choice(
        [f"p{rng.randrange(25)}"] * 8 + ["hot", None, "", 'quote"\\\n é😀']
    )
    return post(
        timestamp,
        _random_count(rng),
        _random_count(rng),
        _random_followers(rng),
        rng.choice(teams),
        post_id,
    )


def _random_messages(rng: random.Random, posts: list[tuple]) -> list[tuple]:
    topic_by_team = {team: topic for team, _, topic in ACCOUNTS}
    payloads = [row for row in posts if rng.random() > 0.1] + rng.choices(
        posts, k=len(posts) // 10
    )
    payloads += [_post(rng) for _ in range(len(posts) // 20)] + MALFORMED_PAYLOADS * 2
    rng.shuffle(payloads)
    offsets: dict[tuple, int] = {}
    messages = []
    for payload in payloads:
        is_post = isinstance(payload, tuple)
        topic = (
            topic_by_team.get(payload[-1], "stray")
            if is_post and rng.random() > 0.05
            else "a"
        )
        topic_partition = (topic, rng.randrange(2))
        offsets[topic_partition] = (
            offsets.get(topic_partition, 65_500)
            + rng.choices([1, 3, 70_000], [90, 7, 3])[0]
        )
        delay = rng.choices(
            [0, 1, 17, 600, 615, 5000, -3600], [40, 30, 10, 5, 5, 7, 3]
        )[0]
        messages.append(
            message(
                offsets[topic_partition],
                _parse_event_seconds(payload) + delay,
                payload,
                *topic_partition,
            )
        )
    return messages


def _parse_event_seconds(payload) -> int:
    try:
        return int((at(0).fromisoformat(payload[0]) - at(0)).total_seconds())
    except (TypeError, ValueError, IndexError):
        return 0


def _random_profile(rng: random.Random, scrape_id: int) -> tuple:
    scraped_at = at(rng.choice(BASE_TIME_OFFSETS) + 10 * rng.randrange(8))
    return (
        scrape_id,
        f"user{scrape_id % 40}",
        rng.choice(TEAMS),
        _random_followers(rng),
        scraped_at,
    )


def _random_feed_entries(rng: random.Random, num_scrapes: int) -> list[tuple]:
    entries = []
    for scrape_id in range(3, num_scrapes + 3):
        user_id = scrape_id % 40
        for position in rng.sample(
            range(1000), 720 if scrape_id == 5 else rng.randrange(6)
        ):
            own_code = f"own{user_id}-{position % 7}"
            shared_code = f"joint{user_id + position % 2}"
            post_code = rng.choices([own_code, shared_code, "", None], [60, 30, 5, 5])[
                0
            ]
            counts = _random_count(rng), _random_count(rng)
            entries.append(
                (
                    scrape_id,
                    f"user{user_id}",
                    position,
                    post_code,
                    *counts,
                    at(_random_seconds(rng)),
                )
            )
    return entries + rng.choices(entries, k=len(entries) // 20)


def _random_range(rng: random.Random, range_id: int) -> tuple:
    edge_case_bounds = [
        None,
        "",
        "2024-03-01T00:00:00",
        "2024-02-30 00:00:00",
        "0001-01-01 00:00:00",
        "9999-12-31 23:59:59",
    ]
    start, end = (
        (
            str(at(int(_random_seconds(rng))))
            if rng.random() > 0.1
            else rng.choice(edge_case_bounds)
        )
        for _ in range(2)
    )
    return (range_id, rng.choice(TEAMS), start, rng.choice([end, end, end, start]))
