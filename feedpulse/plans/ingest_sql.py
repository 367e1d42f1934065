"""DuckDB reference queries for validating ``plans.ingest``."""

from feedpulse.plans.inputs_sql import (
    ARCHIVED_CTE,
    COLLECTED_CTE,
    DECODED_CTE,
    EVENT_TIME,
    POST_COLUMNS,
    STREAM_RATE,
    timed_cte,
)

COLLECT_POSTS = f"WITH {COLLECTED_CTE} SELECT * FROM collected"

DECODE_MESSAGES = f"""
WITH {DECODED_CTE}
SELECT topic, partition_id, log_offset, {EVENT_TIME} AS event_time,
       post_id, likes, comments, followers, team
FROM decoded
"""

PUBLISH_POSTS = f"""
SELECT topic, to_json(struct_pack({POST_COLUMNS}))::VARCHAR AS value, {POST_COLUMNS}
FROM posts JOIN accounts USING (team)
"""

REPLAY_POSTS = f"""
SELECT 'archive' AS sink, NULL::VARCHAR AS topic, {POST_COLUMNS} FROM original_posts
UNION ALL
SELECT 'topic', topic, {POST_COLUMNS} FROM original_posts JOIN accounts USING (team)
"""

REPLAY_ACCOUNTS = f"""
WITH chosen AS (
    SELECT team FROM accounts WHERE team = 'KVX' OR team IN (SELECT team FROM original_posts)
), stored AS (
    SELECT {POST_COLUMNS} FROM posts ANTI JOIN chosen USING (team)
    UNION ALL
    SELECT {POST_COLUMNS} FROM original_posts SEMI JOIN chosen USING (team)
)
SELECT 'archive' AS sink, NULL::VARCHAR AS topic, {POST_COLUMNS} FROM stored
UNION ALL
SELECT 'topic', topic, {POST_COLUMNS} FROM stored JOIN accounts USING (team)
"""

APPLY_LOADS = f"""
WITH {COLLECTED_CTE}, loads AS (
    SELECT {POST_COLUMNS}, 1 AS number FROM posts
    UNION ALL SELECT {POST_COLUMNS}, 2 FROM original_posts
    UNION ALL SELECT {POST_COLUMNS}, 3 FROM collected
), {timed_cte("readable", "loads")}, steps(load_number) AS (VALUES (1), (2), (3)), counted AS (
    SELECT load_number, ({EVENT_TIME})::DATE AS day,
           count(*) FILTER (number = load_number) AS loaded_rows, count(*) AS archive_rows
    FROM steps JOIN loads ON number <= load_number GROUP BY ALL
), windows AS (
    SELECT load_number, team, window_start, window_start::DATE AS day,
           min(number) AS first_load, max(number) AS last_load, {STREAM_RATE} AS rate
    FROM steps JOIN readable ON number <= load_number GROUP BY ALL
)
SELECT load_number, day, loaded_rows,
       count(*) FILTER (first_load = load_number) AS inserted_windows,
       count(*) FILTER (first_load < load_number AND last_load = load_number) AS updated_windows,
       archive_rows, avg(rate) AS mean_rate
FROM counted LEFT JOIN windows USING (load_number, day)
WHERE loaded_rows > 0
GROUP BY load_number, day, loaded_rows, archive_rows
"""

ARCHIVE_APPEND = f"""
SELECT 1 AS load_number, {POST_COLUMNS} FROM posts
UNION ALL
SELECT 2, {POST_COLUMNS} FROM original_posts
"""

ARCHIVE_RELOAD_ACCOUNTS = f"""
SELECT {POST_COLUMNS}, false AS reloaded FROM posts ANTI JOIN original_posts USING (team)
UNION ALL
SELECT {POST_COLUMNS}, true FROM original_posts WHERE team IS NOT NULL
"""

MERGE_FEEDS = f"""
WITH {DECODED_CTE}, pooled AS (
    SELECT {POST_COLUMNS}, 'original' AS feed FROM original_posts
    UNION ALL SELECT {POST_COLUMNS}, 'archive' FROM posts
    UNION ALL SELECT {POST_COLUMNS}, 'stream' FROM decoded
), {timed_cte("readable", "pooled")}
SELECT event_time, post_id, likes, comments, followers, team,
       count(*) FILTER (feed = 'original') AS original_copies,
       count(*) FILTER (feed = 'archive') AS archive_copies,
       count(*) FILTER (feed = 'stream') AS stream_copies
FROM readable GROUP BY ALL
"""

ACCOUNT_POSTS = f"""
SELECT name, topic, {POST_COLUMNS}
FROM posts JOIN accounts USING (team) WHERE name = 'Kelvorax Athletic'
"""

POSTS_IN_RANGE = f"""
WITH {ARCHIVED_CTE}
SELECT event_time, post_id, likes, comments, followers, team
FROM archived
WHERE date_trunc('second', event_time) BETWEEN '2024-03-01 06:00:00' AND '2024-03-04 18:00:00'
"""
