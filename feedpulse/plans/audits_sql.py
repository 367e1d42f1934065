"""DuckDB reference queries for validating ``plans.audits``."""

from feedpulse.plans.inputs_sql import (
    DECODED_CTE,
    EVENT_TIME,
    POST_COLUMNS,
    STREAMED_CTES,
    utc,
)

COLLECTION_AUDIT = """
WITH visits AS (
    SELECT scrape_id, bool_or(p.username IS NOT NULL) AS has_profile,
           count(feed_position) AS entry_count,
           entry_count - count(DISTINCT feed_position) AS repeated_entries,
           coalesce(max(feed_position) - min(feed_position) + 1 - count(DISTINCT feed_position), 0)
               AS missing_positions,
           greatest(entry_count - 700, 0) AS over_limit
    FROM profiles p FULL JOIN raw_posts USING (scrape_id) GROUP BY 1
), discoveries AS (
    SELECT first(scrape_id ORDER BY fetched_at, scrape_id) AS visit
    FROM raw_posts WHERE shortcode IS NOT NULL GROUP BY username, shortcode
)
SELECT *, (SELECT count(*) FROM discoveries WHERE visit = scrape_id) AS new_posts FROM visits
"""

DELIVERY_AUDIT = f"""
WITH {DECODED_CTE}, copies AS (
    SELECT {POST_COLUMNS}, count(*) FILTER (in_archive) AS a, count(*) FILTER (NOT in_archive) AS m
    FROM (
        SELECT {POST_COLUMNS}, true AS in_archive FROM posts
        UNION ALL SELECT {POST_COLUMNS}, false FROM decoded
    )
    GROUP BY ALL
)
SELECT team, sum(a)::BIGINT AS archived, sum(m)::BIGINT AS delivered,
       sum(least(a, m))::BIGINT AS "matched", sum(greatest(a - m, 0))::BIGINT AS lost,
       sum(if(m > a AND a > 0, m - a, 0))::BIGINT AS redelivered,
       sum(if(a = 0, m, 0))::BIGINT AS unarchived
FROM copies GROUP BY team
"""

TOPIC_ROUTING_AUDIT = f"""
WITH {DECODED_CTE}
SELECT topic, d.team, o.team AS owner_team,
       CASE WHEN o.team IS NULL THEN 'unknown_topic'
            WHEN d.team IS NULL THEN 'no_team'
            WHEN d.team = o.team THEN 'ok'
            WHEN d.team IN (SELECT team FROM accounts) THEN 'misrouted'
            ELSE 'unknown_team' END AS status,
       count(*) AS message_count, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at
FROM decoded d LEFT JOIN accounts o USING (topic) GROUP BY topic, d.team, o.team
"""

OFFSET_GAPS = f"""
SELECT topic, partition_id, lag(log_offset) OVER log + 1 AS first_missing,
       log_offset - 1 AS last_missing, log_offset - first_missing AS missing_count,
       lag({utc("received_at")}) OVER log AS received_before, {utc("received_at")} AS received_after
FROM post_messages
WINDOW log AS (PARTITION BY topic, partition_id ORDER BY log_offset)
QUALIFY missing_count > 0
"""

LATENESS_PROFILE = f"""
WITH {STREAMED_CTES}, delays AS (
    SELECT topic, epoch_us(received_at) - epoch_us(event_time) AS delay,
           event_time < max(event_time) OVER (PARTITION BY topic, partition_id ORDER BY log_offset)
               AS out_of_order
    FROM streamed
)
SELECT topic, count(*) AS message_count, count(*) FILTER (delay < 0) AS early_count,
       count(*) FILTER (out_of_order) AS out_of_order_count,
       list(delay ORDER BY delay)[ceil(count(*) / 2)::BIGINT] AS median_delay_us,
       list(delay ORDER BY delay)[ceil(99 * count(*) / 100)::BIGINT] AS p99_delay_us,
       max(delay) AS max_delay_us
FROM delays GROUP BY topic
"""

LATENESS_LOSS_CURVE = f"""
WITH {STREAMED_CTES}, progressed AS (
    SELECT *, max(least(event_time, received_at)) OVER (
        ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS progress
    FROM streamed
)
SELECT limit_seconds, (SELECT count(*) FROM streamed) AS message_count,
       count(event_time) AS dropped_messages,
       coalesce(sum(likes::BIGINT + comments), 0)::BIGINT AS dropped_interactions,
       count(DISTINCT (team, window_start)) FILTER (event_time IS NOT NULL) AS affected_windows
FROM (SELECT unnest([0, 15, 60, 600, 3600, 86400]) AS limit_seconds)
LEFT JOIN progressed ON limit_seconds * 1000000::BIGINT <= epoch_us(progress) - epoch_us(window_end)
GROUP BY limit_seconds
"""

MESSAGE_QUARANTINE = f"""
WITH {DECODED_CTE}, checked AS (
    SELECT topic, partition_id, log_offset,
           CASE WHEN NOT is_object THEN 'not_json'
                WHEN {EVENT_TIME} IS NULL THEN 'bad_time'
                WHEN team IS NULL OR team NOT IN (SELECT team FROM accounts) THEN 'unknown_team'
                WHEN coalesce(likes, -1) < 0 OR coalesce(comments, -1) < 0 THEN 'bad_counts'
                WHEN coalesce(followers, 0) <= 0 THEN 'bad_followers' END AS reason
    FROM decoded
)
SELECT * FROM checked WHERE reason IS NOT NULL
"""

ARCHIVE_QUALITY_PROFILE = f"""
WITH dated AS (SELECT *, {EVENT_TIME} AS event_time FROM posts), conflicting AS (
    SELECT team FROM dated WHERE post_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY team, post_id, event_time HAVING count(DISTINCT (likes, comments, followers)) > 1
)
SELECT team, EXISTS (FROM accounts a WHERE a.team = d.team) AS registered, count(*) AS row_count,
       count(*) FILTER (event_time IS NULL) AS bad_times,
       count(*) FILTER (likes IS NULL OR comments IS NULL) AS missing_counts,
       count(*) FILTER (likes < 0 OR comments < 0) AS negative_counts,
       count(*) FILTER (coalesce(followers, 0) <= 0) AS bad_followers,
       count(*) - count(DISTINCT ({POST_COLUMNS})) AS repeated_rows,
       (SELECT count(*) FROM conflicting c WHERE c.team IS NOT DISTINCT FROM d.team) AS conflicts
FROM dated d GROUP BY team
"""
