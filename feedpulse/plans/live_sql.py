"""DuckDB reference queries for the expected ``plans.live`` output once all input is consumed."""

from feedpulse.plans.inputs_sql import (
    ARCHIVED_CTE,
    COMPARISON_WITH_INPUTS_CTES,
    COMPARISON_CTES,
    DECODED_CTE,
    ERROR_SCORES,
    EVENT_TIME,
    MEASURES,
    POST_COLUMNS,
    STREAMED_CTES,
    STREAM_RATE,
    timed_cte,
)

STREAM_ENGAGEMENT = f"""
WITH {STREAMED_CTES} SELECT team, window_start, window_end, {MEASURES} FROM streamed GROUP BY ALL
"""

REPLAY_TO_SNAPSHOT = f"""
WITH {timed_cte("waiting", "original_posts")}
SELECT team, window_start, window_end, {MEASURES}
FROM waiting SEMI JOIN accounts USING (team) GROUP BY ALL
"""

STREAM_LATE_REVISIONS = f"""
WITH {STREAMED_CTES}, settled AS (
    SELECT team, window_start,
           count(*) FILTER (received_at > window_end + INTERVAL 2 SECOND) AS late_posts,
           count(*) AS final_posts, {STREAM_RATE} AS final_rate, max(received_at) AS settled_at
    FROM streamed GROUP BY ALL
), displayed AS (
    SELECT team, window_start, {STREAM_RATE} AS first_rate
    FROM streamed WHERE received_at <= window_end + INTERVAL 2 SECOND GROUP BY ALL
)
SELECT s.team, s.window_start, late_posts, final_posts, first_rate, final_rate, settled_at
FROM settled s LEFT JOIN displayed d
  ON d.team IS NOT DISTINCT FROM s.team AND d.window_start = s.window_start
WHERE late_posts > 0
"""

STREAM_SLIDING_ENGAGEMENT = f"""
WITH {STREAMED_CTES}
SELECT team, s.window_start - to_seconds(back) AS window_start,
       s.window_start + to_seconds(60 - back) AS window_end, count(*) AS post_count, {MEASURES}
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM streamed) s GROUP BY ALL
"""

STREAM_DEDUP_ENGAGEMENT = f"""
WITH {STREAMED_CTES}
SELECT team, window_start, count(*) AS post_count, {MEASURES}
FROM (
    SELECT DISTINCT team, post_id, event_time, window_start, likes, comments, followers
    FROM streamed
)
GROUP BY ALL
"""

STREAM_CLOSED_WINDOWS = f"""
WITH {STREAMED_CTES}
SELECT team, window_start, window_end, count(*) AS post_count, {MEASURES}
FROM streamed
WHERE received_at < window_end + INTERVAL 10 MINUTE
  AND window_end + INTERVAL 10 MINUTE <= (SELECT max(received_at) FROM decoded)
GROUP BY ALL
"""

STREAM_SESSIONS = f"""
WITH {STREAMED_CTES}, paused AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY team ORDER BY event_time)
                           + INTERVAL 60 SECOND AS after_pause
    FROM streamed WHERE team IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY team ORDER BY event_time) AS burst
    FROM paused
)
SELECT team, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS post_count,
       {STREAM_RATE} AS engagement_rate
FROM numbered GROUP BY team, burst
"""

STREAM_LATEST_POSTS = f"""
WITH {STREAMED_CTES}
SELECT team, post_id, event_time AS observed_at, likes, comments, followers,
       min(event_time) OVER (PARTITION BY team, post_id) AS first_seen,
       count(*) OVER (PARTITION BY team, post_id) AS message_count
FROM streamed WHERE team IS NOT NULL AND post_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY team, post_id
    ORDER BY event_time DESC, received_at DESC, topic DESC, partition_id DESC, log_offset DESC
) = 1
"""

STREAM_ACCOUNT_TOTALS = f"""
WITH {STREAMED_CTES}, windows AS (
    SELECT team, window_start, count(*) AS posts, {MEASURES} FROM streamed GROUP BY ALL
)
SELECT team, name, coalesce(sum(posts), 0)::BIGINT AS post_count,
       coalesce(sum(interactions), 0)::BIGINT AS interactions,
       max(window_start) AS latest_window_start,
       arg_max_null(engagement_rate, window_start) AS latest_rate
FROM accounts LEFT JOIN windows USING (team) GROUP BY team, name
"""

STREAM_FOLLOWER_ALERTS = f"""
WITH {STREAMED_CTES}, fresh AS (
    SELECT team, event_time, followers FROM streamed WHERE team IS NOT NULL AND followers > 0
    QUALIFY coalesce(event_time > max(event_time) OVER (
        PARTITION BY team ORDER BY received_at, topic, partition_id, log_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT team, event_time,
       lag(followers) OVER (PARTITION BY team ORDER BY event_time) AS previous_followers, followers,
       100.0::DOUBLE * (followers - previous_followers) / previous_followers AS change_pct
FROM fresh QUALIFY abs(followers - previous_followers)::HUGEINT * 50 > previous_followers
"""

STREAM_ARCHIVE_INGEST = f"""
WITH {DECODED_CTE}
SELECT ({EVENT_TIME})::DATE AS day, count(*) AS row_count, count(DISTINCT team) AS team_count,
       coalesce(sum(likes), 0)::BIGINT AS likes_total,
       coalesce(sum(comments), 0)::BIGINT AS comments_total
FROM decoded GROUP BY ALL
"""

STREAM_DELIVERY_MATCH = f"""
WITH {STREAMED_CTES}, {ARCHIVED_CTE}
SELECT team, post_id, event_time, count(*) AS archived_copies
FROM archived
ANTI JOIN (FROM streamed WHERE received_at <= event_time + INTERVAL 10 MINUTE)
    USING (team, post_id, event_time)
WHERE team IS NOT NULL AND post_id IS NOT NULL GROUP BY ALL
"""

STREAM_ERROR_MONITOR = f"""
WITH {COMPARISON_WITH_INPUTS_CTES}
SELECT date_trunc('hour', window_start) AS hour_start, {ERROR_SCORES}
FROM comparison WHERE engagement_rate > 0 GROUP BY ALL
"""

# Exact daily message counts for validating the heavy hitters from ``approx_heavy_accounts``.
DAILY_MESSAGE_COUNTS = f"""
WITH {DECODED_CTE}
SELECT received_at::DATE AS day, team, count(*) AS messages,
       sum(count(*)) OVER (PARTITION BY day)::BIGINT AS day_messages
FROM decoded WHERE team IS NOT NULL GROUP BY day, team
"""

# Expected output of ``stream_bounded_upsert`` when the watermark drops no rows.
WINDOWS_WITHOUT_FUTURE_POSTS = f"""
WITH {STREAMED_CTES}
SELECT team, window_start, count(*) AS post_count, {MEASURES}
FROM streamed WHERE event_time <= received_at + INTERVAL 1 MINUTE GROUP BY ALL
"""

# Per-window count of late posts: those that arrived with or after one at least ten minutes newer.
OVERTAKEN_POSTS = f"""
WITH {STREAMED_CTES}, overtaken AS (
    SELECT team, window_start FROM streamed WHERE event_time <= received_at + INTERVAL 1 MINUTE
    QUALIFY max(event_time) OVER (ORDER BY received_at) >= event_time + INTERVAL 10 MINUTE
)
SELECT team, window_start, count(*) FROM overtaken GROUP BY ALL
"""

STREAM_DAY_CLOSE = f"""
WITH {STREAMED_CTES}, {ARCHIVED_CTE}, pooled AS (
    SELECT team, window_start, likes, comments, received_at FROM streamed
    UNION ALL SELECT team, window_start, likes, comments, NULL FROM archived
), dated AS (
    SELECT *, received_at IS NULL AS is_archived,
           CASE WHEN window_start < '2024-03-02' THEN TIMESTAMP '2024-03-02'
                WHEN window_start < '2024-03-07' THEN TIMESTAMP '2024-03-07' END AS closed_at,
           is_archived = (closed_at IS NOT NULL) AS is_final
    FROM pooled
), windows AS (
    SELECT team, window_start, closed_at,
           count(*) FILTER (is_archived AND is_final) AS archived_posts,
           count(*) FILTER (received_at < closed_at) AS consumed,
           count(*) FILTER (received_at >= closed_at) AS held,
           count(*) FILTER (is_final) AS final_posts,
           sum(likes::BIGINT + comments) FILTER (is_final) AS engaged
    FROM dated GROUP BY ALL
)
SELECT window_start::DATE AS day, closed_at,
       count(*) FILTER (archived_posts > 0 AND consumed = 0) AS added_windows,
       count(*) FILTER (archived_posts = 0 AND consumed > 0) AS removed_windows,
       sum(held)::BIGINT AS held_messages, count(*) FILTER (final_posts > 0) AS window_count,
       sum(final_posts)::BIGINT AS post_count, coalesce(sum(engaged), 0)::BIGINT AS interactions
FROM windows GROUP BY ALL
"""


def _error_metrics_sql(source: str) -> str:
    """Build SQL for per-team valid windows and MAE of streamed ``source``. Requires ``archived``."""
    return f"""(
    WITH {timed_cte("streamed", source)}, {COMPARISON_CTES}
    SELECT team, count(absolute_error) AS valid, avg(absolute_error) AS mae
    FROM comparison GROUP BY team
)"""


RESEND_LOST_POSTS = f"""
WITH {DECODED_CTE}, {ARCHIVED_CTE}, lost AS (
    SELECT {POST_COLUMNS} FROM posts SEMI JOIN accounts USING (team)
    EXCEPT ALL SELECT {POST_COLUMNS} FROM decoded
), completed AS (SELECT {POST_COLUMNS} FROM decoded UNION ALL FROM lost)
SELECT team, (SELECT count(*) FROM lost WHERE lost.team = accounts.team) AS resent_posts,
       coalesce(earlier.valid, 0) AS valid_before, earlier.mae AS mae_before,
       coalesce(later.valid, 0) AS valid_after, later.mae AS mae_after
FROM accounts
LEFT JOIN {_error_metrics_sql("decoded")} earlier USING (team)
LEFT JOIN {_error_metrics_sql("completed")} later USING (team)
"""
