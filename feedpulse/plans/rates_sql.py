"""DuckDB cross-checks for ``plans.rates``."""

from feedpulse.plans.inputs_sql import (
    ARCHIVED_CTE,
    BATCH_INTERACTIONS,
    BATCH_RATE,
    COMPARISON_WITH_INPUTS_CTES,
    ERROR_SCORES,
    MEASURES,
    STREAM_RATE,
    STREAMED_CTES,
    timed_cte,
)

WINDOWED_ENGAGEMENT = f"""
WITH {ARCHIVED_CTE}
SELECT team, window_start, window_end, count(*) AS post_count, {MEASURES}
FROM archived GROUP BY ALL
"""

BATCH_ENGAGEMENT = f"""
WITH {ARCHIVED_CTE}, candidates AS (
    SELECT team, window_start, window_end FROM archived
    UNION SELECT team, window_start - INTERVAL 15 SECOND, window_start FROM archived
)
SELECT c.team, c.window_start, c.window_end, count(*) AS post_count,
       {BATCH_INTERACTIONS} AS interactions, avg(followers) AS average_followers,
       {BATCH_RATE} AS batch_engagement_rate
FROM candidates c JOIN archived a
  ON a.team = c.team AND date_trunc('second', event_time) BETWEEN c.window_start AND c.window_end
GROUP BY ALL
"""


def _parse_range_bound(column: str) -> str:
    timestamp_pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    return f"""CASE WHEN regexp_full_match({column}, '{timestamp_pattern}') AND {column} NOT LIKE '0000%'
                THEN TRY_CAST({column} AS TIMESTAMP) END"""


RANGE_ENGAGEMENT = f"""
WITH {ARCHIVED_CTE}, requests AS (
    SELECT range_id, team, {_parse_range_bound("range_start")} AS lo, {_parse_range_bound("range_end")} AS hi,
           lo IS NOT NULL AND hi IS NOT NULL AS bounds_ok
    FROM report_ranges
)
SELECT range_id, r.team, bounds_ok,
       if(bounds_ok, count(event_time), NULL) AS post_count,
       if(bounds_ok, {BATCH_INTERACTIONS}, NULL) AS interactions,
       avg(followers) AS average_followers,
       if(bounds_ok, {BATCH_RATE}, NULL) AS batch_engagement_rate
FROM requests r LEFT JOIN archived a
  ON a.team = r.team AND date_trunc('second', event_time) BETWEEN lo AND hi
GROUP BY range_id, r.team, bounds_ok
"""

DASHBOARD_REFRESH = f"""
WITH {COMPARISON_WITH_INPUTS_CTES}, requests AS (
    SELECT range_id, team, name, {_parse_range_bound("range_start")} AS lo, {_parse_range_bound("range_end")} AS hi
    FROM report_ranges JOIN accounts USING (team) WHERE lo IS NOT NULL AND hi IS NOT NULL
), rates AS (
    SELECT range_id, r.team, name, {BATCH_RATE} AS period_rate
    FROM requests r LEFT JOIN archived a
      ON a.team = r.team AND date_trunc('second', event_time) BETWEEN lo AND hi
    GROUP BY range_id, r.team, name
), scores AS (
    SELECT range_id, {ERROR_SCORES}
    FROM requests r LEFT JOIN comparison c ON c.team = r.team AND window_start BETWEEN lo AND hi
    GROUP BY range_id
)
SELECT * FROM rates JOIN scores USING (range_id)
"""

SNAPSHOT_UPSERT = f"""
WITH loads AS (
    SELECT *, 1 AS load_number FROM posts UNION ALL SELECT *, 2 FROM original_posts
), {timed_cte("readable", "loads")}
SELECT team, window_start, window_end, count(*) AS post_count, {MEASURES},
       CASE WHEN min(load_number) = 2 THEN 'inserted'
            WHEN max(load_number) = 2 THEN 'updated' ELSE 'unchanged' END AS outcome
FROM readable GROUP BY ALL
"""

SNAPSHOT_REPAIR = f"""
WITH {STREAMED_CTES}, {ARCHIVED_CTE}, cutoff AS (SELECT date_trunc('day', max(received_at)) FROM decoded)
SELECT team, window_start, window_end, {MEASURES}, 'archive' AS source
FROM archived WHERE window_start < (FROM cutoff) GROUP BY ALL
UNION ALL
SELECT team, window_start, window_end, {MEASURES}, 'stream'
FROM streamed WHERE window_start >= (FROM cutoff) GROUP BY ALL
"""

ENGAGEMENT_ROLLUP = f"""
WITH {ARCHIVED_CTE}
SELECT grain, team, date_trunc(grain, event_time) AS period_start, count(*) AS post_count,
       {MEASURES}
FROM (SELECT *, unnest(['minute', 'hour', 'day', 'week']) AS grain FROM archived)
WHERE team IS NOT NULL GROUP BY ALL
"""

ACCOUNT_SERIES = f"""
WITH {STREAMED_CTES}
SELECT team, row_number() OVER (PARTITION BY team ORDER BY s.window_start) AS series_position,
       strftime(s.window_start, '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(s.window_end, '%Y-%m-%d %H:%M:%S') AS window_end,
       {STREAM_RATE} AS engagement_rate
FROM streamed s WHERE team IS NOT NULL GROUP BY team, s.window_start, s.window_end
"""

ENGAGEMENT_TREND = f"""
WITH {ARCHIVED_CTE}, windows AS (
    SELECT team, window_start, window_end, {MEASURES}
    FROM archived WHERE team IS NOT NULL GROUP BY ALL
), recent AS (
    SELECT w.team, w.window_start, {STREAM_RATE} AS trailing_rate
    FROM windows w JOIN archived a
      ON a.team = w.team
     AND event_time >= w.window_end - INTERVAL 5 MINUTE AND event_time < w.window_end
    GROUP BY ALL
)
SELECT team, window_start, engagement_rate, lag(engagement_rate) OVER history AS previous_rate,
       trailing_rate, coalesce(sum(interactions) OVER history, 0)::BIGINT AS running_interactions
FROM windows JOIN recent USING (team, window_start)
WINDOW history AS (PARTITION BY team ORDER BY window_start)
"""

SMOOTHED_ENGAGEMENT = f"""
WITH {ARCHIVED_CTE}, windows AS (
    SELECT team, window_start, {STREAM_RATE} AS engagement_rate
    FROM archived WHERE team IS NOT NULL GROUP BY ALL HAVING engagement_rate > 0
), smoothed AS (
    SELECT *, list_reduce(
        list(engagement_rate) OVER (PARTITION BY team ORDER BY window_start),
        lambda expected, rate: 0.3 * rate + 0.7 * expected
    ) AS smoothed_rate
    FROM windows
)
SELECT team, window_start, engagement_rate,
       lag(smoothed_rate) OVER (PARTITION BY team ORDER BY window_start) AS expected_rate,
       smoothed_rate
FROM smoothed
"""

DAILY_ACCOUNT_SERIES = f"""
WITH {ARCHIVED_CTE}, active AS (
    SELECT team, event_time::DATE AS day, count(*) AS posts, {STREAM_RATE} AS engagement_rate
    FROM archived WHERE team IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT team, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM active GROUP BY team
), closing AS (
    SELECT c.team, c.day,
           first(followers ORDER BY event_time DESC, followers DESC) AS closing_followers
    FROM calendar c LEFT JOIN (FROM archived WHERE followers > 0) a
      ON a.team = c.team AND event_time::DATE <= c.day
    GROUP BY ALL
)
SELECT team, day, coalesce(posts, 0) AS post_count, engagement_rate, closing_followers,
       closing_followers - lag(closing_followers) OVER (PARTITION BY team ORDER BY day)
           AS follower_change
FROM closing LEFT JOIN active USING (team, day)
"""

DAILY_LEADERBOARD = f"""
WITH {ARCHIVED_CTE}, places AS (
    SELECT event_time::DATE AS day, team, name, {STREAM_RATE} AS engagement_rate,
           row_number() OVER (PARTITION BY day ORDER BY engagement_rate DESC, team) AS place
    FROM archived JOIN accounts USING (team)
    GROUP BY day, team, name HAVING engagement_rate IS NOT NULL
)
SELECT p.day, p.place::INT AS place, p.team, p.name, p.engagement_rate, b.place AS previous_place
FROM places p LEFT JOIN places b ON b.team = p.team AND b.day = p.day - 1
WHERE p.place <= 10
"""
