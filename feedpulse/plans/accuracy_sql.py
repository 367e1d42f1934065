"""DuckDB cross-checks for ``plans.accuracy``."""

from feedpulse.plans.inputs_sql import (
    ARCHIVED_CTE,
    BATCH_RATE,
    COLLECTED_CTE,
    COMPARISON_WITH_INPUTS_CTES,
    COMPARISON_CTES,
    ERROR_SCORES,
    INTERACTIONS,
    STREAM_RATE,
    STREAMED_CTES,
    bucket,
    timed_cte,
)

_OVERALL_BATCH_RATE = """coalesce(avg(batch_engagement_rate) FILTER (engagement_rate > 0), 0)
           AS overall_batch_engagement"""

STREAM_BATCH_COMPARISON = f"WITH {COMPARISON_WITH_INPUTS_CTES} SELECT * FROM comparison"

ERROR_METRICS = f"""
WITH {COMPARISON_WITH_INPUTS_CTES}
SELECT team, {ERROR_SCORES}, 100 * mape AS mape_pct, {_OVERALL_BATCH_RATE}
FROM comparison GROUP BY team
"""

METRICS_REPORT = f"""
SELECT team, name, printf('%.2f', mae) AS mae_text, printf('%.2f', rmse) AS rmse_text,
       printf('%.2f%%', mape) AS mape_text,
       printf('%.2f%%', overall_batch_engagement) AS overall_text
FROM ({ERROR_METRICS}) JOIN accounts USING (team)
"""

COLLECT_TO_METRICS = f"""
WITH {COLLECTED_CTE}, {timed_cte("archived", "collected")},
streamed AS (FROM archived SEMI JOIN accounts USING (team)), {COMPARISON_CTES}
SELECT team, post_count, count(*) AS window_count, {ERROR_SCORES}, {_OVERALL_BATCH_RATE}
FROM comparison JOIN (SELECT team, count(*) AS post_count FROM streamed GROUP BY team) USING (team)
GROUP BY team, post_count
"""

ERROR_METRICS_BY_DAY = f"""
WITH {COMPARISON_WITH_INPUTS_CTES}, scored AS (
    SELECT *, window_start::DATE AS day FROM comparison WHERE engagement_rate > 0
)
SELECT 'team_day' AS level, team, day, {ERROR_SCORES} FROM scored GROUP BY team, day
UNION ALL SELECT 'day', NULL, day, {ERROR_SCORES} FROM scored GROUP BY day
UNION ALL SELECT 'all', NULL, NULL, {ERROR_SCORES} FROM scored HAVING count(*) > 0
"""

WORST_WINDOWS = f"""
WITH {COMPARISON_WITH_INPUTS_CTES}
SELECT team,
       row_number() OVER (
           PARTITION BY team ORDER BY round(absolute_error, 9) DESC, window_start
       )::INT AS error_rank,
       window_start, engagement_rate AS stream_rate, batch_engagement_rate AS batch_rate,
       absolute_error
FROM comparison WHERE round(absolute_error, 9) > 0
QUALIFY error_rank <= 5
"""

ERROR_INCIDENTS = f"""
WITH {COMPARISON_WITH_INPUTS_CTES}, bad AS (
    SELECT *, epoch(window_start) - 15 * row_number() OVER (PARTITION BY team ORDER BY window_start)
                  AS run
    FROM comparison WHERE round(relative_error, 6) > 0.1
)
SELECT team, min(window_start) AS incident_start, max(window_end) AS incident_end,
       count(*) AS window_count, max(relative_error) AS max_relative_error
FROM bad GROUP BY team, run HAVING count(*) >= 2
"""

_COVERAGE_COLUMNS = f"""team, window_start, count(*) AS posts, {STREAM_RATE} AS rate,
           [count(*), {INTERACTIONS}, count(followers), sum(followers)] AS totals"""

WINDOW_COVERAGE_AUDIT = f"""
WITH {STREAMED_CTES}, {ARCHIVED_CTE},
s AS (SELECT {_COVERAGE_COLUMNS} FROM streamed WHERE team IS NOT NULL GROUP BY ALL),
a AS (SELECT {_COVERAGE_COLUMNS} FROM archived WHERE team IS NOT NULL GROUP BY ALL)
SELECT team, window_start, coalesce(s.posts, 0) AS stream_posts,
       coalesce(a.posts, 0) AS archive_posts, s.rate AS stream_rate, a.rate AS archive_rate,
       CASE WHEN a.posts IS NULL THEN 'stream_only'
            WHEN s.posts IS NULL THEN 'archive_only'
            WHEN s.totals IS NOT DISTINCT FROM a.totals THEN 'equal' ELSE 'different' END AS status
FROM s FULL JOIN a USING (team, window_start)
"""

ERROR_ATTRIBUTION = f"""
WITH {COMPARISON_WITH_INPUTS_CTES}, rates AS (
    SELECT team, window_start, engagement_rate AS s, batch_engagement_rate AS b,
           coalesce({STREAM_RATE}, 0) AS a, {BATCH_RATE} AS n
    FROM comparison LEFT JOIN archived USING (team, window_start)
    WHERE engagement_rate > 0 GROUP BY ALL
)
SELECT team, count(*) AS valid_windows, avg(abs(b - s)) AS mae, avg(abs(a - s)) AS delivery_error,
       avg(abs(n - a)) AS formula_error, avg(abs(b - n)) AS boundary_error
FROM rates GROUP BY team
"""

WINDOW_LENGTH_SWEEP = f"""
WITH {STREAMED_CTES}, {ARCHIVED_CTE}, windows AS (
    SELECT window_seconds, team, {bucket("window_seconds", "event_time")} AS lo,
           {STREAM_RATE} AS rate
    FROM (SELECT *, unnest([5, 15, 60, 300, 3600]) AS window_seconds FROM streamed)
    WHERE team IS NOT NULL GROUP BY ALL HAVING rate > 0
), errors AS (
    SELECT window_seconds, w.team, abs(rate - {BATCH_RATE}) AS absolute_error,
           absolute_error / rate AS relative_error
    FROM windows w LEFT JOIN archived a
      ON a.team = w.team
     AND date_trunc('second', event_time) BETWEEN lo AND lo + to_seconds(window_seconds)
    GROUP BY window_seconds, w.team, lo, rate
)
SELECT window_seconds, team, {ERROR_SCORES} FROM errors GROUP BY ALL
"""
