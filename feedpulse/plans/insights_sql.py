"""DuckDB reference queries for validating ``plans.insights``."""

from feedpulse.plans.inputs_sql import ARCHIVED_CTE, utc

_VISITS_CTE = f"""visits AS (
    SELECT team, {utc("fetched_at")} AS read_at, arg_max(followers, scrape_id) AS followers
    FROM profiles WHERE team IS NOT NULL AND followers > 0 GROUP BY ALL
)"""

_READINGS_CTES = f"""{ARCHIVED_CTE}, readings AS (
    SELECT team, post_id, event_time, max(likes::BIGINT + comments) AS reading
    FROM archived
    WHERE team IS NOT NULL AND post_id IS NOT NULL AND likes >= 0 AND comments >= 0 GROUP BY ALL
)"""

FOLLOWER_HISTORY = f"""
WITH {_VISITS_CTE}, runs AS (
    SELECT *, row_number() OVER (PARTITION BY team ORDER BY read_at)
              - row_number() OVER (PARTITION BY team, followers ORDER BY read_at) AS run
    FROM visits
)
SELECT team, min(read_at) AS valid_from,
       lead(min(read_at)) OVER (PARTITION BY team ORDER BY min(read_at)) AS valid_to,
       followers, count(*) AS reading_count, valid_to IS NULL AS is_current
FROM runs GROUP BY team, followers, run
"""

FOLLOWERS_ASOF_FILL = f"""
WITH {ARCHIVED_CTE}, {_VISITS_CTE}
SELECT a.team, event_time, post_id, likes, comments,
       if(a.followers > 0, a.followers, v.followers) AS followers,
       CASE WHEN a.followers > 0 THEN 'post' WHEN v.followers > 0 THEN 'profile' ELSE 'none' END
           AS followers_source,
       if(a.followers > 0, NULL, read_at) AS reading_at
FROM archived a ASOF LEFT JOIN visits v ON v.team = a.team AND event_time >= read_at
"""

TOP_POSTS = f"""
WITH {_READINGS_CTES}, latest AS (
    SELECT team, post_id, max(event_time) AS observed_at,
           arg_max(reading, event_time) AS interactions
    FROM readings GROUP BY ALL
)
SELECT team,
       row_number() OVER (PARTITION BY team ORDER BY interactions DESC, post_id)::INT AS place,
       post_id, observed_at, interactions,
       interactions / nullif(sum(interactions) OVER (PARTITION BY team), 0) AS share
FROM latest QUALIFY place <= 10
"""

POST_GROWTH = f"""
WITH {_READINGS_CTES}, steps AS (
    SELECT *, lag(reading) OVER (PARTITION BY team, post_id ORDER BY event_time) AS earlier
    FROM readings
)
SELECT team, post_id, count(*) AS reading_count, min(event_time) AS first_seen,
       max(event_time) AS last_seen,
       arg_max(reading, event_time) - arg_min(reading, event_time) AS gain,
       gain / ((epoch_us(last_seen) - epoch_us(first_seen)) / 3600000000) AS gain_per_hour,
       count(*) FILTER (reading < earlier) AS decline_count
FROM steps GROUP BY team, post_id HAVING count(*) > 1
"""

VIRAL_POSTS = f"""
WITH {_READINGS_CTES}, centred AS (
    SELECT team, post_id, max(reading) AS interactions,
           median(max(reading)::DOUBLE) OVER (PARTITION BY team) AS team_median
    FROM readings GROUP BY team, post_id
    QUALIFY count(*) OVER (PARTITION BY team) >= 10
)
SELECT *, median(abs(interactions - team_median)) OVER (PARTITION BY team) AS team_deviation,
       (interactions - team_median) / team_deviation AS score
FROM centred QUALIFY team_deviation > 0 AND interactions > team_median + 6 * team_deviation
"""

FOLLOWER_TIER_BENCHMARK = """
WITH teams AS (
    SELECT team, length(max(followers)::VARCHAR)::INT AS tier,
           median(100.0::DOUBLE * (likes::BIGINT + comments) / followers) AS typical_rate
    FROM posts WHERE team IS NOT NULL AND likes >= 0 AND comments >= 0 AND followers > 0
    GROUP BY team
)
SELECT *, count(*) OVER (PARTITION BY tier) AS tier_accounts,
       median(typical_rate) OVER (PARTITION BY tier) AS tier_median_rate,
       rank() OVER (PARTITION BY tier ORDER BY round(typical_rate, 9) DESC) AS tier_rank
FROM teams
"""

CLIPPED_BASELINE = """
WITH RECURSIVE passes(team, pass, x) AS (
    SELECT team, 0, likes::HUGEINT + comments
    FROM posts WHERE team IS NOT NULL AND likes >= 0 AND comments >= 0
    UNION ALL
    SELECT team, pass + 1, x FROM (
        SELECT *, bool_or(stands_out) OVER (PARTITION BY team) AS goes_on FROM (
            SELECT *, 4 * (n * x - s) * (n * x - s) > 49 * (n * q - s * s) AS stands_out FROM (
                SELECT *, count(*) OVER w AS n, sum(x) OVER w AS s, sum(x * x) OVER w AS q
                FROM passes WINDOW w AS (PARTITION BY team)
            )
        )
    )
    WHERE goes_on AND NOT stands_out
)
SELECT team, count(*) AS kept_rows,
       max(count(*)) OVER (PARTITION BY team) - count(*) AS removed_rows, pass AS rounds,
       avg(x) AS baseline_mean, stddev_pop(x) AS baseline_stddev
FROM passes GROUP BY team, pass
QUALIFY pass = max(pass) OVER (PARTITION BY team)
"""

LINKED_ACCOUNTS = """
WITH RECURSIVE shown AS (
    SELECT username, shortcode, max(likes::BIGINT + comments) AS peak
    FROM raw_posts WHERE shortcode <> '' GROUP BY ALL
), links AS (
    SELECT DISTINCT a.username AS one, b.username AS other
    FROM shown a JOIN shown b USING (shortcode)
), reach(username, reached) AS (
    SELECT username, username FROM raw_posts
    UNION SELECT username, other FROM reach JOIN links ON one = reached
), members AS (
    SELECT username, min(reached) AS group_name FROM reach GROUP BY username
), totals AS (
    SELECT group_name, count(*) AS posts, sum(peak) AS interactions
    FROM (
        SELECT group_name, shortcode, max(peak) AS peak
        FROM shown JOIN members USING (username) GROUP BY ALL
    )
    GROUP BY group_name
)
SELECT username, group_name, count(*) OVER (PARTITION BY group_name) AS group_size,
       coalesce(posts, 0) AS group_posts, coalesce(interactions, 0)::BIGINT AS group_interactions
FROM members LEFT JOIN totals USING (group_name)
"""

# Exact counts for validating the ``approx_distinct_posts`` estimates.
EXACT_DISTINCT_POSTS = f"""
WITH {ARCHIVED_CTE}
SELECT ['team_day', 'team', 'day', 'all'][grouping(team, event_time::DATE) + 1] AS level,
       team, event_time::DATE AS day, count(*) AS observation_count,
       count(DISTINCT (team, post_id)) AS distinct_posts
FROM archived WHERE team IS NOT NULL AND post_id IS NOT NULL
GROUP BY CUBE (team, event_time::DATE)
"""
