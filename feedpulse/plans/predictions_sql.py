"""DuckDB cross-checks for ``plans.predictions``."""

from feedpulse.plans.accuracy_sql import WINDOW_COVERAGE_AUDIT
from feedpulse.plans.inputs_sql import ARCHIVED_CTE, utc
from feedpulse.plans.predictions import HOLDOUT_DAY

FOLLOWER_FORECAST = f"""
WITH readings AS (
    SELECT team, followers, {utc("fetched_at")} AS read_at,
           (epoch_us(fetched_at) - max(epoch_us(fetched_at)) OVER (PARTITION BY team)) / 86400e6
               AS days
    FROM profiles WHERE team IS NOT NULL AND followers > 0
)
SELECT team, count(*) AS reading_count, max(read_at) AS last_reading_at,
       if(abs(regr_slope(followers, days)) < 1e-9, 0, regr_slope(followers, days))
           AS followers_per_day,
       regr_intercept(followers, days) + 7 * regr_slope(followers, days) AS projected_followers
FROM readings GROUP BY team HAVING min(days) <= -1
"""

# The fitted models have no exact expected output. These queries define their training and
# evaluation data.

DAILY_POST_RATES = f"""
WITH {ARCHIVED_CTE}
SELECT team, event_time::DATE AS day, avg(100 * (likes::DOUBLE + comments) / followers) AS rate
FROM archived WHERE team IS NOT NULL AND likes >= 0 AND comments >= 0 AND followers > 0
GROUP BY ALL ORDER BY day
"""

_ESTIMABLE_POSTS = f"""
WITH {ARCHIVED_CTE}
SELECT team, event_time, post_id, likes, comments, followers
FROM archived WHERE team IS NOT NULL AND comments >= 0 AND followers > 0
"""
_TRAINING_FILTER = f"coalesce(likes >= 0 AND event_time < '{HOLDOUT_DAY}', false)"
LIKES_TRAINING_POSTS = f"{_ESTIMABLE_POSTS} AND {_TRAINING_FILTER}"
LIKES_ESTIMATED_POSTS = f"{_ESTIMABLE_POSTS} AND NOT {_TRAINING_FILTER}"

HELD_OUT_MISMATCHES = f"""
SELECT team, window_start, stream_posts AS message_count, stream_posts <> archive_posts AS mismatch
FROM ({WINDOW_COVERAGE_AUDIT}) WHERE stream_posts > 0 AND window_start >= '{HOLDOUT_DAY}'
"""

ACCOUNT_COORDINATES = """
SELECT team, avg(ln(1.0 + followers)) AS log_followers, avg(ln(1.0 + likes)) AS log_likes,
       avg(ln(1.0 + comments)) AS log_comments
FROM posts WHERE team IS NOT NULL AND likes >= 0 AND comments >= 0 AND followers > 0 GROUP BY team
"""
