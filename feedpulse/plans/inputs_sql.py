"""DuckDB common table expressions shared by the reference queries.

The reference queries use naive implementations, with range joins and whole-partition windows, to
stay independent of the scalability optimizations in the Spark jobs. All timestamps are
timezone-naive and in UTC.
"""

_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?"
)

EVENT_TIME = rf"""
    CASE WHEN regexp_full_match("timestamp", '{_TIMESTAMP_PATTERN}') AND "timestamp" NOT LIKE '0000%' THEN
        TRY_CAST(regexp_extract("timestamp", '^.{{19}}(\.\d+)?') AS TIMESTAMP)
        - to_minutes(coalesce(
            CASE "timestamp"[-6] WHEN '+' THEN 1 WHEN '-' THEN -1 END
            * (60 * TRY_CAST("timestamp"[-5:-4] AS INT) + TRY_CAST("timestamp"[-2:] AS INT)), 0))
    END"""

INTERACTIONS = "sum(likes::BIGINT + comments)::BIGINT"
STREAM_RATE = f"100.0::DOUBLE * {INTERACTIONS} / nullif(avg(followers), 0)"
BATCH_INTERACTIONS = "(coalesce(sum(likes), 0) + coalesce(sum(comments), 0))::BIGINT"
BATCH_RATE = (
    f"if(avg(followers) > 0, 100.0::DOUBLE * {BATCH_INTERACTIONS} / avg(followers), 0)"
)
MEASURES = f"""{INTERACTIONS} AS interactions, avg(followers) AS average_followers,
       {STREAM_RATE} AS engagement_rate"""
ERROR_SCORES = """count(absolute_error) AS valid_windows, avg(absolute_error) AS mae,
       sqrt(avg(absolute_error * absolute_error)) AS rmse, avg(relative_error) AS mape"""
POST_COLUMNS = '"timestamp", post_id, likes, comments, followers, team'


def utc(column: str) -> str:
    """Return SQL that converts ``column`` to UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({column}))"


def bucket(seconds: str, time_expr: str) -> str:
    """Return SQL that floors ``time_expr`` to an epoch-aligned bucket of width ``seconds``."""
    return f"time_bucket(to_seconds({seconds}), {time_expr}, TIMESTAMP '1970-01-01')"


def timed_cte(name: str, source: str) -> str:
    """Build a CTE of ``source`` rows with a valid event time, adding 15-second window bounds."""
    return f"""{name} AS MATERIALIZED (
    SELECT *, {bucket("15", "event_time")} AS window_start,
           window_start + INTERVAL 15 SECOND AS window_end
    FROM (SELECT *, {EVENT_TIME} AS event_time FROM {source})
    WHERE event_time IS NOT NULL
)"""


def _extract_json_count(key: str, count_type: str) -> str:
    return f"""CASE WHEN json_type(body, '$.{key}') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(body ->> '$.{key}' AS {count_type}) END AS {key}"""


DECODED_CTE = f"""decoded AS MATERIALIZED (
    SELECT topic, partition_id, log_offset, {utc("received_at")} AS received_at,
           body IS NOT NULL AS is_object,
           body ->> '$.timestamp' AS "timestamp",
           body ->> '$.post_id' AS post_id,
           {_extract_json_count("likes", "INT")},
           {_extract_json_count("comments", "INT")},
           {_extract_json_count("followers", "BIGINT")},
           body ->> '$.team' AS team
    FROM (
        SELECT *, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS body
        FROM (SELECT *, TRY_CAST(TRY(decode(value)) AS JSON) AS parsed FROM post_messages)
    )
)"""

ARCHIVED_CTE = timed_cte("archived", "posts")
STREAMED_CTES = f"{DECODED_CTE}, {timed_cte('streamed', 'decoded')}"

COLLECTED_CTE = f"""collected AS (
    SELECT regexp_replace(
               strftime({utc("r.fetched_at")}, '%Y-%m-%dT%H:%M:%S.%f'), '[.]000000$', ''
           ) AS "timestamp",
           shortcode AS post_id, likes, comments, followers, team
    FROM raw_posts r JOIN profiles p USING (scrape_id)
    QUALIFY row_number() OVER (PARTITION BY scrape_id ORDER BY feed_position) <= 700
)"""

# Requires the ``streamed`` and ``archived`` CTEs.
COMPARISON_CTES = f"""snapshot AS (
    SELECT team, window_start, window_end, {STREAM_RATE} AS engagement_rate
    FROM streamed WHERE team IS NOT NULL GROUP BY ALL
), comparison AS (
    SELECT s.team, s.window_start, s.window_end, s.engagement_rate,
           {BATCH_RATE} AS batch_engagement_rate,
           if(s.engagement_rate > 0, abs(s.engagement_rate - batch_engagement_rate), NULL)
               AS absolute_error,
           absolute_error / s.engagement_rate AS relative_error
    FROM snapshot s LEFT JOIN archived a
      ON a.team = s.team
     AND date_trunc('second', a.event_time) BETWEEN s.window_start AND s.window_end
    GROUP BY s.team, s.window_start, s.window_end, s.engagement_rate
)"""

COMPARISON_WITH_INPUTS_CTES = f"{STREAMED_CTES}, {ARCHIVED_CTE}, {COMPARISON_CTES}"
