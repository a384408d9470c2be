"""DuckDB SQL for the final output tables of the streaming queries."""

from ebbwatch.queries.logs_sql import ACCEPTED_FEED
from ebbwatch.queries.shared_sql import (
    AS_OF,
    IS_BAD_PAGE,
    IS_PLAY,
    SCORE_EVENTS,
    TRAIN_EVENTS,
    count_page,
    count_where,
    seconds,
)

STREAM_INGEST_FEED = f"SELECT DISTINCT * FROM {ACCEPTED_FEED}"

STREAM_DAILY_ACTIVITY = f"""
SELECT user_id, ts::DATE AS date, count(*) AS daily_events,
       count(DISTINCT session_id) AS daily_sessions, {count_where(IS_PLAY)} AS daily_songs_played,
       {count_page("Thumbs Up")} AS daily_thumbs_up,
       {count_page("Thumbs Down")} AS daily_thumbs_down, {count_where(IS_BAD_PAGE)} AS daily_bad_pages,
       count(DISTINCT artist) FILTER ({IS_PLAY}) AS daily_unique_artists,
       coalesce(sum(length), 0) AS total_length
FROM {TRAIN_EVENTS}
GROUP BY ALL
"""

STREAM_SESSIONS = f"""
SELECT user_id, session_id, min(ts) AS session_start, max(ts) AS session_end,
       {seconds("min(ts)", "max(ts)")} AS duration_seconds, count(*) AS event_count,
       {count_where(IS_PLAY)} AS songs_played, max(item_in_session) AS max_item
FROM {TRAIN_EVENTS}
WHERE session_id IS NOT NULL
GROUP BY user_id, session_id
"""

STREAM_SLIDING_ENGAGEMENT = f"""
WITH window_ends AS (
    SELECT {AS_OF} + to_days(7 * unnest(range(first_day // 7 - 1, last_day // 7 + 5))) AS obs_end
    FROM (SELECT date_diff('day', {AS_OF}, min(ts)) AS first_day,
                 date_diff('day', {AS_OF}, max(ts)) AS last_day FROM score_log)
)
SELECT obs_end, user_id, count(DISTINCT session_id) AS total_sessions,
       count(DISTINCT session_id) FILTER (ts >= obs_end - INTERVAL 3 DAY) AS sessions_3d,
       count(DISTINCT session_id) FILTER (ts >= obs_end - INTERVAL 7 DAY) AS sessions_7d,
       sessions_3d - sessions_7d / 2.3::DOUBLE AS short_term_drop,
       coalesce(sum(length), 0) AS total_length, {count_page("Thumbs Down")} AS count_thumbs_down,
       {count_page("Downgrade")} AS count_downgrade
FROM {SCORE_EVENTS} JOIN window_ends ON ts >= obs_end - INTERVAL 20 DAY AND ts < obs_end
GROUP BY obs_end, user_id
"""
