"""DuckDB SQL for the cohort queries over each user's lookback window."""

from ebbwatch.queries.shared_sql import (
    IS_BAD_PAGE,
    IS_CANCELLATION,
    IS_GOOD_PAGE,
    IS_HELP_PAGE,
    IS_PLAY,
    TRAIN_EVENTS,
    count_page,
    count_where,
    seconds,
    days_between,
)

USER_ANCHORS = f"""
SELECT user_id, ({count_where(IS_CANCELLATION)} > 0)::INT AS cancelled,
       coalesce(min(ts) FILTER ({IS_CANCELLATION}), (SELECT max(ts) FROM train_log)) AS reference_date
FROM {TRAIN_EVENTS}
GROUP BY user_id
"""

# The "everyone" CTE is a left join, so a user with no lookback events gets one row with null
# event columns.
_COHORT = f"""
WITH anchors AS ({USER_ANCHORS}),
users AS (SELECT user_id, cancelled FROM anchors),
lookback AS (
    SELECT e.*, {days_between("ts", "reference_date")} AS days_before_anchor,
           cancelled, reference_date
    FROM {TRAIN_EVENTS} e JOIN anchors USING (user_id)
    WHERE ts >= reference_date - INTERVAL 10 DAY
),
everyone AS (SELECT * FROM users LEFT JOIN lookback USING (user_id, cancelled)),
sessions AS (
    SELECT user_id, session_id, min(ts) AS session_start, max(ts) AS session_end,
           {seconds("min(ts)", "max(ts)")} AS duration_seconds, count(*) AS event_count,
           {count_where(IS_PLAY)} AS songs_played, avg(item_in_session) AS avg_item,
           max(item_in_session) AS max_item
    FROM lookback WHERE session_id IS NOT NULL GROUP BY user_id, session_id
),
gaps AS (
    SELECT user_id, session_id, session_start,
           {seconds("lag(session_start) OVER in_order", "session_start")} AS gap_seconds
    FROM sessions WINDOW in_order AS (PARTITION BY user_id ORDER BY session_start, session_id)
),
dates AS (
    SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY date) - 1)::INT AS day_index,
           count(*) OVER (PARTITION BY user_id) AS days_active
    FROM (SELECT user_id, ts::DATE AS date, {count_where(IS_PLAY)} AS songs,
                 count(DISTINCT session_id) AS sessions, count(page) AS events
          FROM lookback GROUP BY ALL)
),
volume AS (
    SELECT user_id, cancelled, count(DISTINCT session_id) AS num_sessions,
           {count_where(IS_PLAY)} AS total_songs_played, count(DISTINCT ts::DATE) AS days_active
    FROM everyone GROUP BY ALL
)
"""

ANCHORED_LOOKBACK = f"{_COHORT} SELECT * FROM lookback"
SESSION_ROLLUP = f"{_COHORT} SELECT * FROM sessions"
SESSION_GAPS = f"{_COHORT} SELECT * FROM gaps"
ACTIVE_DAY_INDEX = f"{_COHORT} SELECT * FROM dates"

COHORT_OVERVIEW = f"""{_COHORT}
SELECT cancelled, count(*) AS users, sum(num_sessions)::BIGINT AS sessions,
       sum(total_songs_played)::BIGINT AS plays, sum(days_active)::BIGINT AS active_days,
       count(*) FILTER (days_active = 0) AS silent_users
FROM volume GROUP BY cancelled
"""

ACTIVITY_BY_OFFSET = f"""{_COHORT}
SELECT user_id, cancelled, days_before_anchor, count(page) AS total_events,
       {count_where(IS_PLAY)} AS songs_played, {count_page("Thumbs Up")} AS likes,
       {count_page("Thumbs Down")} AS dislikes, {count_page("Error")} AS errors,
       {count_page("Roll Advert")} AS ads, {count_where(IS_HELP_PAGE)} AS help_about,
       {count_where(IS_GOOD_PAGE)} AS good_events, {count_where(IS_BAD_PAGE)} AS bad_events
FROM lookback GROUP BY ALL
"""

ACTIVITY_SUMMARY = f"""{_COHORT}
SELECT volume.*, coalesce(round_even(plays * 100, 0) / 100, 0) AS avg_songs_per_session,
       round_even(span / nullif(num_sessions - 1, 0) * 100, 0) / 100
           AS avg_time_between_sessions_seconds
FROM volume LEFT JOIN (
    SELECT user_id, avg(songs_played) AS plays,
           {seconds("min(session_start)", "max(session_start)")} AS span
    FROM sessions GROUP BY user_id
) USING (user_id)
"""

ACTIVITY_FEATURES = f"""{_COHORT}
SELECT volume.*, if(num_sessions = 0, 0, plays) AS avg_songs_per_session,
       gap AS avg_time_between_sessions_seconds,
       if(days_active = 0, 0, total_songs_played / days_active) AS songs_per_day,
       if(days_active = 0, 0, num_sessions / days_active) AS sessions_per_day
FROM volume
LEFT JOIN (SELECT user_id, avg(songs_played) AS plays FROM sessions WHERE songs_played > 0
           GROUP BY user_id) USING (user_id)
LEFT JOIN (SELECT user_id, avg(gap_seconds) AS gap FROM gaps GROUP BY user_id) USING (user_id)
"""

PAGE_VISIT_FEATURES = f"""{_COHORT}
SELECT user_id, cancelled,
       {count_page("Thumbs Up")} AS count_thumbs_up,
       {count_page("Thumbs Down")} AS count_thumbs_down,
       {count_page("Add Friend")} AS count_add_friend,
       {count_page("Add to Playlist")} AS count_add_to_playlist,
       {count_page("Roll Advert")} AS count_roll_advert,
       {count_page("Error")} AS count_error,
       {count_page("Help")} AS count_help,
       CASE WHEN count_thumbs_up > 0 THEN count_thumbs_down / count_thumbs_up
            WHEN count_thumbs_down > 0 THEN 'infinity'::DOUBLE ELSE 0 END
           AS thumbs_down_to_up_ratio,
       ({count_page("Submit Downgrade")} > 0)::INT AS visited_submit_downgrade,
       ({count_page("Settings")} > 0)::INT AS visited_settings,
       ({count_page("Save Settings")} > 0)::INT AS visited_save_settings,
       ({count_page("About")} > 0)::INT AS visited_about,
       {count_where(IS_BAD_PAGE)} AS total_bad_pages,
       {count_where(IS_GOOD_PAGE)} AS total_good_pages,
       {count_where(IS_HELP_PAGE)} AS total_help_pages
FROM everyone GROUP BY user_id, cancelled
"""

DEMOGRAPHIC_FEATURES = f"""{_COHORT}
SELECT *, if(level = 'paid', 1, 0) AS is_paid, if(gender = 'M', 1, 0) AS is_male
FROM users LEFT JOIN (
    SELECT user_id, last(level ORDER BY ts, event_id) AS level,
           first(gender ORDER BY ts, event_id) AS gender,
           {days_between("first(registration ORDER BY ts, event_id)", "max(ts)")}
               AS days_since_registration
    FROM train_log WHERE user_id IN (SELECT user_id FROM lookback) GROUP BY user_id
) USING (user_id)
"""

DIVERSITY_FEATURES = f"""{_COHORT}
SELECT user_id, cancelled, count(DISTINCT artist) AS unique_artists,
       count(DISTINCT song) AS unique_songs, if(count(ts) = 0, 0, avg(length)) AS avg_song_length,
       if(count(ts) = 0, 0, max(artist_plays) / count(ts)) AS top_artist_concentration,
       if(count(ts) = 0, 0, 1 - unique_songs / count(ts)) AS song_repeat_ratio
FROM users LEFT JOIN (
    SELECT *, count(artist) OVER (PARTITION BY user_id, artist) AS artist_plays
    FROM lookback WHERE {IS_PLAY}
) USING (user_id, cancelled)
GROUP BY user_id, cancelled
"""

SESSION_QUALITY_FEATURES = f"""{_COHORT}
SELECT user_id, cancelled, coalesce(avg(duration_seconds), 0) AS avg_session_duration_seconds,
       coalesce(max(duration_seconds), 0) AS max_session_duration_seconds,
       coalesce(sum(duration_seconds), 0) AS total_session_time_seconds,
       coalesce(avg(avg_item), 0) AS avg_item_in_session,
       coalesce(max(max_item), 0) AS max_item_in_session,
       if(total_session_time_seconds = 0, 0, events / (total_session_time_seconds / 60))
           AS events_per_minute
FROM (SELECT user_id, cancelled, count(ts) AS events FROM everyone GROUP BY ALL)
LEFT JOIN sessions USING (user_id)
GROUP BY user_id, cancelled, events
"""


def _format_per_measure(template: str) -> str:
    return ", ".join(
        template.format(measure) for measure in ("songs", "sessions", "events")
    )


_SLOPES = _format_per_measure(
    "if(count(date) < 2, 0, regr_slope({0}, day_index)) AS {0}_per_day_trend"
)
_CHANGES = _format_per_measure("""CASE WHEN count(date) >= 10
            THEN list_avg(list({0} ORDER BY date)[-5:]) - list_avg(list({0} ORDER BY date)[:5])
       END AS {0}_change_first_last""")
_VOLATILITIES = _format_per_measure(
    "if(count(date) < 2, 0, stddev_pop({0})) AS {0}_volatility"
)
_FROM_USER_DATES = (
    "FROM users LEFT JOIN dates USING (user_id) GROUP BY user_id, cancelled"
)

FIRST_LAST_CHANGE = (
    f"{_COHORT} SELECT user_id, cancelled, {_CHANGES} {_FROM_USER_DATES}"
)

TREND_FEATURES = f"""{_COHORT}
SELECT user_id, cancelled, {_SLOPES}, {_CHANGES}, {_VOLATILITIES} {_FROM_USER_DATES}
"""

USER_FEATURE_MATRIX = f"""
SELECT * FROM ({ACTIVITY_FEATURES})
JOIN ({PAGE_VISIT_FEATURES}) USING (user_id, cancelled)
JOIN ({DEMOGRAPHIC_FEATURES}) USING (user_id, cancelled)
JOIN ({DIVERSITY_FEATURES}) USING (user_id, cancelled)
JOIN ({SESSION_QUALITY_FEATURES}) USING (user_id, cancelled)
JOIN ({TREND_FEATURES}) USING (user_id, cancelled)
"""

DAILY_PANEL = f"""{_COHORT},
day_sessions AS (
    SELECT user_id, date, avg(duration) AS duration, avg(plays) AS plays
    FROM (SELECT user_id, ts::DATE AS date, session_id, {count_where(IS_PLAY)} AS plays,
                 {seconds("min(ts)", "max(ts)")} AS duration
          FROM lookback WHERE session_id IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT user_id, date, first(days_before_anchor ORDER BY ts) AS day_before_anchor, cancelled,
       cancelled AS is_leaver, {count_where(IS_PLAY)} AS daily_songs_played, count(*) AS daily_events,
       {count_page("Thumbs Up")} AS daily_thumbs_up,
       {count_page("Thumbs Down")} AS daily_thumbs_down,
       {count_page("Add Friend")} AS daily_add_friend,
       {count_page("Add to Playlist")} AS daily_add_to_playlist,
       {count_page("Roll Advert")} AS daily_roll_advert,
       {count_page("Error")} AS daily_error,
       {count_page("Help")} AS daily_help,
       if(daily_thumbs_up = 0, 0, daily_thumbs_down / daily_thumbs_up) AS daily_thumbs_ratio,
       {count_where(IS_BAD_PAGE)} AS daily_bad_pages, {count_where(IS_GOOD_PAGE)} AS daily_good_pages,
       if(daily_songs_played = 0, 0, avg(length) FILTER ({IS_PLAY})) AS daily_avg_song_length,
       count(DISTINCT session_id) AS daily_sessions,
       coalesce(duration, 0) AS avg_session_duration_day,
       coalesce(plays, 0) AS avg_songs_per_session_day,
       count(DISTINCT artist) FILTER ({IS_PLAY}) AS daily_unique_artists,
       count(DISTINCT song) FILTER ({IS_PLAY}) AS daily_unique_songs
FROM (SELECT *, ts::DATE AS date FROM lookback) LEFT JOIN day_sessions USING (user_id, date)
GROUP BY user_id, date, cancelled, duration, plays
"""

_CURVE_METRICS = (
    "daily_sessions",
    "daily_songs_played",
    "daily_events",
    "daily_thumbs_up",
    "daily_thumbs_down",
    "daily_bad_pages",
    "avg_session_duration_day",
    "avg_songs_per_session_day",
    "daily_unique_artists",
)

COHORT_CURVES = f"""
WITH panel AS ({DAILY_PANEL})
SELECT cancelled, day_before_anchor, count(*) AS user_days,
       {", ".join(f"avg({metric}) AS {metric}" for metric in _CURVE_METRICS)}
FROM panel
WHERE user_id IN (SELECT user_id FROM panel GROUP BY user_id HAVING count(*) >= 5)
GROUP BY cancelled, day_before_anchor
"""

COHORT_TREND_LINES = f"""
WITH points AS (
    SELECT metric, day_before_anchor, mean_value
    FROM ({COHORT_CURVES}) UNPIVOT (mean_value FOR metric IN ({", ".join(_CURVE_METRICS)}))
    WHERE cancelled = 1
)
SELECT *, intercept + slope * day_before_anchor AS fitted_value
FROM points JOIN (
    SELECT metric, regr_slope(mean_value, day_before_anchor) AS slope,
           regr_intercept(mean_value, day_before_anchor) AS intercept
    FROM points GROUP BY metric HAVING count(*) >= 2
) USING (metric)
"""
