"""DuckDB SQL for the sliding window queries."""

from ebbwatch.queries.logs_sql import MERGE_FEED_INTO_LOG
from ebbwatch.queries.shared_sql import (
    AS_OF,
    IS_CANCELLATION,
    SCORE_EVENTS,
    TRAIN_EVENTS,
    first_non_null,
    last_non_null,
    count_page,
    count_where,
    seconds,
)

_GRID = """
(SELECT window_id, first_ts + to_days(7 * window_id) AS obs_start,
        obs_start + INTERVAL 20 DAY AS obs_end, obs_end + INTERVAL 10 DAY AS label_end
 FROM (SELECT *, unnest(range(date_diff('day', first_ts, last_ts) // 7 + 1)) AS window_id
       FROM (SELECT min(ts) AS first_ts, max(ts) AS last_ts FROM train_log))
 WHERE label_end <= last_ts)
"""

_BASE_AGGREGATES = f"""
count(DISTINCT session_id) AS total_sessions, coalesce(sum(length), 0) AS total_length,
if({last_non_null("level")} = 'paid', 1, 0) AS level,
coalesce({seconds(first_non_null("registration"), "obs_end")} / 86400, 0) AS days_since_reg
"""

_DAYPART_AGGREGATES = """
count(*) FILTER (hour(ts) BETWEEN 6 AND 11) AS is_morning,
count(*) FILTER (hour(ts) BETWEEN 12 AND 17) AS is_afternoon,
count(*) FILTER (hour(ts) >= 18) AS is_evening,
count(*) FILTER (hour(ts) < 6) AS is_night,
count(*) FILTER (isodow(ts) >= 6) AS is_weekend
"""

_PAGE_AGGREGATES = f"""
{count_page("Add to Playlist")} AS count_add_to_playlist,
{count_page("Downgrade")} AS count_downgrade,
{count_page("Error")} AS count_error,
{count_page("Roll Advert")} AS count_roll_advert,
{count_page("Submit Downgrade")} AS count_submit_downgrade,
{count_page("Thumbs Down")} AS count_thumbs_down,
{count_page("Thumbs Up")} AS count_thumbs_up,
{count_page("Upgrade")} AS count_upgrade
"""


def _trailing_aggregates(days: int) -> str:
    lookback_filter = f"FILTER (ts >= obs_end - INTERVAL {days} DAY)"
    return f"""
    count(DISTINCT session_id) {lookback_filter} AS sessions_{days}d,
    count(DISTINCT song) {lookback_filter} AS unique_songs_{days}d,
    coalesce(sum(length) {lookback_filter}, 0) AS duration_{days}d,
    count(page) {lookback_filter} AS actions_{days}d"""


_TRAILING_AGGREGATES = ", ".join(_trailing_aggregates(days) for days in (1, 3, 7, 14))

_RATIOS = """
unique_songs_7d / (sessions_7d + 1) AS songs_per_session,
total_length / (total_sessions + 1) AS avg_session_duration,
is_weekend / (total_sessions + 1) AS weekend_ratio,
sessions_3d - sessions_7d / 2.3::DOUBLE AS short_term_drop, 1 AS has_activity
"""


def _aggregate_observation_windows(
    aggregates: str, events: str = TRAIN_EVENTS, grid: str = _GRID
) -> str:
    return f"""
    SELECT window_id, user_id, {aggregates}
    FROM {events} JOIN {grid} ON ts >= obs_start AND ts < obs_end
    GROUP BY window_id, user_id, obs_end"""


def _finite_or_zero(*excluded_columns: str) -> str:
    features = f"COLUMNS(* EXCLUDE ({', '.join(excluded_columns)}))"
    return f"if(isfinite({features}::DOUBLE), {features}, 0)"


_ALL_FEATURES = f"{_BASE_AGGREGATES}, {_DAYPART_AGGREGATES}, {_PAGE_AGGREGATES}, {_TRAILING_AGGREGATES}, {_RATIOS}"

WINDOW_GRID = f"""
SELECT grid.*, count(*) FILTER (ts < obs_end) AS observed_rows,
       count(*) FILTER (ts >= obs_end) AS label_rows
FROM {_GRID} grid LEFT JOIN train_log ON ts >= obs_start AND ts < label_end
GROUP BY ALL
"""

ASSIGN_WINDOWS = f"""
SELECT window_id, event_id, user_id, ts, obs_end, if(ts < obs_end, 'observe', 'label') AS phase
FROM {TRAIN_EVENTS} JOIN {_GRID} ON ts >= obs_start AND ts < label_end
"""

WINDOW_BASE_FEATURES = _aggregate_observation_windows(_BASE_AGGREGATES)
DAYPART_COUNTS = _aggregate_observation_windows(_DAYPART_AGGREGATES)
PAGE_PIVOT = _aggregate_observation_windows(_PAGE_AGGREGATES)
TRAILING_FEATURES = _aggregate_observation_windows(_TRAILING_AGGREGATES)
WINDOW_FEATURES = _aggregate_observation_windows(_ALL_FEATURES)
ENGAGEMENT_RATIOS = f"SELECT window_id, user_id, {_RATIOS} FROM ({WINDOW_FEATURES})"

WINDOW_LABELS = f"""
SELECT window_id, user_id, ({count_where(IS_CANCELLATION)} > 0)::INT AS cancelled
FROM {TRAIN_EVENTS} JOIN {_GRID} ON ts >= obs_end AND ts < label_end
GROUP BY window_id, user_id
"""

TRAINING_SET = f"""
SELECT window_id, user_id, cancelled, {_finite_or_zero("window_id", "user_id", "cancelled")}
FROM (SELECT * FROM ({WINDOW_LABELS}) JOIN ({WINDOW_FEATURES}) USING (window_id, user_id))
"""

REFRESH_TRAINING_SET = f"""
WITH merged AS MATERIALIZED ({MERGE_FEED_INTO_LOG})
FROM (WITH train_log AS (FROM merged) {TRAINING_SET})
"""

CLASS_BALANCE = f"""
SELECT *, positives / (positives + negatives) AS positive_rate,
       negatives / nullif(positives, 0) AS positive_weight,
       sum(positives) OVER () / sum(positives + negatives) OVER () AS overall_rate
FROM (SELECT window_id, count(*) FILTER (cancelled = 1) AS positives,
             count(*) FILTER (cancelled = 0) AS negatives
      FROM ({TRAINING_SET}) GROUP BY window_id)
"""

INACTIVE_CANCELLATION_RATE = f"""
SELECT count(*) AS inactive_rows, coalesce(avg(cancelled), 0.3) AS inactive_rate
FROM ({WINDOW_LABELS}) ANTI JOIN ({DAYPART_COUNTS}) USING (window_id, user_id)
"""

_SCORING_WINDOW = f"""
(SELECT 0 AS window_id, TIMESTAMP '2018-10-31' AS obs_start, {AS_OF} AS obs_end)
"""

SCORING_FRAME = f"""
SELECT user_id, {_finite_or_zero("window_id", "user_id")}
FROM (SELECT * FROM (SELECT DISTINCT user_id FROM {SCORE_EVENTS})
      LEFT JOIN ({_aggregate_observation_windows(_ALL_FEATURES, SCORE_EVENTS, _SCORING_WINDOW)}) USING (user_id))
"""
