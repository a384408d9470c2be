"""DuckDB reference SQL for the cancellation queries."""

from ebbwatch.queries.shared_sql import IS_CANCELLATION, TRAIN_EVENTS, count_where

CANCELLATION_EVENTS = f"""
SELECT event_id, user_id, ts AS cancellation_time FROM train_log WHERE {IS_CANCELLATION}
"""

DISTINCT_USERS = f"SELECT DISTINCT user_id FROM {TRAIN_EVENTS}"

EVER_CANCELLED = f"""
SELECT user_id, ({count_where(IS_CANCELLATION)} > 0)::INT AS cancelled
FROM {TRAIN_EVENTS} GROUP BY user_id
"""

RETAINED_USERS = f"{DISTINCT_USERS} EXCEPT SELECT user_id FROM ({CANCELLATION_EVENTS})"

CANCELLATION_RATE = f"""
SELECT count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER ({IS_CANCELLATION}) AS cancelled_users,
       round_even(10000 * cancelled_users / nullif(users, 0), 0) / 100 AS cancellation_percent
FROM train_log
"""

REPEAT_CANCELLATION_AUDIT = f"""
SELECT count(*) AS cancellations, count(DISTINCT user_id) AS cancelled_users,
       count(DISTINCT user_id) FILTER (times > 1) AS repeat_leavers,
       cancellations > cancelled_users AS has_repeat_cancellation
FROM (SELECT user_id, count(*) OVER (PARTITION BY user_id) AS times
      FROM {TRAIN_EVENTS} WHERE {IS_CANCELLATION})
"""

LEAVER_ACTIVITY = f"""
SELECT * FROM {TRAIN_EVENTS} WHERE user_id IN (SELECT user_id FROM ({CANCELLATION_EVENTS}))
"""

POST_CANCELLATION_EVENTS = f"""
SELECT e.event_id, e.user_id, e.ts, e.page, min(c.cancellation_time) AS cancellation_time,
       count(*) AS earlier_cancellations
FROM train_log e
JOIN ({CANCELLATION_EVENTS}) c ON e.user_id = c.user_id AND e.ts > c.cancellation_time
GROUP BY ALL
"""

POST_CANCELLATION_AUDIT = f"""
SELECT count(*) AS events_after_cancellation,
       count(DISTINCT user_id) AS users_active_after_cancellation,
       count(*) > 0 AS has_events_after_cancellation
FROM ({POST_CANCELLATION_EVENTS})
"""

COHORT_SAMPLE = f"""
SELECT user_id, cancelled,
       row_number() OVER (PARTITION BY cancelled ORDER BY ts, event_id)::INT AS sample_no
FROM (SELECT * FROM train_log JOIN ({EVER_CANCELLED}) USING (user_id)
      WHERE cancelled = 0 OR {IS_CANCELLATION}
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) = 1)
QUALIFY sample_no <= 100
"""
