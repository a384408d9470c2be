"""DuckDB SQL for the queries that read, filter, sort and ingest event logs."""

from ebbwatch.queries.shared_sql import (
    AS_OF,
    IS_BAD_PAGE,
    PAGE_CATEGORY,
    FEED,
    IS_GOOD_PAGE,
    IS_HELP_PAGE,
    IS_PLAY,
    SCORE_LOG,
    TRAIN_EVENTS,
    TRAIN_LOG,
    first_non_null,
    last_non_null,
    count_page,
    count_where,
    seconds,
    days_between,
)

SCAN_EVENTS = f"SELECT * FROM {TRAIN_LOG}"

PREVIEW = f"SELECT * FROM {TRAIN_LOG} ORDER BY ts, event_id LIMIT 5"

REGISTERED_BY = (
    f"SELECT * FROM {TRAIN_LOG} WHERE registration <= TIMESTAMP '2018-11-10'"
)

PAGE_CATEGORIES = (
    f"SELECT event_id, user_id, page, {PAGE_CATEGORY} AS category FROM train_log"
)

TIME_SLICE = f"""
SELECT event_id, user_id, ts, page, ts::DATE AS event_date, hour(ts)::INT AS hour_of_day,
       (isodow(ts) - 1)::INT AS day_of_week,
       CASE WHEN hour(ts) < 6 THEN 'night' WHEN hour(ts) < 12 THEN 'morning'
            WHEN hour(ts) < 18 THEN 'afternoon' ELSE 'evening' END AS daypart,
       isodow(ts) >= 6 AS on_weekend,
       {seconds("ts", AS_OF)} AS seconds_to_end,
       {days_between("registration", "ts")} AS days_since_registration
FROM score_log
WHERE ts >= TIMESTAMP '2018-10-31' AND ts < {AS_OF}
"""

USER_EVENTS = f"""
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) AS history_no
FROM {TRAIN_LOG}
WHERE user_id IN (SELECT user_id FROM watch_list)
"""

MIN_ACTIVE_DAYS = f"""
SELECT user_id, count(DISTINCT {days_between("ts", AS_OF)}) AS active_days
FROM {TRAIN_EVENTS}
GROUP BY user_id
HAVING active_days >= 4
"""

FIRST_LAST_VALUE = f"""
SELECT user_id,
       {first_non_null("level")} AS first_level, {last_non_null("level")} AS last_level,
       {first_non_null("gender")} AS first_gender, {last_non_null("gender")} AS last_gender,
       {first_non_null("registration")} AS first_registration,
       {last_non_null("registration")} AS last_registration
FROM {TRAIN_EVENTS}
GROUP BY user_id
"""

CONDITIONAL_COUNTS = f"""
SELECT user_id, level, {count_where(IS_PLAY)} AS plays,
       count(*) FILTER ({IS_PLAY} AND isodow(ts) >= 6) AS weekend_plays,
       {count_page("Roll Advert")} AS ads, {count_page("Error")} AS errors
FROM {TRAIN_EVENTS}
WHERE level IS NOT NULL
GROUP BY user_id, level
"""

PAGE_LIST_COUNTS = f"""
SELECT user_id, {count_where(IS_BAD_PAGE)} AS bad_pages_count, {count_where(IS_GOOD_PAGE)} AS good_pages_count,
       {count_where(IS_HELP_PAGE)} AS help_pages_count, {count_page("Thumbs Up")} AS num_likes,
       count(*) AS num_events
FROM {TRAIN_EVENTS}
GROUP BY user_id
"""

TIME_ORDERED_LOG = f"""
SELECT *, ts::DATE AS event_date, row_number() OVER (ORDER BY ts, event_id) AS time_rank
FROM {TRAIN_LOG}
"""


def _parse_timestamp(column: str) -> str:
    trimmed = f"trim({column}, ' ')"
    iso_pattern = r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?"
    return f"""
    CASE WHEN regexp_full_match({trimmed}, '{iso_pattern}')
              AND {trimmed}[1:4] > '0000' AND {trimmed}[12:13] < '24' AND {trimmed}[18:19] < '60'
         THEN try_cast({trimmed} AS TIMESTAMP)
         WHEN regexp_full_match({trimmed}, '[0-9]{{13}}') THEN epoch_ms(try_cast({trimmed} AS BIGINT))
    END"""


NORMALIZE_FEED = f"""
SELECT * EXCLUDE (given),
       CASE WHEN ts IS NULL THEN 'bad_ts'
            WHEN given AND registration IS NULL THEN 'bad_registration' ELSE 'ok' END AS status
FROM (SELECT * REPLACE ({_parse_timestamp("ts")} AS ts, {_parse_timestamp("registration")} AS registration),
             feed.registration IS NOT NULL AS given
      FROM {FEED} AS feed)
"""

ACCEPTED_FEED = (
    f"(SELECT * EXCLUDE (status) FROM ({NORMALIZE_FEED}) WHERE status = 'ok')"
)

STACK_LOGS = f"""
SELECT 'train_log' AS source_table, * FROM {TRAIN_LOG}
UNION ALL BY NAME SELECT 'score_log' AS source_table, * FROM {SCORE_LOG}
UNION ALL BY NAME SELECT 'log_feed' AS source_table, * FROM {ACCEPTED_FEED}
"""

MERGE_FEED_INTO_LOG = f"""
WITH winners AS (
    SELECT * FROM {ACCEPTED_FEED}
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY batch_no DESC) = 1
)
SELECT * FROM {TRAIN_LOG} WHERE event_id NOT IN (SELECT event_id FROM winners)
UNION ALL BY NAME
SELECT winners.*, train_log.item_in_session FROM winners LEFT JOIN train_log USING (event_id)
"""
