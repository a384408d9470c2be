"""DuckDB SQL for the daily time series and sequence queries."""

from ebbwatch.queries.shared_sql import (
    AS_OF,
    IS_BAD_PAGE,
    IS_CANCELLATION,
    IS_GOOD_PAGE,
    IS_HELP_PAGE,
    SCORE_EVENTS,
    TRAIN_EVENTS,
    first_non_null,
    count_page,
    count_where,
    days_between,
)


def _tenure_days(events: str) -> str:
    return f"""
    SELECT user_id, {days_between("registration", "ts")} AS days_since_registration,
           coalesce(sum(length), 0) AS total_length, count(DISTINCT session_id) AS num_sessions,
           {count_where(IS_BAD_PAGE)} AS bad_pages_count, {count_where(IS_GOOD_PAGE)} AS good_pages_count,
           {count_where(IS_HELP_PAGE)} AS help_pages_count, {count_page("Thumbs Up")} AS num_likes,
           count(*) AS num_events, if({first_non_null("level")} = 'paid', 1, 0) AS status_paid
    FROM {events} WHERE registration IS NOT NULL
    GROUP BY user_id, days_since_registration"""


def _filled_days(events: str) -> str:
    return f"""
    WITH days AS ({_tenure_days(events)}),
    calendar AS (
        SELECT user_id,
               unnest(range(min(days_since_registration), max(days_since_registration) + 1))
                   AS days_since_registration
        FROM days GROUP BY user_id
    )
    SELECT coalesce(COLUMNS(*), 0), coalesce(joined.total_length != 0, false)::DOUBLE AS mask,
           (joined.num_events IS NULL)::INT AS is_filled
    FROM (SELECT * FROM calendar LEFT JOIN days USING (user_id, days_since_registration)) joined"""


def _sequence_steps(events: str) -> str:
    return f"""
    WITH numbered AS (
        SELECT *, 20 - row_number() OVER (PARTITION BY user_id
                                          ORDER BY days_since_registration DESC) AS step
        FROM ({_filled_days(events)})
    )
    SELECT user_id, step::INT AS step, coalesce(total_length, 0) AS total_length,
           coalesce(num_sessions, 0) AS num_sessions, coalesce(mask, 0) AS mask
    FROM (SELECT user_id, unnest(range(20)) AS step FROM (SELECT DISTINCT user_id FROM numbered))
    LEFT JOIN numbered USING (user_id, step)"""


TENURE_DAY_FEATURES = _tenure_days(TRAIN_EVENTS)
FILL_MISSING_DAYS = _filled_days(TRAIN_EVENTS)

_EARLY_SIGNUPS = (
    f"(SELECT * FROM {TRAIN_EVENTS} WHERE registration <= TIMESTAMP '2018-11-10')"
)

PADDED_SEQUENCES = f"""
SELECT *
FROM (SELECT user_id, ({count_where(IS_CANCELLATION)} > 0)::INT AS cancelled FROM {_EARLY_SIGNUPS}
      GROUP BY user_id HAVING count(DISTINCT {days_between("ts", AS_OF)}) >= 4)
JOIN ({_sequence_steps(_EARLY_SIGNUPS)}) USING (user_id)
"""


def _standardize(column: str) -> str:
    value = f"if(isfinite({column}::DOUBLE), {column}, 0)"
    is_train = "source_table = 'train_log'"
    mean = f"coalesce(avg({value}) FILTER ({is_train}) OVER (), 0)"
    stddev = f"coalesce(nullif(stddev_pop({value}) FILTER ({is_train}) OVER (), 0), 1)"
    return f"({value} - {mean}) / {stddev}"


SCALE_SEQUENCES = f"""
SELECT source_table, user_id, step, {_standardize("total_length")} AS scaled_length,
       {_standardize("num_sessions")} AS scaled_sessions, mask
FROM (SELECT 'train_log' AS source_table, * FROM ({PADDED_SEQUENCES})
      UNION ALL BY NAME SELECT 'score_log' AS source_table, * FROM ({_sequence_steps(SCORE_EVENTS)}))
"""
