"""DuckDB SQL for the exact profiling queries."""

from ebbwatch.queries.shared_sql import PAGE_CATEGORY, TRAIN_LOG

_TYPES = {
    "event_id": "bigint",
    "user_id": "bigint",
    "ts": "timestamp_ntz",
    "session_id": "bigint",
    "item_in_session": "bigint",
    "page": "string",
    "level": "string",
    "gender": "string",
    "registration": "timestamp_ntz",
    "artist": "string",
    "song": "string",
    "length": "double",
}
_ROLES = {
    name: "categorical" if dtype == "string" else "continuous"
    for name, dtype in _TYPES.items()
}
_AS_NUMBER = {
    "user_id": "user_id::DOUBLE",
    "ts": "epoch_us(ts) / 1e6",
    "session_id": "session_id::DOUBLE",
    "item_in_session": "item_in_session::DOUBLE",
    "registration": "epoch_us(registration) / 1e6",
    "length": "CASE WHEN isfinite(length) THEN length END",
}

# One row per event and continuous column. Missing and non-finite values are null.
CONTINUOUS_VALUES = " UNION ALL ".join(
    f"SELECT event_id, '{name}' AS column_name, {expr} AS x FROM train_log"
    for name, expr in _AS_NUMBER.items()
)

TABLE_SHAPE = (
    f"SELECT count(*) AS row_count, {len(_TYPES)} AS column_count FROM train_log"
)

COLUMN_ROLES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, '{dtype}' AS data_type, '{_ROLES[name]}' AS column_role,
               count({name}) AS present
        FROM {TRAIN_LOG}"""
    for name, dtype in _TYPES.items()
)

DISTINCT_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, '{role}' AS column_role, count(*) AS row_count,
               count(*) - count({name}) AS missing, count(DISTINCT {name}) AS distinct_values
        FROM {TRAIN_LOG}""" for name, role in _ROLES.items()
)

CORRELATION_MATRIX = " UNION ALL ".join(
    f"""SELECT '{name_a}' AS column_a, '{name_b}' AS column_b, count(*) AS pair_rows,
               CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN abs(corr(x, y)) END
                   AS abs_correlation
        FROM (SELECT {expr_a} AS x, {expr_b} AS y FROM train_log) WHERE x IS NOT NULL AND y IS NOT NULL"""
    for name_a, expr_a in _AS_NUMBER.items()
    for name_b, expr_b in _AS_NUMBER.items()
)

HISTOGRAMS = f"""
WITH usable AS (SELECT * FROM ({CONTINUOUS_VALUES}) WHERE x IS NOT NULL),
ranges AS (
    SELECT column_name, min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
           max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM usable GROUP BY column_name
),
counts AS (
    SELECT column_name, least(floor(10 * (x - lo) / (hi - lo)), 9)::INT AS bin, count(*) AS n
    FROM usable JOIN ranges USING (column_name) GROUP BY ALL
)
SELECT column_name, bin, lo + bin * (hi - lo) / 10 AS bin_low,
       lo + (bin + 1) * (hi - lo) / 10 AS bin_high, coalesce(n, 0) AS row_count
FROM (SELECT *, unnest(range(10))::INT AS bin FROM ranges) LEFT JOIN counts USING (column_name, bin)
"""

NUMERIC_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(x) AS present, count(*) - count(x) AS missing,
               count(*) FILTER (x = 0) AS zeros, min(x) AS min_value, max(x) AS max_value,
               favg(x) AS mean_value, stddev_samp(d) AS std_dev,
               quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25,
               quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
               quantile_cont(x, 0.95) AS p95,
               CASE WHEN count(x) < 3 THEN NULL WHEN min(x) = max(x) THEN 0
                    ELSE favg(d * d * d) / pow(favg(d * d), 1.5)
                         * sqrt(count(x) * (count(x) - 1)) / (count(x) - 2) END AS skew
        FROM (SELECT x, x - favg(x) OVER () AS d FROM (SELECT {expr} AS x FROM train_log))"""
    for name, expr in _AS_NUMBER.items()
)

TEXT_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) - count(v) AS missing,
               count(*) FILTER (v = '') AS empty_values, count(DISTINCT v) AS distinct_values,
               count(v) FILTER (n = 1) AS single_values, min(length(v))::INT AS min_chars,
               max(length(v))::INT AS max_chars, avg(length(v)) AS mean_chars,
               first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value,
               max(n) FILTER (v IS NOT NULL) AS top_count
        FROM (SELECT {name} AS v, count(*) OVER (PARTITION BY {name}) AS n FROM train_log)"""
    for name, dtype in _TYPES.items()
    if dtype == "string"
)

COLUMN_PROFILE = f"({NUMERIC_PROFILE}) UNION ALL BY NAME ({TEXT_PROFILE})"

DUPLICATE_ROWS = f"""
SELECT min(event_id) AS first_event_id, max(event_id) AS last_event_id, user_id, ts, page,
       count(*) AS copies
FROM {TRAIN_LOG}
GROUP BY user_id, ts, session_id, item_in_session, page, level, gender, registration, artist, song,
         length
HAVING copies > 1
"""

PAGE_FREQUENCIES = f"""
SELECT page, {PAGE_CATEGORY} AS category, count(*) AS row_count,
       count(*) / sum(count(*)) OVER () AS share,
       row_number() OVER (ORDER BY count(*) DESC, page)::INT AS page_rank
FROM train_log
WHERE page IS NOT NULL
GROUP BY page
"""
