"""DuckDB SQL for the queries that compare churned and retained users."""

from ebbwatch.queries.cohorts_sql import USER_FEATURE_MATRIX


def quantile(probability: float) -> str:
    """Build a SQL expression for a linearly interpolated quantile.

    Tied values are returned exactly, so rounding error does not affect comparisons with bounds.
    """
    position = f"({probability}::DOUBLE * (count(*) - 1))"
    sorted_values = "list_sort(list(value))"
    low = f"{sorted_values}[floor({position})::BIGINT + 1]"
    high = f"{sorted_values}[ceil({position})::BIGINT + 1]"
    return f"({low} + ({high} - {low}) * ({position} - floor({position})))"


FEATURE_VALUES = f"""
WITH matrix AS MATERIALIZED ({USER_FEATURE_MATRIX}),
finite AS (
    SELECT user_id, cancelled, feature, round_even(value * 1e9, 0) / 1e9 AS value
    FROM (SELECT user_id, cancelled, COLUMNS(* EXCLUDE (user_id, cancelled, level, gender))::DOUBLE
          FROM matrix)
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (user_id, cancelled))))
    WHERE isfinite(value)
),
trimmed AS (
    SELECT finite.*
    FROM finite JOIN (SELECT feature, {quantile(0.05)} AS low, {quantile(0.95)} AS high
                      FROM finite GROUP BY feature) USING (feature)
    WHERE value BETWEEN low AND high AND NOT regexp_matches(feature, '^(is|visited)_')
),
correlated AS (
    SELECT feature,
           row_number() OVER (ORDER BY round(abs(corr(value, cancelled)), 9) DESC, feature)::INT
               AS feature_rank,
           count(*) AS n, corr(value, cancelled) AS correlation,
           abs(corr(value, cancelled)) AS abs_correlation
    FROM finite
    WHERE (SELECT count(*) FROM matrix) > 10
    GROUP BY feature
    HAVING count(DISTINCT value) > 1 AND count(DISTINCT cancelled) > 1
    QUALIFY feature_rank <= 4
)
"""

_NUMERIC_COLUMNS = "COLUMNS(* EXCLUDE (user_id, cancelled, level, gender))"

SANITIZE_FEATURES = f"""
SELECT user_id, cancelled, if(isfinite({_NUMERIC_COLUMNS}::DOUBLE), {_NUMERIC_COLUMNS}, 0)
FROM ({USER_FEATURE_MATRIX})
"""

COMPLETE_ROWS = f"""{FEATURE_VALUES}
SELECT user_id, cancelled,
       {", ".join(f"max(value) FILTER (feature_rank = {rank}) AS feature_{rank}" for rank in range(1, 5))}
FROM (SELECT user_id, cancelled, {_NUMERIC_COLUMNS}::DOUBLE FROM matrix)
UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (user_id, cancelled))))
LEFT JOIN correlated USING (feature)
GROUP BY user_id, cancelled
HAVING count(feature_rank) = (SELECT count(*) FROM correlated)
"""

QUANTILE_TRIM = f"{FEATURE_VALUES} SELECT * FROM trimmed"

TOP_BY_CORRELATION = f"{FEATURE_VALUES} SELECT * FROM correlated"

SCATTER_POINTS = f"""{FEATURE_VALUES}
SELECT user_id, feature, feature_rank, value AS feature_value, cancelled
FROM finite JOIN correlated USING (feature)
QUALIFY count(*) OVER (PARTITION BY user_id) = (SELECT count(*) FROM correlated)
"""

TRIMMED_CLASS_MEANS = f"""{FEATURE_VALUES}
SELECT feature, cancelled, count(*) AS n, avg(value) AS mean_value FROM trimmed GROUP BY ALL
"""

FEATURE_DENSITY = f"""{FEATURE_VALUES},
grid AS (
    SELECT feature, cancelled, h, point, lo - 3 * h + point * (hi - lo + 6 * h) / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS point
          FROM (SELECT feature, cancelled, min(value) AS lo, max(value) AS hi,
                       stddev_samp(value) * pow(count(*), -0.2) AS h
                FROM trimmed GROUP BY feature, cancelled HAVING lo < hi))
)
SELECT feature, cancelled, point, x,
       avg(exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
FROM grid JOIN trimmed USING (feature, cancelled)
GROUP BY ALL
"""

BOX_STATS = f"""{FEATURE_VALUES},
boxed AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS ordinary
    FROM finite JOIN (
        SELECT feature, cancelled, count(*) AS n, {quantile(0.25)} AS q1,
               {quantile(0.5)} AS median, {quantile(0.75)} AS q3
        FROM finite GROUP BY feature, cancelled
    ) USING (feature, cancelled)
)
SELECT feature, cancelled, n, q1, median, q3,
       least(min(value) FILTER (ordinary), q1) AS whisker_low,
       greatest(max(value) FILTER (ordinary), q3) AS whisker_high,
       count(*) FILTER (NOT ordinary) AS outliers
FROM boxed GROUP BY feature, cancelled, n, q1, median, q3
"""

MEDIAN_GAP = f"""{FEATURE_VALUES}
SELECT feature, median(value) FILTER (cancelled = 1) AS cancelled_median,
       median(value) FILTER (cancelled = 0) AS retained_median,
       if(retained_median = 0, 0, (cancelled_median - retained_median) / retained_median * 100)
           AS gap_percent,
       CASE WHEN gap_percent > 10 THEN 'high' WHEN gap_percent > 5 THEN 'raised' ELSE 'low' END
           AS band
FROM finite GROUP BY feature
"""

CANCELLATION_CROSSTAB = f"""
SELECT feature, value, count(*) AS users, avg(cancelled) AS cancelled_share,
       1 - avg(cancelled) AS retained_share
FROM (SELECT cancelled, COLUMNS('^(level|gender|is_.*|visited_.*)$')::VARCHAR
      FROM ({USER_FEATURE_MATRIX}))
UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (cancelled))))
GROUP BY feature, value
"""

TOP_BY_MEAN_GAP = f"""{FEATURE_VALUES}
SELECT feature, row_number() OVER (ORDER BY round(mean_gap, 9) DESC, feature)::INT AS feature_rank,
       cancelled_mean, retained_mean, mean_gap
FROM (SELECT feature, avg(value) FILTER (cancelled = 1) AS cancelled_mean,
             avg(value) FILTER (cancelled = 0) AS retained_mean,
             abs(cancelled_mean - retained_mean) AS mean_gap
      FROM finite GROUP BY feature)
WHERE mean_gap IS NOT NULL
QUALIFY feature_rank <= 15
"""

CLASS_HISTOGRAMS = f"""{FEATURE_VALUES},
chosen AS (SELECT * FROM finite WHERE feature IN (SELECT feature FROM correlated)),
incomplete AS (
    SELECT user_id
    FROM (SELECT user_id, COLUMNS(* EXCLUDE (user_id)) IS NULL FROM matrix)
    UNPIVOT (missing FOR feature IN (COLUMNS(* EXCLUDE (user_id))))
    WHERE missing AND feature IN (SELECT feature FROM correlated)
),
complete AS (SELECT * FROM chosen WHERE user_id NOT IN (SELECT user_id FROM incomplete)),
ranges AS (
    SELECT feature, cancelled, count(*) AS n,
           min(value) - if(min(value) = max(value), 0.5, 0) AS lo,
           max(value) + if(min(value) = max(value), 0.5, 0) AS hi
    FROM complete GROUP BY feature, cancelled
),
counts AS (
    SELECT feature, cancelled, least(floor(20 * (value - lo) / (hi - lo)), 19)::INT AS bin,
           count(*) AS hits
    FROM complete JOIN ranges USING (feature, cancelled) GROUP BY ALL
)
SELECT feature, cancelled, bin, lo + bin * (hi - lo) / 20 AS bin_low,
       lo + (bin + 1) * (hi - lo) / 20 AS bin_high, coalesce(hits, 0) AS row_count,
       row_count / (n * (hi - lo) / 20) AS density
FROM (SELECT *, unnest(range(20))::INT AS bin FROM ranges)
LEFT JOIN counts USING (feature, cancelled, bin)
"""
