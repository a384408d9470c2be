"""DuckDB SQL for the report metrics."""

from ebbwatch.queries import audits_sql, profiling_sql
from ebbwatch.queries.comparisons_sql import FEATURE_VALUES, quantile


def _unpivot_metrics(
    section: str, query: str, key_columns: str, metric_columns: str
) -> str:
    return f"""
    SELECT '{section}' AS section, item, measure, measure_value
    FROM (SELECT concat_ws('|', {key_columns}) AS item, COLUMNS({metric_columns})::DOUBLE FROM ({query}))
    UNPIVOT INCLUDE NULLS (measure_value FOR measure IN (COLUMNS(* EXCLUDE (item))))"""


def _profile(section: str, key_columns: str, *text_columns: str) -> str:
    query = getattr(profiling_sql, section.upper())
    return _unpivot_metrics(
        section,
        query,
        key_columns,
        f"* EXCLUDE ({', '.join([key_columns, *text_columns])})",
    )


_AUDIT = f"""
SELECT row_count, users, cancellations, rate.cancelled_users,
       cancellation_percent AS cancelled_percent,
       events_after_cancellation AS events_after_cancelling
FROM ({profiling_sql.TABLE_SHAPE}), ({audits_sql.CANCELLATION_RATE}) AS rate,
     ({audits_sql.REPEAT_CANCELLATION_AUDIT}), ({audits_sql.POST_CANCELLATION_AUDIT})
"""

EXPLORATION_REPORT = " UNION ALL ".join(
    [
        _profile("distinct_counts", "column_name", "column_role"),
        _profile("numeric_profile", "column_name"),
        _profile("text_profile", "column_name", "top_value"),
        _profile("correlation_matrix", "column_a, column_b"),
        _profile("histograms", "column_name, bin"),
        _profile("page_frequencies", "page", "category"),
        _unpivot_metrics("audit", _AUDIT, "'log'", "*"),
    ]
)

COHORT_REPORT = f"""{FEATURE_VALUES},
features AS (
    SELECT feature
    FROM (SELECT count(COLUMNS(* EXCLUDE (user_id, cancelled, level, gender))) FROM matrix)
    UNPIVOT (present FOR feature IN (COLUMNS(*)))
),
limits AS (
    SELECT feature, {quantile(0.05)} AS low, {quantile(0.95)} AS high FROM finite GROUP BY feature
),
compared AS (
    SELECT feature,
           count(*) FILTER (cancelled = 1) AS n_leavers,
           count(*) FILTER (cancelled = 0) AS n_stayers,
           avg(value) FILTER (cancelled = 1) AS mean_leavers,
           avg(value) FILTER (cancelled = 0) AS mean_stayers,
           median(value) FILTER (cancelled = 1) AS median_leavers,
           median(value) FILTER (cancelled = 0) AS median_stayers,
           avg(value) FILTER (cancelled = 1 AND value BETWEEN low AND high) AS trimmed_mean_leavers,
           avg(value) FILTER (cancelled = 0 AND value BETWEEN low AND high) AS trimmed_mean_stayers,
           abs(mean_leavers - mean_stayers) AS mean_gap
    FROM features LEFT JOIN finite USING (feature) LEFT JOIN limits USING (feature)
    GROUP BY feature
)
SELECT *, CASE WHEN mean_gap IS NULL THEN NULL WHEN median_stayers = 0 THEN 0
               ELSE 100 * (median_leavers - median_stayers) / median_stayers
          END AS median_gap_percent,
       row_number() OVER (ORDER BY round(mean_gap, 6) DESC NULLS LAST, feature)::INT AS gap_rank
FROM compared
"""
