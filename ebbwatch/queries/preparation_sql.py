"""DuckDB SQL for the sampling, encoding and feature selection queries."""

from ebbwatch.queries.shared_sql import (
    SCORE_EVENTS,
    TRAIN_EVENTS,
    last_non_null,
    count_page,
)
from ebbwatch.queries.windows_sql import TRAINING_SET

_RANDOM_ORDER = "md5(concat_ws(':', 42, window_id, user_id))[:15], window_id, user_id"
_CLASS_RANK = f"row_number() OVER (PARTITION BY cancelled ORDER BY {_RANDOM_ORDER})"

SHUFFLE_ROWS = f"""
SELECT window_id, user_id, cancelled, row_number() OVER (ORDER BY {_RANDOM_ORDER}) AS position
FROM ({TRAINING_SET})
"""

UNDERSAMPLE = f"""
SELECT * FROM ({TRAINING_SET})
QUALIFY cancelled = 1 OR {_CLASS_RANK} <= sum(cancelled) OVER () * 65 // 35
"""

STRATIFIED_SPLIT = f"""
SELECT window_id, user_id, cancelled,
       {_CLASS_RANK} <= ceil(count(*) OVER (PARTITION BY cancelled) / 5) AS held_out
FROM ({UNDERSAMPLE})
"""

STRATIFIED_FOLDS = f"""
SELECT window_id, user_id, cancelled, (({_CLASS_RANK} - 1) % 3)::INT AS fold FROM ({UNDERSAMPLE})
"""

CLASS_WEIGHTS = f"""
SELECT window_id, user_id, cancelled,
       if(cancelled = 1, sum(1 - cancelled) OVER () / sum(cancelled) OVER (), 1) AS weight
FROM ({TRAINING_SET})
"""

ENCODE_FEATURES = f"""
WITH traits AS (
    SELECT source_table, user_id, 'level_' || {last_non_null("level")} AS level,
           'gender_' || {last_non_null("gender")} AS gender,
           coalesce({count_page("Thumbs Down")} / nullif({count_page("Thumbs Up")}, 0), 0) AS ratio
    FROM (SELECT 'train_log' AS source_table, * FROM {TRAIN_EVENTS}
          UNION ALL SELECT 'score_log', * FROM {SCORE_EVENTS})
    GROUP BY source_table, user_id
),
fitted AS (
    SELECT list_concat(['thumbs_ratio'], list_sort(list_distinct(list(level)))[2:],
                       list_sort(list_distinct(list(gender)))[2:]) AS features
    FROM traits WHERE source_table = 'train_log'
)
SELECT source_table, user_id, feature, list_position(features, feature) AS feature_no,
       if(feature = 'thumbs_ratio', ratio, if(feature IN (level, gender), 1, 0)) AS feature_value
FROM (SELECT *, unnest(features) AS feature
      FROM (SELECT *, (SELECT features FROM fitted) AS features FROM traits))
"""

MUTUAL_INFORMATION = f"""
WITH melted AS (
    SELECT cancelled, feature, round(value, 9) AS value
    FROM (SELECT cancelled, COLUMNS(* EXCLUDE (window_id, user_id, cancelled, has_activity))::DOUBLE
          FROM ({TRAINING_SET}))
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (cancelled))))
),
cuts AS (
    SELECT feature, [sorted[ceil(k * len(sorted) / 10)::BIGINT] FOR k IN range(1, 10)] AS cuts
    FROM (SELECT feature, list_sort(list(value)) AS sorted FROM melted GROUP BY feature)
),
cells AS (
    SELECT *, n / sum(n) OVER (PARTITION BY feature) AS p
    FROM (SELECT feature, len([cut FOR cut IN cuts IF cut < value]) AS bin, cancelled, count(*) AS n
          FROM melted JOIN cuts USING (feature) GROUP BY ALL)
)
SELECT feature, count(DISTINCT bin)::INT AS bins, if(sum(term) < 1e-12, 0, sum(term)) AS mutual_info
FROM (SELECT *, p * ln(p / sum(p) OVER (PARTITION BY feature, bin)
                         / sum(p) OVER (PARTITION BY feature, cancelled)) AS term FROM cells)
GROUP BY feature
"""

SELECT_TOP_FEATURES = f"""
WITH best AS (
    SELECT feature,
           row_number() OVER (ORDER BY round(mutual_info, 12) DESC, feature)::INT AS feature_rank,
           mutual_info
    FROM ({MUTUAL_INFORMATION})
    QUALIFY feature_rank <= 20
)
SELECT * FROM best UNION ALL SELECT 'has_activity', 21, NULL FROM best WHERE feature_rank = 1
"""
