"""DuckDB SQL for the queries that evaluate and publish logged scores."""

VALID_SCORES = """
(SELECT trial_id, fold, user_id, churned AS cancelled, score FROM holdout_scores
 WHERE cancelled IN (0, 1) AND NOT isnan(score) AND score BETWEEN 0 AND 1)
"""

# Compute AUC with the rank-sum (Mann-Whitney U) formula, giving tied scores their average rank.
ROC_AUC = f"""
SELECT *, avg(auc) OVER (PARTITION BY trial_id) AS trial_mean_auc
FROM (
    SELECT trial_id, fold, count(*) FILTER (cancelled = 1) AS positives,
           count(*) FILTER (cancelled = 0) AS negatives,
           (sum(mean_rank) FILTER (cancelled = 1) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY trial_id, fold ORDER BY score)
                    + (count(*) OVER (PARTITION BY trial_id, fold, score) - 1) / 2 AS mean_rank
          FROM {VALID_SCORES})
    GROUP BY trial_id, fold
)
"""

_PR_POINTS = f"""
(SELECT *, true_positives / flagged AS precision_value,
        true_positives / nullif(positives, 0) AS recall_value,
        2 * true_positives / (flagged + positives) AS f1
 FROM (SELECT DISTINCT trial_id, score AS threshold, count(*) OVER at_or_above AS flagged,
              (sum(cancelled) OVER at_or_above)::BIGINT AS true_positives,
              (sum(cancelled) OVER (PARTITION BY trial_id))::BIGINT AS positives
       FROM {VALID_SCORES} WINDOW at_or_above AS (PARTITION BY trial_id ORDER BY score DESC)))
"""

PR_CURVE = f"SELECT * EXCLUDE (positives, f1) FROM {_PR_POINTS}"

CHOOSE_THRESHOLD = f"""
SELECT trial_id, criterion, threshold, flagged, precision_value, recall_value, f1
FROM (SELECT *, 'recall_floor' AS criterion, precision_value AS merit FROM {_PR_POINTS}
      WHERE recall_value >= 0.55
      UNION ALL SELECT *, 'best_f1', f1 FROM {_PR_POINTS} WHERE positives > 0)
QUALIFY row_number() OVER (PARTITION BY trial_id, criterion ORDER BY merit DESC, threshold) = 1
"""

VALIDATION_METRICS = f"""
SELECT trial_id, count(*) FILTER (cancelled = 1) AS positives,
       count(*) FILTER (cancelled = 0) AS negatives, positive_weight,
       avg(if(cancelled = 1, -positive_weight * ln(greatest(score, 1e-15)),
              -ln(greatest(1 - score, 1e-15)))) AS weighted_loss,
       avg(((score > 0.5)::INT = cancelled)::INT) AS accuracy
FROM (SELECT *,
             sum(1 - cancelled) OVER trial / nullif(sum(cancelled) OVER trial, 0) AS positive_weight
      FROM {VALID_SCORES} WINDOW trial AS (PARTITION BY trial_id))
GROUP BY trial_id, positive_weight
"""

PUBLISH_PREDICTIONS = """
SELECT users.*,
       CASE WHEN has_activity = 1
            THEN if(risk_score >= if(NOT isnan(threshold), threshold, 0.5), 1, 0)
            ELSE if(if(NOT isnan(inactive_rate), inactive_rate, 0.3) >= 0.5, 1, 0) END AS target
FROM (SELECT run_id, user_id AS id, (count(*) FILTER (NOT isnan(probability)))::INT AS members,
             avg(probability) FILTER (NOT isnan(probability)) AS risk_score,
             max(if(has_activity = 1, 1, 0)) AS has_activity
      FROM (SELECT DISTINCT * FROM member_scores) GROUP BY run_id, user_id) users
LEFT JOIN model_runs USING (run_id)
"""
