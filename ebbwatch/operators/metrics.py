"""Binary classification metrics, computed for any number of candidate models at once.

Inputs have a 0/1 ``cancelled`` label, a probability ``score`` and the ``group_cols`` that identify
each model. Exact curves first count rows per distinct score, then compute sharded running totals,
so that no model's predictions have to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    get,
    greatest,
    inline,
    lit,
    log,
    max_by,
    percentile_approx,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from ebbwatch.functions.aggregates import sum_or_zero
from ebbwatch.functions.numbers import to_indicator, null_to_zero
from ebbwatch.operators.joins import NARROW_ROW_BYTES, join_lookup
from ebbwatch.operators.ranking import ShardedOrder, before, with_bucket_index
from ebbwatch.settings import DEFAULT_SETTINGS

# Probabilities are clipped to this minimum before taking the log, which keeps the loss finite.
PROBABILITY_EPSILON = 1e-15

# Number of quantile buckets over the positive-class scores for the approximate ROC AUC.
ROC_BUCKETS = 254
ROC_SKETCH_ACCURACY = 10_000
# AUC bounds are widened by this much, so that they still hold under floating-point error.
ROC_TOLERANCE = 1e-12


def filter_valid_scores(scored_df: DataFrame) -> DataFrame:
    """Keep rows with a 0/1 label and a score in [0, 1], which excludes null and NaN."""
    return scored_df.filter(
        col("cancelled").isin(0, 1) & col("score").between(0.0, 1.0)
    )


def _class_counts() -> list[Column]:
    return [
        count_if(col("cancelled") == 1).alias("positives"),
        count_if(col("cancelled") == 0).alias("negatives"),
    ]


def _class_totals() -> list[Column]:
    return [
        sum_or_zero("positives").alias("positives"),
        sum_or_zero("negatives").alias("negatives"),
    ]


def _pair_fraction(negatives_per_positive: Column) -> Column:
    """Aggregate to a fraction of all positive-negative pairs, using doubles to avoid overflow."""
    positives = col("positives").cast("double")
    total_pairs = F.sum(positives) * F.sum("negatives")
    return try_divide(F.sum(positives * negatives_per_positive), total_pairs)


def roc_auc(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC per group. Ties count as half; AUC is null with only one class."""
    valid_df = filter_valid_scores(scored_df)
    score_counts_df = valid_df.groupBy(*group_cols, "score").agg(*_class_counts())
    cumulative_df = ShardedOrder.of(valid_df, group_cols, ["score"]).running_totals(
        score_counts_df, {"negatives_up_to": col("negatives")}
    )
    negatives_below = col("negatives_up_to") - col("negatives") / 2
    return cumulative_df.groupBy(*group_cols).agg(
        *_class_totals(), _pair_fraction(negatives_below).alias("auc")
    )


def fold_aucs(
    scored_df: DataFrame, trial: str = "trial_id", fold_col: str = "fold"
) -> DataFrame:
    """Compute ``roc_auc`` per trial and fold, plus each trial's unweighted mean across folds."""
    mean_auc = avg("auc").over(Window.partitionBy(trial))
    return roc_auc(scored_df, [trial, fold_col]).withColumn("trial_mean_auc", mean_auc)


def approx_roc_auc(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Approximate each group's ROC AUC from about 500 buckets, with guaranteed error bounds.

    Boundaries are quantiles of the positive-class scores, so they adapt to skewed distributions.
    Each boundary value gets its own bucket, where ties are counted exactly. Only pairs within the
    open interval between two boundaries have an unknown order, and each such interval holds at
    most about 0.4% of the positives.
    """
    valid_df = filter_valid_scores(scored_df)
    score = col("score")
    probabilities = [i / ROC_BUCKETS for i in range(ROC_BUCKETS + 1)]
    quantiles = percentile_approx(score, probabilities, ROC_SKETCH_ACCURACY)
    boundaries_df = (
        valid_df.filter(col("cancelled") == 1)
        .groupBy(*group_cols)
        .agg(quantiles.alias("cuts"))
    )
    row_bytes = NARROW_ROW_BYTES + 8 * len(probabilities)
    # Scores have no id, so the input partition id is needed to spread duplicates in a salted join.
    tagged_df = valid_df.withColumn("split", spark_partition_id())
    bucketed_df = join_lookup(
        tagged_df,
        boundaries_df,
        group_cols,
        "left",
        ["split", "score"],
        row_bytes=row_bytes,
    )
    bucketed_df = with_bucket_index(
        bucketed_df, "passed", "score", "cuts", len(probabilities)
    )
    in_open_interval = 1 - to_indicator(get("cuts", col("passed") - 1) == score)
    bucket_counts_df = bucketed_df.groupBy(
        *group_cols, "passed", in_open_interval.alias("open")
    ).agg(*_class_counts())

    preceding_window = before(Window.partitionBy(*group_cols).orderBy("passed", "open"))
    negatives_below = (
        null_to_zero(F.sum("negatives").over(preceding_window)) + col("negatives") / 2
    )
    estimate = _pair_fraction(col("beaten"))
    max_error = _pair_fraction(col("open") * col("negatives") / 2) + ROC_TOLERANCE
    lower_bound = estimate - max_error
    upper_bound = estimate + max_error
    return (
        bucket_counts_df.withColumn("beaten", negatives_below)
        .groupBy(*group_cols)
        .agg(
            *_class_totals(),
            estimate.alias("approx_auc"),
            when(lower_bound < 0, 0.0).otherwise(lower_bound).alias("auc_low"),
            when(upper_bound > 1, 1.0).otherwise(upper_bound).alias("auc_high"),
        )
    )


def _threshold_counts(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute counts, precision, recall and F1 with each distinct score as inclusive threshold."""
    valid_df = filter_valid_scores(scored_df).withColumn("falling", -col("score"))
    score_counts_df = valid_df.groupBy(*group_cols, "falling").agg(*_class_counts())
    sum_exprs = {
        "flagged": col("positives") + col("negatives"),
        "hits": col("positives"),
    }
    predicted_positives = col("flagged")
    true_positives = col("hits")
    total_positives = col("hits_total")
    return (
        ShardedOrder.of(valid_df, group_cols, ["falling"])
        .running_totals(score_counts_df, sum_exprs)
        .select(
            *group_cols,
            F.abs("falling").alias("threshold"),
            predicted_positives,
            true_positives.alias("true_positives"),
            (true_positives / predicted_positives).alias("precision_value"),
            try_divide(true_positives, total_positives).alias("recall_value"),
            (2 * true_positives / (predicted_positives + total_positives)).alias("f1"),
        )
    )


def pr_curve(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute precision and recall at every distinct score; recall is null without positives."""
    return _threshold_counts(scored_df, group_cols).drop("f1")


def choose_threshold(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    min_recall: float = DEFAULT_SETTINGS.training.min_recall,
) -> DataFrame:
    """Select two decision thresholds for each group that has positives.

    ``recall_floor`` maximises precision subject to ``min_recall``, and ``best_f1`` maximises F1.
    Ties go to the lowest threshold.
    """
    operating_point = struct(
        "threshold", "flagged", "precision_value", "recall_value", "f1"
    )

    def select_best_point(
        criterion: str, metric_col: str, is_eligible: Column
    ) -> Column:
        sort_key = when(is_eligible, struct(metric_col, -col("threshold")))
        return struct(
            lit(criterion).alias("criterion"),
            max_by(operating_point, sort_key).alias("at"),
        )

    best_points = array(
        select_best_point(
            "recall_floor", "precision_value", col("recall_value") >= min_recall
        ),
        select_best_point("best_f1", "f1", col("recall_value").isNotNull()),
    )
    return (
        _threshold_counts(scored_df, group_cols)
        .groupBy(*group_cols)
        .agg(best_points.alias("choices"))
        .select(*group_cols, inline("choices"))
        .filter(col("at").isNotNull())
        .select(*group_cols, "criterion", "at.*")
    )


def validation_metrics(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    positive_weight: float | None = None,
) -> DataFrame:
    """Compute mean class-weighted log loss and accuracy, predicting 1 when ``score > 0.5``.

    ``positive_weight`` defaults to the group's ratio of negatives to positives.
    """
    is_positive = col("cancelled") == 1
    score = col("score")
    likelihood = when(is_positive, score).otherwise(1 - score)
    loss = -log(greatest(likelihood, lit(PROBABILITY_EPSILON)))
    if positive_weight is None:
        weight = try_divide(count_if(~is_positive), count_if(is_positive))
    else:
        weight = lit(positive_weight)
    total_loss = null_to_zero(weight * F.sum(when(is_positive, loss))) + sum_or_zero(
        when(~is_positive, loss)
    )
    return (
        filter_valid_scores(scored_df)
        .groupBy(*group_cols)
        .agg(
            *_class_counts(),
            weight.alias("positive_weight"),
            try_divide(total_loss, count("*")).alias("weighted_loss"),
            avg(to_indicator((score > 0.5) == is_positive)).alias("accuracy"),
        )
    )
