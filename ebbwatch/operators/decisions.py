"""Convert predicted probabilities into a binary prediction for each user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from ebbwatch.functions.numbers import to_indicator, nan_to_null
from ebbwatch.operators.joins import join_lookup

# Fallbacks for a run with no threshold, or with no inactive users to estimate a rate from.
DEFAULT_THRESHOLD = 0.5
DEFAULT_INACTIVE_RATE = 0.3


def inactive_cancellation_rate(examples_df: DataFrame) -> DataFrame:
    """Return one row with the count and cancellation rate of examples with no observed activity."""
    return examples_df.filter(col("has_activity") == 0).agg(
        count("*").alias("inactive_rows"),
        coalesce(avg("cancelled"), lit(DEFAULT_INACTIVE_RATE)).alias("inactive_rate"),
    )


def predict_cancellation(
    scored_df: DataFrame, threshold: Column | float, inactive_rate: Column | float
) -> DataFrame:
    """Add ``target``, which is 1 for active users with ``risk_score`` at or above the threshold.

    Inactive users have all-zero features, so their scores are uninformative. They are all
    predicted to cancel if ``inactive_rate`` is at least 0.5; otherwise none of them are.
    """
    at_risk = when(col("has_activity") == 1, col("risk_score") >= threshold)
    return scored_df.withColumn(
        "target", to_indicator(at_risk.otherwise(lit(inactive_rate) >= 0.5))
    )


def predict_by_run(member_scores_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Average ensemble member scores per run and user, then predict using each run's settings.

    Rows from retried writes are deduplicated, and null or NaN probabilities are ignored.
    """
    probability = nan_to_null("probability")
    avg_scores_df = (
        member_scores_df.select(
            "run_id", "user_id", "member_no", "probability", "has_activity"
        )
        .distinct()
        .groupBy("run_id", "user_id")
        .agg(
            count(probability).cast("int").alias("members"),
            avg(probability).alias("risk_score"),
            F.max(to_indicator(col("has_activity") == 1)).alias("has_activity"),
        )
    )
    run_settings_df = runs_df.select("run_id", "threshold", "inactive_rate")
    predictions_df = predict_cancellation(
        join_lookup(
            avg_scores_df, run_settings_df, ["run_id"], "left", spread_by=["user_id"]
        ),
        coalesce(nan_to_null("threshold"), lit(DEFAULT_THRESHOLD)),
        coalesce(nan_to_null("inactive_rate"), lit(DEFAULT_INACTIVE_RATE)),
    )
    return predictions_df.drop("threshold", "inactive_rate")
