"""Per-feature comparisons of churned and retained users across the training log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ebbwatch.operators import contrasts, encoding
from ebbwatch.queries.cohorts import user_feature_matrix
from ebbwatch.sources.scratch import materialize


def _load_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(user_feature_matrix(spark, data_dir))


def sanitize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model-ready numeric features, replacing missing and infinite values with 0."""
    features_df = user_feature_matrix(spark, data_dir).drop("level", "gender")
    return encoding.sanitize_features(
        features_df, contrasts.numeric_features(features_df)
    )


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with no missing values in the four most correlated features, aliased by rank."""
    features_df = _load_feature_matrix(spark, data_dir)
    top_features = contrasts.feature_names(contrasts.top_by_correlation(features_df))
    padded_cols = [*map(F.col, top_features), *[lit(None)] * (4 - len(top_features))]
    ranked_cols = (
        col.cast("double").alias(f"feature_{rank}")
        for rank, col in enumerate(padded_cols, 1)
    )
    return contrasts.drop_incomplete_rows(features_df, top_features).select(
        "user_id", "cancelled", *ranked_cols
    )


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four most correlated features' values for users where all of them are finite."""
    features_df = _load_feature_matrix(spark, data_dir)
    top_features = contrasts.feature_names(contrasts.top_by_correlation(features_df))
    return contrasts.scatter_points(features_df, top_features)


def quantile_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous feature's values between its 5th and 95th percentiles."""
    features_df = _load_feature_matrix(spark, data_dir)
    return contrasts.quantile_trim(
        features_df, contrasts.continuous_features(features_df)
    )


def trimmed_class_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class means of each continuous feature after trimming 5% from each tail."""
    return contrasts.trimmed_class_means(quantile_trim(spark, data_dir))


def feature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a per-class kernel density estimate of each trimmed feature on a 200-point grid."""
    return contrasts.feature_density(
        materialize(quantile_trim(spark, data_dir).drop("user_id"))
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class box plot quartiles and whiskers for each numeric feature."""
    features_df = _load_feature_matrix(spark, data_dir)
    return contrasts.box_stats(features_df, contrasts.numeric_features(features_df))


def median_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the churned and retained users' medians for each numeric feature."""
    features_df = _load_feature_matrix(spark, data_dir)
    return contrasts.median_gap(features_df, contrasts.numeric_features(features_df))


def cancellation_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate by subscription tier, gender and each binary flag."""
    return contrasts.cancellation_crosstab(user_feature_matrix(spark, data_dir))


def top_by_mean_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 features with the largest absolute difference between class means."""
    return contrasts.top_by_mean_gap(user_feature_matrix(spark, data_dir))


def top_by_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four features with the highest absolute correlation with churn."""
    return contrasts.top_by_correlation(user_feature_matrix(spark, data_dir))


def class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class 20-bin histograms of the four features most correlated with churn."""
    features_df = _load_feature_matrix(spark, data_dir)
    top_features = contrasts.feature_names(contrasts.top_by_correlation(features_df))
    return contrasts.class_histograms(features_df, top_features)
