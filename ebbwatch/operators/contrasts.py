"""Statistics for charts that compare cancelled and retained users.

Each function reads a feature matrix with one row per user and a ``cancelled`` label, and processes
all features at once by unpivoting them. Null and infinite values are excluded per feature. The
broadcast tables are small, with one row per feature and class.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    stddev_samp,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from ebbwatch.functions.aggregates import correlation, has_multiple_values
from ebbwatch.functions.numbers import (
    finite_or_null,
    null_to_zero,
    ratio_or_zero,
    round_for_comparison,
)
from ebbwatch.operators.behaviour import CATEGORICAL_FEATURES
from ebbwatch.operators.encoding import round_features
from ebbwatch.operators.profile import equal_width_bins
from ebbwatch.operators.quantiles import exact_quantiles
from ebbwatch.operators.ranking import top_n_rows
from ebbwatch.operators.reshape import (
    COLUMN_INDEX,
    melt,
    melt_finite,
    restore_column_names,
)
from ebbwatch.sources.frames import create_local_dataframe
from ebbwatch.sources.scratch import materialize

FEATURE_CLASS_KEYS = ["feature", "cancelled"]

# Correlations over this many users or fewer are unreliable.
SMALL_SAMPLE_THRESHOLD = 10
# Whiskers extend to the furthest value within this many interquartile ranges of the box.
WHISKER_IQR_MULTIPLIER = 1.5
# The KDE grid extends this many bandwidths beyond the data range.
KDE_MARGIN_BANDWIDTHS = 3
# Beyond this many bandwidths a Gaussian kernel is negligible at double precision.
KERNEL_CUTOFF_BANDWIDTHS = 9


def numeric_features(matrix: DataFrame) -> list[str]:
    """Return the numeric column names, excluding the key and the label."""
    feature_schema = matrix.drop("user_id", "cancelled").schema
    return [
        field.name
        for field in feature_schema
        if isinstance(field.dataType, NumericType)
    ]


def continuous_features(matrix: DataFrame) -> list[str]:
    """Return the numeric feature names, excluding binary flags."""
    return [
        name for name in numeric_features(matrix) if name not in CATEGORICAL_FEATURES
    ]


def _melt_features(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    return melt_finite(matrix, features, ["user_id", "cancelled"])


def _value_for_class(label: int, column: str) -> Column:
    return when(col("cancelled") == label, col(column))


def drop_incomplete_rows(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    """Select the key, label and given features, dropping rows with any missing value."""
    return matrix.select("user_id", "cancelled", *features).dropna()


def scatter_points(matrix: DataFrame, ranked: Sequence[str]) -> DataFrame:
    """Return one row per feature in ``ranked`` (best first) and user with all-finite values."""
    finite_cols = (
        finite_or_null(col(name).cast("double")).alias(name) for name in ranked
    )
    long_df = _melt_features(
        drop_incomplete_rows(
            matrix.select("user_id", "cancelled", *finite_cols), ranked
        ),
        ranked,
    )
    rank = (col(COLUMN_INDEX) + 1).alias("feature_rank")
    value = col("value")
    points_df = long_df.select(
        "user_id", COLUMN_INDEX, rank, value.alias("feature_value"), "cancelled"
    )
    return restore_column_names(points_df, ranked, "feature")


def quantile_trim(
    matrix: DataFrame, features: Sequence[str], low: float = 0.05, high: float = 0.95
) -> DataFrame:
    """Keep each feature's values between two quantiles (inclusive), computed over both classes."""
    matrix = round_features(matrix, features)
    long_df = _melt_features(matrix, features)
    bounds_df = exact_quantiles(matrix, features, {"low": low, "high": high})
    in_bounds = col("value").between(col("low"), col("high"))
    trimmed_df = (
        long_df.join(broadcast(bounds_df), COLUMN_INDEX)
        .filter(in_bounds)
        .select(long_df.columns)
    )
    return restore_column_names(trimmed_df, features, "feature")


def trimmed_class_means(trimmed: DataFrame) -> DataFrame:
    """Compute the count and mean per feature and class from the output of ``quantile_trim``."""
    return trimmed.groupBy(FEATURE_CLASS_KEYS).agg(
        F.count("*").alias("n"), avg("value").alias("mean_value")
    )


def feature_density(trimmed: DataFrame, points: int = 200) -> DataFrame:
    """Compute a Gaussian kernel density estimate per feature and class of ``quantile_trim`` output.

    The bandwidth follows Scott's rule; constant groups have no bandwidth and are omitted. Duplicate
    values are pre-aggregated, and each contributes only to grid points within the kernel cutoff.
    The bandwidth shrinks as the data grows, reducing that fan-out. ``trimmed`` is read twice.
    """
    value = col("value")
    count = col("count")
    bandwidth = col("bandwidth")
    start = col("start")
    step = col("step")
    point = col("point")
    scott_bandwidth = stddev_samp(value) * F.pow(F.count("*"), -1 / 5)
    grid_width = (
        F.max(value) - F.min(value) + 2 * KDE_MARGIN_BANDWIDTHS * scott_bandwidth
    )
    grids_df = materialize(
        trimmed.groupBy(FEATURE_CLASS_KEYS)
        .agg(
            F.count("*").alias("n"),
            when(has_multiple_values(value), scott_bandwidth).alias("bandwidth"),
            (F.min(value) - KDE_MARGIN_BANDWIDTHS * scott_bandwidth).alias("start"),
            (grid_width / (points - 1)).alias("step"),
        )
        .filter(bandwidth > 0)
    )
    x = start + point * step
    kernel_radius = KERNEL_CUTOFF_BANDWIDTHS * bandwidth
    first_point = greatest(floor((value - kernel_radius - start) / step), lit(0))
    last_point = least(ceil((value + kernel_radius - start) / step), lit(points - 1))
    kernel_sums_df = (
        trimmed.groupBy(*FEATURE_CLASS_KEYS, value)
        .count()
        .join(broadcast(grids_df), FEATURE_CLASS_KEYS)
        .withColumn(
            "point", explode(sequence(first_point.cast("int"), last_point.cast("int")))
        )
        .groupBy(*FEATURE_CLASS_KEYS, point)
        .agg(F.sum(count * exp(-F.pow((x - value) / bandwidth, 2) / 2)).alias("mass"))
    )
    density = null_to_zero("mass") / (col("n") * bandwidth * math.sqrt(2 * math.pi))
    return (
        grids_df.withColumn("point", explode(sequence(lit(0), lit(points - 1))))
        .join(kernel_sums_df, [*FEATURE_CLASS_KEYS, "point"], "left")
        .select(*FEATURE_CLASS_KEYS, point, x.alias("x"), density.alias("density"))
    )


def box_stats(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts per feature and class."""
    matrix = round_features(matrix, features)
    long_df = _melt_features(matrix, features)
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    quartiles_df = exact_quantiles(matrix, features, quartiles, by=["cancelled"])
    max_whisker_length = WHISKER_IQR_MULTIPLIER * (q3 - q1)
    is_inlier = value.between(q1 - max_whisker_length, q3 + max_whisker_length)
    stats_df = (
        long_df.join(broadcast(quartiles_df), [COLUMN_INDEX, "cancelled"])
        .groupBy(quartiles_df.columns)
        .agg(
            least(F.min(when(is_inlier, value)), q1).alias("whisker_low"),
            greatest(F.max(when(is_inlier, value)), q3).alias("whisker_high"),
            count_if(~is_inlier).alias("outliers"),
        )
    )
    return restore_column_names(stats_df, features, "feature")


def median_gap(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the percentage by which the cancelled median exceeds the retained median.

    The result is 0 if the retained median is 0. ``band`` is ``high`` above 10%, ``raised`` above 5%
    and otherwise ``low``, so a feature that decreases before cancellation is ``low``.
    """
    matrix = round_features(matrix, features)
    cancelled_median = col("cancelled_median")
    retained_median = col("retained_median")
    gap = col("gap_percent")
    percent_diff = when(retained_median == 0, 0.0).otherwise(
        (cancelled_median - retained_median) / retained_median * 100
    )
    medians_df = exact_quantiles(matrix, features, {"median": 0.5}, by=["cancelled"])
    return (
        restore_column_names(medians_df, features, "feature")
        .groupBy("feature")
        .agg(
            F.max(_value_for_class(1, "median")).alias("cancelled_median"),
            F.max(_value_for_class(0, "median")).alias("retained_median"),
        )
        .withColumn("gap_percent", percent_diff)
        .withColumn(
            "band", when(gap > 10, "high").when(gap > 5, "raised").otherwise("low")
        )
    )


def class_summary(
    matrix: DataFrame, medians: DataFrame, trimmed_means: DataFrame
) -> DataFrame:
    """Compare both classes on every numeric feature, ranked by absolute difference in means.

    ``medians`` and ``trimmed_means`` are the outputs of ``box_stats`` and ``trimmed_class_means``.
    Both gaps are null if a class has no values. The median gap is 0 if the retained median is 0.
    """
    features = numeric_features(matrix)
    long_df = restore_column_names(
        _melt_features(round_features(matrix, features), features), features, "feature"
    )
    class_stats_df = (
        long_df.groupBy(FEATURE_CLASS_KEYS)
        .agg(F.count("*").alias("n"), avg("value").alias("mean"))
        .join(medians.select(*FEATURE_CLASS_KEYS, "median"), FEATURE_CLASS_KEYS)
        .join(
            trimmed_means.select(*FEATURE_CLASS_KEYS, "mean_value"),
            FEATURE_CLASS_KEYS,
            "left",
        )
        .withColumnRenamed("mean_value", "trimmed_mean")
    )
    pivot_exprs = (
        F.max(_value_for_class(label, measure)).alias(f"{measure}_{class_name}")
        for measure in ("n", "mean", "median", "trimmed_mean")
        for label, class_name in ((1, "leavers"), (0, "stayers"))
    )
    feature_names_df = create_local_dataframe(
        matrix.sparkSession, ({"feature": f} for f in features), "feature string"
    )
    cancelled_median = col("median_leavers")
    retained_median = col("median_stayers")
    mean_gap = F.abs(col("mean_leavers") - col("mean_stayers"))
    percent_diff = when(
        mean_gap.isNotNull(),
        ratio_or_zero(100 * (cancelled_median - retained_median), retained_median),
    )
    summary_df = (
        feature_names_df.join(
            class_stats_df.groupBy("feature").agg(*pivot_exprs), "feature", "left"
        )
        .fillna(0, ["n_leavers", "n_stayers"])
        .withColumns({"mean_gap": mean_gap, "median_gap_percent": percent_diff})
    )
    return top_n_rows(
        summary_df, len(features), "gap_rank", F.round("mean_gap", 6).desc(), "feature"
    )


def cancellation_crosstab(
    matrix: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Compute cancelled and retained shares for each non-null value of each categorical feature."""
    categorical_df = matrix.select(
        "cancelled", *(col(name).cast("string") for name in features)
    )
    return (
        categorical_df.unpivot("cancelled", list(features), "feature", "value")
        .dropna()
        .groupBy("feature", "value")
        .agg(
            F.count("*").alias("users"),
            avg("cancelled").alias("cancelled_share"),
            avg(1 - col("cancelled")).alias("retained_share"),
        )
    )


def class_histograms(
    matrix: DataFrame, features: Sequence[str], bins: int = 20
) -> DataFrame:
    """Compute density histograms over complete rows, binning each feature and class separately."""
    complete_df = round_features(drop_incomplete_rows(matrix, features), features)
    class_size = F.sum("row_count").over(Window.partitionBy(COLUMN_INDEX, "cancelled"))
    normalizer = class_size * (col("bin_high") - col("bin_low"))
    binned_df = equal_width_bins(complete_df, features, bins, by=["cancelled"])
    densities_df = binned_df.withColumn("density", try_divide("row_count", normalizer))
    return restore_column_names(densities_df, features, "feature")


def top_by_mean_gap(matrix: DataFrame, count: int = 15) -> DataFrame:
    """Return the features with the largest absolute difference in class means, without scaling."""
    cancelled_mean = avg(_value_for_class(1, "value"))
    retained_mean = avg(_value_for_class(0, "value"))
    features = numeric_features(matrix)
    gaps_df = (
        _melt_features(matrix, features)
        .groupBy(COLUMN_INDEX)
        .agg(
            cancelled_mean.alias("cancelled_mean"),
            retained_mean.alias("retained_mean"),
            F.abs(cancelled_mean - retained_mean).alias("mean_gap"),
        )
        .dropna()
    )
    return _top_features(
        restore_column_names(gaps_df, features, "feature"), "mean_gap", count
    )


def top_by_correlation(matrix: DataFrame, count: int = 4) -> DataFrame:
    """Return the features with the highest absolute correlation with the label."""
    value = col("value")
    label = when(value.isNotNull(), col("cancelled"))
    label_correlation = when(
        F.count("*") > SMALL_SAMPLE_THRESHOLD, correlation(value, label)
    )
    features = numeric_features(matrix)
    stats_df = (
        melt(matrix, features, ["cancelled"])
        .groupBy(COLUMN_INDEX)
        .agg(F.count(value).alias("n"), label_correlation.alias("correlation"))
        .withColumn("abs_correlation", F.abs("correlation"))
    )
    return _top_features(
        restore_column_names(stats_df.dropna(), features, "feature"),
        "abs_correlation",
        count,
    )


def _top_features(stats_df: DataFrame, measure: str, count: int) -> DataFrame:
    ranked_df = top_n_rows(
        stats_df,
        count,
        "feature_rank",
        round_for_comparison(col(measure)).desc(),
        "feature",
    )
    return ranked_df.select(
        "feature", "feature_rank", *stats_df.drop("feature").columns
    )


def feature_names(ranked: DataFrame) -> list[str]:
    """Collect a small ranking to the driver and return its feature names in rank order."""
    rows = ranked.select("feature_rank", "feature").collect()
    return [feature for _, feature in sorted(rows)]
