"""Tests for sampling, feature encoding, feature selection and profiling."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from ebbwatch.errors import TrainingDataError
from ebbwatch.operators import contrasts
from ebbwatch.operators.encoding import OneHotEncoder, align_features, sanitize_features
from ebbwatch.operators.profile import correlation_matrix, histograms, numeric_profile
from ebbwatch.operators.sampling import (
    StratifiedSampler,
    class_sizes,
    oversample_minority_class,
)
from ebbwatch.operators.selection import mutual_information, select_top_features
from ebbwatch.sources.frames import create_local_dataframe
from tests.compare import assert_same_rows


def make_labelled_users(spark, positives, negatives):
    users = spark.range(positives + negatives).toDF("user_id")
    return users.withColumn("cancelled", (col("user_id") < positives).cast("int"))


@pytest.mark.parametrize(
    ("positives", "negatives", "kept"), [(35, 500, 65), (10, 500, 18), (9, 4, 4)]
)
def test_undersampling_keeps_all_positives_and_exact_negative_count(
    spark, positives, negatives, kept
):
    sampler = StratifiedSampler.of(
        make_labelled_users(spark, positives, negatives), ["user_id"], seed=1
    )
    assert class_sizes(sampler.undersample(0.35).rows()) == (positives, kept)


def test_holdout_and_folds_preserve_class_proportions(spark):
    sampler = StratifiedSampler.of(
        make_labelled_users(spark, 15, 31), ["user_id"], seed=1
    )
    rows = sampler.rows(held_out=sampler.holdout(0.2), fold=sampler.fold(3)).collect()
    assert Counter(row.cancelled for row in rows if row.held_out) == {1: 3, 0: 7}
    assert Counter(row.fold for row in rows if row.cancelled) == {0: 5, 1: 5, 2: 5}
    assert Counter(row.fold for row in rows if not row.cancelled) == {
        0: 11,
        1: 10,
        2: 10,
    }


def test_sample_depends_on_seed_not_partitioning(spark):
    def sample(examples, seed):
        return StratifiedSampler.of(examples, ["user_id"], seed).undersample(0.5).rows()

    examples = make_labelled_users(spark, 20, 200)
    assert_same_rows(sample(examples.repartition(3), 1), sample(examples, 1))
    assert not sample(examples, 1).subtract(sample(examples, 2)).isEmpty()


@pytest.mark.parametrize(("positives", "negatives"), [(500, 1_300), (1_300, 500)])
def test_oversampling_balances_classes_without_dropping_rows(
    spark, positives, negatives
):
    examples = make_labelled_users(spark, positives, negatives)
    balanced_df = oversample_minority_class(
        examples, ["user_id"], negatives / positives, seed=1
    )
    assert class_sizes(balanced_df) == pytest.approx((1_300, 1_300), rel=0.03)
    assert_same_rows(balanced_df.distinct(), examples)


def test_sanitize_and_align_fill_zeros_and_preserve_types(spark):
    records = [{"x": x, "n": None} for x in (None, math.nan, math.inf, -math.inf, -2.5)]
    df = create_local_dataframe(spark, records, "x double, n bigint")
    sanitized_df = sanitize_features(df, ["x", "n"])
    assert sanitized_df.dtypes == df.dtypes
    assert sanitized_df.collect() == [(0, 0)] * 4 + [(-2.5, 0)]
    assert sanitize_features(df, ["n"]).filter("x = double('inf')").count() == 1
    assert align_features(df, ["new"]).filter("n IS NULL").count() == 5
    assert align_features(df, ["n", "new"]).select("n", "new").distinct().collect() == [
        (0, 0)
    ]


def test_one_hot_categories_come_from_training_data_only(spark):
    def make_users(*levels):
        return create_local_dataframe(
            spark, ({"level": level} for level in levels), "level string"
        )

    train_df = make_users("paid", "Paid", "free", None)
    encoder = OneHotEncoder.fit(train_df, numeric=[], text=["level"])
    assert encoder.features == ["level_free", "level_paid"]
    encoded = encoder.encode(make_users("paid", "Paid", "trial", None)).collect()
    assert [row.encoded for row in encoded] == [[0, 1], [0, 0], [0, 0], [0, 0]]
    assert (
        len(OneHotEncoder.fit(train_df, [], ["level"], drop_first=False).features) == 3
    )

    with pytest.raises(TrainingDataError, match="more than 2 categories"):
        OneHotEncoder.fit(train_df, [], ["level"], max_categories=2)


def test_mutual_information_ranges_from_zero_to_label_entropy(spark):
    features = {
        "copy": col("cancelled"),
        "flat": lit(4),
        "unrelated": col("user_id") % 2,
    }
    examples = make_labelled_users(spark, 50, 50).withColumns(features)
    actual = {
        row.feature: row[1:]
        for row in mutual_information(examples, list(features)).collect()
    }
    assert actual == {
        "copy": (2, pytest.approx(math.log(2))),
        "flat": (1, 0),
        "unrelated": (2, 0),
    }

    selected = select_top_features(examples, list(features), 2, always=["kept"])
    assert contrasts.feature_names(selected) == ["copy", "flat", "kept"]
    assert select_top_features(
        examples.limit(0), list(features), 2, always=["kept"]
    ).isEmpty()


@pytest.mark.parametrize(
    ("users", "expected"), [(10, []), (11, ["a_copy", "b_inverse", "rising"])]
)
def test_correlation_ranking_requires_min_users_and_breaks_ties_by_name(
    spark, users, expected
):
    features = {
        "b_inverse": -col("cancelled") / 3,
        "a_copy": col("cancelled"),
        "rising": when(col("user_id") == 0, math.inf).otherwise(col("user_id")),
        "flat": lit(0.1),
    }
    matrix = make_labelled_users(spark, 4, users - 4).withColumns(features)
    top_features = contrasts.feature_names(contrasts.top_by_correlation(matrix))
    assert top_features == expected
    assert contrasts.class_histograms(matrix, top_features).count() == 2 * 20 * len(
        expected
    )


def test_density_integrates_to_one_with_extreme_outlier(spark):
    value = when(col("user_id") == 0, 1e4).otherwise(col("user_id") % 7).alias("value")
    values = make_labelled_users(spark, 400, 0).select(
        lit("x").alias("feature"), "cancelled", value
    )
    curve = contrasts.feature_density(values).orderBy("point").toArrow()
    assert len(curve) == 200
    assert np.trapezoid(curve["density"], curve["x"]) == pytest.approx(1, abs=0.005)


def test_profiling_handles_constant_sparse_and_all_null_columns(spark):
    columns = {
        "flat": lit(0.1),
        "single": when(col("id") == 0, 5.0),
        "empty": lit(None).cast("double"),
    }
    df = spark.range(30).withColumns(columns)
    column_names = list(columns)

    profile = numeric_profile(df, column_names)
    assert sorted(
        profile.select("column_name", "present", "p50", "std_dev", "skew").collect()
    ) == [
        ("empty", 0, None, None, None),
        ("flat", 30, 0.1, 0, 0),
        ("single", 1, 5, None, None),
    ]
    non_empty_bins = (
        histograms(df, column_names).filter("row_count > 0").drop("bin_low", "bin_high")
    )
    assert sorted(non_empty_bins.collect()) == [("flat", 5, 30), ("single", 5, 1)]
    matrix = correlation_matrix(df, column_names).collect()
    assert len(matrix) == 9 and all(cell.abs_correlation is None for cell in matrix)
