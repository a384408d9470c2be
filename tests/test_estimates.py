"""Tests that approximate aggregates stay within their documented error bounds of exact results."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from ebbwatch.functions.times import date_of, shift_days
from ebbwatch.operators import metrics
from ebbwatch.operators.sketches import approx_trailing_distincts
from ebbwatch.operators.windows import WindowGrid
from ebbwatch.plans.upkeep import refresh_distinct_counts
from ebbwatch.queries import evaluation, profiling, windows
from ebbwatch.queries.evaluation_sql import VALID_SCORES
from ebbwatch.queries.profiling_sql import CONTINUOUS_VALUES
from ebbwatch.queries.shared_sql import TRAIN_LOG
from ebbwatch.queries.windows_sql import WINDOW_FEATURES
from ebbwatch.sources.catalog import train_log
from ebbwatch.sources.logs import LOG_SCHEMA
from tests.compare import assert_same_rows, run_sql
from tests.made_up import AS_OF


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else str(data_root / "sf0.1")


def pairwise_auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = scores[labels == 1][:, None] - scores[labels == 0]
    return (
        ((margins > 0).sum() + (margins == 0).sum() / 2) / margins.size
        if margins.size
        else None
    )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    sql = " UNION ALL ".join(
        f"""SELECT '{name}' AS name, coalesce(day, 'all') AS period, count({name}) AS present,
                   count(DISTINCT {name}) AS exact
            FROM (SELECT *, ts::DATE::VARCHAR AS day FROM {TRAIN_LOG}) GROUP BY ROLLUP (day)"""
        for name in LOG_SCHEMA.names
    )
    exact_counts = {
        (row["name"], row["period"]): row for row in run_sql(sql, data_dir).to_pylist()
    }
    estimates = profiling.approx_distinct_counts(spark, data_dir).collect()
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        expected = exact_counts[row.column_name, row.period]
        assert row.present == expected["present"]
        assert abs(row.approx_distinct - expected["exact"]) <= max(
            2, 0.05 * expected["exact"]
        )
        assert (row.approx_distinct == 0) == (row.present == 0)


def test_incremental_sketch_refresh_matches_full_refresh(spark, odd_dir, tmp_path):
    log_df = train_log(spark, odd_dir).select("ts", "user_id", "song")
    refresh_distinct_counts(
        log_df.where(date_of("ts") <= date(2018, 11, 1)), f"{tmp_path}/steps"
    )
    increment_df = log_df.where(date_of("ts") >= date(2018, 10, 30))
    refreshed_df = refresh_distinct_counts(increment_df, f"{tmp_path}/steps")
    assert_same_rows(
        refreshed_df, refresh_distinct_counts(log_df, f"{tmp_path}/at_once")
    )


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    values = run_sql(
        f"FROM ({CONTINUOUS_VALUES}) WHERE x IS NOT NULL", data_dir
    ).to_pandas()
    columns = {
        name: group.to_numpy() for name, group in values.groupby("column_name")["x"]
    }
    estimates = profiling.approx_column_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * len(columns)
    for name, percentile, n, estimate in estimates:
        column = columns[name]
        assert n == len(column) and estimate in column
        assert (column < estimate).sum() <= (percentile / 100 + 0.001) * n + 1
        assert (column <= estimate).sum() >= (percentile / 100 - 0.001) * n - 1


def test_approx_trailing_distincts_are_within_tolerance(spark, data_dir):
    keys = ["window_id", "user_id"]
    exact = run_sql(WINDOW_FEATURES, data_dir).to_pandas().set_index(keys).sort_index()
    actual = windows.approx_trailing_distincts(spark, data_dir).toArrow().to_pandas()
    actual = actual.set_index(keys).sort_index()
    event_counts = exact[["is_night", "is_morning", "is_afternoon", "is_evening"]].sum(
        axis=1
    )
    assert actual.pop("observed_events").equals(event_counts)
    assert len(actual.columns) == 9
    for name, estimates in actual.items():
        assert (
            (estimates - exact[name]).abs() <= np.maximum(3, 0.1 * exact[name])
        ).all()
        assert (estimates == 0).equals(exact[name] == 0)
        assert abs(estimates.sum() - exact[name].sum()) <= max(
            3, 0.03 * exact[name].sum()
        )


def test_approx_trailing_distincts_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    log_df = spark.range(400_000).select(
        lit(1).alias("user_id"),
        shift_days(AS_OF, -1 - row_id % 20).alias("ts"),
        row_id.alias("session_id"),
        (row_id % 200_000).cast("string").alias("song"),
    )
    actual = approx_trailing_distincts(log_df, WindowGrid.ending_at(AS_OF)).first()
    assert actual.total_sessions == pytest.approx(400_000, rel=0.05)
    for days in (1, 3, 7, 14):
        assert actual[f"sessions_{days}d"] == pytest.approx(20_000 * days, rel=0.05)
        assert actual[f"unique_songs_{days}d"] == pytest.approx(10_000 * days, rel=0.05)


def test_roc_auc_matches_pairwise_auc(spark, data_dir):
    scores = run_sql(f"FROM {VALID_SCORES}", data_dir).to_pandas()
    estimates = evaluation.approx_roc_auc(spark, data_dir).collect()
    assert len(estimates) == scores.trial_id.nunique()
    for row in estimates:
        trial = scores[scores.trial_id == row.trial_id]
        assert (row.positives, row.negatives) == (
            sum(trial.cancelled),
            sum(1 - trial.cancelled),
        )
        assert_bounds_contain(row, pairwise_auc(trial.cancelled, trial.score))
    for row in evaluation.roc_auc(spark, data_dir).collect():
        fold = scores[(scores.trial_id == row.trial_id) & (scores.fold == row.fold)]
        assert row.auc == pytest.approx(pairwise_auc(fold.cancelled, fold.score))


def test_auc_bounds_hold_when_negatives_cluster_between_two_positives(
    spark, as_if_large
):
    is_positive = col("id") < 3_000
    clustered_score = 0.50001 + col("id") * 1e-15
    scored_df = spark.range(4_000).select(
        lit(1).alias("trial"),
        is_positive.cast("int").alias("cancelled"),
        when(is_positive, col("id") / 3_000).otherwise(clustered_score).alias("score"),
    )
    scored_table = scored_df.toArrow()
    exact_auc = pairwise_auc(scored_table["cancelled"], scored_table["score"])
    assert_bounds_contain(
        metrics.approx_roc_auc(scored_df, ["trial"]).first(), exact_auc
    )


def assert_bounds_contain(row, exact_auc):
    if exact_auc is None:
        assert (row.approx_auc, row.auc_low, row.auc_high) == (None, None, None)
        return
    assert 0 <= row.auc_low <= min(exact_auc, row.approx_auc)
    assert max(exact_auc, row.approx_auc) <= row.auc_high <= 1
    assert row.auc_high - row.auc_low <= 0.005
