"""Tests that sharded windows, quantiles and salted joins stay correct while mitigating skew."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from ebbwatch.operators import ranking
from ebbwatch.operators.joins import join_lookup
from ebbwatch.operators.quantiles import exact_quantiles
from ebbwatch.operators.ranking import ShardedOrder, choose_shard_count, with_row_number
from ebbwatch.sources.frames import create_local_dataframe
from tests.compare import assert_same_rows

NUM_ROWS = 6_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share one key and time, and some keys are null."""
    row_id = col("id")
    is_hot_key = row_id % 2 == 0
    return spark.range(NUM_ROWS, numPartitions=5).withColumns(
        {
            "key": when(is_hot_key, 7).when(row_id % 11 != 0, row_id % 13),
            "time": when(is_hot_key, 100).otherwise(row_id * 37 % 200),
        }
    )


@pytest.fixture
def fixed_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def largest_task_share(df):
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return np.bincount(partition_ids).max() / len(partition_ids)


def test_running_totals_match_unsharded_window(skewed, as_if_large):
    window = Window.partitionBy("key").orderBy("time", "id")
    expected_df = skewed.withColumns(
        {
            "sum": F.sum("id").over(window),
            "sum_total": F.sum("id").over(Window.partitionBy("key")),
        }
    )
    order = ShardedOrder.of(skewed, ["key"], ["time", "id"])
    assert order.shards > 1
    assert_same_rows(order.running_totals(skewed, {"sum": col("id")}), expected_df)


def test_previous_matches_unsharded_lag(skewed, as_if_large):
    lag = F.lag("time").over(Window.partitionBy("key").orderBy("time", "id"))
    order = ShardedOrder.of(skewed, ["key"], ["time", "id"])
    assert_same_rows(
        order.previous(skewed, "earlier"), skewed.withColumn("earlier", lag)
    )


def test_shard_boundaries_from_subset_give_same_result(skewed, as_if_large):
    order = ShardedOrder.of(skewed.filter("key = 3"), ["key"], ["time", "id"])
    numbered_df = order.running_totals(skewed, {"no": lit(1)}).drop("no_total")
    assert_same_rows(
        numbered_df, with_row_number(skewed, "no", ["time", "id"], ["key"])
    )


def test_row_number_distributes_hot_key_with_tied_times(
    skewed, as_if_large, fixed_partitions
):
    assert (
        largest_task_share(with_row_number(skewed, "no", ["time", "id"], ["key"])) < 0.3
    )


def test_row_number_scales_to_thousands_of_shards(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(ranking, "TARGET_SHARD_ROWS", 3)
    numbered_df = with_row_number(spark.range(60_000), "no", ["id"])
    assert numbered_df.filter(col("no") == col("id") + 1).count() == 60_000


def test_shard_count_grows_with_row_count_up_to_max():
    shard_counts = [
        choose_shard_count(num_rows, wanted=32)
        for num_rows in (0, 10**4, 10**6, 10**10, 10**13)
    ]
    assert shard_counts == [1, 2, 32, 5_000, ranking.MAX_SHARDS]


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    st.lists(
        st.floats(-1e6, 1e6) | st.sampled_from([0.0, 1.0, 2.5]),
        min_size=30,
        max_size=200,
    )
)
def test_exact_quantiles_match_numpy(spark, as_if_large, values):
    probabilities = {
        "least": 0.0,
        "low": 0.05,
        "middle": 0.5,
        "high": 0.95,
        "most": 1.0,
    }
    dirty_values = [*values, None, float("nan"), float("inf")]
    df = create_local_dataframe(
        spark, ({"x": value} for value in dirty_values), "x double, empty double"
    )
    (actual,) = exact_quantiles(df, ["x", "empty"], probabilities).collect()
    assert actual.n == len(values)
    expected = np.quantile(values, list(probabilities.values()))
    assert [actual[name] for name in probabilities] == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(3, 20).select(
        col("id").alias("key"), (col("id") * 2).alias("fact")
    )
    joined_df = join_lookup(skewed, lookup_df, ["key"], how, spread_by=["id"])
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key(spark, skewed, as_if_large, fixed_partitions):
    lookup_df = spark.range(20).toDF("key")
    assert largest_task_share(skewed.join(lookup_df, "key")) > 0.5
    assert (
        largest_task_share(join_lookup(skewed, lookup_df, ["key"], "inner", ["id"]))
        < 0.3
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark, skewed):
    lookup_df = spark.range(20).toDF("key")

    def is_salted(row_bytes):
        joined_df = join_lookup(skewed, lookup_df, ["key"], "inner", ["id"], row_bytes)
        return "_salt" in joined_df._jdf.queryExecution().executedPlan().toString()

    assert not is_salted(row_bytes=64)
    assert is_salted(row_bytes=2**20)
