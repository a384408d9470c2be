"""Exact quantiles without a full sort and without collecting a column's values in one task.

Spark's ``percentile`` keeps every distinct value of a group in memory. This module instead
range-partitions each column into many shards using sampled boundaries, and counts the values per
shard. The counts identify the few shards that contain the target positions, and only those are
shuffled and sorted.

Results have one row per ``COLUMN_INDEX`` and value of ``by``, a class label. The broadcast
tables have a few rows for each such group, so their size is bounded by the schema.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    exists,
    floor,
    lit,
    posexplode,
    sort_array,
    struct,
)

from ebbwatch.functions.numbers import null_to_zero
from ebbwatch.operators.ranking import (
    SHARD,
    before,
    shard_boundaries,
    sample_for_boundaries,
    choose_shard_count,
    unbounded_frame,
    cumulative_frame,
    with_bucket_index,
)
from ebbwatch.operators.reshape import COLUMN_INDEX, melt_finite
from ebbwatch.sources.scratch import materialize

# With more shards, a smaller fraction of the values has to be shuffled.
FINE_SHARDS = 1_024


def _assign_value_shards(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    row_count: int,
    num_shards: int,
) -> DataFrame:
    group_cols = [COLUMN_INDEX, *by]
    boundaries_df = materialize(
        melt_finite(sample_for_boundaries(df, row_count, num_shards), columns, by)
        .groupBy(group_cols)
        .agg(sort_array(collect_list("value")).alias("sample"))
        .select(*group_cols, shard_boundaries("sample", num_shards).alias("cuts"))
    )
    joined_df = melt_finite(df, columns, by).join(
        broadcast(boundaries_df), group_cols, "left"
    )
    return with_bucket_index(joined_df, SHARD, "value", "cuts", num_shards - 1).drop(
        "cuts"
    )


def _count_values_in_target_shards(
    values_df: DataFrame,
    sharded_df: DataFrame,
    group_cols: list[str],
    target_positions: Column,
) -> DataFrame:
    """Count rows per value in the shards that contain a target position.

    ``below`` is the number of rows in earlier shards. The per-shard aggregation also computes each
    shard's min and max, so values do not have to be assigned to shards a second time.
    """
    cross_shard_window = Window.partitionBy(group_cols).orderBy(SHARD)
    offset = col("below")
    count = col("count")
    value = col("value")
    target_shards_df = (
        sharded_df.groupBy(*group_cols, SHARD)
        .agg(
            F.count("*").alias("count"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
        .withColumn(
            "below", null_to_zero(F.sum(count).over(before(cross_shard_window)))
        )
        .withColumn("n", F.sum(count).over(unbounded_frame(cross_shard_window)))
        .filter(
            exists(
                target_positions,
                lambda position: position.between(offset + 1, offset + count),
            )
        )
        .drop("count")
    )
    in_shard_range = value.between(col("low"), col("high"))
    target_values_df = values_df.join(broadcast(target_shards_df), group_cols).filter(
        in_shard_range
    )
    return target_values_df.groupBy(*group_cols, SHARD, offset, "n", value).count()


def _count_values_in_single_shard(
    values_df: DataFrame, group_cols: list[str]
) -> DataFrame:
    group_size = F.sum("count").over(Window.partitionBy(group_cols))
    value_counts_df = values_df.groupBy(*group_cols, "value").count()
    return value_counts_df.withColumns(
        {SHARD: lit(0), "below": lit(0), "n": group_size}
    )


def order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    positions_fn: Callable[[Column], list[Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each column's finite-value count ``n`` and the requested order statistics ``picks``.

    ``positions_fn`` maps ``n`` to 1-based positions in sorted order. ``df`` is read several times.
    """
    group_cols = [COLUMN_INDEX, *by]
    target_positions = array(*positions_fn(col("n")))
    row_count = df.count()
    num_shards = choose_shard_count(row_count, FINE_SHARDS)
    values_df = melt_finite(df, columns, by)
    if num_shards == 1:
        value_counts_df = _count_values_in_single_shard(values_df, group_cols)
    else:
        sharded_df = _assign_value_shards(df, columns, by, row_count, num_shards)
        value_counts_df = _count_values_in_target_shards(
            values_df, sharded_df, group_cols, target_positions
        )
    shard_window = Window.partitionBy(*group_cols, SHARD).orderBy("value")
    cumulative_count = col("reach")
    count = col("count")
    return (
        value_counts_df.withColumn(
            "reach", col("below") + F.sum(count).over(cumulative_frame(shard_window))
        )
        .select("*", posexplode(target_positions).alias("pick", "position"))
        .filter(col("position").between(cumulative_count - count + 1, cumulative_count))
        .groupBy(*group_cols, "n")
        .agg(sort_array(collect_list(struct("pick", "value")))["value"].alias("picks"))
    )


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each column's ``n`` and a linearly interpolated quantile per named probability."""

    def get_interpolation_positions(n: Column) -> list[Column]:
        round_fns = (floor, ceil)
        return [
            round_fn(probability * (n - 1)) + 1
            for probability in probabilities.values()
            for round_fn in round_fns
        ]

    quantiles = []
    for index, (name, probability) in enumerate(probabilities.items()):
        low = col("picks")[2 * index]
        high = col("picks")[2 * index + 1]
        position = probability * (col("n") - 1)
        quantiles.append(
            (low + (high - low) * (position - floor(position))).alias(name)
        )
    return order_statistics(df, columns, get_interpolation_positions, by).select(
        COLUMN_INDEX, *by, "n", *quantiles
    )
