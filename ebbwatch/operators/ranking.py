"""Row numbers, running totals and lag values for groups too large for a single task.

A plain window function sends each group to one task. This module range-partitions the sort order
into shards of roughly equal size, runs the window within each shard, and carries each group's
state across shards in a small broadcast table. A row's shard depends only on its values and on
precomputed boundaries, so the assignment is deterministic across task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lag,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from ebbwatch.functions.numbers import null_to_zero

SHARD = "_shard"

MIN_SHARD_ROWS = 5_000
TARGET_SHARD_ROWS = 2_000_000
MAX_SHARDS = 50_000
SAMPLES_PER_SHARD = 20


def with_bucket_index(
    rows: DataFrame, name: str, value: str, boundaries_col: str, max_boundaries: int
) -> DataFrame:
    """Add the count of entries <= ``value`` in sorted ``boundaries_col``, using binary search."""
    bucket_index = col(name)
    rows = rows.withColumn(name, lit(0))
    for step in (2**bit for bit in reversed(range(max_boundaries.bit_length()))):
        can_advance = get(boundaries_col, bucket_index + (step - 1)) <= col(value)
        rows = rows.withColumn(
            name, bucket_index + when(can_advance, step).otherwise(0)
        )
    # The optimiser traces join keys back through projections, here at a cost that doubles with
    # every step. It does not trace through generators, so the explode acts as a barrier.
    return rows.withColumn(name, explode(array(bucket_index)))


def choose_shard_count(rows: int, wanted: int) -> int:
    """Return the ``wanted`` shard count, adjusted to avoid oversized or trivially small shards."""
    wanted = max(wanted, math.ceil(rows / TARGET_SHARD_ROWS))
    return max(1, min(wanted, rows // MIN_SHARD_ROWS, MAX_SHARDS))


def sample_for_boundaries(rows: DataFrame, size: int, shards: int) -> DataFrame:
    """Sample a few rows per shard: at most about a million, whatever the row count ``size``."""
    return rows.sample(min(1.0, shards * SAMPLES_PER_SHARD / size), seed=0)


def shard_boundaries(sample_col: str, shards: int) -> Column:
    """Return the values that split the sorted array ``sample_col`` into ``shards`` equal parts."""
    return transform(
        sequence(lit(1), lit(shards - 1)),
        lambda shard: get(
            sample_col, (shard / shards * F.size(sample_col)).cast("int")
        ),
    )


@dataclass(frozen=True)
class ShardedOrder:
    """An ascending sort by ``order`` within each ``group``, range-partitioned into shards.

    ``cuts`` is a single-row DataFrame holding the sorted array of keys at which a new shard begins.
    """

    group: tuple[str, ...]
    order: tuple[str, ...]
    shards: int
    cuts: DataFrame | None

    @classmethod
    def of(
        cls, rows: DataFrame, group: Sequence[str], order_cols: Sequence[str]
    ) -> ShardedOrder:
        """Choose boundaries from a bounded sample of ``rows``, targeting a few shards per core.

        Boundaries only affect load balancing, never results, so they can be reused for any
        DataFrame derived from ``rows`` that has the same key columns.
        """
        spark = rows.sparkSession
        row_count = rows.count()
        num_shards = choose_shard_count(
            row_count, 4 * spark.sparkContext.defaultParallelism
        )
        local_boundaries_df = None
        if num_shards > 1:
            keys_df = rows.select(struct(*group, *order_cols).alias("key"))
            sample_df = sample_for_boundaries(keys_df, row_count, num_shards)
            sorted_keys_df = sample_df.agg(
                sort_array(collect_list("key")).alias("keys")
            )
            boundaries_df = sorted_keys_df.select(
                shard_boundaries("keys", num_shards).alias("cuts")
            )
            local_boundaries_df = spark.createDataFrame(
                boundaries_df.toArrow(), boundaries_df.schema
            )
        return cls(tuple(group), tuple(order_cols), num_shards, local_boundaries_df)

    def running_totals(
        self, rows: DataFrame, sum_exprs: Mapping[str, Column]
    ) -> DataFrame:
        """Add each expression's running total as ``<name>`` and group total as ``<name>_total``.

        The sort key must be unique within a group.
        """
        sharded_df = self._assign(rows)
        shard_window = self._within_shard()
        output_cols = []
        if self.shards > 1:
            sharded_df = self._attach(
                sharded_df, self._sums_elsewhere(sharded_df, sum_exprs)
            )
        for name, expr in sum_exprs.items():
            running_total = F.sum(expr).over(cumulative_frame(shard_window))
            group_total = F.sum(expr).over(unbounded_frame(shard_window))
            if self.shards > 1:
                running_total = running_total + null_to_zero(f"_before_{name}")
                group_total = coalesce(f"_whole_{name}", group_total)
            output_cols += [
                running_total.alias(name),
                group_total.alias(f"{name}_total"),
            ]
        return sharded_df.select(*rows.columns, *output_cols)

    def previous(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the previous row's value of the first order column, which must not be null."""
        sharded_df = self._assign(rows)
        first_order_col = self.order[0]
        shard_max_df = sharded_df.groupBy(*self.group, SHARD).agg(
            F.max(first_order_col).alias("_end")
        )
        # Only a shard's first group can have rows in an earlier shard: at most one row per shard.
        carry_df = shard_max_df.withColumn(
            "_end", lag("_end").over(self._across_shards())
        )
        joined_df = self._attach(sharded_df, carry_df.filter(col("_end").isNotNull()))
        previous_value = coalesce(
            lag(first_order_col).over(self._within_shard()), "_end"
        )
        return joined_df.select(*rows.columns, previous_value.alias(name))

    def _assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's shard number."""
        if self.cuts is None:
            return rows.withColumn(SHARD, lit(0))
        keyed_df = rows.withColumns(
            {"_key": struct(*self.group, *self.order), "_cuts": self.cuts.scalar()}
        )
        sharded_df = with_bucket_index(
            keyed_df, SHARD, "_key", "_cuts", self.shards - 1
        )
        return sharded_df.drop("_key", "_cuts")

    def _within_shard(self) -> WindowSpec:
        """Return an ordered window over a group's rows within one shard."""
        return Window.partitionBy(*self.group, SHARD).orderBy(*self.order)

    def _across_shards(self) -> WindowSpec:
        """Return an ordered window over a group's shard aggregates: at most ``MAX_SHARDS`` rows."""
        return Window.partitionBy(*self.group).orderBy(SHARD)

    def _sums_elsewhere(
        self, sharded_df: DataFrame, sum_exprs: Mapping[str, Column]
    ) -> DataFrame:
        """Compute the sums over preceding shards and over all shards for multi-shard groups.

        Only a shard's first and last groups can span shards, giving at most two rows per shard.
        """
        cross_shard_window = self._across_shards()
        carry_cols = []
        for name in sum_exprs:
            carry_cols += [
                F.sum(name).over(before(cross_shard_window)).alias(f"_before_{name}"),
                F.sum(name)
                .over(unbounded_frame(cross_shard_window))
                .alias(f"_whole_{name}"),
            ]
        spans_shards = (
            F.count("*").over(unbounded_frame(cross_shard_window)) > 1
        ).alias("_spans")
        return (
            sharded_df.groupBy(*self.group, SHARD)
            .agg(*(F.sum(expr).alias(name) for name, expr in sum_exprs.items()))
            .select(*self.group, SHARD, *carry_cols, spans_shards)
            .filter("_spans")
            .drop("_spans")
        )

    def _attach(self, sharded_df: DataFrame, carry_df: DataFrame) -> DataFrame:
        """Broadcast-join ``carry_df`` (at most ``2 * MAX_SHARDS`` rows) on group and shard."""
        join_key = struct(*self.group, SHARD)
        lookup_df = carry_df.withColumn("_cell", join_key).drop(*self.group, SHARD)
        return sharded_df.withColumn("_cell", join_key).join(
            broadcast(lookup_df), "_cell", "left"
        )


def before(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all preceding rows and the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_row_number(
    rows: DataFrame, name: str, order_cols: Sequence[str], group: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``bigint`` row number within each group, for groups of any size."""
    sharded_order = ShardedOrder.of(rows, group, order_cols)
    return sharded_order.running_totals(rows, {name: lit(1)}).drop(f"{name}_total")


def top_n_rows(
    rows: DataFrame, count: int, name: str, *order_cols: Column | str
) -> DataFrame:
    """Return the first ``count`` rows by ``order_cols``, with a 1-based rank in column ``name``."""
    top_df = rows.orderBy(*order_cols).limit(count)
    return top_df.withColumn(name, row_number().over(Window.orderBy(*order_cols)))
