"""Distributed prefix sums in a seeded random order, for groups too large for a single task."""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, shiftright

from ebbwatch.llm.arrays import counts_to_offsets, run_bounds
from ebbwatch.operators.ranking import cumulative_frame
from ebbwatch.sources.frames import create_local_dataframe

SLICES_PER_PARTITION = 8
MAX_SLICES = 200_000


def with_offsets(
    df: DataFrame, metadata_df: DataFrame, totals: Mapping[int, int]
) -> DataFrame:
    """Add ``before``: the exclusive prefix sum of ``amount`` per ``group``, ordered by ``draw``.

    ``draw`` is a 64-bit hash, so equal-width ranges split a group into balanced slices without
    sampling. Windows are partitioned by slice. ``totals`` maps each group to its total amount.
    ``metadata_df`` has those three columns for the same rows as ``df``, but is cheaper to scan.
    Ties on ``draw`` are ordered arbitrarily. The per-slice sums are broadcast and have at most
    ``MAX_SLICES + len(totals)`` rows.
    """
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    slice_size = max(
        1, sum(totals.values()) / min(SLICES_PER_PARTITION * num_partitions, MAX_SLICES)
    )
    slice_counts_df = create_local_dataframe(
        spark,
        (
            {"group": key, "slices": math.ceil(total / slice_size)}
            for key, total in totals.items()
        ),
        "group int, slices int",
    )

    def assign_slices(input_df: DataFrame) -> DataFrame:
        normalized_hash = (shiftright("draw", 32) + 2**31) / 2**32
        joined_df = input_df.join(broadcast(slice_counts_df), "group", "left")
        return joined_df.withColumn(
            "slice", floor(normalized_hash * col("slices"))
        ).drop("slices")

    amount = col("amount")
    slice_window = cumulative_frame(
        Window.partitionBy("group", "slice").orderBy("draw")
    )
    slice_sums = (
        assign_slices(metadata_df)
        .groupBy("group", "slice")
        .agg(F.sum(amount).alias("amount"))
    )
    slice_sums = slice_sums.toArrow().sort_by(
        [("group", "ascending"), ("slice", "ascending")]
    )
    prefix_sums = counts_to_offsets(slice_sums["amount"].to_numpy())
    group_bounds = run_bounds(slice_sums["group"].to_numpy())
    slice_offsets = prefix_sums[:-1] - np.repeat(
        prefix_sums[group_bounds[:-1]], np.diff(group_bounds)
    )
    slice_offsets_df = spark.createDataFrame(
        slice_sums.set_column(2, "before", pa.array(slice_offsets))
    )
    return (
        assign_slices(df)
        .join(broadcast(slice_offsets_df), ["group", "slice"], "left")
        .withColumn("before", col("before") + F.sum(amount).over(slice_window) - amount)
        .drop("slice")
    )
