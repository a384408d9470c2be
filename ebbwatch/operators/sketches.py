"""Approximate statistics from mergeable, bounded sketches, for logs too large to profile exactly."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from ebbwatch.operators.events import filter_identified_events
from ebbwatch.operators.profile import PROFILE_PERCENTS, present_value
from ebbwatch.operators.reshape import (
    COLUMN_INDEX,
    melt_finite,
    restore_column_names,
    named,
)
from ebbwatch.operators.window_features import TRAILING_DAYS
from ebbwatch.operators.windows import WINDOW_KEYS, WindowGrid

# Log2 of the nominal entries in the theta sketches used for distinct counts (at most 128 and
# 64 KiB). Counts are exact up to that capacity; above it, the standard errors are 0.8% and 1.1%.
# HyperLogLog would be smaller, but its estimate depends on the merge order.
COLUMN_SKETCH_BITS = 14
USER_SKETCH_BITS = 13

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _distinct_sketch(value: Column, lg_nom_entries: int) -> Column:
    """Build a theta sketch of hashed values, as it supports few types and skips empty strings."""
    return theta_sketch_agg(when(value.isNotNull(), xxhash64(value)), lg_nom_entries)


def _estimate_distinct_count(sketch: Column, lg_nom_entries: int) -> Column:
    """Return an aggregate that unions a group's sketches and estimates the distinct count."""
    return theta_sketch_estimate(theta_union_agg(sketch, lg_nom_entries))


def daily_sketches(df: DataFrame, date_col: str = "event_date") -> DataFrame:
    """Compute the non-missing count and a distinct-count sketch per date for each other column."""
    summaries = [
        struct(
            lit(field.name).alias("column_name"),
            count(present_value(field)).alias("present"),
            _distinct_sketch(present_value(field), COLUMN_SKETCH_BITS).alias("sketch"),
        )
        for field in df.drop(date_col).schema
    ]
    daily_df = df.groupBy(date_col).agg(array(*summaries).alias("summaries"))
    return daily_df.select(date_col, inline("summaries"))


def distinct_estimates(sketches: DataFrame, date_col: str = "event_date") -> DataFrame:
    """Estimate distinct counts per column for each date, and across all dates as period ``all``."""
    periods = explode(array(col(date_col).cast("string"), lit("all")))
    estimate = _estimate_distinct_count(col("sketch"), COLUMN_SKETCH_BITS)
    return (
        sketches.withColumn("period", periods)
        .groupBy("column_name", "period")
        .agg(
            F.sum("present").alias("present"),
            least(estimate, F.sum("present")).alias("approx_distinct"),
        )
    )


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int] = PROFILE_PERCENTS
) -> DataFrame:
    """Approximate each column's percentiles in a single pass, without interpolation."""
    probabilities = [pct / 100 for pct in percentiles]
    estimates = (
        melt_finite(df, columns)
        .groupBy(COLUMN_INDEX)
        .agg(
            count("*").alias("n"),
            percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
                "approx_value"
            ),
        )
        .withColumn("pct", lit(list(percentiles)))
        .select(COLUMN_INDEX, "n", inline(arrays_zip("pct", "approx_value")))
        .select(COLUMN_INDEX, "pct", "n", "approx_value")
    )
    return restore_column_names(estimates, columns, "column_name")


def approx_trailing_distincts(log: DataFrame, grid: WindowGrid) -> DataFrame:
    """Estimate the model's nine distinct-count features per window and user.

    Events are sketched once per user and day, and the daily sketches are merged for each span. Even
    for a heavily skewed user, a task shuffles only two bounded sketches per day.
    """
    source_cols = {"sessions": "session_id", "unique_songs": "song"}
    daily_df = (
        grid.observed_days(filter_identified_events(log))
        .groupBy("user_id", "day")
        .agg(
            count("*").alias("events"),
            *(
                _distinct_sketch(col(column), USER_SKETCH_BITS).alias(name)
                for name, column in source_cols.items()
            ),
        )
    )
    sketches = {"total_sessions": col("sessions")}
    for span, name in itertools.product(TRAILING_DAYS, source_cols):
        sketches[f"{name}_{span}d"] = when(col("age") < span, col(name))
    estimates = {
        name: _estimate_distinct_count(sketch, USER_SKETCH_BITS)
        for name, sketch in sketches.items()
    }
    by_window = grid.per_observing_window(daily_df).groupBy(*WINDOW_KEYS)
    return by_window.agg(F.sum("events").alias("observed_events"), *named(estimates))
