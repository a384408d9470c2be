"""The boosted model's 38 input features, computed per user and observation window.

The log is scanned twice. The first pass pre-aggregates per user and day before exploding days into
windows. The second groups by session and song, which spreads skewed users across all tasks, and
records window and span membership in a bitmask, so each value is shuffled once rather than once per
window. Both passes repartition by user before exploding into windows. The results are
co-partitioned, so joining them needs no extra shuffle, and Spark prunes the second pass if the
caller selects none of its columns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    count_if,
    explode,
    get,
    getbit,
    greatest,
    lit,
    max_by,
    min_by,
    sequence,
    stack,
    try_divide,
    when,
    xxhash64,
)

from ebbwatch.functions.aggregates import event_order_key
from ebbwatch.functions.numbers import to_indicator, smoothed_ratio
from ebbwatch.functions.pages import PAGES, Pages
from ebbwatch.functions.times import (
    DAYPARTS,
    SECONDS_PER_DAY,
    daypart_index,
    elapsed_seconds,
    on_weekend,
)
from ebbwatch.operators.cancellations import distinct_users
from ebbwatch.operators.encoding import sanitize_features
from ebbwatch.operators.events import filter_identified_events
from ebbwatch.operators.reshape import named
from ebbwatch.operators.windows import WINDOW_KEYS, WindowGrid

# Lookback spans for the trailing features, in days before the end of the observation period.
TRAILING_DAYS = (1, 3, 7, 14)
# Approximate number of three-day spans in a week.
SHORT_SPANS_PER_WEEK = 2.3
# Actions that each get their own count feature.
MODEL_ACTIONS = (
    "add_to_playlist",
    "downgrade",
    "error",
    "roll_advert",
    "submit_downgrade",
    "thumbs_down",
    "thumbs_up",
    "upgrade",
)

ACTIVITY_FLAG = "has_activity"
BASE_FEATURES = ("total_sessions", "total_length", "level", "days_since_reg")
DAYPART_FEATURES = (
    "is_morning",
    "is_afternoon",
    "is_evening",
    "is_night",
    "is_weekend",
)
PAGE_FEATURES = tuple(f"count_{action}" for action in MODEL_ACTIONS)
TRAILING_FEATURES = tuple(
    f"{metric}_{days}d"
    for days in TRAILING_DAYS
    for metric in ("sessions", "unique_songs", "duration", "actions")
)
RATIO_FEATURES = (
    "songs_per_session",
    "avg_session_duration",
    "weekend_ratio",
    "short_term_drop",
)
MEASURED_FEATURES = (
    BASE_FEATURES
    + DAYPART_FEATURES
    + PAGE_FEATURES
    + TRAILING_FEATURES
    + RATIO_FEATURES
)
MODEL_FEATURES = (*MEASURED_FEATURES, ACTIVITY_FLAG)

# Each window uses one bit per trailing span, plus one for the full observation period.
_BITS_PER_WINDOW = len(TRAILING_DAYS) + 1
_WINDOWS_PER_MASK = 63 // _BITS_PER_WINDOW


def aggregate_daily_metrics(
    events: DataFrame, keys: Sequence[str], pages: Pages = PAGES
) -> DataFrame:
    """Aggregate events per key into metrics that can be merged into window totals."""
    daypart = daypart_index("ts")
    is_paid = col("level") == "paid"
    order_key = col("_position")
    # Order keys are wide decimals that are expensive to compute and deserialize. Compute them once
    # per event, and find the latest tier with ``max``, which reads its buffer less than ``max_by``.
    paid_at = F.max(when(is_paid, order_key))
    unpaid_at = F.max(when(~is_paid, order_key))
    level_at = greatest(paid_at, unpaid_at)
    registration_at = when(col("registration").isNotNull(), order_key)
    agg_exprs = {
        "events": count("*"),
        "actions": count("page"),
        "duration": F.sum("length"),
        "cancellations": pages.count("cancellation"),
        "paid": when(paid_at == level_at, 1).when(unpaid_at == level_at, 0),
        "level_at": level_at,
        "registration": min_by("registration", registration_at),
        "registration_at": F.min(registration_at),
        **{
            f"is_{name}": count_if(daypart == index)
            for index, name in enumerate(DAYPARTS)
        },
        "is_weekend": count_if(on_weekend("ts")),
        **{f"count_{action}": pages.count(action) for action in MODEL_ACTIONS},
    }
    return (
        events.withColumn("_position", event_order_key())
        .groupBy(*keys)
        .agg(*named(agg_exprs))
    )


def merge_daily_metrics(partial_metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial ``aggregate_daily_metrics`` results into one row per key.

    The input must contain only the key and metric columns.
    """
    agg_exprs = {name: F.sum(name) for name in partial_metrics.drop(*keys).columns} | {
        "paid": max_by("paid", "level_at"),
        "level_at": F.max("level_at"),
        "registration": min_by("registration", "registration_at"),
        "registration_at": F.min("registration_at"),
    }
    return partial_metrics.groupBy(*keys).agg(*named(agg_exprs))


def _repartition_by_user(df: DataFrame, num_windows: int | None) -> DataFrame:
    """Co-locate each user's rows so that their per-window copies are aggregated map-side.

    Otherwise every task shuffles a row for nearly every user and window, and both the task and user
    counts grow with the log. No later step depends on the partition key, so Spark is free to split
    a skewed user's partition.
    """
    if num_windows == 1:
        return df
    return (
        df.withColumn("_user", xxhash64("user_id"))
        .hint("rebalance", "_user")
        .drop("_user")
    )


def _window_totals(daily_df: DataFrame, grid: WindowGrid) -> DataFrame:
    """Aggregate each window's observation days, and derive its label from any label-period rows."""
    age = col("age")

    def within_span(metric: str, span: int = grid.spec.observe_days) -> Column:
        return when((age >= 0) & (age < span), col(metric))

    def age_if_observed(metric: str) -> Column:
        return when(within_span(metric).isNotNull(), age)

    tenure = elapsed_seconds(
        max_by("registration", age_if_observed("registration")), grid.obs_end()
    )
    agg_exprs = {
        "cancelled": F.max(when(age < 0, to_indicator(col("cancellations") > 0))),
        "observed_events": F.sum(within_span("events")),
        "total_length": F.sum(within_span("duration")),
        "level": min_by("paid", age_if_observed("paid")),
        "days_since_reg": tenure / SECONDS_PER_DAY,
        **{name: F.sum(within_span(name)) for name in DAYPART_FEATURES + PAGE_FEATURES},
    }
    for span in TRAILING_DAYS:
        for metric in ("duration", "actions"):
            agg_exprs[f"{metric}_{span}d"] = F.sum(within_span(metric, span))
    return daily_df.groupBy(*WINDOW_KEYS).agg(*named(agg_exprs))


def _day_masks(grid: WindowGrid, num_windows: int) -> list[int]:
    """Return a span-membership bitmask for each day of ``num_windows`` consecutive windows."""
    observe_days = grid.spec.observe_days
    stride = grid.spec.stride_days
    spans = [*(min(days, observe_days) for days in TRAILING_DAYS), observe_days]
    return [
        sum(
            1 << (window * _BITS_PER_WINDOW + bit)
            for window in range(num_windows)
            for bit, span in enumerate(spans)
            if 0 < window * stride + observe_days - day <= span
        )
        for day in range((num_windows - 1) * stride + observe_days)
    ]


def _window_distinct_counts(activity_df: DataFrame, grid: WindowGrid) -> DataFrame:
    """Count distinct sessions in all spans of each window, and distinct songs in trailing spans."""
    block_size = min(grid.count or _WINDOWS_PER_MASK, _WINDOWS_PER_MASK)
    masks = _day_masks(grid, block_size)
    block_stride = block_size * grid.spec.stride_days
    num_blocks = None if grid.count is None else math.ceil(grid.count / block_size)
    block_grid = WindowGrid(
        replace(grid.spec, stride_days=block_stride), grid.origin, num_blocks
    )
    day_in_block = (col("day") - col("block") * block_stride).cast("int")
    mask = get(lit(masks).cast("array<bigint>"), day_in_block)
    trailing_bits = sum(
        (2 ** len(TRAILING_DAYS) - 1) << (w * _BITS_PER_WINDOW)
        for w in range(block_size)
    )
    null_col = lit(None)
    song_mask = mask.bitwiseAND(trailing_bits)
    stacked = stack(lit(2), "session_id", null_col, mask, null_col, "song", song_mask)
    is_session = col("session_id").isNotNull()
    is_song = col("song").isNotNull()
    deduplicated_df = (
        block_grid.per_window(activity_df, 0, len(masks))
        .withColumnRenamed("window_id", "block")
        .select("user_id", "block", stacked.alias("session_id", "song", "mask"))
        .filter((is_session | is_song) & (col("mask") != 0))
        .groupBy("user_id", "block", "session_id", "song")
        .agg(bit_or("mask").alias("mask"))
    )
    masks_df = deduplicated_df.select(
        "user_id", "block", is_session.alias("is_session"), "mask"
    )
    return _count_span_bits(masks_df, block_size)


def _count_span_bits(masks_df: DataFrame, block_size: int) -> DataFrame:
    """Count the session and song bitmasks that have each span's bit set, per window and user."""
    window_offset = col("place")
    is_session = col("is_session")
    shifted_mask = call_function(
        "shiftright", col("mask"), window_offset * _BITS_PER_WINDOW
    )

    def count_bit_set(condition: Column, bit: int) -> Column:
        return F.sum(condition.cast("int") * getbit("mask", lit(bit)))

    counts = {"total_sessions": count_bit_set(is_session, len(TRAILING_DAYS))}
    for bit, days in enumerate(TRAILING_DAYS):
        counts[f"sessions_{days}d"] = count_bit_set(is_session, bit)
        counts[f"unique_songs_{days}d"] = count_bit_set(~is_session, bit)
    return (
        _repartition_by_user(masks_df, block_size)
        .withColumn("place", explode(sequence(lit(0), lit(block_size - 1))))
        .withColumn("mask", shifted_mask.bitwiseAND(2**_BITS_PER_WINDOW - 1))
        .filter(col("mask") != 0)
        .withColumn("window_id", col("block") * block_size + window_offset)
        .groupBy(*WINDOW_KEYS)
        .agg(*named(counts))
    )


def engagement_ratios(features: DataFrame) -> DataFrame:
    """Add the ratio features, the short-term drop and the activity flag.

    ``avg_session_duration`` is listening time per session. ``weekend_ratio`` is weekend events per
    session, so it can exceed 1.
    """
    sessions = col("total_sessions")
    sessions_7d = col("sessions_7d")
    return features.withColumns(
        {
            "songs_per_session": smoothed_ratio(col("unique_songs_7d"), sessions_7d),
            "avg_session_duration": smoothed_ratio(col("total_length"), sessions),
            "weekend_ratio": smoothed_ratio(col("is_weekend"), sessions),
            "short_term_drop": col("sessions_3d") - sessions_7d / SHORT_SPANS_PER_WEEK,
            ACTIVITY_FLAG: to_indicator(col("observed_events") > 0),
        }
    )


def _build_features(
    daily_df: DataFrame, activity_df: DataFrame, grid: WindowGrid
) -> DataFrame:
    totals, distinct_counts = _window_totals(daily_df, grid), _window_distinct_counts(
        activity_df, grid
    )
    # Filling all nulls after the join makes the generated code too large for the JVM to compile.
    totals = totals.fillna(
        0, [name for name in totals.columns if name in MEASURED_FEATURES]
    )
    joined_df = totals.join(distinct_counts, list(WINDOW_KEYS), "left")
    return engagement_ratios(
        joined_df.fillna(0, distinct_counts.drop(*WINDOW_KEYS).columns)
    )


def features_from_daily_metrics(
    daily_metrics: DataFrame, activity_df: DataFrame, grid: WindowGrid
) -> DataFrame:
    """Compute the features and ``observed_events`` per window and user.

    Both inputs need ``user_id`` and ``day``. ``daily_metrics`` is ``aggregate_daily_metrics`` output
    with one row per user and day. ``activity_df`` holds ``session_id`` and ``song`` and may contain
    duplicates: batch jobs pass raw events, and streaming jobs pass their digests.
    """
    features = _build_features(
        grid.per_observing_window(_repartition_by_user(daily_metrics, grid.count)),
        activity_df,
        grid,
    )
    return features.select(*WINDOW_KEYS, "observed_events", *MODEL_FEATURES)


def without_songs(log: DataFrame) -> DataFrame:
    """Null out ``song`` for callers that do not need the song counts, which dominate the cost."""
    return log.withColumn("song", lit(None).cast("string"))


def window_features(
    log: DataFrame, grid: WindowGrid, pages: Pages = PAGES
) -> DataFrame:
    """Compute the model features for each window and each user active in its observation period."""
    events = grid.observed_days(filter_identified_events(log))
    daily_metrics = aggregate_daily_metrics(events, ["user_id", "day"], pages)
    return features_from_daily_metrics(daily_metrics, events, grid).drop(
        "observed_events"
    )


def training_set(
    log: DataFrame,
    grid: WindowGrid,
    pages: Pages = PAGES,
    include_inactive: bool = False,
) -> DataFrame:
    """Build the label and finite features per window and user.

    Users must be active in both the observation and label periods. ``include_inactive`` also keeps
    users active only in the label period, with all features set to 0.
    """
    events = filter_identified_events(log)
    total_days = grid.spec.total_days
    daily_metrics = aggregate_daily_metrics(
        grid.days(events, 0, total_days), ["user_id", "day"], pages
    )
    windowed_df = grid.per_window(
        _repartition_by_user(daily_metrics, grid.count), 0, total_days
    )
    features = _build_features(windowed_df, grid.observed_days(events), grid)
    examples = features.dropna(
        subset=["cancelled", *([] if include_inactive else ["observed_events"])]
    )
    selected_df = examples.select(*WINDOW_KEYS, "cancelled", *MODEL_FEATURES)
    return sanitize_features(selected_df, MODEL_FEATURES)


def fill_missing_users(users: DataFrame, features: DataFrame) -> DataFrame:
    """Left-join one window's features to ``users``, with 0 for missing and non-finite values."""
    feature_cols = features.drop(*WINDOW_KEYS).columns
    return sanitize_features(
        users.join(features.drop("window_id"), "user_id", "left"), feature_cols
    )


def scoring_frame(log: DataFrame, grid: WindowGrid, pages: Pages = PAGES) -> DataFrame:
    """Compute a single-window grid's features for all users in the log, including inactive ones."""
    return fill_missing_users(distinct_users(log), window_features(log, grid, pages))


def class_balance(examples: DataFrame) -> DataFrame:
    """Compute the class counts, positive rate and balancing positive-class weight per window."""
    positives = col("positives")
    negatives = col("negatives")
    all_windows = Window.partitionBy()
    overall_rate = F.sum(positives).over(all_windows) / F.sum(
        positives + negatives
    ).over(all_windows)
    counts = examples.groupBy("window_id").agg(
        count_if(col("cancelled") == 1).alias("positives"),
        count_if(col("cancelled") == 0).alias("negatives"),
    )
    return counts.withColumns(
        {
            "positive_rate": positives / (positives + negatives),
            "positive_weight": try_divide(negatives, positives),
            "overall_rate": overall_rate,
        }
    )
