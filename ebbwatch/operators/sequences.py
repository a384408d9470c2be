"""Daily time series indexed by days since sign-up, and fixed-length sequences built from them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    inline,
    lead,
    lit,
    map_from_entries,
    min_by,
    posexplode,
    sequence,
    size,
    stddev_pop,
    struct,
    try_element_at,
    when,
)

from ebbwatch.functions.aggregates import (
    event_order_key,
    sum_or_zero,
    has_multiple_values,
)
from ebbwatch.functions.numbers import encode_values, finite_or_null, null_to_zero
from ebbwatch.functions.pages import PAGES, Pages
from ebbwatch.functions.times import elapsed_days
from ebbwatch.operators.cancellations import label_cancelled_users
from ebbwatch.operators.events import (
    filter_identified_events,
    min_active_days,
    filter_registered_by,
)
from ebbwatch.operators.windows import WINDOW_KEYS, WindowGrid
from ebbwatch.settings import DEFAULT_SETTINGS, Settings

TENURE_DAY = "days_since_registration"
# Features stored in each daily step of a sequence, in addition to the mask.
CHANNELS = ("total_length", "num_sessions")


def _listening_aggregates() -> list[Column]:
    return [
        sum_or_zero("length").alias("total_length"),
        count_distinct("session_id").alias("num_sessions"),
    ]


def _listening_mask(total_length: Column) -> Column:
    """Return 1 for days with listening time, else 0, even if the day has other activity."""
    return (total_length != 0).cast("double")


def tenure_day_features(log: DataFrame, pages: Pages = PAGES) -> DataFrame:
    """Aggregate eight metrics per user and 24-hour period since each event's ``registration``."""
    is_paid = encode_values(col("level"), {"paid": 1}, default=0)
    return (
        filter_identified_events(log)
        .filter(col("registration").isNotNull())
        .groupBy("user_id", elapsed_days("registration", "ts").alias(TENURE_DAY))
        .agg(
            *_listening_aggregates(),
            pages.count(*pages.bad_actions).alias("bad_pages_count"),
            pages.count(*pages.good_actions).alias("good_pages_count"),
            pages.count(*pages.help_actions).alias("help_pages_count"),
            pages.count("thumbs_up").alias("num_likes"),
            count("*").alias("num_events"),
            null_to_zero(min_by(is_paid, event_order_key("level"))).alias(
                "status_paid"
            ),
        )
    )


def fill_missing_days(daily_df: DataFrame) -> DataFrame:
    """Zero-fill the gaps between each user's first and last active day, and add ``mask``.

    Each active day is exploded to cover the gap until the next one, which avoids a join with a
    calendar table. The window function processes one row per day, regardless of event volume.
    """
    day = col(TENURE_DAY)
    metric_cols = daily_df.drop("user_id", TENURE_DAY).columns
    next_day = lead(day).over(Window.partitionBy("user_id").orderBy(day))
    is_filled = col("days_on") > 0
    return (
        daily_df.withColumn("gap", null_to_zero(next_day - day - 1))
        .withColumn("days_on", explode(sequence(lit(0), "gap")))
        .select(
            "user_id",
            (day + col("days_on")).alias(TENURE_DAY),
            *(
                when(is_filled, 0).otherwise(col(name)).alias(name)
                for name in metric_cols
            ),
            when(is_filled, 0)
            .otherwise(_listening_mask(col("total_length")))
            .alias("mask"),
            is_filled.cast("int").alias("is_filled"),
        )
    )


def _collect_sequences(daily_df: DataFrame, keys: list[str], steps: int) -> DataFrame:
    """Collect daily rows into zero-padded ``steps`` arrays; ``age`` 0 is the most recent day."""
    by_age = map_from_entries(collect_list(struct("age", struct(*CHANNELS))))

    def build_step(age: Column) -> Column:
        day = try_element_at("by_age", age)
        length, sessions = (
            null_to_zero(day[channel]).alias(channel) for channel in CHANNELS
        )
        return struct(length, sessions, _listening_mask(length).alias("mask"))

    ages_desc = sequence(lit(steps - 1).cast("bigint"), lit(0), lit(-1))
    return (
        daily_df.filter(col("age") < steps)
        .groupBy(keys)
        .agg(by_age.alias("by_age"))
        .select(*keys, F.transform(ages_desc, build_step).alias("steps"))
    )


def padded_sequences(
    log: DataFrame, steps: int = DEFAULT_SETTINGS.sequences.steps
) -> DataFrame:
    """Build a left-padded, chronological sequence per user, ending on their last active day."""
    age = F.max(TENURE_DAY).over(Window.partitionBy("user_id")) - col(TENURE_DAY)
    daily_df = tenure_day_features(log).select("user_id", TENURE_DAY, *CHANNELS)
    return _collect_sequences(daily_df.withColumn("age", age), ["user_id"], steps)


def training_sequences(
    log: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build labeled sequences for users who meet the sign-up cutoff and minimum active days."""
    spec = settings.sequences
    events = filter_registered_by(log, spec.signup_cutoff)
    active_users = min_active_days(
        events, elapsed_days("ts", settings.as_of), spec.min_active_days
    )
    labels = label_cancelled_users(events, settings.pages).join(
        active_users, "user_id", "left_semi"
    )
    return labels.join(padded_sequences(events, spec.steps), "user_id")


def window_sequences(log: DataFrame, grid: WindowGrid) -> DataFrame:
    """Build a sequence per window and user, with one step per day of the observation period."""
    daily_df = (
        grid.observed_days(filter_identified_events(log))
        .groupBy("user_id", "day")
        .agg(*_listening_aggregates())
    )
    return _collect_sequences(
        grid.per_observing_window(daily_df), list(WINDOW_KEYS), grid.spec.observe_days
    )


def explode_sequences(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per step, with a zero-based ``step`` index."""
    keys = sequences.drop("steps").columns
    exploded_df = sequences.select(*keys, posexplode("steps").alias("step", "values"))
    return exploded_df.select(*keys, "step", "values.*")


def listening_days() -> Column:
    """Count the steps of a sequence that have listening time."""
    return size(F.filter("steps", lambda step: step["mask"] == 1))


@dataclass(frozen=True)
class SequenceScaler:
    """Z-score scaler holding each channel's mean and population standard deviation.

    The statistics cover all training steps, including padding.
    """

    length_mean: float
    length_deviation: float
    sessions_mean: float
    sessions_deviation: float

    @classmethod
    def fit(cls, sequences: DataFrame) -> SequenceScaler:
        """Fit the scaler. A constant channel gets a standard deviation of 1, so it scales to 0."""
        stats = []
        for channel in CHANNELS:
            value = _finite_or_zero(col(channel))
            stats += [
                null_to_zero(avg(value)),
                when(has_multiple_values(value), stddev_pop(value)).otherwise(1.0),
            ]
        return cls(*sequences.select(inline("steps")).agg(*stats).first())

    @property
    def silent_day(self) -> dict[str, float]:
        """The scaled channel values of an inactive day, which also apply to padding."""
        return {
            "scaled_length": -self.length_mean / self.length_deviation,
            "scaled_sessions": -self.sessions_mean / self.sessions_deviation,
        }

    def transform(self, sequences: DataFrame) -> DataFrame:
        """Replace each step with ``(scaled_length, scaled_sessions, mask)``."""

        def scale_step(step: Column) -> Column:
            length = _finite_or_zero(step["total_length"]) - self.length_mean
            sessions = _finite_or_zero(step["num_sessions"]) - self.sessions_mean
            return struct(
                (length / self.length_deviation).alias("scaled_length"),
                (sessions / self.sessions_deviation).alias("scaled_sessions"),
                step["mask"].alias("mask"),
            )

        return sequences.withColumn("steps", F.transform("steps", scale_step))


def _finite_or_zero(value: Column) -> Column:
    """Replace null and non-finite values with 0; an infinity would make every scaled step NaN."""
    return null_to_zero(finite_or_null(value.cast("double")))
