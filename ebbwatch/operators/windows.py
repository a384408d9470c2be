"""Sliding training windows, and the assignment of events to their observation and label periods.

Every boundary is a whole number of days from the grid's origin. An event's windows can therefore be
computed from its day index without a join, and events can be pre-aggregated per day before being
exploded into overlapping windows.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from ebbwatch.functions.aggregates import sum_or_zero
from ebbwatch.functions.numbers import null_to_zero
from ebbwatch.functions.pages import PAGES, Pages
from ebbwatch.functions.times import EPOCH, elapsed_days, shift_days
from ebbwatch.operators.events import (
    filter_identified_events,
    time_range,
    filter_time_range,
)
from ebbwatch.settings import DEFAULT_SETTINGS, WindowSpec

WINDOW_KEYS = ("window_id", "user_id")


@dataclass(frozen=True)
class WindowGrid:
    """Sliding windows 0 to ``count - 1``, where window ``i`` starts ``i`` strides after ``origin``.

    If ``count`` is None, the grid is unbounded in both directions.
    """

    spec: WindowSpec
    origin: datetime
    count: int | None

    @classmethod
    def over(
        cls, log: DataFrame, spec: WindowSpec = DEFAULT_SETTINGS.windows
    ) -> WindowGrid:
        """Create a grid from the first event, with every window that ends by the last event."""
        start, end = time_range(log)
        if start is None:
            return cls(spec, EPOCH, 0)
        remaining_days = (end - start).days - spec.total_days
        return cls(spec, start, max(0, remaining_days // spec.stride_days + 1))

    @classmethod
    def ending_at(
        cls, as_of: datetime, spec: WindowSpec = DEFAULT_SETTINGS.windows
    ) -> WindowGrid:
        """Create a single-window grid whose observation period ends at ``as_of``."""
        return cls(spec, as_of - timedelta(days=spec.observe_days), 1)

    @classmethod
    def rolling(
        cls, as_of: datetime, spec: WindowSpec = DEFAULT_SETTINGS.windows
    ) -> WindowGrid:
        """Create an unbounded grid in which window 0's observation period ends at ``as_of``."""
        return cls(spec, as_of - timedelta(days=spec.observe_days), None)

    def boundary(self, offset_days: int) -> Column:
        """Return the timestamp ``offset_days`` days after the start of the row's window."""
        return shift_days(
            self.origin, col("window_id") * self.spec.stride_days + offset_days
        )

    def obs_end(self) -> Column:
        """Return the end of the observation period for the row's window."""
        return self.boundary(self.spec.observe_days)

    def days(self, log: DataFrame, start: int, stop: int) -> DataFrame:
        """Add ``day`` since the origin, filtering to the range of window days ``[start, stop)``."""
        if self.count is not None:
            last_start = (self.count - 1) * self.spec.stride_days
            start_offset = timedelta(days=start)
            end_offset = timedelta(days=last_start + stop)
            log = filter_time_range(
                log, self.origin + start_offset, self.origin + end_offset
            )
        return log.withColumn("day", elapsed_days(self.origin, "ts"))

    def per_window(self, df: DataFrame, start: int, stop: int) -> DataFrame:
        """Explode each row into every window whose days ``[start, stop)`` contain its ``day``.

        ``age`` is the number of days before the last observation day, so it is negative in the
        label period.
        """
        day, stride = col("day"), self.spec.stride_days
        first_id = floor((day - stop) / stride) + 1
        last_id = floor((day - start) / stride)
        if self.count is not None:
            first_id = greatest(first_id, lit(0))
            last_id = least(last_id, lit(self.count - 1))
        window_ids = explode(when(first_id <= last_id, sequence(first_id, last_id)))
        age = col("window_id") * stride + (self.spec.observe_days - 1) - day
        return df.withColumn("window_id", window_ids).withColumn("age", age)

    def observed_days(self, log: DataFrame) -> DataFrame:
        """Apply ``days`` to the observation periods."""
        return self.days(log, 0, self.spec.observe_days)

    def per_observing_window(self, df: DataFrame) -> DataFrame:
        """Apply ``per_window`` to the observation periods."""
        return self.per_window(df, 0, self.spec.observe_days)

    def days_observed_by(self, window_ids: Iterable[int]) -> list[int]:
        """Return the sorted day indexes covered by the given windows' observation periods."""
        starts = [window_id * self.spec.stride_days for window_id in window_ids]
        return sorted(
            {start + day for start in starts for day in range(self.spec.observe_days)}
        )


def describe_windows(log: DataFrame, grid: WindowGrid) -> DataFrame:
    """Return the boundaries and per-period event counts for each window of a bounded grid."""
    spec, event_count = grid.spec, col("count")
    daily_counts = grid.days(log, 0, spec.total_days).groupBy("day").count()
    window_counts = (
        grid.per_window(daily_counts, 0, spec.total_days)
        .groupBy("window_id")
        .agg(
            sum_or_zero(when(col("age") >= 0, event_count)).alias("observed_rows"),
            sum_or_zero(when(col("age") < 0, event_count)).alias("label_rows"),
        )
    )
    windows = log.sparkSession.range(grid.count).toDF("window_id")
    return windows.join(window_counts, "window_id", "left").select(
        "window_id",
        grid.boundary(0).alias("obs_start"),
        grid.obs_end().alias("obs_end"),
        grid.boundary(spec.total_days).alias("label_end"),
        null_to_zero("observed_rows").alias("observed_rows"),
        null_to_zero("label_rows").alias("label_rows"),
    )


def assign_windows(log: DataFrame, grid: WindowGrid) -> DataFrame:
    """Explode identified events into their windows, with ``phase`` set to observe or label."""
    total_days = grid.spec.total_days
    windowed_df = grid.per_window(
        grid.days(filter_identified_events(log), 0, total_days), 0, total_days
    )
    phase = when(col("age") >= 0, "observe").otherwise("label")
    return windowed_df.select(
        "window_id", *log.columns, grid.obs_end().alias("obs_end"), phase.alias("phase")
    )


def window_labels(log: DataFrame, grid: WindowGrid, pages: Pages = PAGES) -> DataFrame:
    """Label each user active in a window's label period by whether they cancelled during it."""
    start = grid.spec.observe_days
    stop = grid.spec.total_days
    label_events = grid.per_window(
        grid.days(filter_identified_events(log), start, stop), start, stop
    )
    return label_events.groupBy(*WINDOW_KEYS).agg(
        pages.visited("cancellation").alias("cancelled")
    )
