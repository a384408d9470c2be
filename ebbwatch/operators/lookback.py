"""Per-user lookback windows, aligned so that cancelled and retained users can be compared.

A user's anchor is their first cancellation time or, if they never cancelled, the log's latest
timestamp. The lookback window starts a given number of days before the anchor. It has no upper
bound, so it also includes the cancellation and any later events.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from ebbwatch.functions.pages import PAGES, Pages
from ebbwatch.functions.times import elapsed_days, shift_days, as_timestamp
from ebbwatch.operators.cancellations import first_cancellation_times
from ebbwatch.operators.events import (
    filter_events_by_users,
    filter_identified_events,
    time_range,
)
from ebbwatch.operators.joins import join_lookup
from ebbwatch.operators.reshape import named
from ebbwatch.settings import DEFAULT_SETTINGS
from ebbwatch.sources.scratch import materialize


def _anchor_columns(log: DataFrame, cancellation_time: Column) -> dict[str, Column]:
    _, log_end = time_range(log)
    return {
        "cancelled": cancellation_time.isNotNull().cast("int"),
        "reference_date": coalesce(cancellation_time, as_timestamp(log_end)),
    }


def user_anchors(log: DataFrame, pages: Pages = PAGES) -> DataFrame:
    """Return each user's ``cancelled`` label and their anchor timestamp as ``reference_date``."""
    cancellation_time = F.min(when(pages.matches("cancellation"), col("ts")))
    return (
        filter_identified_events(log)
        .groupBy("user_id")
        .agg(*named(_anchor_columns(log, cancellation_time)))
    )


def anchored_lookback(
    log: DataFrame, days: int = DEFAULT_SETTINGS.lookback_days, pages: Pages = PAGES
) -> DataFrame:
    """Return each user's lookback events with the anchor and whole-day ``days_before_anchor``."""
    return (
        join_lookup(
            filter_identified_events(log),
            first_cancellation_times(log, pages),
            ["user_id"],
            "left",
        )
        .withColumns(_anchor_columns(log, col("cancellation_time")))
        .filter(col("ts") >= shift_days("reference_date", -days))
        .select(
            *log.columns,
            elapsed_days("ts", "reference_date").alias("days_before_anchor"),
            "cancelled",
            "reference_date",
        )
    )


@dataclass(frozen=True)
class Cohort:
    """Input to the behaviour features: the users' full ``history`` and ``lookback`` events."""

    history: DataFrame
    lookback: DataFrame
    pages: Pages

    @classmethod
    def of(
        cls,
        log: DataFrame,
        days: int = DEFAULT_SETTINGS.lookback_days,
        pages: Pages = PAGES,
    ) -> Cohort:
        """Build a cohort of all users in the log."""
        return cls(
            filter_identified_events(log), anchored_lookback(log, days, pages), pages
        )

    def only(self, users_df: DataFrame) -> Cohort:
        """Filter the cohort to the given users. Anchors are still computed from the full log."""
        return replace(
            self,
            history=filter_events_by_users(self.history, users_df),
            lookback=filter_events_by_users(self.lookback, users_df),
        )

    def materialized(self) -> Cohort:
        """Return a copy with the lookback materialized, so that the log is joined only once."""
        unused_cols = ("level", "gender", "registration", "reference_date")
        return replace(self, lookback=materialize(self.lookback.drop(*unused_cols)))
