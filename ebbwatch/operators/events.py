"""Filter, order and aggregate the events in a log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit

from ebbwatch.functions.aggregates import EVENT_ORDER, first_value, last_value
from ebbwatch.functions.pages import PAGES, Pages
from ebbwatch.functions.times import (
    calendar_parts,
    date_of,
    elapsed_days,
    elapsed_seconds,
    as_timestamp,
    in_time_range,
)
from ebbwatch.operators.joins import join_lookup
from ebbwatch.operators.ranking import with_row_number
from ebbwatch.operators.reshape import named
from ebbwatch.sources.scratch import materialize


def filter_identified_events(log: DataFrame) -> DataFrame:
    """Keep events with a non-null ``user_id``, which excludes logged-out visits."""
    return log.filter(col("user_id").isNotNull())


def time_range(log: DataFrame) -> tuple[datetime | None, datetime | None]:
    """Return the earliest and latest event timestamps, both ``None`` for an empty log."""
    return tuple(log.agg(F.min("ts"), F.max("ts")).first())


def filter_time_range(log: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Keep events in ``[start, end)``. The predicate is pushed down to the Parquet scan."""
    return log.filter(in_time_range("ts", start, end))


def filter_registered_by(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Keep events with a non-null registration time at or before ``cutoff``."""
    return log.filter(col("registration") <= as_timestamp(cutoff))


def with_event_date(log: DataFrame) -> DataFrame:
    """Add ``event_date``, the partition column for stored logs."""
    return log.withColumn("event_date", date_of("ts"))


def with_calendar(log: DataFrame, end: datetime) -> DataFrame:
    """Add each event's calendar fields, seconds until ``end`` and days since registration."""
    return log.withColumns(
        {
            **calendar_parts("ts"),
            "seconds_to_end": elapsed_seconds("ts", end),
            "days_since_registration": elapsed_days("registration", "ts"),
        }
    )


def with_page_category(log: DataFrame, pages: Pages = PAGES) -> DataFrame:
    """Add the ``category`` of each event's page."""
    return log.withColumn("category", pages.category())


def preview(log: DataFrame, rows: int = 5) -> DataFrame:
    """Return the earliest ``rows`` events."""
    return log.orderBy(*EVENT_ORDER).limit(rows)


def with_time_rank(log: DataFrame) -> DataFrame:
    """Add ``time_rank``, a 1-based row number in event-time order rather than arrival order."""
    return with_row_number(log, "time_rank", EVENT_ORDER)


def filter_events_by_users(log: DataFrame, users_df: DataFrame) -> DataFrame:
    """Keep events whose ``user_id`` is in ``users_df``, which may contain duplicate IDs."""
    user_ids_df = users_df.select("user_id").distinct()
    return join_lookup(
        filter_identified_events(log), user_ids_df, ["user_id"], "left_semi"
    ).select(log.columns)


def get_user_histories(log: DataFrame, users_df: DataFrame) -> DataFrame:
    """Return all events for the given users, numbered per user in time order as ``history_no``."""
    histories_df = materialize(filter_events_by_users(log, users_df))
    return with_row_number(histories_df, "history_no", EVENT_ORDER, ["user_id"])


def min_active_days(rows: DataFrame, day: Column, min_days: int) -> DataFrame:
    """Return users active on at least ``min_days`` distinct days, with their ``active_days``."""
    active_days_df = (
        filter_identified_events(rows)
        .groupBy("user_id")
        .agg(count_distinct(day).alias("active_days"))
    )
    return active_days_df.filter(col("active_days") >= min_days)


def first_last_value(
    log: DataFrame, keys: Sequence[str], columns: Sequence[str], skip_nulls: bool = True
) -> DataFrame:
    """Return ``first_<column>`` and ``last_<column>`` per group, in event order."""
    agg_exprs = {}
    for column in columns:
        agg_exprs[f"first_{column}"] = first_value(column, skip_nulls)
        agg_exprs[f"last_{column}"] = last_value(column, skip_nulls)
    return log.dropna(subset=list(keys)).groupBy(*keys).agg(*named(agg_exprs))


def conditional_counts(
    rows: DataFrame, keys: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Count the rows matching each named condition per group, excluding rows with null keys."""
    count_exprs = {name: count_if(condition) for name, condition in conditions.items()}
    return rows.dropna(subset=list(keys)).groupBy(*keys).agg(*named(count_exprs))


def page_list_counts(
    log: DataFrame,
    keys: Sequence[str],
    action_lists: Mapping[str, Sequence[str]],
    pages: Pages = PAGES,
) -> DataFrame:
    """Count events per group for each named list of actions, with the total as ``num_events``."""
    conditions = {
        name: pages.matches(*actions) for name, actions in action_lists.items()
    }
    return conditional_counts(log, keys, {**conditions, "num_events": lit(True)})
