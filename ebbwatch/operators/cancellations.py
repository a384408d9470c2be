"""Label users as cancelled or retained, and run data quality checks on those labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    try_divide,
    when,
)

from ebbwatch.functions.aggregates import EVENT_ORDER, sum_or_zero
from ebbwatch.functions.pages import PAGES, Pages
from ebbwatch.operators.events import filter_events_by_users, filter_identified_events
from ebbwatch.operators.joins import join_lookup
from ebbwatch.operators.ranking import ShardedOrder, top_n_rows
from ebbwatch.operators.reshape import union_by_name
from ebbwatch.sources.scratch import materialize


def cancellation_events(log: DataFrame, pages: Pages = PAGES) -> DataFrame:
    """Return one row per cancellation event, including those with a null ``user_id``."""
    cancellations_df = log.filter(pages.matches("cancellation"))
    return cancellations_df.select(
        "event_id", "user_id", col("ts").alias("cancellation_time")
    )


def first_cancellation_times(log: DataFrame, pages: Pages = PAGES) -> DataFrame:
    """Return the earliest ``cancellation_time`` for each cancelled user."""
    first_time = F.min("cancellation_time").alias("cancellation_time")
    return (
        cancellation_events(filter_identified_events(log), pages)
        .groupBy("user_id")
        .agg(first_time)
    )


def distinct_users(log: DataFrame) -> DataFrame:
    """Return the distinct non-null user IDs in the log."""
    return filter_identified_events(log).select("user_id").distinct()


def label_cancelled_users(log: DataFrame, pages: Pages = PAGES) -> DataFrame:
    """Label each user with ``cancelled``: 1 if they have a cancellation event, otherwise 0."""
    return (
        filter_identified_events(log)
        .groupBy("user_id")
        .agg(pages.visited("cancellation").alias("cancelled"))
    )


def retained_users(log: DataFrame, pages: Pages = PAGES) -> DataFrame:
    """Return the users who never cancelled."""
    return (
        label_cancelled_users(log, pages)
        .filter(col("cancelled") == 0)
        .select("user_id")
    )


def cancellation_rate(log: DataFrame, pages: Pages = PAGES) -> DataFrame:
    """Return one row with total users, cancelled users and their percentage to two decimals."""
    user_count = count("*")
    cancelled_count = sum_or_zero("cancelled")
    return label_cancelled_users(log, pages).agg(
        user_count.alias("users"),
        cancelled_count.alias("cancelled_users"),
        bround(try_divide(100 * cancelled_count, user_count), 2).alias(
            "cancellation_percent"
        ),
    )


def repeat_cancellation_audit(log: DataFrame, pages: Pages = PAGES) -> DataFrame:
    """Return one row reporting whether any users cancelled more than once, and how many."""
    repeat_user_count = count_if(col("count") > 1)
    return (
        cancellation_events(filter_identified_events(log), pages)
        .groupBy("user_id")
        .count()
        .agg(
            sum_or_zero("count").alias("cancellations"),
            count("*").alias("cancelled_users"),
            repeat_user_count.alias("repeat_leavers"),
            (repeat_user_count > 0).alias("has_repeat_cancellation"),
        )
    )


def cancelled_user_events(log: DataFrame, pages: Pages = PAGES) -> DataFrame:
    """Return all events for users with at least one cancellation."""
    return filter_events_by_users(log, cancellation_events(log, pages))


def _after_first_cancellation(log: DataFrame, pages: Pages) -> DataFrame:
    events_df = filter_identified_events(log).select(
        "event_id", "user_id", "ts", "page"
    )
    joined_df = join_lookup(
        events_df, first_cancellation_times(log, pages), ["user_id"], "inner"
    )
    post_cancellation_df = joined_df.filter(col("ts") > col("cancellation_time"))
    return post_cancellation_df.select(*events_df.columns, "cancellation_time")


def post_cancellation_events(log: DataFrame, pages: Pages = PAGES) -> DataFrame:
    """Return events strictly after the user's first cancellation.

    ``earlier_cancellations`` is the number of cancellations before each event. It uses a running
    total, since joining events to cancellations would be quadratic for a user who cancels often.
    """
    events_df = _after_first_cancellation(log, pages)
    cancellations_df = filter_identified_events(log).filter(
        pages.matches("cancellation")
    )
    cancellations_df = cancellations_df.select("user_id", *EVENT_ORDER)
    # Cancellation marker rows sort after all events with the same timestamp.
    timeline_df = materialize(
        union_by_name(
            [
                events_df.withColumn("marker", lit(0)),
                cancellations_df.withColumn("marker", lit(1)),
            ]
        )
    )
    order = ShardedOrder.of(timeline_df, ["user_id"], ["ts", "marker", "event_id"])
    totals_df = order.running_totals(
        timeline_df, {"earlier_cancellations": col("marker")}
    )
    return totals_df.filter(col("marker") == 0).select(
        *events_df.columns, "earlier_cancellations"
    )


def post_cancellation_audit(log: DataFrame, pages: Pages = PAGES) -> DataFrame:
    """Return one row with event and user counts for any activity after cancellation."""
    return _after_first_cancellation(log, pages).agg(
        count("*").alias("events_after_cancellation"),
        count_distinct("user_id").alias("users_active_after_cancellation"),
        (count("*") > 0).alias("has_events_after_cancellation"),
    )


def cohort_sample(
    log: DataFrame, cancelled: int, retained: int, pages: Pages = PAGES
) -> DataFrame:
    """Sample the first users to cancel and the first retained users seen, for manual inspection."""
    sort_key = struct(*EVENT_ORDER)
    first_cancellation = F.min(when(pages.matches("cancellation"), sort_key))
    users_df = (
        filter_identified_events(log)
        .groupBy("user_id")
        .agg(
            pages.visited("cancellation").alias("cancelled"),
            coalesce(first_cancellation, F.min(sort_key)).alias("position"),
        )
    )
    return union_by_name(
        top_n_rows(
            users_df.filter(col("cancelled") == label),
            sample_size,
            "sample_no",
            "position",
        )
        for label, sample_size in ((1, cancelled), (0, retained))
    ).drop("position")
