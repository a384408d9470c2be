"""Daily activity per user, updated incrementally from an event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ebbwatch.functions.aggregates import sum_or_zero
from ebbwatch.functions.pages import PAGES, Pages
from ebbwatch.functions.times import date_of
from ebbwatch.operators.events import filter_identified_events
from ebbwatch.operators.joins import join_lookup
from ebbwatch.operators.reshape import union_by_name
from ebbwatch.sources.logs import get_read_settings
from ebbwatch.sources.tables import KeyedTable
from ebbwatch.streaming.runner import StreamingTable, start
from ebbwatch.streaming.runs import SortedRunStore, apply_pushdown_filter

DAY_KEYS = ["user_id", "date"]
PARTIAL_AGG_KEYS = [*DAY_KEYS, "session_id", "artist"]


def _compute_partial_aggregates(events_df: DataFrame, pages: Pages) -> DataFrame:
    """Reduce events to the state kept per user-day: session totals and distinct artists played."""
    sessions_df = events_df.groupBy(*DAY_KEYS, "session_id").agg(
        count("*").alias("events"),
        pages.count("play").alias("songs_played"),
        pages.count("thumbs_up").alias("thumbs_up"),
        pages.count("thumbs_down").alias("thumbs_down"),
        pages.count(*pages.bad_actions).alias("bad_pages"),
        F.sum("length").alias("length"),
    )
    artists_df = (
        events_df.filter(pages.matches("play")).select(*DAY_KEYS, "artist").distinct()
    )
    return union_by_name([sessions_df, artists_df])


def _merge_partial_aggregates(digests: DataFrame) -> DataFrame:
    """Merge partial aggregates so that each session and artist appears once per user-day."""
    sum_cols = digests.drop(*PARTIAL_AGG_KEYS).columns
    return digests.groupBy(PARTIAL_AGG_KEYS).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )


def _aggregate_user_days(partials_df: DataFrame) -> DataFrame:
    page_count_cols = ("songs_played", "thumbs_up", "thumbs_down", "bad_pages")
    return partials_df.groupBy(DAY_KEYS).agg(
        sum_or_zero("events").alias("daily_events"),
        count("session_id").alias("daily_sessions"),
        *(sum_or_zero(name).alias(f"daily_{name}") for name in page_count_cols),
        count("artist").alias("daily_unique_artists"),
        sum_or_zero("length").alias("total_length"),
    )


def track_daily_activity(
    log: DataFrame, out_dir: str, pages: Pages = PAGES, poll_seconds: int | None = None
) -> StreamingTable:
    """Upsert the user-days affected by each micro-batch into ``daily_activity``."""
    events_df = filter_identified_events(log).select(
        "user_id", date_of("ts").alias("date"), "session_id", "page", "artist", "length"
    )
    spark = log.sparkSession
    partials_df = _compute_partial_aggregates(events_df, pages)
    partials_store = SortedRunStore(
        spark,
        f"{out_dir}/digests",
        partials_df.schema,
        ["date", "user_id"],
        _merge_partial_aggregates,
    )
    schema = _aggregate_user_days(partials_df).schema
    table = KeyedTable(spark, f"{out_dir}/daily_activity", schema, "date", DAY_KEYS)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        merged_df = new_df = partials_store.append(
            _compute_partial_aggregates(batch_df, pages), batch_id
        )
        if batch_id > 0:
            previous_df = partials_store.before(batch_id)
            for key in DAY_KEYS:
                previous_df = apply_pushdown_filter(previous_df, new_df, key)
            changed_keys_df = new_df.select(DAY_KEYS).distinct()
            matched_df = join_lookup(
                previous_df,
                changed_keys_df,
                DAY_KEYS,
                "left_semi",
                spread_by=PARTIAL_AGG_KEYS,
            )
            merged_df = _merge_partial_aggregates(union_by_name([new_df, matched_df]))
        table.upsert(_aggregate_user_days(merged_df))

    stream_config = {
        "stream": "daily_activity",
        "pages": pages,
        **get_read_settings(log),
    }
    return StreamingTable(
        start(events_df, apply_batch, out_dir, stream_config, poll_seconds), table
    )
