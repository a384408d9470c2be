"""Session aggregates. Session IDs come from the log, so idle time and midnight never split one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from ebbwatch.functions.pages import PAGES, Pages
from ebbwatch.functions.times import elapsed_seconds
from ebbwatch.operators.ranking import ShardedOrder
from ebbwatch.sources.scratch import materialize

# Session IDs are not unique across users.
SESSION_KEYS = ("user_id", "session_id")


def session_rollup(
    events: DataFrame, pages: Pages = PAGES, keys: Sequence[str] = SESSION_KEYS
) -> DataFrame:
    """Aggregate batch or streaming events into per-session start, end, duration, size and depth."""
    return (
        events.filter(col("user_id").isNotNull() & col("session_id").isNotNull())
        .groupBy(*keys)
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            elapsed_seconds(F.min("ts"), F.max("ts")).alias("duration_seconds"),
            count("*").alias("event_count"),
            pages.count("play").alias("songs_played"),
            avg("item_in_session").alias("avg_item"),
            F.max("item_in_session").alias("max_item"),
        )
    )


def merge_sessions(partial_rollups: DataFrame) -> DataFrame:
    """Merge partial rollups of disjoint events into one row per session, dropping ``avg_item``."""
    start = F.min("session_start")
    end = F.max("session_end")
    return partial_rollups.groupBy(*SESSION_KEYS).agg(
        start.alias("session_start"),
        end.alias("session_end"),
        elapsed_seconds(start, end).alias("duration_seconds"),
        F.sum("event_count").alias("event_count"),
        F.sum("songs_played").alias("songs_played"),
        F.max("max_item").alias("max_item"),
    )


def session_gaps(sessions: DataFrame) -> DataFrame:
    """Compute the seconds between a user's consecutive session starts; null for the first one."""
    starts = materialize(sessions.select(*SESSION_KEYS, "session_start"))
    order = ShardedOrder.of(starts, ["user_id"], ["session_start", "session_id"])
    return order.previous(starts, "previous_start").select(
        *starts.columns,
        elapsed_seconds("previous_start", "session_start").alias("gap_seconds"),
    )
