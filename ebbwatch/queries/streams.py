"""Streaming queries that process all available data in a table and then read back the output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.queries.modelling import compute_reference_scores, fit_and_save_ensemble
from ebbwatch.settings import DEFAULT_SETTINGS, Settings
from ebbwatch.sources.catalog import table_path
from ebbwatch.sources.feed import FEED_SCHEMA, stream_feed
from ebbwatch.sources.logs import stream_log
from ebbwatch.sources.scratch import new_scratch_path
from ebbwatch.streaming.daily import track_daily_activity
from ebbwatch.streaming.ingest import ingest_feed
from ebbwatch.streaming.sessions import track_sessions
from ebbwatch.streaming.windows import track_engagement, track_risk


def stream_ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid event versions from the feed, cast to its schema and deduplicated."""
    feed = stream_feed(spark, table_path(data_dir, "log_feed"))
    return (
        ingest_feed(feed, new_scratch_path(spark, "ingest"))
        .result()
        .select(FEED_SCHEMA.names)
    )


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity in the training log by user and calendar date."""
    log = stream_log(spark, table_path(data_dir, "train_log"))
    return track_daily_activity(log, new_scratch_path(spark, "daily")).result()


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration, play count and depth of each session in the training log."""
    log = stream_log(spark, table_path(data_dir, "train_log"))
    sessions = track_sessions(log, new_scratch_path(spark, "sessions")).result()
    return sessions.drop("micro_batch", "start_date")


def stream_sliding_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user engagement in the scoring log over 20-day windows with a 7-day slide."""
    log = stream_log(spark, table_path(data_dir, "score_log"))
    return (
        track_engagement(log, new_scratch_path(spark, "engagement"))
        .result()
        .drop("window_id")
    )


def stream_risk_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score the streamed scoring log with a saved ensemble and join each user's batch score."""
    ensemble, model_dir = fit_and_save_ensemble(spark, data_dir, settings)
    log = stream_log(spark, table_path(data_dir, "score_log"))
    stream_scores = track_risk(log, model_dir, new_scratch_path(spark, "risk")).result()
    batch_scores = compute_reference_scores(spark, data_dir, ensemble, "batch_score")
    columns = [
        "user_id",
        "observed_events",
        "has_activity",
        "risk_score",
        "batch_score",
        "target",
    ]
    return stream_scores.join(batch_scores, "user_id", "left").select(columns)
