"""Streaming updates of window features: sliding-window engagement and risk scores.

Both streams store daily partial aggregates and pass them to the batch feature code, so a streamed
feature has the same definition as the one the model was trained on.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from ebbwatch.functions.pages import Pages
from ebbwatch.models.ensemble import Ensemble
from ebbwatch.operators.cancellations import distinct_users
from ebbwatch.operators.events import filter_identified_events
from ebbwatch.operators.joins import join_lookup
from ebbwatch.operators.reshape import union_by_name
from ebbwatch.operators.window_features import (
    aggregate_daily_metrics,
    features_from_daily_metrics,
    fill_missing_users,
    merge_daily_metrics,
    without_songs,
)
from ebbwatch.operators.windows import WINDOW_KEYS, WindowGrid
from ebbwatch.settings import DEFAULT_SETTINGS, Settings
from ebbwatch.sources.logs import get_read_settings, read_parquet
from ebbwatch.sources.scratch import materialize
from ebbwatch.sources.tables import KeyedTable, get_partition_values
from ebbwatch.streaming.journal import MICRO_BATCH
from ebbwatch.streaming.runner import StreamingTable, start
from ebbwatch.streaming.runs import SortedRunStore, apply_pushdown_filter

ENGAGEMENT_SCHEMA = (
    "obs_end timestamp_ntz, user_id {id_type}, total_sessions bigint, sessions_3d bigint, "
    "sessions_7d bigint, short_term_drop double, total_length double, count_thumbs_down bigint, "
    "count_downgrade bigint, window_id bigint"
)
RISK_SCHEMA = (
    "user_id {id_type}, observed_events bigint, has_activity int, risk_score double, target int, "
    f"{MICRO_BATCH} bigint"
)
PARTIAL_AGG_KEYS = ["user_id", "day", "session_id", "song"]


def _schema(template: str, log: DataFrame) -> StructType:
    id_type = log.schema["user_id"].dataType.simpleString()
    return StructType.fromDDL(template.format(id_type=id_type))


def _compute_partial_aggregates(
    events: DataFrame, grid: WindowGrid, pages: Pages
) -> DataFrame:
    """Reduce events to the required state: session sums and distinct songs per user and day."""
    daily_events = grid.observed_days(events)
    sessions = aggregate_daily_metrics(
        daily_events, ["user_id", "day", "session_id"], pages
    )
    songs = (
        daily_events.select("user_id", "day", "song")
        .filter(col("song").isNotNull())
        .distinct()
    )
    return union_by_name([sessions, songs])


def _create_partial_aggregate_store(
    batch_aggs: DataFrame, out_dir: str, sort_columns: list[str]
) -> SortedRunStore:
    def merge(partial_aggs: DataFrame) -> DataFrame:
        return merge_daily_metrics(partial_aggs, PARTIAL_AGG_KEYS)

    return SortedRunStore(
        batch_aggs.sparkSession,
        f"{out_dir}/digests",
        batch_aggs.schema,
        sort_columns,
        merge,
    )


def _compute_features(partial_aggs: DataFrame, grid: WindowGrid) -> DataFrame:
    sessions = partial_aggs.filter(col("events").isNotNull()).drop("session_id", "song")
    return features_from_daily_metrics(
        merge_daily_metrics(sessions, ["user_id", "day"]), partial_aggs, grid
    )


def _union_with_history(
    new_aggs: DataFrame, history: DataFrame, users: DataFrame
) -> DataFrame:
    """Union a micro-batch's partial aggregates with the ``history`` rows for ``users``."""
    candidates = apply_pushdown_filter(history, users, "user_id")
    return union_by_name(
        [
            new_aggs,
            join_lookup(candidates, users, ["user_id"], "left_semi", PARTIAL_AGG_KEYS),
        ]
    )


def _get_latest_scores(scores: DataFrame) -> DataFrame:
    latest_row = max_by(struct(*scores.columns), MICRO_BATCH).alias("newest")
    return scores.groupBy("user_id").agg(latest_row).select("newest.*")


def _create_risk_store(
    spark: SparkSession, out_dir: str, schema: StructType
) -> SortedRunStore:
    return SortedRunStore(
        spark, f"{out_dir}/risk", schema, ["user_id"], _get_latest_scores
    )


def read_current_risk(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the latest row for each user from the output directory of ``track_risk``."""
    return _create_risk_store(
        spark, out_dir, read_parquet(spark, f"{out_dir}/risk/tier-*").schema
    ).read()


def track_engagement(
    log: DataFrame,
    out_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    poll_seconds: int | None = None,
) -> StreamingTable:
    """Upsert the user windows affected by each micro-batch into ``engagement``.

    Windows end a whole number of strides before or after the scoring time.
    """
    grid = WindowGrid.rolling(settings.as_of, settings.windows)
    keys = list(WINDOW_KEYS)
    schema = _schema(ENGAGEMENT_SCHEMA, log)
    table = KeyedTable(
        log.sparkSession, f"{out_dir}/engagement", schema, "window_id", keys
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        batch_aggs = _compute_partial_aggregates(
            without_songs(batch), grid, settings.pages
        )
        agg_store = _create_partial_aggregate_store(
            batch_aggs, out_dir, ["day", "user_id"]
        )
        new_aggs = agg_store.append(batch_aggs, batch_id)
        if batch_id == 0:
            features = _compute_features(new_aggs, grid)
        else:
            changed_keys = materialize(
                grid.per_observing_window(new_aggs).select(keys).distinct()
            )
            days = grid.days_observed_by(
                map(int, get_partition_values(changed_keys, "window_id"))
            )
            history = agg_store.before(batch_id).filter(col("day").isin(days))
            combined_aggs = _union_with_history(
                new_aggs, history, distinct_users(changed_keys)
            )
            features = _compute_features(combined_aggs, grid).join(
                changed_keys, keys, "left_semi"
            )
        table.upsert(
            features.withColumn("obs_end", grid.obs_end()).select(schema.names)
        )

    events = filter_identified_events(log).drop(
        "artist", "song", "item_in_session", "gender"
    )
    definition = {"stream": "engagement", "window grid": grid, "pages": settings.pages}
    definition |= get_read_settings(log)
    return StreamingTable(
        start(events, apply_batch, out_dir, definition, poll_seconds), table
    )


def track_risk(
    log: DataFrame,
    model_dir: str,
    out_dir: str,
    as_of: datetime = DEFAULT_SETTINGS.as_of,
    poll_seconds: int | None = None,
) -> StreamingTable:
    """Rescore each micro-batch's users with a saved ensemble and upsert them into ``risk``.

    Scores use a fixed ``as_of`` time, so they change when events in its observation window arrive.
    A micro-batch reads and writes only its own users' rows, apart from occasional compaction.
    Use ``read_current_risk`` to read the table.
    """
    ensemble = Ensemble.load(log.sparkSession, model_dir)
    grid = WindowGrid.ending_at(as_of, ensemble.windows)
    table = _create_risk_store(log.sparkSession, out_dir, _schema(RISK_SCHEMA, log))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        users = distinct_users(batch)
        batch_aggs = _compute_partial_aggregates(batch, grid, ensemble.pages)
        agg_store = _create_partial_aggregate_store(batch_aggs, out_dir, ["user_id"])
        combined_aggs = new_aggs = agg_store.append(batch_aggs, batch_id)
        if batch_id > 0:
            combined_aggs = materialize(
                _union_with_history(new_aggs, agg_store.before(batch_id), users)
            )
        predictions = ensemble.decide(
            fill_missing_users(users, _compute_features(combined_aggs, grid))
        )
        table.append(
            predictions.withColumn(MICRO_BATCH, lit(batch_id).cast("bigint")), batch_id
        )

    events = filter_identified_events(log).drop("artist", "item_in_session", "gender")
    member_uids = [member.uid for member in ensemble.members.values()]
    definition = {
        "stream": "risk",
        "window grid": grid,
        "model": member_uids,
        **get_read_settings(log),
    }
    return StreamingTable(
        start(events, apply_batch, out_dir, definition, poll_seconds), table
    )
