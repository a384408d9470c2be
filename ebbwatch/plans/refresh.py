"""Incremental refresh of the training table from the stored event log."""

from __future__ import annotations

import logging
from collections import Counter
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbwatch.functions.aggregates import fingerprint
from ebbwatch.functions.times import elapsed_days
from ebbwatch.operators.window_features import training_set
from ebbwatch.operators.windows import WindowGrid
from ebbwatch.plans.feeds import apply_deliveries, get_or_create_log_table
from ebbwatch.settings import DEFAULT_SETTINGS, Settings
from ebbwatch.sources import files
from ebbwatch.sources.feed import read_feed
from ebbwatch.sources.logs import LOG_SCHEMA
from ebbwatch.sources.scratch import materialize, temporary_tables
from ebbwatch.sources.tables import KeyedTable, PartitionedTable

logger = logging.getLogger(__name__)


def refresh_training_set(
    spark: SparkSession,
    log_path: str,
    feed_path: str,
    out_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Merge a feed into the stored log, and rebuild the training windows whose events changed.

    The first run starts by writing the log to ``events`` and its examples to ``training_set``,
    partitioned by window. Stale windows are detected from the stored log rather than the feed, so
    the result is unaffected by delivery order or interrupted runs.
    """
    feed = read_feed(spark, feed_path)
    path = f"{out_dir}/training_set"
    log = get_or_create_log_table(spark, log_path, out_dir, settings.epoch_unit)
    if not files.exists(spark, path):
        _rebuild_changed_windows(log, path, settings)
    apply_deliveries(log, feed, out_dir)
    return _rebuild_changed_windows(log, path, settings).read()


@temporary_tables()
def _rebuild_changed_windows(
    log: KeyedTable, path: str, settings: Settings
) -> PartitionedTable:
    """Rebuild each window whose input fingerprint has changed since it was last built."""
    spark = log.spark
    events = log.read()
    state_path = f"{path}/_built_from.json"
    grid = WindowGrid.over(events, settings.windows)
    config_signature = repr((grid.origin, grid.spec, settings.pages))
    state = files.read_json(spark, state_path) or {}
    if state.get("meaning") != config_signature:
        existing_ids = (
            name.partition("=")[2] for name in files.names(spark, f"{path}/window_id=*")
        )
        state = {
            "meaning": config_signature,
            "dates": {},
            "windows": dict.fromkeys(existing_ids, "unknown"),
        }

    state["dates"] = _day_fingerprints(log, grid, state["dates"])
    previous = state["windows"]
    current = _window_fingerprints(grid, state["dates"])
    stale = [
        window
        for window in previous | current
        if previous.get(window) != current.get(window)
    ]
    examples = _build_window_examples(
        events, grid, [int(w) for w in stale if w in current], settings
    )
    table = PartitionedTable(spark, path, examples.schema, "window_id")
    if stale:
        files.write_json(
            spark,
            state_path,
            state | {"windows": previous | dict.fromkeys(stale, "unknown")},
        )
        table.set_partitions(materialize(examples), stale)
    files.write_json(spark, state_path, state | {"windows": current})
    logger.info("rebuilt %d windows; the log has %d", len(stale), grid.count)
    return table


def _day_fingerprints(log: KeyedTable, grid: WindowGrid, cached: dict) -> dict:
    """Return each date partition's version and the fingerprints of its rows per grid day.

    Only partitions that are new or whose version differs from ``cached`` are read.
    """
    versions = log.versions()
    date_states = {
        date: {"version": version, "days": {}} for date, version in versions.items()
    }
    unchanged = {
        date: entry
        for date, entry in cached.items()
        if entry["version"] == versions.get(date)
    }
    grouped = log.read(date_states.keys() - unchanged).groupBy(
        col(log.partition).cast("string"), elapsed_days(grid.origin, "ts")
    )
    for date, day, checksum in grouped.agg(fingerprint(*LOG_SCHEMA.names)).collect():
        date_states[date]["days"][str(day)] = int(checksum)
    return date_states | unchanged


def _window_fingerprints(grid: WindowGrid, date_states: dict) -> dict[str, int]:
    by_day: Counter[str] = Counter()
    for entry in date_states.values():
        by_day.update(entry["days"])
    days = range(grid.spec.total_days)
    stride = grid.spec.stride_days
    return {
        str(w): sum(by_day[str(w * stride + day)] for day in days)
        for w in range(grid.count)
    }


def _build_window_examples(
    events: DataFrame, grid: WindowGrid, window_ids: list[int], settings: Settings
) -> DataFrame:
    """Build training rows for the given windows, pruning partitions outside their date range."""
    first_id = min(window_ids, default=0)
    last_id = max(window_ids, default=-1)
    start = grid.origin + timedelta(days=first_id * grid.spec.stride_days)
    end = grid.origin + timedelta(
        days=last_id * grid.spec.stride_days + grid.spec.total_days
    )
    events_in_range = events.filter(col("event_date").between(start.date(), end.date()))
    subgrid = replace(grid, origin=start, count=last_id - first_id + 1)
    examples = training_set(events_in_range, subgrid, settings.pages)
    renumbered = examples.withColumn("window_id", col("window_id") + first_id)
    return renumbered.filter(col("window_id").isin(window_ids))
