"""Maintenance jobs that write sorted copies and sketches of a log to speed up downstream jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators.events import with_time_rank, filter_time_range, with_event_date
from ebbwatch.operators.sketches import daily_sketches, distinct_estimates
from ebbwatch.sources.tables import PartitionedTable, overwrite_output


def write_time_ordered(log: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite ``ordered`` with the log, partitioned by date and sorted by time within each file.

    After ranking, each task holds a few contiguous time ranges, so the files can be written
    without a second shuffle. Returns the table as read back from storage.
    """
    ranked = with_time_rank(with_event_date(log))
    table = PartitionedTable(
        log.sparkSession, f"{out_dir}/ordered", ranked.schema, "event_date"
    )
    sorted_events = ranked.sortWithinPartitions(table.partition, "time_rank")
    overwrite_output(sorted_events, table.path, table.partition)
    return table.read()


def read_time_range(
    spark: SparkSession, path: str, start: datetime, end: datetime
) -> DataFrame:
    """Apply ``filter_time_range`` to a date-partitioned log, using partition pruning."""
    log = spark.read.parquet(path)
    return filter_time_range(
        log.filter(log.event_date.between(start.date(), end.date())), start, end
    )


def refresh_distinct_counts(log: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite ``sketches`` for the log's dates, then estimate distinct counts across all dates.

    Other partitions are preserved, so an incremental refresh only needs the latest complete days.
    """
    new_sketches = daily_sketches(with_event_date(log))
    table = PartitionedTable(
        log.sparkSession, f"{out_dir}/sketches", new_sketches.schema, "event_date"
    )
    table.replace_partitions(new_sketches)
    return distinct_estimates(table.read())
