"""Feed ingestion: parse batches, quarantine invalid rows and upsert into the stored event log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, max_by, struct

from ebbwatch.functions.aggregates import fingerprint
from ebbwatch.operators.events import with_event_date
from ebbwatch.operators.reshape import union_by_name
from ebbwatch.settings import DEFAULT_SETTINGS
from ebbwatch.sources import files
from ebbwatch.sources.feed import (
    get_accepted_rows,
    read_feed,
    get_rejected_rows,
    drop_raw_timestamps,
)
from ebbwatch.sources.logs import read_log
from ebbwatch.sources.scratch import materialize, temporary_tables
from ebbwatch.sources.tables import KeyedTable, PartitionedTable, materialize_table

logger = logging.getLogger(__name__)

DELIVERIES_PER_BATCH = 1_000


def normalize_feed(spark: SparkSession, feed_path: str, out_dir: str) -> DataFrame:
    """Split a feed into a typed, date-partitioned ``events`` table and a ``quarantine`` table.

    A rerun overwrites both. Returns every row with its status, read back from the two tables.
    """
    feed = read_feed(spark, feed_path)
    accepted = with_event_date(get_accepted_rows(feed))
    events_table = PartitionedTable(
        spark, f"{out_dir}/events", accepted.schema, "event_date"
    )
    events_table.overwrite(accepted)
    quarantine = materialize_table(get_rejected_rows(feed), out_dir, "quarantine")
    stored = events_table.read().drop("event_date").withColumn("status", lit("ok"))
    return union_by_name([stored, drop_raw_timestamps(quarantine)])


def merge_feed_into_log(
    spark: SparkSession,
    log_path: str,
    feed_path: str,
    out_dir: str,
    epoch_unit: str = DEFAULT_SETTINGS.epoch_unit,
    deliveries_at_once: int = DELIVERIES_PER_BATCH,
) -> DataFrame:
    """Upsert a feed's new, late and corrected events into a stored copy of the log.

    The latest delivery of an event takes precedence, so the merge is idempotent and independent
    of how deliveries are ordered or batched. An interrupted run can safely be restarted.
    """
    feed = read_feed(spark, feed_path)
    log = get_or_create_log_table(spark, log_path, out_dir, epoch_unit)
    apply_deliveries(log, feed, out_dir, deliveries_at_once)
    return log.read().drop(log.partition)


def get_or_create_log_table(
    spark: SparkSession, log_path: str, out_dir: str, epoch_unit: str
) -> KeyedTable:
    """Return the date-partitioned ``events`` table, loading it from the log on the first run."""
    source = read_log(spark, log_path, epoch_unit).withColumn(
        "batch_no", lit(None).cast("int")
    )
    events = with_event_date(source)
    log = KeyedTable(
        spark,
        f"{out_dir}/events",
        events.schema,
        "event_date",
        ["event_id"],
        movable=True,
    )
    if not log.is_loaded():
        log.overwrite(events)
    log.recover()
    return log


@temporary_tables()
def apply_deliveries(
    log: KeyedTable,
    judged: DataFrame,
    out_dir: str,
    at_once: int = DELIVERIES_PER_BATCH,
) -> None:
    """Upsert deliveries whose row count and fingerprint are not recorded in the ``applied`` table.

    A delivery is therefore reprocessed when more of its rows or a corrected copy arrive. Malformed
    rows are appended to ``quarantine`` unless they are already present.
    """
    spark = log.spark
    applied_path = f"{out_dir}/applied"
    batch_no = col("batch_no")
    quarantine = PartitionedTable(
        spark, f"{out_dir}/quarantine", judged.schema, "batch_no"
    )
    pending = judged.groupBy(batch_no).agg(
        count("*").alias("rows"), fingerprint(*judged.columns).alias("fingerprint")
    )
    if files.exists(spark, applied_path):
        applied = spark.read.schema(pending.schema).parquet(applied_path)
        pending = pending.join(applied, pending.columns, "left_anti")
    pending = materialize(pending)

    while batch_ids := [
        row.batch_no for row in pending.orderBy(batch_no).take(at_once)
    ]:
        batch_rows = judged.filter(batch_no.isin(batch_ids))
        quarantine.extend(
            get_rejected_rows(batch_rows).exceptAll(quarantine.read(batch_ids))
        )
        log.upsert(
            with_event_date(_get_latest_versions(get_accepted_rows(batch_rows))),
            _drop_stale_changes,
        )
        pending.filter(batch_no.isin(batch_ids)).write.parquet(
            applied_path, mode="append"
        )
        logger.info(
            "applied %d deliveries, up to number %d", len(batch_ids), batch_ids[-1]
        )
        pending = pending.filter(batch_no > batch_ids[-1])


def _get_latest_versions(events: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id``, keeping the row from the latest delivery.

    Duplicates within a delivery are identical, so no tie-breaker is needed.
    """
    latest = max_by(struct(*events.columns), "batch_no")
    return events.groupBy("event_id").agg(latest.alias("version")).select("version.*")


def _drop_stale_changes(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Drop changes older than the stored version.

    Keeps the stored ``item_in_session`` if the feed does not have that column.
    """
    existing = stored.select(
        "event_id",
        col("batch_no").alias("stored_batch_no"),
        col("item_in_session").alias("stored_item"),
    )
    item_col = (
        "item_in_session" if "item_in_session" in changes.columns else "stored_item"
    )
    stored_batch_no = col("stored_batch_no")
    return (
        changes.join(existing, "event_id", "left")
        .filter(stored_batch_no.isNull() | (stored_batch_no <= col("batch_no")))
        .withColumn("item_in_session", col(item_col))
        .select(stored.columns)
    )
