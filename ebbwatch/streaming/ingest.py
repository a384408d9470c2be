"""Streaming ingestion of event feeds into a typed, append-only event table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ebbwatch.operators.events import with_event_date
from ebbwatch.sources.feed import get_accepted_rows, get_rejected_rows
from ebbwatch.sources.scratch import materialize
from ebbwatch.sources.tables import get_partition_values
from ebbwatch.streaming.journal import MICRO_BATCH, MicroBatchTable
from ebbwatch.streaming.runner import StreamingTable, start

# An event resent with a different ``batch_no`` is a new version; with the same one it is a retry.
VERSION_KEYS = ["event_id", "batch_no"]


def ingest_feed(
    validated_df: DataFrame, out_dir: str, poll_seconds: int | None = None
) -> StreamingTable:
    """Append each valid event version to ``events`` once, and write bad rows to ``quarantine``.

    A retry has the same timestamp as the original event, so however late it arrives, deduplication
    only needs to check the existing keys in its date partition.
    """
    events_table = MicroBatchTable.like(
        with_event_date(get_accepted_rows(validated_df)),
        f"{out_dir}/events",
        "event_date",
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_path = f"{out_dir}/quarantine/{MICRO_BATCH}={batch_id}"
        get_rejected_rows(batch_df).write.parquet(quarantine_path, mode="overwrite")
        new_df = with_event_date(get_accepted_rows(batch_df)).distinct()
        if batch_id > 0:
            new_df = materialize(new_df)
            existing_df = events_table.before(
                batch_id, get_partition_values(new_df, events_table.partition)
            )
            new_df = new_df.join(existing_df, VERSION_KEYS, "left_anti")
        events_table.append(new_df, batch_id)

    stream_config = {"stream": "feed"}
    return StreamingTable(
        start(validated_df, apply_batch, out_dir, stream_config, poll_seconds),
        events_table,
    )
