"""The listening sessions table, updated incrementally from an event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ebbwatch.functions.pages import PAGES, Pages
from ebbwatch.functions.times import date_of
from ebbwatch.operators.sessions import SESSION_KEYS, merge_sessions, session_rollup
from ebbwatch.sources.logs import get_read_settings
from ebbwatch.sources.tables import KeyedTable
from ebbwatch.streaming.journal import MICRO_BATCH
from ebbwatch.streaming.runner import StreamingTable, start


def _to_storage_schema(sessions_df: DataFrame, batch_id: int) -> DataFrame:
    return sessions_df.drop("avg_item").withColumns(
        {
            MICRO_BATCH: lit(batch_id).cast("bigint"),
            "start_date": date_of("session_start"),
        }
    )


def track_sessions(
    log: DataFrame, out_dir: str, pages: Pages = PAGES, poll_seconds: int | None = None
) -> StreamingTable:
    """Upsert the sessions affected by each micro-batch into ``sessions``.

    The stored session rows are the only state: each micro-batch's partial aggregates are merged
    into them. Each row records the last micro-batch applied, so replays are not double-counted. A
    late event can move a session to an earlier date partition.
    """
    key_cols = list(SESSION_KEYS)
    events_df = log.select(*key_cols, "ts", "page", "item_in_session")
    schema = _to_storage_schema(session_rollup(events_df, pages), 0).schema
    table = KeyedTable(
        log.sparkSession,
        f"{out_dir}/sessions",
        schema,
        "start_date",
        key_cols,
        movable=True,
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        def merge_with_existing(
            partials_df: DataFrame, existing_df: DataFrame
        ) -> DataFrame:
            new_df = partials_df.join(
                existing_df.filter(col(MICRO_BATCH) == batch_id), key_cols, "left_anti"
            )
            matched_df = existing_df.join(new_df, key_cols, "left_semi")
            return _to_storage_schema(
                merge_sessions(new_df.unionByName(matched_df)), batch_id
            )

        table.upsert(
            _to_storage_schema(session_rollup(batch_df, pages), batch_id),
            merge_with_existing,
        )

    stream_config = {"stream": "sessions", "pages": pages, **get_read_settings(log)}
    return StreamingTable(
        start(events_df, apply_batch, out_dir, stream_config, poll_seconds), table
    )
