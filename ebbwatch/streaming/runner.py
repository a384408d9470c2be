"""Start streaming queries whose micro-batches update a stored table."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, is_dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ebbwatch.errors import SettingsError
from ebbwatch.sources import files
from ebbwatch.sources.scratch import temporary_tables
from ebbwatch.sources.tables import PartitionedTable
from ebbwatch.streaming.runs import SortedRunStore


@dataclass(frozen=True)
class StreamingTable:
    """A started streaming query and the table it updates."""

    query: StreamingQuery
    table: PartitionedTable | SortedRunStore

    def wait(self) -> None:
        """Block until the query terminates, and raise its exception if it failed."""
        self.query.awaitTermination()

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.wait()
        return self.table.read()


def start(
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    out_dir: str,
    stream_config: Mapping[str, object],
    poll_seconds: int | None,
) -> StreamingQuery:
    """Start a query that processes the available data and stops, or polls every ``poll_seconds``.

    The checkpoint is stored in ``out_dir`` next to the tables, which are only valid together with
    it. ``stream_config`` holds the settings that determine how stored rows are computed. Restarting
    with different settings raises a ``SettingsError``, since it would mix incompatible rows.
    """
    spark = stream_df.sparkSession
    config_path = f"{out_dir}/definition.json"
    current_config = json.loads(json.dumps(stream_config, default=_serialize_setting))
    saved_config = files.read_json(spark, config_path)
    if saved_config is None:
        files.write_json(spark, config_path, current_config)
    elif changed_settings := [
        name
        for name, value in current_config.items()
        if saved_config.get(name) != value
    ]:
        raise SettingsError(
            f"{out_dir} was started with another {', '.join(changed_settings)}"
        )

    apply_with_cleanup = temporary_tables()(apply_batch)
    if poll_seconds is None:
        writer = stream_df.writeStream.trigger(availableNow=True)
    else:
        writer = stream_df.writeStream.trigger(processingTime=f"{poll_seconds} seconds")
    return writer.foreachBatch(apply_with_cleanup).start(
        checkpointLocation=f"{out_dir}/progress"
    )


def _serialize_setting(setting: object) -> object:
    return asdict(setting) if is_dataclass(setting) else str(setting)
