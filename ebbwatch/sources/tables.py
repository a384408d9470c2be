"""Partitioned Parquet tables that support overwrite, append and upsert.

Tables are plain Hive-style Parquet, so any engine can read them. Each assumes a single writer.
"""

from __future__ import annotations

import operator
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, spark_partition_id
from pyspark.sql.types import StructType

from ebbwatch.errors import SettingsError
from ebbwatch.sources import files
from ebbwatch.sources.frames import create_local_dataframe
from ebbwatch.sources.scratch import materialize

# Maximum number of matched keys that an upsert broadcasts in a single join.
KEYS_AT_ONCE = 1_000_000
# Writers sort rows by partition, and rows take about ten times their on-disk size in memory.
SORTED_SPLIT_BYTES = 32 << 20
# Rebalance by partition before writing if the average file would have fewer rows than this.
MIN_FILE_ROWS = 5_000


def overwrite_output(rows: DataFrame, path: str, partition: str | None = None) -> None:
    """Overwrite ``path`` with ``rows``, without repartitioning them."""
    if files.is_read_from(rows, path):
        raise SettingsError(
            f"{path} is both an input and an output; choose another output folder"
        )
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=partition)


def materialize_table(rows: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write the unpartitioned table ``name`` under ``out_dir`` and read it back."""
    path = f"{out_dir}/{name}"
    overwrite_output(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def get_partition_values(rows: DataFrame, partition: str) -> list[str]:
    """Return the distinct partition values (dates or buckets), formatted as in directory names."""
    values_df = rows.select(partition).distinct().select(col(partition).cast("string"))
    return sorted(value for (value,) in values_df.collect())


@contextmanager
def _limit_split_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size so that each task can sort without spilling."""
    conf_key = "spark.sql.files.maxPartitionBytes"
    original_value = spark.conf.get(conf_key)
    original_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    spark.conf.set(conf_key, min(original_bytes, SORTED_SPLIT_BYTES))
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned by a date or integer column."""

    spark: SparkSession
    path: str
    schema: StructType
    partition: str

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        if partitions is None:
            return self._read_matching(self.path)
        glob_values = ",".join(map(str, partitions))
        return self._read_matching(self._folder(f"{{{glob_values}}}"))

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the table. ``rows`` is read twice, and shuffled only to avoid small files."""
        with _limit_split_size(rows.sparkSession):
            output_df = self._balanced(rows) if self._is_scattered(rows) else rows
            overwrite_output(
                output_df.select(self.schema.names), self.path, self.partition
            )

    def extend(self, rows: DataFrame) -> None:
        """Append rows to the table."""
        self._balanced(rows).write.parquet(
            self.path, mode="append", partitionBy=self.partition
        )

    def replace_partitions(self, rows: DataFrame, *subpartition_cols: str) -> None:
        """Dynamically overwrite the partitions, or only the subpartitions, present in ``rows``."""
        writer = self._balanced(rows).write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            self.path,
            mode="overwrite",
            partitionBy=[self.partition, *subpartition_cols],
        )

    def set_partitions(self, rows: DataFrame, partitions: Iterable[object]) -> None:
        """Overwrite ``partitions`` with ``rows`` (read twice), truncating any that get no rows."""
        self.replace_partitions(rows)
        empty_df = self.read([]).drop(self.partition)
        for value in set(map(str, partitions)) - set(
            get_partition_values(rows, self.partition)
        ):
            empty_df.write.parquet(self._folder(value), mode="overwrite")

    def _folder(self, value: object) -> str:
        return f"{self.path}/{self.partition}={value}"

    def _read_matching(self, pattern: str) -> DataFrame:
        if not files.glob_exists(self.spark, pattern):
            return create_local_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(pattern).select(self.schema.names)

    def _is_scattered(self, rows: DataFrame) -> bool:
        """Return whether writing ``rows`` without a shuffle would produce many small files."""
        task_partitions_df = rows.select(
            spark_partition_id().alias("_task"), self.partition
        )
        row_counts_df = task_partitions_df.groupBy(task_partitions_df.columns).count()
        return (row_counts_df.agg(avg("count")).first()[0] or 0) < MIN_FILE_ROWS

    def _balanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance so each small partition is one file and large ones are split across tasks."""
        return rows.select(self.schema.names).hint("rebalance", self.partition)


@dataclass(frozen=True)
class KeyedTable(PartitionedTable):
    """A table with one row per key, updated by rewriting only the affected partitions.

    Partition overwrites are not atomic, so both the unchanged rows and the changes are first staged
    under ``_pending``. The partitions are then overwritten with the changes, and the staged files
    of unchanged rows are moved in. If the job fails partway, the next upsert completes this commit
    first. Set ``movable`` if an update may move a key to a different partition.
    """

    key: Sequence[str]
    movable: bool = False

    def is_loaded(self) -> bool:
        """Return whether the initial load has completed."""
        return files.exists(self.spark, self._state_path)

    def overwrite(self, rows: DataFrame) -> None:
        super().overwrite(rows)
        self._note(pending=[])

    def upsert(
        self,
        changes: DataFrame,
        resolve: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    ) -> None:
        """Insert or replace rows by key. ``changes`` must have at most one row per key.

        ``resolve(changes, existing_df)`` may drop changes or merge them with the existing rows that
        match their keys. Each resolved row must keep its key and stay in the partition of either
        the change or the existing row.
        """
        if not self.is_loaded():
            self.replace_partitions(changes)
            self._note(pending=[])
            return
        self.recover()
        changes = materialize(changes)
        incoming_stats = self._describe(changes)
        if not incoming_stats:
            return
        table_stats = self._partitions() if self.movable else {}
        candidate_partitions = (
            _find_overlapping_partitions(
                table_stats, _merge_key_ranges(incoming_stats.values())
            )
            if self.movable
            else incoming_stats
        )
        matched_keys_df, match_counts = self._stored_keys(changes, candidate_partitions)
        key_cols = list(self.key)
        affected_partitions = sorted({*incoming_stats, *match_counts})
        if resolve:
            can_broadcast = sum(match_counts.values()) <= KEYS_AT_ONCE
            existing_df = self.read(match_counts).join(
                broadcast(matched_keys_df) if can_broadcast else matched_keys_df,
                key_cols,
                "semi",
            )
            changes = resolve(changes, existing_df)

        flagged_df = changes.select(*self.schema.names, lit(1).alias("changed"))
        writer = flagged_df.write.option("partitionOverwriteMode", "static")
        writer.parquet(self._pending, mode="overwrite", partitionBy="changed")
        if resolve:
            matched_keys_df = materialize(
                matched_keys_df.join(self._staged(1).read(), key_cols, "left_semi")
            )
        self._stage_unchanged(
            matched_keys_df,
            {value: match_counts.get(value, 0) for value in affected_partitions},
        )
        for value in affected_partitions if self.movable else ():
            table_stats[value] = _merge_key_ranges(
                stats[value]
                for stats in (table_stats, incoming_stats)
                if value in stats
            )
        self._note(affected_partitions, table_stats)
        self.recover()

    def recover(self) -> None:
        """Commit any pending partitions. This is idempotent."""
        state = self._state()
        if not state.get("pending"):
            return
        unchanged_table = self._staged(0)
        changed_table = self._staged(1)
        marker_path = f"{self._pending}/_overwritten.json"
        if not files.exists(self.spark, marker_path):
            self.set_partitions(changed_table.read(), state["pending"])
            files.write_json(self.spark, marker_path, True)
        for value in state["pending"]:
            files.move_parquet_files(
                self.spark, unchanged_table._folder(value), self._folder(value)
            )
        self._note([], state["partitions"])

    def versions(self) -> dict[str, str]:
        """Return a version ID per partition of a ``movable`` table. Every rewrite changes it."""
        return {value: stats["version"] for value, stats in self._partitions().items()}

    @property
    def _pending(self) -> str:
        return f"{self.path}/_pending/rows"

    @property
    def _state_path(self) -> str:
        return f"{self.path}/_state.json"

    def _staged(self, changed: int) -> PartitionedTable:
        return PartitionedTable(
            self.spark,
            f"{self._pending}/changed={changed}",
            self.schema,
            self.partition,
        )

    def _state(self) -> dict:
        return files.read_json(self.spark, self._state_path) or {}

    def _note(
        self, pending: list[str], partitions: dict[str, dict] | None = None
    ) -> None:
        state = {"pending": pending, "partitions": partitions}
        files.write_json(self.spark, self._state_path, state)

    def _partitions(self) -> dict[str, dict]:
        """Return ``_describe`` stats for the table, scanning only if the state file has none."""
        state = self._state()
        if not state.get("partitions"):
            state["partitions"] = self._describe(self.read())
            self._note(state.get("pending", []), state["partitions"])
        return state["partitions"]

    def _describe(self, rows: DataFrame) -> dict[str, dict]:
        """Return per-partition stats: a new ``version`` and the min and max of each key column."""
        min_max_exprs = [agg_fn(key) for key in self.key for agg_fn in (F.min, F.max)]
        stats_rows = (
            rows.groupBy(col(self.partition).cast("string"))
            .agg(*min_max_exprs)
            .collect()
        )
        return {
            value: {
                "version": uuid.uuid4().hex,
                "low": bounds[::2],
                "high": bounds[1::2],
            }
            for value, *bounds in stats_rows
        }

    def _stored_keys(
        self, changes: DataFrame, partitions: Iterable[str]
    ) -> tuple[DataFrame, dict[str, int]]:
        """Return the keys in ``partitions`` that match ``changes``, and counts per partition."""
        keys_df = self.read(partitions).select(
            *dict.fromkeys([*self.key, self.partition])
        )
        matched_keys_df = materialize(
            keys_df.join(changes, list(self.key), "left_semi")
        )
        return matched_keys_df, dict(
            matched_keys_df.groupBy(col(self.partition).cast("string"))
            .count()
            .collect()
        )

    def _stage_unchanged(
        self, replaced_keys_df: DataFrame, key_counts: Mapping[str, int]
    ) -> None:
        """Stage each partition's unchanged rows. ``key_counts`` bounds its replaced key count.

        The keys are broadcast to avoid shuffling rows that are already partitioned. A partition is
        shuffled only if its own key count exceeds the broadcast limit.
        """
        key_cols = list(self.key)
        staging_dir = self._staged(0).path
        for values, count in _batch_by_count(key_counts, KEYS_AT_ONCE):
            batch_keys_df = replaced_keys_df.filter(
                col(self.partition).cast("string").isin(values)
            ).select(key_cols)
            if count <= KEYS_AT_ONCE:
                unchanged_df = self.read(values).join(
                    broadcast(batch_keys_df), key_cols, "left_anti"
                )
            else:
                unchanged_df = self._balanced(
                    self.read(values).join(batch_keys_df, key_cols, "left_anti")
                )
            with _limit_split_size(self.spark):
                unchanged_df.write.parquet(
                    staging_dir, mode="append", partitionBy=self.partition
                )


def _batch_by_count(
    counts: Mapping[str, int], limit: int
) -> Iterator[tuple[list[str], int]]:
    """Yield batches of consecutive names with totals. Only one-name batches exceed ``limit``."""
    names, total = [], 0
    for name, count in counts.items():
        if names and total + count > limit:
            yield names, total
            names, total = [], 0
        names.append(name)
        total += count
    yield names, total


def _find_overlapping_partitions(
    partition_stats: Mapping[str, dict], wanted: dict
) -> list[str]:
    """Return the partitions whose key ranges overlap the ``wanted`` ranges."""
    return [
        value
        for value, stats in partition_stats.items()
        if all(
            map(
                operator.le,
                stats["low"] + wanted["low"],
                wanted["high"] + stats["high"],
            )
        )
    ]


def _merge_key_ranges(partition_stats: Iterable[dict]) -> dict:
    """Return stats with a new version and key ranges that cover all the input ranges."""
    lows, highs = zip(*((stats["low"], stats["high"]) for stats in partition_stats))
    return {
        "version": uuid.uuid4().hex,
        "low": list(map(min, zip(*lows))),
        "high": list(map(max, zip(*highs))),
    }
