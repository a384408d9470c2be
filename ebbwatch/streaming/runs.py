"""LSM-style storage for micro-batch output: sorted Parquet runs with tiered compaction."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ebbwatch.sources import files
from ebbwatch.sources.frames import create_local_dataframe
from ebbwatch.sources.scratch import materialize

# Number of runs in one tier that are compacted into a single run of the next tier.
FAN_IN = 16
# Parquet skips pages using min/max statistics, so small pages make lookups cheap.
PAGE_ROWS = 256
# Spark pushes IN lists of up to ten values down to Parquet individually, longer ones as a range.
_VALUES_PER_LIST = 10
MAX_LOOKUP_VALUES = 1_000


@dataclass(frozen=True)
class SortedRunStore:
    """A store of runs sorted by ``order``, one per micro-batch, periodically compacted by ``merge``.

    The active runs after ``n`` micro-batches are determined by the base-``FAN_IN`` digits of ``n``,
    so both the run count and write amplification grow logarithmically with ``n``. A micro-batch
    only overwrites a run that is no longer active, which makes replays idempotent.
    """

    spark: SparkSession
    path: str
    schema: StructType
    order: Sequence[str]
    merge: Callable[[DataFrame], DataFrame]

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a micro-batch's rows, and return them materialized so they are cheap to reuse."""
        previous_runs = self._runs(batch_id)
        current_runs = self._runs(batch_id + 1)
        (target_run,), runs_to_compact = (
            current_runs - previous_runs,
            previous_runs - current_runs,
        )
        rows = run_df = rows.select(self.schema.names)
        if runs_to_compact:
            rows = materialize(rows)
            run_df = self.merge(rows.union(self._read(runs_to_compact))).select(
                self.schema.names
            )
        sorted_df = run_df.hint("rebalance", self.order[0]).sortWithinPartitions(
            *self.order
        )
        writer = sorted_df.write.option("parquet.page.row.count.limit", PAGE_ROWS)
        writer.option("parquet.page.size.row.check.min", PAGE_ROWS).parquet(
            target_run, "overwrite"
        )
        files.write_json(self.spark, self._note, batch_id + 1)
        return rows if runs_to_compact else self._read([target_run])

    def before(self, batch_id: int) -> DataFrame:
        """Read the partially merged rows written by micro-batches before ``batch_id``."""
        return self._read(self._runs(batch_id))

    def read(self) -> DataFrame:
        """Read and merge all active runs."""
        return self.merge(self.before(files.read_json(self.spark, self._note) or 0))

    @property
    def _note(self) -> str:
        return f"{self.path}/_micro_batches.json"

    def _runs(self, num_batches: int) -> set[str]:
        return {
            f"{self.path}/tier-{tier}-run-{run}"
            for tier in range(num_batches.bit_length())
            for run in range(num_batches // FAN_IN**tier % FAN_IN)
        }

    def _read(self, runs: Iterable[str]) -> DataFrame:
        if not runs:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*sorted(runs))


def apply_pushdown_filter(df: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """Filter to ``wanted``'s ``column`` values, if few enough, so the scan can skip Parquet pages.

    This only reduces I/O: non-matching rows may remain, so the caller must still join.
    """
    values = [
        row[0] for row in wanted.select(column).distinct().take(MAX_LOOKUP_VALUES + 1)
    ]
    return (
        df
        if len(values) > MAX_LOOKUP_VALUES
        else df.filter(_build_or_predicate(column, values))
    )


def _build_or_predicate(column: str, values: Sequence) -> Column:
    if len(values) <= _VALUES_PER_LIST:
        return col(column).isin(values)
    mid = len(values) // 2
    return _build_or_predicate(column, values[:mid]) | _build_or_predicate(
        column, values[mid:]
    )
