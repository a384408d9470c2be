"""A table with exactly-once appends for streaming micro-batches."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructField, StructType

from ebbwatch.sources.tables import PartitionedTable

MICRO_BATCH = "micro_batch"


class MicroBatchTable(PartitionedTable):
    """A table subpartitioned by micro-batch ID, so a replayed batch overwrites its own output."""

    @classmethod
    def like(cls, df: DataFrame, path: str, partition: str) -> MicroBatchTable:
        """Return the table at ``path`` with the schema of ``df`` plus a micro-batch ID column."""
        schema = StructType([*df.schema, StructField(MICRO_BATCH, LongType())])
        return cls(df.sparkSession, path, schema, partition)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's rows idempotently."""
        batch_df = df.withColumn(MICRO_BATCH, lit(batch_id).cast("bigint"))
        self.replace_partitions(batch_df, MICRO_BATCH)

    def before(self, batch_id: int, partitions: Iterable[object]) -> DataFrame:
        """Read the rows written to ``partitions`` by micro-batches before ``batch_id``."""
        return (
            self.read(partitions).filter(col(MICRO_BATCH) < batch_id).drop(MICRO_BATCH)
        )
