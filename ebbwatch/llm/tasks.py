"""Helpers for running NumPy and Arrow code on DataFrame partitions in size-bounded chunks."""

from __future__ import annotations

import io
import math
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbwatch.sources import files
from ebbwatch.sources.scratch import materialize, new_scratch_path

# Intermediate arrays are tens of times larger than the input text, so chunks are kept small.
CHUNK_BYTES = 1 << 20
# Per-row overhead added to the text size, so that a chunk of empty texts is also bounded.
ROW_BYTES = 256
# Target partition size for narrow rows (a few numeric columns), to avoid tiny tasks and files.
NARROW_ROWS_PER_PARTITION = 500_000

Batches = Iterable[pa.RecordBatch]

_shipped_contexts: weakref.WeakSet = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to executors so they need not have it installed. Runs once per application."""
    package_dir = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    filesystem, zip_path = files.resolve_hadoop_path(
        spark, f"{new_scratch_path(spark, package_dir.name)}.zip"
    )
    stream = filesystem.create(zip_path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(filesystem.makeQualified(zip_path).toUri().toString())
    _shipped_contexts.add(spark.sparkContext)


def repartition_narrow(df: DataFrame, estimated_rows: int) -> DataFrame:
    """Repartition narrow rows round-robin, with the partition count based on ``estimated_rows``.

    This discards any partitioning by key, so a subsequent join shuffles both sides. Only then can
    Spark split a skewed key across multiple tasks.
    """
    return df.repartition(max(1, math.ceil(estimated_rows / NARROW_ROWS_PER_PARTITION)))


def materialize_narrow(df: DataFrame, estimated_rows: int) -> DataFrame:
    """Repartition and ``materialize``, to avoid one small file per upstream shuffle partition."""
    return materialize(repartition_narrow(df, estimated_rows))


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield column lists in ``schema`` order."""
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks with at most ``chunk_bytes`` of ``text``, or one oversized row."""
    return map_partitions(
        df, lambda batches: map(func, pieces(batches, chunk_bytes)), schema
    )


def map_text_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Like ``map_texts``, but each chunk holds whole groups, sorted by the integer column ``key``.

    Small groups are batched into a single call. The caller must bound the size of each group.
    """
    grouped_df = df.repartition(key).sortWithinPartitions(key)
    return map_partitions(
        grouped_df, lambda batches: map(func, _rebatch_by_group(batches, key)), schema
    )


def pieces(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks with at most ``chunk_bytes`` of ``text``; an oversized row is its own chunk."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        offsets = np.concatenate([[0], np.cumsum(sizes + ROW_BYTES)])
        start = 0
        while start < batch.num_rows:
            end = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + chunk_bytes, "right") - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def _rebatch_by_group(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input, buffering each chunk's last group until that group is complete."""
    buffered, buffered_key = [], None
    for chunk in pieces(batches):
        keys = chunk[key].to_numpy()
        last_group_start = np.searchsorted(keys, keys[-1])
        if last_group_start or (buffered and buffered_key != keys[0]):
            yield pa.concat_batches([*buffered, chunk.slice(0, last_group_start)])
            buffered = []
        buffered.append(chunk.slice(last_group_start))
        buffered_key = keys[-1]
    if buffered:
        yield pa.concat_batches(buffered)
