"""Write and read a tokenized corpus as Arrow stream files of fixed-length sequences.

The folder holds one ``.arrows`` file per ``doc_id`` range and a Parquet table, ``manifest``, with
one row per file. Within a file, documents are packed contiguously and only the last sequence is
padded. Each row of a record batch is one sequence:

    input_ids        fixed-size list of uint16, or of uint32 for a larger vocabulary
    attention_mask   fixed-size list of bool; false on padding
    doc_ids          list of int64: the documents that end in this sequence
    doc_ends         list of int32: the exclusive end offset of each of them in the sequence

Files are uncompressed and the manifest stores the byte offset of every batch, so a trainer can
memory-map a file for zero-copy random access to any sequence.
"""

from __future__ import annotations

import functools
import itertools
import re
import uuid
from collections.abc import Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring

from ebbwatch.errors import SettingsError
from ebbwatch.llm.arrays import binary_array
from ebbwatch.llm.tasks import Batches, map_partitions, pieces
from ebbwatch.llm.texts import doc_id, text_or_empty
from ebbwatch.llm.tokens import ENCODING_PIECE_BYTES, ID_TYPE, Encoder
from ebbwatch.operators.ranking import cumulative_frame
from ebbwatch.sources import files

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256

_MANIFEST_SCHEMA = (
    "shard int, file string, n_documents bigint, n_tokens bigint, n_sequences bigint, "
    "sequences_per_batch int, batch_offsets array<bigint>"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    sequence_length: int = SEQUENCE_LENGTH,
    sequences_per_batch: int = SEQUENCES_PER_BATCH,
) -> DataFrame:
    """Tokenize each text, write the ids in ascending ``doc_id`` order, and return the manifest.

    Null text is treated as empty and encodes to just the end id. Null document ids sort first, ties
    are ordered by text, duplicate rows are all written, and other columns are ignored. Empty input
    produces no token files.

    Each file is renamed into place only once complete and the manifest is committed last, so failed
    tasks and interrupted runs are safe to retry. Raises ``SettingsError`` if the folder already
    contains a complete corpus.
    """
    if encoder.end_id is None:
        raise SettingsError("token files need an encoder with an end_id")
    if sequence_length < 1 or sequences_per_batch < 1:
        raise SettingsError(
            "sequence_length and sequences_per_batch must be at least 1"
        )
    spark = docs.sparkSession
    if files.exists(spark, f"{folder}/manifest/_SUCCESS"):
        raise SettingsError(f"{folder} already holds a corpus")
    # Include a text prefix in the range key so a skewed id, such as null, can span partitions.
    sorted_df = (
        docs.select(doc_id(), text_or_empty())
        .repartitionByRange("doc_id", substring("text", 1, 32))
        .sortWithinPartitions("doc_id", "text")
    )
    write_partition = functools.partial(
        _write_shard,
        folder=_qualify_path(spark, folder),
        encoder=encoder,
        length=sequence_length,
        per_batch=sequences_per_batch,
    )
    map_partitions(sorted_df, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest", mode="append"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file, with corpus-wide ``first_token`` and ``first_sequence`` offsets."""
    cumulative_window = cumulative_frame(Window.orderBy("shard"))
    offset_columns = {
        f"first_{unit}": F.sum(f"n_{unit}s").over(cumulative_window) - col(f"n_{unit}s")
        for unit in ("token", "sequence")
    }
    return (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(f"{folder}/manifest")
        .withColumns(offset_columns)
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus. ``ids`` holds the token ids as
    little-endian 32-bit integers.
    """
    manifest = read_manifest(spark, folder).select("shard", "file", "first_token")
    return map_partitions(
        manifest.repartitionByRange(max(1, manifest.count()), "shard"),
        functools.partial(_read_shards, folder=_qualify_path(spark, folder)),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


class SequenceFile:
    """Random-access reader for the token file described by a manifest row. Does not need Spark."""

    def __init__(self, folder: str, entry: Mapping[str, Any]) -> None:
        self._entry = entry
        self._source = _open_input_file(folder, entry["file"])
        self._schema = pa.ipc.read_schema(self._source)

    def __len__(self) -> int:
        return self._entry["n_sequences"]

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        """Return a sequence's ids and attention mask, as memory-mapped views for a local file."""
        batch_idx, row = divmod(
            range(len(self))[index], self._entry["sequences_per_batch"]
        )
        self._source.seek(self._entry["batch_offsets"][batch_idx])
        batch = pa.ipc.read_record_batch(
            pa.ipc.read_message(self._source), self._schema
        )
        return batch["input_ids"][row].values, batch["attention_mask"][row].values


def _qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the folder as a fully qualified URI that resolves identically on every executor."""
    filesystem, path = files.resolve_hadoop_path(spark, folder)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", folder))


def _open_input_file(folder: str, filename: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(folder)
    if isinstance(filesystem, fs.LocalFileSystem):
        return pa.memory_map(f"{path}/{filename}")
    return filesystem.open_input_file(f"{path}/{filename}")


def _write_shard(
    batches: Batches, folder: str, encoder: Encoder, length: int, per_batch: int
) -> Iterator[list]:
    """Stream one partition to one file and yield its manifest row."""
    sequence_batches = _iter_sequence_batches(batches, encoder, length, per_batch)
    first_batch = next(sequence_batches, None)
    if first_batch is None:
        return
    shard = TaskContext.get().partitionId()
    filename = f"tokens-{shard:06d}.arrows"
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    temp_path = f"{path}/.{filename}.{uuid.uuid4().hex}"
    offsets, n_documents, n_tokens, n_sequences = (
        [first_batch.schema.serialize().size],
        0,
        0,
        0,
    )
    with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_stream(
        sink, first_batch.schema
    ) as writer:
        for batch in itertools.chain([first_batch], sequence_batches):
            writer.write_batch(batch)
            offsets.append(sink.tell())
            n_documents += len(batch["doc_ids"].values)
            n_tokens += batch["attention_mask"].values.true_count
            n_sequences += batch.num_rows
    filesystem.move(temp_path, f"{path}/{filename}")
    yield [
        [value]
        for value in (
            shard,
            filename,
            n_documents,
            n_tokens,
            n_sequences,
            per_batch,
            offsets[:-1],
        )
    ]


def _iter_sequence_batches(
    batches: Batches, encoder: Encoder, length: int, per_batch: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and pack the ids into record batches. Only the last may be partial."""
    token_dtype = np.uint16 if encoder.largest_id() < 1 << 16 else np.uint32
    token_ids = np.empty(0, token_dtype)
    doc_ends = np.empty(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    batch_tokens = length * per_batch
    for chunk in pieces(batches, ENCODING_PIECE_BYTES):
        encoded, bounds = encoder.encode(chunk["text"])
        doc_ends = np.append(doc_ends, len(token_ids) + bounds[1:])
        token_ids = np.append(token_ids, encoded.astype(token_dtype))
        doc_ids = pa.concat_arrays([doc_ids, chunk["doc_id"]])
        while len(token_ids) >= batch_tokens:
            n_complete = np.searchsorted(doc_ends, batch_tokens, "right")
            yield _build_sequence_batch(
                token_ids[:batch_tokens],
                doc_ends[:n_complete],
                doc_ids[:n_complete],
                length,
            )
            token_ids = token_ids[batch_tokens:]
            doc_ends = doc_ends[n_complete:] - batch_tokens
            doc_ids = doc_ids[n_complete:]
    if len(token_ids):
        yield _build_sequence_batch(token_ids, doc_ends, doc_ids, length)


def _build_sequence_batch(
    token_ids: np.ndarray, doc_ends: np.ndarray, doc_ids: pa.Array, length: int
) -> pa.RecordBatch:
    padding = (0, -len(token_ids) % length)
    padded = np.pad(token_ids, padding)
    mask = np.pad(np.ones(len(token_ids), bool), padding)
    list_offsets = np.searchsorted(
        doc_ends, np.arange(0, len(padded) + 1, length), "right"
    ).astype(np.int32)
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, length),
            "doc_ids": pa.ListArray.from_arrays(list_offsets, doc_ids),
            "doc_ends": pa.ListArray.from_arrays(
                list_offsets, ((doc_ends - 1) % length + 1).astype(np.int32)
            ),
        }
    )


def _read_shards(manifest: Batches, folder: str) -> Iterator[list]:
    for entry in itertools.chain.from_iterable(batch.to_pylist() for batch in manifest):
        with _open_input_file(folder, entry["file"]) as source:
            yield from _reassemble_documents(
                pa.ipc.open_stream(source), entry["first_token"]
            )


def _reassemble_documents(
    sequence_batches: Batches, token_offset: int
) -> Iterator[list]:
    """Reassemble the documents in one file, carrying a partial document over to the next batch."""
    token_ids = np.empty(0, ID_TYPE)
    for batch in sequence_batches:
        row = batch["doc_ends"].value_parent_indices().to_numpy()
        doc_ends = (
            row * batch["input_ids"].type.list_size
            + batch["doc_ends"].flatten().to_numpy()
        )
        bounds = np.append(0, len(token_ids) + doc_ends)
        token_ids = np.append(token_ids, batch["input_ids"].flatten().to_numpy())
        doc_ids = batch["doc_ids"].flatten()
        yield [
            doc_ids,
            token_offset + bounds[:-1],
            np.diff(bounds),
            binary_array(token_ids, bounds),
        ]
        token_offset = token_offset + bounds[-1]
        token_ids = token_ids[bounds[-1] :]
