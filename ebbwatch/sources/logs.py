"""The activity log schema, with batch and streaming Parquet readers."""

from __future__ import annotations

import contextlib
from collections.abc import Collection, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    raise_error,
    shiftleft,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ebbwatch.errors import MissingInputError, SchemaError
from ebbwatch.functions.numbers import nan_to_null
from ebbwatch.functions.times import from_epoch, parse_timestamp
from ebbwatch.operators.joins import join_lookup
from ebbwatch.operators.ranking import with_row_number
from ebbwatch.sources import files
from ebbwatch.sources.scratch import materialize

LOG_SCHEMA = (
    StructType()
    .add("event_id", LongType())
    .add("user_id", LongType())
    .add("ts", TimestampNTZType())
    .add("session_id", LongType())
    .add("item_in_session", LongType())
    .add("page", StringType())
    .add("level", StringType())
    .add("gender", StringType())
    .add("registration", TimestampNTZType())
    .add("artist", StringType())
    .add("song", StringType())
    .add("length", DoubleType())
)
OPTIONAL_COLUMNS = ("item_in_session",)

# Maximum number of files per micro-batch when a stream processes a backlog.
FILES_PER_BATCH = 10_000

# Number of low bits in a synthetic event ID that hold the row's index within its file.
_ROW_INDEX_BITS = 36
# Estimated size of a file path in a broadcast hash table.
_PATH_BYTES = 512

# Maps column names in a raw player export to their ``LOG_SCHEMA`` names.
EXPORT_COLUMN_MAPPING = {
    "userId": "user_id",
    "time": "ts",
    "sessionId": "session_id",
    "itemInSession": "item_in_session",
}

# The source types that can be converted to each target type.
_COMPATIBLE_SOURCE_TYPES = {
    IntegerType(): (IntegralType,),
    LongType(): (IntegralType,),
    DoubleType(): (NumericType,),
    StringType(): (StringType,),
    TimestampNTZType(): (TimestampNTZType, TimestampType, StringType, IntegralType),
}


def _is_string_user_id(field: StructField) -> bool:
    """Return whether ``field`` is a string user ID. IDs are only compared, so need no cast."""
    return field.name == "user_id" and isinstance(field.dataType, StringType)


def validate_columns(
    source_schema: StructType,
    expected_schema: StructType,
    optional: Collection[str] = OPTIONAL_COLUMNS,
) -> None:
    """Raise a ``SchemaError`` listing every column that is missing or has an incompatible type."""
    errors = []
    for field in expected_schema:
        if field.name not in source_schema.names:
            if field.name not in optional:
                errors.append(f"{field.name} is missing")
            continue
        source_field = source_schema[field.name]
        if not (
            isinstance(source_field.dataType, _COMPATIBLE_SOURCE_TYPES[field.dataType])
            or _is_string_user_id(source_field)
        ):
            type_mismatch = f"{source_field.dataType.simpleString()}, not {field.dataType.simpleString()}"
            errors.append(f"{field.name} is {type_mismatch}")
    if errors:
        raise SchemaError(f"unusable input: {'; '.join(errors)}")


def cast_column(
    source_schema: StructType, target_field: StructField, epoch_unit: str = "ms"
) -> Column:
    """Cast a validated column. NaN, unparseable timestamps and missing columns become null."""
    if target_field.name not in source_schema.names:
        return lit(None).cast(target_field.dataType)
    source_field = source_schema[target_field.name]
    column = col(target_field.name)
    if target_field.dataType == TimestampNTZType():
        return _to_timestamp(column, source_field.dataType, epoch_unit)
    if target_field.dataType == DoubleType():
        return nan_to_null(column.cast("double"))
    if source_field.dataType == target_field.dataType or _is_string_user_id(
        source_field
    ):
        return column
    return column.cast(target_field.dataType)


def _to_timestamp(column: Column, source_type: DataType, epoch_unit: str) -> Column:
    if isinstance(source_type, StringType):
        return parse_timestamp(column)
    if isinstance(source_type, IntegralType):
        return from_epoch(column, epoch_unit)
    if isinstance(source_type, TimestampType):
        return from_epoch(unix_micros(column), "us")
    return column


def normalize_log(raw_df: DataFrame, epoch_unit: str = "ms") -> DataFrame:
    """Cast a log to ``LOG_SCHEMA``, or raise a ``SchemaError`` if it is incompatible.

    Time columns may be timestamps, strings or integers in ``epoch_unit``; timezone-aware values are
    converted to UTC. Every operator relies on ``ts``, so a value that cannot be converted fails the
    job. For feeds with such values, use ``plans.feeds.normalize_feed``, which quarantines them.
    """
    source_schema = raw_df.schema
    validate_columns(source_schema, LOG_SCHEMA)
    columns = {
        field.name: cast_column(source_schema, field, epoch_unit)
        for field in LOG_SCHEMA
    }
    if source_schema["ts"].dataType != TimestampNTZType():
        error_message = format_string(
            "event %s has no readable ts: %s", "event_id", "ts"
        )
        columns["ts"] = coalesce(columns["ts"], raise_error(error_message))
    return raw_df.select([column.alias(name) for name, column in columns.items()])


def _with_row_ids(raw_df: DataFrame) -> DataFrame:
    """Derive ``event_id`` from file and row index. Streams can't rank files, so they hash paths."""
    df = raw_df.select(
        "*", col("_metadata.file_path").alias("_file"), "_metadata.row_index"
    )
    if raw_df.isStreaming:
        df = df.withColumn("_file_no", xxhash64("_file"))
    else:
        paths_df = materialize(df.select("_file").distinct())
        file_numbers_df = with_row_number(paths_df, "_file_no", ["_file"])
        df = join_lookup(
            df, file_numbers_df, ["_file"], "inner", ["row_index"], _PATH_BYTES
        )
    return df.withColumn(
        "event_id", shiftleft("_file_no", _ROW_INDEX_BITS) + col("row_index")
    )


def _normalize_export(raw_df: DataFrame, epoch_unit: str) -> DataFrame:
    """Apply ``normalize_log`` to files that may use export column names or lack ``event_id``."""
    source_columns = raw_df.columns
    if "event_id" not in source_columns:
        raw_df = _with_row_ids(raw_df)
    renamed_columns = {
        target: col(source)
        for source, target in EXPORT_COLUMN_MAPPING.items()
        if source in source_columns
    }
    return normalize_log(raw_df.withColumns(renamed_columns), epoch_unit)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory, or raise a ``MissingInputError`` if no data is found."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        raise MissingInputError(f"no Parquet data at {path}") from error


def read_log(spark: SparkSession, path: str, epoch_unit: str = "ms") -> DataFrame:
    """Read a Parquet file or directory as an activity log.

    Raw exports are also supported: their columns are renamed, and if ``event_id`` is missing, the
    row's position in the files breaks timestamp ties.
    """
    return _normalize_export(read_parquet(spark, path), epoch_unit)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
    extra_columns: Collection[str] = (),
) -> DataFrame:
    """Read a directory of Parquet files, or a single file, as a stream.

    A declared schema would silently return null for columns missing from the files. So if files
    already exist, the stream uses their schema, restricted to the columns in ``schema`` or
    ``extra_columns``, and the caller can validate it as it would for a batch read.
    """
    with contextlib.suppress(MissingInputError):
        selected_names = {*schema.names, *extra_columns}
        schema = StructType(
            [f for f in read_parquet(spark, path).schema if f.name in selected_names]
        )
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so use braces to make the name a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def stream_log(
    spark: SparkSession,
    path: str,
    files_per_batch: int = FILES_PER_BATCH,
    epoch_unit: str = "ms",
) -> DataFrame:
    """Stream Parquet files as an activity log, with the same normalization as ``read_log``."""
    raw_df = read_parquet_stream(
        spark, path, LOG_SCHEMA, files_per_batch, EXPORT_COLUMN_MAPPING
    )
    return _normalize_export(raw_df, epoch_unit).withMetadata(
        "ts", {"epoch_unit": epoch_unit}
    )


def get_read_settings(log: DataFrame) -> Mapping[str, str]:
    """Return the timestamp parsing settings that ``stream_log`` stored in the ``ts`` metadata."""
    return log.schema["ts"].metadata
