"""Incoming event feeds, whose timestamps are raw strings and may be malformed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from ebbwatch.sources.logs import (
    FILES_PER_BATCH,
    LOG_SCHEMA,
    OPTIONAL_COLUMNS,
    validate_columns,
    read_parquet_stream,
    read_parquet,
    cast_column,
)

# Maps each timestamp column to the column that preserves its raw string after validation.
_RAW_TIMESTAMP_COLUMNS = {"ts": "ts_text", "registration": "registration_text"}

DELIVERED_LOG_SCHEMA = StructType([*LOG_SCHEMA, StructField("batch_no", IntegerType())])
FEED_SCHEMA = StructType(
    [
        (
            StructField(field.name, StringType())
            if field.name in _RAW_TIMESTAMP_COLUMNS
            else field
        )
        for field in DELIVERED_LOG_SCHEMA
        if field.name not in OPTIONAL_COLUMNS
    ]
)


def validate_feed(feed_df: DataFrame) -> DataFrame:
    """Cast a batch or streaming feed to the log schema and add a ``status`` column.

    The status is ``bad_ts`` if the event time is null or unparseable, ``bad_registration`` if the
    registration time is present but unparseable, and otherwise ``ok``. The raw timestamp strings
    are preserved in separate columns.
    """
    source_schema = feed_df.schema
    validate_columns(source_schema, FEED_SCHEMA)
    validate_columns(source_schema, DELIVERED_LOG_SCHEMA)
    present_fields = [
        field for field in DELIVERED_LOG_SCHEMA if field.name in source_schema.names
    ]
    typed_df = feed_df.select(
        *(
            cast_column(source_schema, field).alias(field.name)
            for field in present_fields
        ),
        *(
            col(name).alias(raw_name)
            for name, raw_name in _RAW_TIMESTAMP_COLUMNS.items()
        ),
    )
    is_bad_registration = (
        col("registration").isNull() & col("registration_text").isNotNull()
    )
    status = (
        when(col("ts").isNull(), "bad_ts")
        .when(is_bad_registration, "bad_registration")
        .otherwise("ok")
    )
    return typed_df.withColumn("status", status)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read and validate a feed stored as Parquet."""
    return validate_feed(read_parquet(spark, path))


def stream_feed(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream and validate Parquet files that match ``FEED_SCHEMA``."""
    return validate_feed(read_parquet_stream(spark, path, FEED_SCHEMA, files_per_batch))


def drop_raw_timestamps(validated_df: DataFrame) -> DataFrame:
    """Drop the raw timestamp string columns from a validated feed."""
    return validated_df.drop(*_RAW_TIMESTAMP_COLUMNS.values())


def get_accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows as typed events."""
    return drop_raw_timestamps(validated_df.filter(col("status") == "ok")).drop(
        "status"
    )


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the invalid rows, with their status and raw timestamps so they can be repaired."""
    return validated_df.filter(col("status") != "ok")
