"""Aggregate expressions with fixed-size state, so large groups benefit from map-side combining."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    covar_pop,
    isnull,
    lit,
    signum,
    stddev_pop,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ebbwatch.functions.times import EPOCH, elapsed_micros

# Events are ordered by timestamp, with the id assigned at ingestion as the tiebreaker.
EVENT_ORDER = ("ts", "event_id")


def _with_order_key(column: str, skip_nulls: bool) -> Column:
    keyed_value = struct(*EVENT_ORDER, col(column).alias("value"))
    return when(col(column).isNotNull(), keyed_value) if skip_nulls else keyed_value


def first_value(column: str, skip_nulls: bool = True) -> Column:
    """Return the column's first value in event order. Supports any type, but requires a sort."""
    return F.min(_with_order_key(column, skip_nulls))["value"]


def last_value(column: str, skip_nulls: bool = True) -> Column:
    """Return the column's last value in event order."""
    return F.max(_with_order_key(column, skip_nulls))["value"]


def event_order_key(non_null_column: str | None = None) -> Column:
    """Encode ``EVENT_ORDER`` as one number, or null where ``non_null_column`` is null.

    Unlike a struct, the key is fixed-width, so aggregates like ``min`` and ``max_by`` avoid a sort.
    """
    micros = elapsed_micros(EPOCH, "ts").cast("decimal(18, 0)")
    order_key = micros * lit(Decimal(2**64)) + col("event_id")
    return (
        when(col(non_null_column).isNotNull(), order_key)
        if non_null_column
        else order_key
    )


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def fingerprint(*columns: Column | str) -> Column:
    """Return an order-independent checksum of the group's rows, including duplicates.

    Spark's hash skips nulls, so each column's null flag is hashed as well.
    """
    return sum_or_zero(xxhash64(*columns, *map(isnull, columns)).cast("decimal(28, 0)"))


def has_multiple_values(value: Column | str) -> Column:
    """Check whether the group has multiple distinct values. A variance check would be inexact."""
    return F.min(value) < F.max(value)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation, or null for a constant input (Spark's ``corr`` would raise).

    ``x`` and ``y`` must be null on the same rows.
    """
    corr = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        when(F.abs(corr) > 1, signum(corr)).otherwise(corr),
    )
