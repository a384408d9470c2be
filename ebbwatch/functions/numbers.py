"""Numeric expressions with defined behavior for division by zero, NaN and infinity."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    exp,
    floor,
    least,
    lit,
    md5,
    nanvl,
    rint,
    substring,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructField


def is_floating(field: StructField) -> bool:
    """Check whether a field has a floating-point type, and so can contain NaN and infinity."""
    return isinstance(field.dataType, (FloatType, DoubleType))


def finite_or_null(value: Column) -> Column:
    """Replace infinities and NaN with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return nanvl(value, lit(None).cast("double"))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def to_indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def encode_values(value: Column, mapping: Mapping, default: object = None) -> Column:
    """Look up the value in ``mapping``, returning ``default`` for null and unmapped values."""
    matches = [when(value == key, code) for key, code in mapping.items()]
    return coalesce(*matches, lit(default))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the ratio is undefined."""
    return null_to_zero(try_divide(numerator, denominator))


def ratio_or_infinity(numerator: Column, denominator: Column) -> Column:
    """Divide two counts, returning infinity if only ``denominator`` is 0, and 0 if both are."""
    return coalesce(
        try_divide(numerator, denominator), when(numerator > 0, math.inf).otherwise(0.0)
    )


def smoothed_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / (denominator + 1)``, which is stable for small counts."""
    return numerator / (denominator + 1)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round as NumPy does: scale, round to the nearest integer with ties to even, and scale back."""
    return rint(value * 10**decimals) / 10**decimals


def round_for_comparison(value: Column) -> Column:
    """Round to nine decimals so that results differing only by summation order compare equal."""
    return round_half_even(value, 9)


def sigmoid(margin: Column) -> Column:
    """Convert a log-odds ``margin`` to a probability."""
    return 1 / (1 + exp(-margin))


def bin_index(value: Column, low: Column, high: Column, num_bins: int) -> Column:
    """Return the value's equal-width bin from ``low`` to ``high``. The last bin includes ``high``."""
    index = floor(try_divide(num_bins * (value - low), high - low))
    return least(index, lit(num_bins - 1)).cast("int")


def seeded_hash(seed: int, *keys: str) -> Column:
    """Return a pseudo-random 60-bit integer that depends only on the seed and the key columns.

    Unlike ``rand``, it is deterministic across task retries and repartitioning, and any SQL engine
    with MD5 can reproduce it.
    """
    hash_input = concat_ws(
        ":", lit(str(seed)), *(col(key).cast("string") for key in keys)
    )
    return conv(substring(md5(hash_input), 1, 15), 16, 10).cast("bigint")
