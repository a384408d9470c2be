"""Reshaping helpers: aliasing columns, unioning DataFrames and melting from wide to long format."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, lit, posexplode
from pyspark.sql.types import StructField, TimestampNTZType

from ebbwatch.functions.numbers import finite_or_null, is_floating
from ebbwatch.functions.times import epoch_seconds

COLUMN_INDEX = "column_no"


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def string_array(values: Iterable[str]) -> Column:
    """Return an ``array<string>`` literal, which may be empty."""
    return lit(list(values)).cast("array<string>")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def union_with_source(
    dfs: Mapping[str, DataFrame], source_col: str = "source_table"
) -> DataFrame:
    """Like ``union_by_name``, with a leading column that identifies each row's source DataFrame."""
    return union_by_name(
        df.select(lit(source).alias(source_col), "*") for source, df in dfs.items()
    )


def to_finite_double(field: StructField) -> Column:
    """Cast a column to a finite double or null; timestamps become Unix epoch seconds."""
    if field.dataType == TimestampNTZType():
        return epoch_seconds(field.name)
    value = col(field.name).cast("double")
    return finite_or_null(value) if is_floating(field) else value


def melt(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``COLUMN_INDEX`` and ``value``, cast with ``to_finite_double``.

    Grouping and joining on an index is much cheaper than on a name. This explodes an array because
    the code that ``unpivot`` generates for a few dozen columns is too large for the JVM to compile.
    """
    schema = df.schema
    values = array(*(to_finite_double(schema[column]) for column in columns)).cast(
        "array<double>"
    )
    return df.select(*id_cols, posexplode(values).alias(COLUMN_INDEX, "value"))


def melt_finite(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Like ``melt``, but drop null, NaN and infinite values."""
    return melt(df, columns, id_cols).filter(col("value").isNotNull())


def restore_column_names(
    melted_df: DataFrame, columns: Sequence[str], output_col: str
) -> DataFrame:
    """Replace ``COLUMN_INDEX`` with ``output_col``, which holds the original column name."""
    column_name = get(string_array(columns), col(COLUMN_INDEX))
    return melted_df.withColumn(COLUMN_INDEX, column_name).withColumnRenamed(
        COLUMN_INDEX, output_col
    )
