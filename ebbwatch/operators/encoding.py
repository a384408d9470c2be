"""Encode feature tables as model input: finite numeric values in a fixed order."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, get, lit, posexplode, transform

from ebbwatch.errors import TrainingDataError
from ebbwatch.functions.numbers import to_indicator, is_floating, round_for_comparison
from ebbwatch.operators.reshape import string_array
from ebbwatch.settings import DEFAULT_SETTINGS


def sanitize_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace null, NaN and infinite values with 0 in the given numeric columns."""
    schema = df.schema
    float_cols = [name for name in features if is_floating(schema[name])]
    return df.replace([math.inf, -math.inf], 0.0, float_cols).fillna(0, list(features))


def round_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Apply ``round_for_comparison`` to the floating-point columns in ``features``."""
    schema = df.schema
    float_cols = [name for name in features if is_floating(schema[name])]
    return df.withColumns(
        {name: round_for_comparison(col(name)) for name in float_cols}
    )


def align_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Align ``df`` with a model's features, filling missing columns and null values with 0."""
    schema = df.schema
    missing_cols = {name: lit(0) for name in features if name not in schema.names}
    nullable_cols = [
        name for name in features if name not in missing_cols and schema[name].nullable
    ]
    return df.withColumns(missing_cols).fillna(0, nullable_cols)


@dataclass(frozen=True)
class OneHotEncoder:
    """Encode rows as numeric columns followed by one indicator per fitted category.

    Features are stored as array elements rather than columns, because Spark's case-insensitive
    column resolution cannot distinguish ``level_paid`` from ``level_Paid``.
    """

    numeric: tuple[str, ...]
    categories: Mapping[str, tuple[str, ...]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric: Sequence[str],
        text: Sequence[str],
        drop_first: bool = True,
        max_categories: int = DEFAULT_SETTINGS.max_categories,
    ) -> OneHotEncoder:
        """Fit each text column's categories in code point order, dropping the first by default.

        The first category is implied by the rest. More than ``max_categories`` values in total
        suggest an ID column rather than a categorical one, and raise ``TrainingDataError``.
        """
        categories_df = (
            df.unpivot([], list(text), "column", "value").dropna().distinct()
        )
        category_rows = categories_df.take(max_categories + 1)
        if len(category_rows) > max_categories:
            raise TrainingDataError(
                f"{', '.join(text)}: more than {max_categories} categories; raise max_categories"
            )
        categories = {
            column: tuple(
                sorted(row.value for row in category_rows if row.column == column)[
                    drop_first:
                ]
            )
            for column in text
        }
        return cls(tuple(numeric), categories)

    @property
    def features(self) -> list[str]:
        """The feature names, in the order of the array produced by ``encode``."""
        category_items = self.categories.items()
        return [
            *self.numeric,
            *(f"{name}_{value}" for name, values in category_items for value in values),
        ]

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the ``encoded`` array column. Null and unseen categories encode as all zeros."""
        numeric_array = array(*self.numeric).cast("array<double>")
        encoded = concat(numeric_array, *map(self._indicators, self.categories))
        sanitized_df = sanitize_features(align_features(df, self.numeric), self.numeric)
        return sanitized_df.withColumn("encoded", encoded)

    def encode_long(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one row per input row and feature, with the feature's name and 1-based index."""
        return (
            self.encode(df)
            .select(*keys, posexplode("encoded"))
            .select(
                *keys,
                get(string_array(self.features), col("pos")).alias("feature"),
                (col("pos") + 1).alias("feature_no"),
                col("col").alias("feature_value"),
            )
        )

    def _indicators(self, column: str) -> Column:
        values = string_array(self.categories[column])
        return transform(
            values, lambda value: to_indicator(col(column) == value).cast("double")
        )
