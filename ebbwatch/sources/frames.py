"""Build DataFrames from small Python collections, such as a model's feature importances."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a local DataFrame from records, using Arrow to avoid starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = list(records)
    table = pa.table(
        {name: [record.get(name) for record in records] for name in schema.names}
    )
    return spark.createDataFrame(table, schema)
