"""Helper for exercising large-input code paths with small test data."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from ebbwatch.operators import joins, ranking


@contextmanager
def large_input_paths(spark: SparkSession) -> Iterator[None]:
    """Temporarily split sorts into many shards and use salted instead of broadcast lookup joins."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ranking, "MIN_SHARD_ROWS", 3)
        patch.setattr(joins, "ROWS_PER_SALT", 10)
        patch.setattr(joins, "HOT_KEY_SAMPLE", 1.0)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            yield
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
