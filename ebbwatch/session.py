"""SparkSession factory for the CLI and tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession


def build_session(
    cores: int | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``cores`` local threads, or use the ``spark-submit`` master.

    Results do not depend on these settings, so callers can supply their own session instead.
    """
    options = {
        "spark.app.name": "ebbwatch",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Wide query plans overflow the default codegen cache of 100 classes, which would make every
        # micro-batch recompile the same code.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.codegen.useIdInClassName": "false",
        # Read nanosecond Parquet timestamps, such as those written by pandas, as longs.
        "spark.sql.legacy.parquet.nanosAsLong": "true",
        # Recording a Python call site for each expression dominates the time to build wide plans.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    if cores is not None:
        options |= {
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": str(cores),
            # Listing local directories on the driver is faster than launching a Spark job for it.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
        }
    return SparkSession.builder.config(map=options | dict(config or {})).getOrCreate()
