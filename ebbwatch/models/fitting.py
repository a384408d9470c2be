"""Shared training utilities: deterministic input, concurrent jobs and probability scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from ebbwatch.functions.numbers import sigmoid
from ebbwatch.sources.scratch import checkpoint

Item = TypeVar("Item")
Result = TypeVar("Result")


def checkpoint_examples(
    examples: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition the examples by ``keys``, sort within partitions, and checkpoint the result.

    Spark ML samples rows by position, so a deterministic row order makes a seeded fit reproducible
    on any number of cores and after executor loss.
    """
    return checkpoint(
        examples.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    )


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, overlapping Spark jobs to reduce idle time."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def with_probability(
    model: ProbabilisticClassificationModel, df: DataFrame, output_col: str = "score"
) -> DataFrame:
    """Add the model's probability of the positive class for each row's ``features`` vector."""
    raw = vector_to_array("rawPrediction")
    return model.transform(df).select(
        *df.columns, sigmoid(raw[1] - raw[0]).alias(output_col)
    )
