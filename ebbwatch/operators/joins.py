"""Broadcast and salted joins between events and lookup tables, for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ebbwatch.sources.scratch import materialize

# Estimated size of a row with a few IDs and timestamps in a broadcast hash table.
NARROW_ROW_BYTES = 64

ROWS_PER_SALT = 100_000
HOT_KEY_SAMPLE = 0.001
# Any key outside the top 10,000 holds under 0.01% of the rows and is not salted.
MAX_HOT_KEYS = 10_000


def fits_broadcast(df: DataFrame, row_bytes: int = NARROW_ROW_BYTES) -> bool:
    """Whether a stored table's counted rows fit ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold_bytes = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df.count() * row_bytes <= threshold_bytes


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[str] = ("event_id",),
    row_bytes: int = NARROW_ROW_BYTES,
) -> DataFrame:
    """Run an inner, left, semi or anti join without shuffling a hot key's ``rows`` to one task.

    The lookup is materialized and counted. If it fits the session's broadcast threshold, ``rows``
    is not shuffled at all; otherwise the join is salted. Spark's AQE skew join optimization is not
    enough here, because it is skipped when an aggregation on the same key follows the join.
    """
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df, row_bytes):
        return rows.join(broadcast(lookup_df), list(on), how)
    return salted_join(rows, lookup_df, on, how, spread_by)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join with hot keys salted by a hash of ``spread_by``, replicating lookup rows per salt."""
    on = list(on)
    max_salts = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    required_salts = ceil(count("*") / (HOT_KEY_SAMPLE * ROWS_PER_SALT))
    hot_keys_df = materialize(
        rows.select(on)
        .sample(HOT_KEY_SAMPLE, seed=0)
        .groupBy(on)
        .agg(least(required_salts, lit(max_salts)).alias("_salts"))
        .filter(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(MAX_HOT_KEYS)
    )
    num_salts = coalesce("_salts", lit(1))
    salted_df = rows.join(broadcast(hot_keys_df), on, "left").withColumn(
        "_salt", pmod(xxhash64(*spread_by), num_salts)
    )
    replicated_df = lookup_df.join(broadcast(hot_keys_df), on, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*on, "_salt"], how)
        .drop("_salt")
    )
