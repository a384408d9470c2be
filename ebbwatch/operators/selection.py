"""Feature selection by mutual information with the label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_distinct,
    log,
    posexplode,
    when,
)

from ebbwatch.operators.encoding import round_features
from ebbwatch.operators.quantiles import order_statistics
from ebbwatch.operators.ranking import top_n_rows
from ebbwatch.operators.reshape import (
    COLUMN_INDEX,
    melt_finite,
    restore_column_names,
    union_by_name,
    string_array,
)

BINS = 10
# Mutual information (in nats) beyond this many decimal places is floating-point noise.
ROUNDING_DECIMALS = 12


def mutual_information(
    examples_df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Compute the mutual information in nats between each feature's decile bin and ``cancelled``.

    Only finite values are used. Tied values can merge bins; ``bins`` reports how many remain.
    ``examples_df`` is read several times.
    """
    examples_df = round_features(examples_df, feature_cols)
    values_df = melt_finite(examples_df, feature_cols, ["cancelled"])

    def get_decile_positions(n: Column) -> list[Column]:
        return [ceil(n * decile / BINS) for decile in range(1, BINS)]

    boundaries_df = order_statistics(examples_df, feature_cols, get_decile_positions)
    bin_index = sum(
        (col("picks")[i] < col("value")).cast("int") for i in range(BINS - 1)
    )
    # The broadcast has one row per feature; the result has at most features x bins x 2 rows.
    contingency_df = (
        values_df.join(broadcast(boundaries_df), COLUMN_INDEX)
        .groupBy(COLUMN_INDEX, bin_index.alias("bin"), "cancelled")
        .count()
    )

    def count_rows_by(*key_cols: str) -> Column:
        return F.sum("count").over(Window.partitionBy(COLUMN_INDEX, *key_cols))

    joint_prob = col("count") / count_rows_by()
    marginal_product = (count_rows_by("bin") / count_rows_by()) * (
        count_rows_by("cancelled") / count_rows_by()
    )
    mutual_info = F.sum("term")
    mutual_info_df = (
        contingency_df.repartition(COLUMN_INDEX)
        .withColumn("term", joint_prob * log(joint_prob / marginal_product))
        .groupBy(COLUMN_INDEX)
        .agg(
            count_distinct("bin").cast("int").alias("bins"),
            when(mutual_info >= 10**-ROUNDING_DECIMALS, mutual_info)
            .otherwise(0.0)
            .alias("mutual_info"),
        )
    )
    return restore_column_names(mutual_info_df, feature_cols, "feature")


def select_top_features(
    examples_df: DataFrame,
    candidate_cols: Sequence[str],
    top_k: int,
    always: Sequence[str] = (),
) -> DataFrame:
    """Rank the ``top_k`` candidates by mutual information, then append the ``always`` features."""
    order_cols = [F.round("mutual_info", ROUNDING_DECIMALS).desc(), "feature"]
    top_df = top_n_rows(
        mutual_information(examples_df, candidate_cols),
        top_k,
        "feature_rank",
        *order_cols,
    )
    # Derive these rows from a single example, so that an empty input selects no features.
    required_df = examples_df.limit(1).select(
        posexplode(string_array(always)).alias("pos", "feature")
    )
    rank = col("pos") + min(top_k, len(candidate_cols)) + 1
    ranked_df = union_by_name([top_df, required_df.withColumn("feature_rank", rank)])
    return ranked_df.select("feature", "feature_rank", "mutual_info")


def ordered_feature_names(
    selected_df: DataFrame, feature_cols: Sequence[str]
) -> list[str]:
    """Return the selected feature names in the order they appear in ``feature_cols``."""
    selected_names = {row.feature for row in selected_df.select("feature").collect()}
    return [name for name in feature_cols if name in selected_names]
