"""Write binary predictions as CSV directories. Each task writes its own file with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def write_predictions(
    predictions_df: DataFrame, out_dir: str, id_name: str = "id"
) -> None:
    """Write ``predictions`` with the header ``<id_name>,target``, overwriting previous output."""
    output_df = predictions_df.select(col("user_id").alias(id_name), "target")
    output_df.write.csv(f"{out_dir}/predictions", mode="overwrite", header=True)


def write_run_predictions(predictions_df: DataFrame, out_dir: str) -> None:
    """Overwrite the ``runs/run_id=<n>`` partition of each input run, preserving other runs."""
    (
        predictions_df.select("run_id", col("user_id").alias("id"), "target")
        .write.partitionBy("run_id")
        .option("partitionOverwriteMode", "dynamic")
        .csv(f"{out_dir}/runs", mode="overwrite", header=True)
    )
