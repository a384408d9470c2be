"""Queries that write the two training log reports and return their metrics tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.plans import reports
from ebbwatch.sources.catalog import table_path
from ebbwatch.sources.scratch import new_scratch_path


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's profile and cancellation audit metrics, one row per metric."""
    out_dir = new_scratch_path(spark, "exploration")
    return reports.profile_report(spark, table_path(data_dir, "train_log"), out_dir)[
        "figures"
    ]


def cohort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare churned and retained users per numeric feature, ranked by difference in means."""
    out_dir = new_scratch_path(spark, "cohorts")
    return reports.cohort_report(spark, table_path(data_dir, "train_log"), out_dir)[
        "class_summary"
    ]
