"""Exploratory profile and cohort reports, each written as a directory of Parquet tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.types import NumericType

from ebbwatch.models.fitting import run_concurrently
from ebbwatch.operators import (
    behaviour,
    cancellations,
    contrasts,
    events,
    panel,
    profile,
)
from ebbwatch.operators.lookback import Cohort
from ebbwatch.operators.reshape import union_by_name
from ebbwatch.settings import DEFAULT_SETTINGS, Settings
from ebbwatch.sources.logs import read_log
from ebbwatch.sources.scratch import materialize, temporary_tables
from ebbwatch.sources.tables import materialize_table

logger = logging.getLogger(__name__)

MAX_CONCURRENT_WRITES = 6

# Key columns of the profile tables whose metrics are also included in ``figures``.
_PROFILE_KEYS = {
    "distinct_counts": ["column_name"],
    "numeric_profile": ["column_name"],
    "text_profile": ["column_name"],
    "correlation_matrix": ["column_a", "column_b"],
    "histograms": ["column_name", "bin"],
    "page_frequencies": ["page"],
}
# Maps each audit metric to its source table and column.
_AUDIT_METRICS = {
    "row_count": ("table_shape", "row_count"),
    "users": ("cancellation_rate", "users"),
    "cancellations": ("repeat_cancellation_audit", "cancellations"),
    "cancelled_users": ("cancellation_rate", "cancelled_users"),
    "cancelled_percent": ("cancellation_rate", "cancellation_percent"),
    "events_after_cancelling": ("post_cancellation_audit", "events_after_cancellation"),
}


def _write_tables(
    spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]], out_dir: str
) -> dict[str, DataFrame]:
    """Build and write independent tables concurrently, since many of their stages are small."""

    def write_table(name: str) -> tuple[str, DataFrame]:
        df = materialize_table(builders[name](), out_dir, name)
        logger.info("wrote %s/%s", out_dir, name)
        return name, df

    return dict(run_concurrently(spark, write_table, builders, MAX_CONCURRENT_WRITES))


def _unpivot_metrics(section: str, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns into ``section``, ``item``, ``measure`` and ``measure_value``."""
    numeric_cols = [
        f.name for f in df.drop(*key_cols).schema if isinstance(f.dataType, NumericType)
    ]
    id_cols = [lit(section).alias("section"), concat_ws("|", *key_cols).alias("item")]
    wide = df.select(*id_cols, *(col(name).cast("double") for name in numeric_cols))
    return wide.unpivot(["section", "item"], numeric_cols, "measure", "measure_value")


@temporary_tables()
def profile_report(
    spark: SparkSession,
    log_path: str,
    out_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> dict[str, DataFrame]:
    """Profile a log and run data quality checks on its cancellations. Returns the tables by name.

    The ``figures`` table repeats their metrics in long format, for comparison across runs.
    """
    log = read_log(spark, log_path, settings.epoch_unit)
    continuous_cols = profile.continuous_columns(log)
    pages = settings.pages
    builders = {
        "preview": partial(events.preview, log),
        "table_shape": partial(profile.table_shape, log),
        "column_roles": partial(profile.column_roles, log),
        "distinct_counts": partial(profile.distinct_counts, log),
        "numeric_profile": partial(profile.numeric_profile, log, continuous_cols),
        "text_profile": partial(profile.text_profile, log, profile.text_columns(log)),
        "correlation_matrix": partial(profile.correlation_matrix, log, continuous_cols),
        "histograms": partial(profile.histograms, log, continuous_cols),
        "duplicate_rows": partial(profile.duplicate_rows, log),
        "page_frequencies": partial(profile.page_frequencies, log, pages),
        "cancellation_rate": partial(cancellations.cancellation_rate, log, pages),
        "repeat_cancellation_audit": partial(
            cancellations.repeat_cancellation_audit, log, pages
        ),
        "post_cancellation_audit": partial(
            cancellations.post_cancellation_audit, log, pages
        ),
    }
    tables = _write_tables(spark, builders, out_dir)
    metrics = [
        _unpivot_metrics(name, tables[name], key_cols)
        for name, key_cols in _PROFILE_KEYS.items()
    ]
    for measure, (name, column) in _AUDIT_METRICS.items():
        audit_metric = tables[name].select(
            lit("log").alias("subject"), col(column).alias(measure)
        )
        metrics.append(_unpivot_metrics("audit", audit_metric, ["subject"]))
    return tables | {
        "figures": materialize_table(union_by_name(metrics), out_dir, "figures")
    }


@temporary_tables()
def cohort_report(
    spark: SparkSession,
    log_path: str,
    out_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    users_per_class: int | None = None,
) -> dict[str, DataFrame]:
    """Compare cancelled and retained users over the lookback window. Returns the tables by name.

    Covers all users by default. Set ``users_per_class`` to take a sample for manual inspection.
    """
    log = read_log(spark, log_path, settings.epoch_unit)
    cohort = Cohort.of(log, settings.lookback_days, settings.pages)
    if users_per_class is not None:
        sample = cancellations.cohort_sample(
            log, users_per_class, users_per_class, settings.pages
        )
        cohort = cohort.only(materialize(sample))
    cohort = cohort.materialized()
    user_builders = {
        "user_feature_matrix": partial(behaviour.user_feature_matrix, cohort),
        "activity_summary": partial(behaviour.user_features, cohort, behaviour.SUMMARY),
        "activity_by_offset": partial(behaviour.activity_by_offset, cohort),
        "daily_panel": partial(panel.daily_panel, cohort),
    }
    tables = _write_tables(spark, user_builders, out_dir)

    matrix = tables["user_feature_matrix"]
    numeric_cols = contrasts.numeric_features(matrix)
    trimmed = materialize(contrasts.quantile_trim(matrix, numeric_cols))
    continuous = trimmed.filter(
        col("feature").isin(contrasts.continuous_features(matrix))
    )
    class_builders = {
        "feature_density": partial(contrasts.feature_density, continuous),
        "trimmed_class_means": partial(contrasts.trimmed_class_means, trimmed),
        "box_stats": partial(contrasts.box_stats, matrix, numeric_cols),
        "median_gap": partial(contrasts.median_gap, matrix, numeric_cols),
        "cancellation_crosstab": partial(contrasts.cancellation_crosstab, matrix),
        "top_by_mean_gap": partial(contrasts.top_by_mean_gap, matrix),
        "top_by_correlation": partial(contrasts.top_by_correlation, matrix),
        "cohort_curves": partial(panel.cohort_curves, tables["daily_panel"]),
    }
    tables |= _write_tables(spark, class_builders, out_dir)

    top_features = contrasts.feature_names(tables["top_by_correlation"])
    class_stats = tables["box_stats"], tables["trimmed_class_means"]
    derived_builders = {
        "cohort_trend_lines": partial(
            panel.cohort_trend_lines, tables["cohort_curves"]
        ),
        "scatter_points": partial(contrasts.scatter_points, matrix, top_features),
        "class_histograms": partial(contrasts.class_histograms, matrix, top_features),
        "class_summary": partial(contrasts.class_summary, matrix, *class_stats),
    }
    return tables | _write_tables(spark, derived_builders, out_dir)
