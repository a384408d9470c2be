"""Exact data profiling: table shape, column distributions and duplicate rows.

Counts are partially aggregated in each task before the shuffle, so a heavily skewed value (say, a
third of a column) costs no more than any other.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count_if,
    explode,
    get,
    inline,
    isnull,
    least,
    lit,
    map_from_entries,
    regr_r2,
    sequence,
    skewness,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, StringType, StructField

from ebbwatch.functions.aggregates import sum_or_zero, has_multiple_values
from ebbwatch.functions.numbers import bin_index, is_floating, nan_to_null, null_to_zero
from ebbwatch.functions.pages import PAGES, Pages
from ebbwatch.operators.joins import fits_broadcast
from ebbwatch.operators.quantiles import exact_quantiles
from ebbwatch.operators.ranking import ShardedOrder
from ebbwatch.operators.reshape import (
    COLUMN_INDEX,
    to_finite_double,
    melt,
    melt_finite,
    restore_column_names,
    union_by_name,
)
from ebbwatch.sources.frames import create_local_dataframe
from ebbwatch.sources.scratch import materialize

PROFILE_PERCENTS = (5, 25, 50, 75, 95)


def column_role(field: StructField) -> str:
    """Classify strings and booleans as categorical, the rest (ids and times too) as continuous."""
    is_categorical = isinstance(field.dataType, (StringType, BooleanType))
    return "categorical" if is_categorical else "continuous"


def continuous_columns(rows: DataFrame, row_id: str = "event_id") -> list[str]:
    """Return the continuous column names, except the row id, whose distribution is meaningless."""
    return [
        f.name
        for f in rows.schema
        if column_role(f) == "continuous" and f.name != row_id
    ]


def text_columns(rows: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]


def present_value(field: StructField) -> Column:
    """Return the column with NaN replaced by null."""
    if is_floating(field):
        return nan_to_null(field.name).cast(field.dataType)
    return col(field.name)


def column_roles(rows: DataFrame) -> DataFrame:
    """Return one row per column with its data type, role and non-missing value count."""
    column_summaries = [
        struct(
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("data_type"),
            lit(column_role(field)).alias("column_role"),
            F.count(present_value(field)).alias("present"),
        )
        for field in rows.schema
    ]
    return rows.agg(array(*column_summaries).alias("columns")).select(inline("columns"))


def table_shape(rows: DataFrame) -> DataFrame:
    """Return a single row with the row and column counts."""
    return rows.agg(
        F.count("*").alias("row_count"), lit(len(rows.columns)).alias("column_count")
    )


def _value_counts(rows: DataFrame, field: StructField) -> DataFrame:
    """Count rows per distinct ``value`` of one column. The scan is pruned to that column."""
    return rows.groupBy(present_value(field).alias("value")).count()


def _count_rows_where(condition: Column) -> Column:
    """Aggregate value counts into the number of rows whose value satisfies ``condition``."""
    return sum_or_zero(when(condition, col("count")))


def distinct_counts(rows: DataFrame) -> DataFrame:
    """Return each column's role and its exact row, missing-value and distinct-value counts."""
    agg_exprs = [
        sum_or_zero("count").alias("row_count"),
        _count_rows_where(isnull("value")).alias("missing"),
        F.count("value").alias("distinct_values"),
    ]
    return union_by_name(
        _value_counts(rows, field).agg(
            lit(field.name).alias("column_name"),
            lit(column_role(field)).alias("column_role"),
            *agg_exprs,
        )
        for field in rows.schema
    )


def correlation_matrix(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise absolute Pearson correlations, using rows where both values are finite.

    A single pass updates the running moments of each pair in the upper triangle, and only those
    moments are shuffled. One wide aggregate would generate code too large for the JVM to compile.
    """
    schema, x, y = rows.schema, col("x"), col("y")
    upper_triangle = itertools.combinations_with_replacement(range(len(columns)), 2)
    index_pairs = array(
        *(struct(lit(a).alias("a"), lit(b).alias("b")) for a, b in upper_triangle)
    )
    off_diagonal = least(sqrt(regr_r2(x, y)), lit(1.0))
    abs_correlation = when(col("a") == col("b"), 1.0).otherwise(off_diagonal)
    correlations_df = (
        rows.select(
            array(*(to_finite_double(schema[name]) for name in columns)).alias(
                "numbers"
            )
        )
        .select("numbers", inline(index_pairs))
        .select(
            "a", "b", get("numbers", "a").alias("x"), get("numbers", "b").alias("y")
        )
        .filter(x.isNotNull() & y.isNotNull())
        .groupBy("a", "b")
        .agg(
            F.count("*").alias("pair_rows"),
            when(
                has_multiple_values(x) & has_multiple_values(y), abs_correlation
            ).alias("abs_correlation"),
        )
    )
    all_pairs_df = create_local_dataframe(
        rows.sparkSession,
        (
            {
                "column_a": columns[a],
                "column_b": columns[b],
                "a": min(a, b),
                "b": max(a, b),
            }
            for a, b in itertools.product(range(len(columns)), repeat=2)
        ),
        "column_a string, column_b string, a int, b int",
    )
    return (
        all_pairs_df.join(correlations_df, ["a", "b"], "left")
        .fillna(0, "pair_rows")
        .drop("a", "b")
    )


def equal_width_bins(
    rows: DataFrame, columns: Sequence[str], bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Count each column's finite values in equal-width bins over its range, including empty bins.

    A constant column's range is padded by 0.5 on each side. When ``by`` names a class label, ranges
    are computed per class. The broadcast table of ranges has one row per column and class.
    """
    values_df = melt_finite(rows, columns, by)
    group_cols = [COLUMN_INDEX, *by]
    low = col("low")
    high = col("high")
    bin_number = col("bin")
    padding = when(has_multiple_values("value"), 0.0).otherwise(0.5)
    ranges_df = values_df.groupBy(group_cols).agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") + padding).alias("high"),
    )
    bin_counts_df = (
        values_df.join(broadcast(ranges_df), group_cols)
        .groupBy(*group_cols, bin_index(col("value"), low, high, bins).alias("bin"))
        .agg(
            F.count("*").alias("count"),
            F.min(low).alias("low"),
            F.max(high).alias("high"),
        )
        .groupBy(*group_cols, low, high)
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("counts"))
    )

    def get_bin_edge(index: Column) -> Column:
        return when(index == bins, high).otherwise(low + (high - low) * index / bins)

    return bin_counts_df.withColumn(
        "bin", explode(sequence(lit(0), lit(bins - 1)))
    ).select(
        *group_cols,
        "bin",
        get_bin_edge(bin_number).alias("bin_low"),
        get_bin_edge(bin_number + 1).alias("bin_high"),
        null_to_zero(try_element_at("counts", bin_number)).alias("row_count"),
    )


def histograms(rows: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Compute an equal-width histogram of each column's finite values."""
    return restore_column_names(
        equal_width_bins(rows, columns, bins), columns, "column_name"
    )


def numeric_profile(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute summary statistics for each numeric column.

    Includes missing and zero counts, min, max, mean, sample standard deviation, exact percentiles
    and sample skewness.
    """
    n = F.count("value").cast("double")
    adjusted_skew = skewness("value") * sqrt(n * (n - 1)) / (n - 2)
    moments_df = (
        melt(rows, columns)
        .groupBy(COLUMN_INDEX)
        .agg(
            F.count("value").alias("present"),
            (F.count("*") - F.count("value")).alias("missing"),
            count_if(col("value") == 0).alias("zeros"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
            when(has_multiple_values("value"), stddev_samp("value"))
            .when(n >= 2, 0.0)
            .alias("std_dev"),
            when(
                n >= 3, when(has_multiple_values("value"), adjusted_skew).otherwise(0.0)
            ).alias("skew"),
        )
    )
    probabilities = {f"p{percent:02}": percent / 100 for percent in PROFILE_PERCENTS}
    stats_df = (
        rows.sparkSession.range(len(columns))
        .select(col("id").cast("int").alias(COLUMN_INDEX))
        .join(moments_df, COLUMN_INDEX, "left")
        .join(exact_quantiles(rows, columns, probabilities), COLUMN_INDEX, "left")
        .select(*moments_df.drop("skew").columns, *probabilities, "skew")
        .fillna(0, ["present", "missing", "zeros"])
    )
    return restore_column_names(stats_df, columns, "column_name")


def text_profile(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute null counts, cardinality, lengths in code points and the mode per string column."""
    value = col("value")
    count = col("count")
    char_length = F.char_length("value")
    is_not_null = value.isNotNull()
    most_frequent = F.min(when(is_not_null, struct((-count).alias("rarity"), value)))
    agg_exprs = [
        _count_rows_where(~is_not_null).alias("missing"),
        _count_rows_where(value == "").alias("empty_values"),
        F.count(value).alias("distinct_values"),
        count_if(is_not_null & (count == 1)).alias("single_values"),
        F.min(char_length).alias("min_chars"),
        F.max(char_length).alias("max_chars"),
        try_divide(F.sum(char_length * count), _count_rows_where(is_not_null)).alias(
            "mean_chars"
        ),
        most_frequent["value"].alias("top_value"),
        (-most_frequent["rarity"]).alias("top_count"),
    ]
    return union_by_name(
        _value_counts(rows, rows.schema[name]).agg(
            lit(name).alias("column_name"), *agg_exprs
        )
        for name in columns
    )


def column_profile(rows: DataFrame) -> DataFrame:
    """Union the numeric and text profiles; statistics that do not apply to a column are null."""
    return union_by_name(
        [
            numeric_profile(rows, continuous_columns(rows)),
            text_profile(rows, text_columns(rows)),
        ]
    )


def duplicate_rows(rows: DataFrame, row_id: str = "event_id") -> DataFrame:
    """Return one row per group of duplicates (ignoring ``row_id``), with its min and max id.

    The first pass shuffles only a hash of each row. Rows with a duplicate hash are then grouped by
    their actual columns. If there are too many such hashes to broadcast, all rows are grouped.
    """
    rows = rows.select(
        [present_value(field).alias(field.name) for field in rows.schema]
    )
    data_cols = rows.drop(row_id).columns
    row_hash = xxhash64(*data_cols)
    hash_counts_df = rows.groupBy(row_hash.alias("_hash")).count()
    duplicate_hashes_df = materialize(
        hash_counts_df.filter(col("count") > 1).select("_hash")
    )
    if fits_broadcast(duplicate_hashes_df, row_bytes=24):
        rows = rows.join(
            broadcast(duplicate_hashes_df), row_hash == col("_hash"), "left_semi"
        )
    return (
        rows.groupBy(data_cols)
        .agg(
            F.min(row_id).alias(f"first_{row_id}"),
            F.max(row_id).alias(f"last_{row_id}"),
            F.count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
    )


def page_frequencies(log: DataFrame, pages: Pages = PAGES) -> DataFrame:
    """Count rows per page, with the page's category, share and rank, most frequent first."""
    counts_df = materialize(log.dropna(subset="page").groupBy("page").count())
    counts_df = counts_df.withColumn("rarity", -col("count"))
    ranked_df = ShardedOrder.of(counts_df, [], ["rarity", "page"]).running_totals(
        counts_df, {"page_rank": lit(1), "rows": col("count")}
    )
    return ranked_df.select(
        "page",
        pages.category().alias("category"),
        col("count").alias("row_count"),
        (col("count") / col("rows_total")).alias("share"),
        col("page_rank").cast("int"),
    ).orderBy("page_rank")
