"""Edge-case tests for column expressions."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ebbwatch.functions import aggregates, numbers, times
from ebbwatch.functions.pages import Pages
from ebbwatch.sources.frames import create_local_dataframe
from tests.made_up import ONE_MICROSECOND, event, make_log_df


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def test_elapsed_days_floors_to_whole_days(spark):
    start = datetime(2024, 1, 1, 23)
    ends = [
        datetime(2024, 1, 2, 1),
        datetime(2024, 1, 2, 23) - ONE_MICROSECOND,
        datetime(2024, 1, 2, 23),
    ]
    days = [times.elapsed_days(start, end) for end in [start - ONE_MICROSECOND, *ends]]
    assert evaluate(spark, *days) == [-1, 0, 0, 1]


def test_time_functions_ignore_session_time_zone_dst(spark):
    before_dst = datetime(2018, 11, 3, 0, 30)
    in_dst_gap = datetime(2018, 11, 4, 0, 30)
    assert evaluate(
        spark,
        times.elapsed_seconds(before_dst, in_dst_gap + ONE_MICROSECOND),
        times.shift_days(before_dst, 1),
        *times.calendar_parts(in_dst_gap).values(),
    ) == [86_400.000001, in_dst_gap, date(2018, 11, 4), 0, 6, "night", True]


def test_parse_timestamp_accepts_only_iso_and_epoch_millis(spark):
    timestamp = datetime(2018, 11, 22, 16, 33, 49)
    valid_cases = {
        "2018-11-22 16:33:49": timestamp,
        "  2018-11-22T16:33:49.8 ": timestamp.replace(microsecond=800_000),
        "2018-11-22 16:33:49.000001": timestamp + ONE_MICROSECOND,
        "1542904429000": timestamp,
        "2016-02-29 00:00:00": datetime(2016, 2, 29),
    }
    # Synthetic malformed values.
    invalid_cases = [
        *(
            "",
            "NaT",
            "2018-11-22",
            "2018-11-22 16:33",
            "22-11-2018 16:33:49",
            "1542904429",
        ),
        *(
            "2018-02-29 00:00:00",
            "2018-11-22 24:00:00",
            "2018-11-22 23:59:60",
            "-542904429000",
        ),
        *(
            "2018-11-22 16:33:49.",
            "2018-11-22 16:33:49.1234567",
            "2018-11-22 16:33:49Z",
        ),
        *(
            "2018-11-22 16:33:49\n",
            "\t2018-11-22 16:33:49",
            "0000-01-01 00:00:00",
            None,
        ),
    ]
    df = create_local_dataframe(
        spark,
        ({"text": text} for text in [*valid_cases, *invalid_cases]),
        "text string",
    )
    parsed = dict(df.select("text", times.parse_timestamp(col("text"))).collect())
    assert parsed == valid_cases | dict.fromkeys(invalid_cases)


def test_from_epoch_supports_all_units(spark):
    ticks_per_second = {"s": 1, "ms": 10**3, "us": 10**6, "ns": 10**9}
    timestamps = [
        times.from_epoch(lit(1_542_672_000 * n), unit)
        for unit, n in ticks_per_second.items()
    ]
    assert set(evaluate(spark, *timestamps)) == {datetime(2018, 11, 20)}


def test_ratio_functions_handle_division_by_zero(spark):
    three, zero = lit(3), lit(0)
    assert evaluate(
        spark,
        numbers.ratio_or_zero(three, zero),
        numbers.ratio_or_infinity(three, zero),
        numbers.ratio_or_infinity(zero, zero),
        numbers.smoothed_ratio(three, zero),
    ) == [0, math.inf, 0, 3]


def test_round_half_even_matches_numpy(spark):
    values = [0.125, 0.135, 1.015, 2.675, -0.125]
    actual = evaluate(
        spark, *(numbers.round_half_even(lit(value), 2) for value in values)
    )
    assert actual == np.round(values, 2).tolist()


def test_sigmoid_saturates_without_overflow(spark):
    margins = [lit(margin) for margin in (-1e4, 0.0, math.log(3), 1e4)]
    assert evaluate(spark, *map(numbers.sigmoid, margins)) == pytest.approx(
        [0, 0.5, 0.75, 1]
    )


def test_encode_values_uses_default_for_null_and_unmapped_values(spark):
    values = [lit(value).cast("string") for value in ("paid", "free", "Paid", None)]
    codes = [
        numbers.encode_values(value, {"free": 0, "paid": 1}, -1) for value in values
    ]
    assert evaluate(spark, *codes) == [1, 0, -1, -1]


def test_first_and_last_value_break_ties_by_event_id_and_optionally_skip_nulls(spark):
    noon = "2024-01-01 12:00"
    levels = {4: None, 2: "free", 3: "paid", 1: None}
    log_df = make_log_df(
        spark,
        (
            event(1, noon, event_id=event_id, level=levels[event_id])
            for event_id in levels
        ),
    )
    agg_exprs = [
        agg_func("level", skip_nulls)
        for skip_nulls in (True, False)
        for agg_func in (aggregates.first_value, aggregates.last_value)
    ]
    assert list(log_df.agg(*agg_exprs).first()) == ["free", "paid", None, None]


def test_correlation_with_constant_column_is_null(spark):
    df = spark.range(50).withColumns({"flat": lit(0.1), "falling": -3 * col("id")})
    result_df = df.agg(
        aggregates.correlation("id", "flat"), aggregates.correlation("id", "falling")
    )
    assert list(result_df.first()) == [None, pytest.approx(-1)]


def test_page_names_and_categories_are_configurable(spark):
    pages = Pages(play="stream", bad_actions=("help",))
    log_df = make_log_df(
        spark, (event(1, "2024-01-01", page) for page in ("stream", "NextSong", "Help"))
    )
    categories = dict(log_df.select("page", pages.category()).collect())
    assert categories == {"stream": "play", "NextSong": "other", "Help": "bad"}
