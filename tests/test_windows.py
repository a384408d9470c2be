"""Tests for window boundaries, window feature correctness and query plans."""

import itertools
import re
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, desc

from ebbwatch.functions.times import as_timestamp
from ebbwatch.operators.decisions import inactive_cancellation_rate
from ebbwatch.operators.window_features import (
    MODEL_FEATURES,
    training_set,
    window_features,
)
from ebbwatch.operators.windows import WindowGrid, assign_windows, describe_windows
from ebbwatch.settings import WindowSpec
from ebbwatch.sources.catalog import train_log
from tests.compare import assert_same_rows
from tests.made_up import (
    AS_OF,
    CANCEL_PAGE,
    START,
    ONE_MICROSECOND,
    event,
    make_log_df,
    make_dirty_events,
)


def day(offset):
    return START + timedelta(days=offset)


@pytest.mark.parametrize(
    ("last", "windows"),
    [
        (day(30) - ONE_MICROSECOND, 0),
        (day(30), 1),
        (day(37) - ONE_MICROSECOND, 1),
        (day(37), 2),
    ],
)
def test_window_exists_once_label_period_has_ended(spark, last, windows):
    assert (
        WindowGrid.over(make_log_df(spark, [event(1, START), event(1, last)])).count
        == windows
    )


@pytest.mark.parametrize("days", [[], [0, 29]], ids=["empty", "short"])
def test_no_windows_yields_empty_tables_with_expected_columns(spark, days):
    log = make_log_df(spark, [event(1, day(offset)) for offset in days])
    grid = WindowGrid.over(log)
    examples = training_set(log, grid)
    assert examples.columns == ["window_id", "user_id", "cancelled", *MODEL_FEATURES]
    assert len(MODEL_FEATURES) == 38
    assert examples.isEmpty() and describe_windows(log, grid).isEmpty()


@pytest.mark.parametrize(
    "spec", [WindowSpec(16, 5, 2), WindowSpec(3, 2, 11), WindowSpec(1, 1, 1)]
)
def test_window_assignment_matches_reference_loop(spark, spec):
    events = make_dirty_events(5, users=4)
    max_ts = max(row["ts"] for row in events)
    phases = {True: "observe", False: "label"}
    expected = [
        (window_id, row["event_id"], phases[row["ts"] < day(start + spec.observe_days)])
        for window_id, start in enumerate(range(0, 60, spec.stride_days))
        if day(start + spec.total_days) <= max_ts
        for row in events
        if row["user_id"] is not None
        and day(start) <= row["ts"] < day(start + spec.total_days)
    ]
    log = make_log_df(spark, events)
    windowed_df = assign_windows(log, WindowGrid.over(log, spec))
    assert sorted(
        windowed_df.select("window_id", "event_id", "phase").collect()
    ) == sorted(expected)


def test_features_ignore_future_events_row_order_and_partitioning(spark):
    log = make_log_df(spark, make_dirty_events(6, users=8))
    grid = WindowGrid.ending_at(AS_OF)
    past_df = (
        log.filter(col("ts") < as_timestamp(AS_OF))
        .orderBy(desc("event_id"))
        .repartition(7)
    )
    assert past_df.count() < log.count()
    assert_same_rows(window_features(past_df, grid), window_features(log, grid))


def test_training_set_includes_inactive_users_only_when_requested(spark):
    both_phases = [event(1, START), event(1, day(25))]
    observe_only = [event(2, day(1))]
    label_only = [
        event(3, day(20), CANCEL_PAGE),
        event(4, day(21)),
        event(5, day(22), CANCEL_PAGE),
    ]
    log = make_log_df(
        spark, [*both_phases, *observe_only, *label_only, event(None, day(30))]
    )
    grid = WindowGrid.over(log)

    default_df = training_set(log, grid)
    with_inactive_df = training_set(log, grid, include_inactive=True)
    assert [row.user_id for row in default_df.collect()] == [1]
    assert inactive_cancellation_rate(default_df).first() == (0, 0.3)
    assert inactive_cancellation_rate(with_inactive_df).first() == (3, 2 / 3)
    assert set(
        with_inactive_df.filter("user_id = 3").select(*MODEL_FEATURES).first()
    ) == {0}


def test_training_set_scans_log_twice_and_avoids_sort_aggregate(spark, odd_dir):
    log = train_log(spark, odd_dir)
    examples = training_set(log, WindowGrid.over(log))
    plan = examples._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2 and "SortAggregate" not in plan
    (value_exchange,) = re.findall(r"Exchange hashpartitioning\([^)]*song[^)]*\)", plan)
    assert "session_id" in value_exchange and "window_id" not in value_exchange


@pytest.mark.parametrize("build", [training_set, window_features])
def test_event_ordering_key_is_computed_once(spark, odd_dir, build):
    log = train_log(spark, odd_dir)
    plan = (
        build(log, WindowGrid.over(log))
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.count(str(2**64)) == 1


def test_training_set_codegen_stays_within_jit_method_limit(
    spark, odd_dir, as_if_large, capsys
):
    log = train_log(spark, odd_dir)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        training_set(log, WindowGrid.over(log)).explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # The JVM does not JIT-compile methods whose bytecode exceeds this size.
    assert max(map(int, method_sizes)) <= 8_000


def test_event_id_breaks_ties_for_last_tier_and_first_registration(spark):
    event_ids = (-(2**63), 0, 2**63 - 1)
    tiers = ("paid", "free", None)
    events, expected = [], {}
    for user_id, levels in enumerate(itertools.product(tiers, repeat=len(event_ids))):
        non_null = [(i, level) for i, level in enumerate(levels) if level]
        expected[user_id] = (
            (int(non_null[-1][1] == "paid"), 20 - non_null[0][0])
            if non_null
            else (0, 0)
        )
        for i in (1, 2, 0):
            overrides = (
                {"level": levels[i], "registration": day(i)} if levels[i] else {}
            )
            events.append(event(user_id, day(5), event_id=event_ids[i], **overrides))
    actual = window_features(
        make_log_df(spark, events), WindowGrid.ending_at(day(20))
    ).collect()
    assert {row.user_id: (row.level, row.days_since_reg) for row in actual} == expected


def get_window_shuffle_row_counts(plan):
    """Return the number of rows written by each shuffle on window_id in an executed plan."""
    node_name = plan.nodeName()
    if node_name == "AdaptiveSparkPlan":
        return get_window_shuffle_row_counts(plan.executedPlan())
    if node_name.endswith("QueryStage"):
        return get_window_shuffle_row_counts(plan.plan())
    children, row_counts = plan.children(), []
    if node_name == "Exchange" and "window_id" in plan.outputPartitioning().toString():
        row_counts.append(plan.metrics().apply("shuffleRecordsWritten").value())
    for i in range(children.size()):
        row_counts += get_window_shuffle_row_counts(children.apply(i))
    return row_counts


@pytest.mark.parametrize("build", [training_set, window_features])
def test_shuffles_one_row_per_user_window_regardless_of_task_count(spark, build):
    user_days = itertools.product(range(10), range(59))
    log = make_log_df(
        spark,
        (event(user_id, day(n), session_id=n, song=str(n)) for user_id, n in user_days),
    )
    features = build(log, WindowGrid.over(log))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = features.collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [(row.total_sessions, row.unique_songs_7d) for row in rows] == [(20, 7)] * 50
    assert get_window_shuffle_row_counts(
        features._jdf.queryExecution().executedPlan()
    ) == [50, 50]


def test_distinct_song_count_for_skewed_user_is_split_across_tasks(spark):
    log = make_log_df(spark, (event(1, day(n % 59), song=str(n)) for n in range(5_900)))
    song_counts = window_features(log, WindowGrid.over(log)).select("unique_songs_7d")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert song_counts.collect() == [(700,)] * 5
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    _, partial_counts = get_window_shuffle_row_counts(
        song_counts._jdf.queryExecution().executedPlan()
    )
    assert partial_counts >= 4 * 5


@pytest.mark.parametrize(
    "spec", [WindowSpec(9, 2, 1), WindowSpec(70, 1, 3), WindowSpec(2, 1, 5)]
)
def test_distinct_counts_for_overlapping_long_and_gapped_windows(spark, odd_dir, spec):
    log = train_log(spark, odd_dir).dropna(subset="user_id")
    distinct_values = defaultdict(lambda: (set(), set()))
    for row, window_id in itertools.product(log.collect(), range(-60, 60)):
        age_days = (
            AS_OF
            + timedelta(days=window_id * spec.stride_days)
            - row.ts
            - ONE_MICROSECOND
        ).days
        if 0 <= age_days < spec.observe_days:
            sessions, songs = distinct_values[window_id, row.user_id]
            sessions.add(row.session_id)
            songs.add(row.song if age_days < 14 else None)
    actual = window_features(log, WindowGrid.rolling(AS_OF, spec)).collect()
    assert {
        (r.window_id, r.user_id): [r.total_sessions, r.unique_songs_14d] for r in actual
    } == {
        key: [len(values - {None}) for values in value_sets]
        for key, value_sets in distinct_values.items()
    }
