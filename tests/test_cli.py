"""Tests for the CLI commands and settings overrides."""

import json
from datetime import datetime

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ebbwatch.cli import main
from ebbwatch.errors import SettingsError
from ebbwatch.plans.examples import TrainingExamples
from ebbwatch.plans.training import fit_untuned
from ebbwatch.queries import cohorts_sql, profiling_sql
from ebbwatch.settings import DEFAULT_SETTINGS
from ebbwatch.sources.catalog import table_path, train_log
from ebbwatch.sources.logs import EXPORT_COLUMN_MAPPING
from tests.compare import assert_same_rows, read_csv_folder, run_sql


@pytest.fixture
def run(spark, odd_dir):
    """Return a CLI runner that resolves table names in option values to table paths."""

    def run_command(command, output_dir, **options):
        arguments = [command, "--quick", "--out", str(output_dir)]
        for name, value in options.items():
            is_table = isinstance(value, str) and value.isidentifier()
            arguments += [f"--{name.replace('_', '-')}"]
            arguments += [table_path(odd_dir, value) if is_table else str(value)]
        return main(arguments)

    return run_command


def test_overrides_are_cast_to_default_types():
    settings = DEFAULT_SETTINGS.updated(
        {
            "as_of": "2024-01-31",
            "search": {"trees": [5], "seconds": 60},
            "pages": {"play": "Play"},
        }
    )
    assert (settings.as_of, settings.pages.play) == (datetime(2024, 1, 31), "Play")
    assert (settings.search.trees, settings.search.seconds, settings.search.trials) == (
        (5,),
        60,
        150,
    )


@pytest.mark.parametrize(
    ("overrides", "message"),
    [
        ({"serch": {}}, "no field serch"),
        ({"search": {"trials": "many"}}, "settings.search.trials must be like 150"),
        ({"training": {"positive_share": 1}}, "between 0 and 1"),
        ({"windows": {"stride_days": 0}}, "at least one day"),
        ({"search": {"max_depth": [9, 5]}}, "max_depth must be a positive range"),
        ({"pages": {"bad_actions": ["Thumbs Down"]}}, "not the name of an action"),
        ({"as_of": "yesterday"}, "settings.as_of"),
        ({"as_of": "2024-01-31T00:00+01:00"}, "no time zone"),
    ],
)
def test_invalid_settings_raise_descriptive_error(overrides, message):
    with pytest.raises(SettingsError, match=message):
        DEFAULT_SETTINGS.updated(overrides)


def test_invalid_input_prints_error_and_exits_with_status_2(run, tmp_path, capsys):
    assert run("train", tmp_path, train_log="train_log", score_log="watch_list") == 2
    assert capsys.readouterr().err.startswith("ebbwatch: unusable input: ts is missing")
    assert run("profile", tmp_path, log="no_such_log") == 2
    assert capsys.readouterr().err.startswith("ebbwatch: no Parquet data at")
    assert not list(tmp_path.iterdir())


def test_train_is_idempotent_and_score_accepts_later_as_of(spark, run, tmp_path):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(
        json.dumps({"search": {"trees": [2]}, "training": {"member_seeds": [1]}})
    )
    log_options = {"train_log": "train_log", "score_log": "score_log"}
    assert run("train", tmp_path / "job", settings=settings_path, **log_options) == 0
    predictions = read_csv_folder(tmp_path / "job" / "predictions", "id,target")
    assert run("train", tmp_path / "job", settings=settings_path, **log_options) == 0
    assert read_csv_folder(tmp_path / "job" / "predictions", "id,target") == predictions

    score_options = {
        "model": tmp_path / "job" / "model",
        "log": "score_log",
        "as_of": "2019-06-01",
    }
    assert run("score", tmp_path / "later", **score_options) == 0
    later_predictions = read_csv_folder(tmp_path / "later" / "predictions", "id,target")
    assert later_predictions and later_predictions == [
        (user_id, 0) for user_id, _ in predictions
    ]


def test_profile_command_writes_report(spark, run, odd_dir, tmp_path):
    assert run("profile", tmp_path, log="train_log") == 0
    assert len(list(tmp_path.iterdir())) == 14
    profiles = (
        spark.read.parquet(f"{tmp_path}/{kind}_profile") for kind in ("numeric", "text")
    )
    assert [profile.count() for profile in profiles] == [6, 5]
    histograms_df = spark.read.parquet(f"{tmp_path}/histograms")
    assert_same_rows(histograms_df, run_sql(profiling_sql.HISTOGRAMS, odd_dir))


def test_cohorts_command_writes_report_for_small_cohort(spark, run, odd_dir, tmp_path):
    assert run("cohorts", tmp_path, log="train_log", users_per_class=6) == 0
    assert len(list(tmp_path.iterdir())) == 16
    matrix_df = spark.read.parquet(f"{tmp_path}/user_feature_matrix")
    user_ids = tuple(row.user_id for row in matrix_df.collect())
    assert len(user_ids) == 12
    expected_sql = (
        f"FROM ({cohorts_sql.USER_FEATURE_MATRIX}) WHERE user_id IN {user_ids}"
    )
    assert_same_rows(matrix_df, run_sql(expected_sql, odd_dir))


@pytest.mark.parametrize(
    ("command", "options", "output"),
    [
        ("normalize-feed", {"feed": "log_feed"}, "quarantine"),
        ("merge-feed", {"log": "train_log", "feed": "log_feed"}, "applied"),
        ("refresh-examples", {"log": "train_log", "feed": "log_feed"}, "training_set"),
        ("backtest", {"log": "train_log"}, "window_aucs"),
        ("order-log", {"log": "score_log"}, "ordered"),
        ("sketch-log", {"log": "score_log"}, "distinct_counts"),
        ("stream-feed", {"feed": "log_feed"}, "events"),
        ("stream-daily", {"log": "score_log"}, "daily_activity"),
        ("stream-sessions", {"log": "score_log"}, "sessions"),
        ("stream-engagement", {"log": "score_log"}, "engagement"),
    ],
)
def test_maintenance_commands_write_output_tables(
    spark, run, tmp_path, command, options, output
):
    assert run(command, tmp_path, **options) == 0
    assert not spark.read.parquet(f"{tmp_path}/{output}").isEmpty()


@pytest.fixture(scope="module")
def twins(spark, odd_dir, tmp_path_factory):
    """Return a directory with a timestamp log, its raw export in epoch seconds, and a model."""
    base_dir = tmp_path_factory.mktemp("twins")
    log = pq.read_table(table_path(odd_dir, "score_log"))
    columns = dict(zip(log.schema.names, log.columns))
    timestamps = {
        name: pc.floor_temporal(log[name], unit="second")
        for name in ("ts", "registration")
    }
    epoch_seconds = {
        name: t.cast(pa.timestamp("s")).cast(pa.int64())
        for name, t in timestamps.items()
    }
    export_names = {
        log_name: raw_name for raw_name, log_name in EXPORT_COLUMN_MAPPING.items()
    }
    pq.write_table(pa.table(columns | timestamps), base_dir / "ms.parquet")
    pq.write_table(
        pa.table(columns | epoch_seconds).rename_columns(export_names),
        base_dir / "s.parquet",
    )
    for unit in ("ms", "s"):
        (base_dir / f"{unit}.json").write_text(json.dumps({"epoch_unit": unit}))
    settings = DEFAULT_SETTINGS.updated(
        {"search": {"trees": [2]}, "training": {"member_seeds": [1]}}
    )
    fit_untuned(TrainingExamples.of(train_log(spark, odd_dir)), settings).save(
        spark, f"{base_dir}/model"
    )
    return base_dir


@pytest.mark.parametrize(
    ("command", "output"),
    [
        ("merge-feed", "events"),
        ("stream-daily", "daily_activity"),
        ("stream-sessions", "sessions"),
        ("stream-engagement", "engagement"),
        ("stream-risk", "risk/tier-*"),
    ],
)
def test_epoch_seconds_export_matches_timestamp_log_output(
    spark, run, twins, tmp_path, capsys, command, output
):
    extra_options = {
        "merge-feed": {"feed": "log_feed"},
        "stream-risk": {"model": twins / "model"},
    }

    def run_with_unit(name, unit):
        log_path = twins / f"{name}.parquet"
        settings_path = twins / f"{unit}.json"
        return run(
            command,
            tmp_path / name,
            log=log_path,
            settings=settings_path,
            **extra_options.get(command, {}),
        )

    assert run_with_unit("ms", "ms") == run_with_unit("s", "s") == 0
    assert_same_rows(
        *(spark.read.parquet(f"{tmp_path}/{name}/{output}") for name in ("s", "ms"))
    )
    if command.startswith("stream"):
        assert (
            run_with_unit("s", "ms") == 2
            and "another epoch_unit" in capsys.readouterr().err
        )
