"""Tests for reading logs, materializing intermediate results and upserting into tables."""

from datetime import timezone
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from ebbwatch.errors import SchemaError, SettingsError
from ebbwatch.operators.behaviour import user_feature_matrix
from ebbwatch.operators.lookback import Cohort
from ebbwatch.queries import logs, windows
from ebbwatch.sources import files, tables
from ebbwatch.sources.frames import create_local_dataframe
from ebbwatch.sources.logs import LOG_SCHEMA, normalize_log, read_log, stream_log
from ebbwatch.sources.scratch import (
    checkpoint,
    materialize,
    get_checkpoint_dir,
    temporary_tables,
)
from ebbwatch.sources.tables import KeyedTable, PartitionedTable, materialize_table
from tests.made_up import AS_OF, CANCEL_PAGE, LOG_ARROW_SCHEMA, make_log_df, write


def log_schema_with_types(**types):
    return pa.schema(
        [
            field.with_type(types.get(field.name, field.type))
            for field in LOG_ARROW_SCHEMA
        ]
    )


def test_raw_export_is_normalized_and_yields_features(spark, tmp_path):
    string_fields = dict.fromkeys(
        ["userId", "page", "level", "gender", "artist", "song"], pa.string()
    )
    time_fields = dict.fromkeys(["time", "registration"], pa.timestamp("us"))
    schema = pa.schema(
        string_fields | time_fields | {"sessionId": pa.int32(), "length": pa.float32()}
    )
    row = {"userId": "u1", "time": AS_OF, "sessionId": 5, "length": float("nan")}
    write(
        tmp_path / "b.parquet", [row | {"level": "paid", "page": CANCEL_PAGE}], schema
    )
    write(
        tmp_path / "a.parquet",
        [row | {"level": "free"}, row | {"userId": "u2"}],
        schema,
    )

    log = read_log(spark, str(tmp_path))
    assert log.columns == LOG_SCHEMA.names
    ordered_df = log.orderBy("event_id").select(
        "user_id", "level", "length", "item_in_session"
    )
    expected = [("u1", "free"), ("u2", None), ("u1", "paid")]
    assert ordered_df.collect() == [(*prefix, None, None) for prefix in expected]
    matrix = user_feature_matrix(Cohort.of(log)).select(
        "user_id", "cancelled", "is_paid"
    )
    assert sorted(matrix.collect()) == [("u1", 1, 1), ("u2", 0, 0)]


@pytest.mark.parametrize(
    ("kind", "stored", "unit"),
    [
        (pa.string(), "2018-11-20T00:00:00", "ms"),
        (pa.int64(), 1_542_672_000_000, "ms"),
        (pa.int32(), 1_542_672_000, "s"),
        (pa.timestamp("us", "UTC"), AS_OF.replace(tzinfo=timezone.utc), "ms"),
        (pa.timestamp("ms"), AS_OF, "ms"),
        (pa.timestamp("ns"), AS_OF, "ns"),
    ],
)
def test_timestamps_are_coerced(spark, tmp_path, kind, stored, unit):
    rows = [{"event_id": 1, "ts": stored, "registration": stored}]
    path = write(
        tmp_path / "log.parquet",
        rows,
        log_schema_with_types(ts=kind, registration=kind),
    )
    assert read_log(spark, path, unit).select("ts", "registration").collect() == [
        (AS_OF, AS_OF)
    ]


def test_unparseable_timestamp_raises_instead_of_dropping_row(spark, tmp_path):
    rows = [{"event_id": 7, "ts": "soon"}]
    path = write(tmp_path / "log.parquet", rows, log_schema_with_types(ts=pa.string()))
    with pytest.raises(PySparkException, match="event 7 has no readable ts: soon"):
        read_log(spark, path).collect()


def test_schema_error_lists_all_missing_and_mistyped_columns(spark):
    log = make_log_df(spark, [])
    invalid_df = log.drop("page", "item_in_session").withColumn("length", log.song)
    with pytest.raises(
        SchemaError, match="page is missing; length is string, not double$"
    ):
        normalize_log(invalid_df)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir, capsys):
    logs.time_slice(spark, odd_dir).explain("formatted")
    assert "GreaterThanOrEqual(ts,2018-10-31T00:00)" in capsys.readouterr().out

    windows.page_pivot(spark, odd_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<user_id:bigint,ts:timestamp_ntz,page:string>" in plan
    assert "Join" not in plan


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )
    assert checkpoint(spark.range(3)).count() == 3
    assert list(Path(checkpoint_dir).glob("*/rdd-*"))


def test_temporary_tables_deletes_only_tables_created_in_its_scope(spark):
    def table_exists(df):
        return files.exists(spark, df.inputFiles()[0])

    unscoped_df = materialize(spark.range(1))
    with temporary_tables():
        outer_df = materialize(spark.range(2))
        with temporary_tables():
            inner_df = materialize(spark.range(3))
        assert table_exists(outer_df) and not table_exists(inner_df)
    assert table_exists(unscoped_df) and not table_exists(outer_df)


def test_output_cannot_overwrite_its_own_input(spark, tmp_path):
    stored_df = materialize_table(spark.range(3), f"{tmp_path}/my tables", "numbers")
    with pytest.raises(SettingsError, match="both an input and an output"):
        materialize_table(
            stored_df.filter("id > 0"), f"{tmp_path}/my tables", "numbers"
        )
    assert stored_df.count() == 3


def test_stream_accepts_empty_dir_but_rejects_missing_column(spark, tmp_path):
    assert stream_log(spark, str(tmp_path)).isStreaming
    write(
        tmp_path / "first.parquet",
        [],
        LOG_ARROW_SCHEMA.remove(LOG_ARROW_SCHEMA.get_field_index("page")),
    )
    with pytest.raises(SchemaError, match="page is missing"):
        stream_log(spark, str(tmp_path))


def test_checkpoint_dir_is_optional_only_in_local_mode():
    def make_unconfigured_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert Path(get_checkpoint_dir(make_unconfigured_session("local[4]"))).is_dir()
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_unconfigured_session("yarn"))


def test_truncated_json_file_is_treated_as_missing(spark, tmp_path):
    files.write_json(spark, f"{tmp_path}/whole.json", {"name": "é"})
    (tmp_path / "half.json").write_text('{"name": ')
    actual = [
        files.read_json(spark, f"{tmp_path}/{name}.json")
        for name in ("whole", "half", "no")
    ]
    assert actual == [{"name": "é"}, None, None]


@pytest.fixture
def table(spark, tmp_path):
    schema = StructType.fromDDL("id bigint, day int, note string")
    keyed_table = KeyedTable(
        spark, f"{tmp_path}/table", schema, "day", ["id"], movable=True
    )
    keyed_table.upsert(
        make_table_df(
            keyed_table, (1, 1, "old"), (2, 1, "old"), (3, 2, "old"), (4, 3, "old")
        )
    )
    return keyed_table


def make_table_df(table, *rows):
    records = (dict(zip(table.schema.names, row)) for row in rows)
    return create_local_dataframe(table.spark, records, table.schema)


def test_upsert_moves_rows_without_rewriting_other_partitions(table):
    untouched_files = table.read([3]).inputFiles()
    table.upsert(make_table_df(table, (2, 1, "new"), (3, 5, "moved"), (9, 5, "added")))
    table.upsert(make_table_df(table))
    assert sorted(table.read().collect()) == [
        (1, 1, "old"),
        (2, 1, "new"),
        (3, 5, "moved"),
        (4, 3, "old"),
        (9, 5, "added"),
    ]
    assert table.read([3]).inputFiles() == untouched_files
    assert table.spark.read.parquet(table.path).count() == 5


def test_next_upsert_recovers_rows_lost_in_interrupted_upsert(table, monkeypatch):
    def fail_mid_write(self, rows):
        make_table_df(self).drop("day").write.parquet(
            f"{self.path}/day=1", mode="overwrite"
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "replace_partitions", fail_mid_write)
        table.upsert(make_table_df(table, (2, 1, "new")))
    assert table.read([1]).isEmpty()

    table.upsert(make_table_df(table, (4, 3, "later")))
    expected = [(1, 1, "old"), (2, 1, "new"), (3, 2, "old"), (4, 3, "later")]
    assert sorted(table.read().collect()) == expected


def test_unchanged_rows_are_written_once_and_survive_interrupted_file_move(
    table, monkeypatch
):
    original_move = files.move_parquet_files

    def move_then_fail(*args):
        original_move(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move_parquet_files", move_then_fail)
        table.upsert(make_table_df(table, (2, 1, "new"), (7, 2, "added")))
    (staged_file,) = Path(table.path).glob("_pending/rows/changed=0/day=2/*.parquet")

    table.recover()
    assert (Path(table.path) / "day=2" / staged_file.name).exists()
    expected = [
        (1, 1, "old"),
        (2, 1, "new"),
        (3, 2, "old"),
        (4, 3, "old"),
        (7, 2, "added"),
    ]
    assert sorted(table.read().collect()) == expected


def test_unchanged_rows_are_not_shuffled(table, as_if_large, shuffled_writes):
    table.upsert(make_table_df(table, (2, 1, "new"), (7, 2, "added")))
    assert shuffled_writes[f"{table.path}/_pending/rows/changed=0"] == [False]
    expected = [
        (1, 1, "old"),
        (2, 1, "new"),
        (3, 2, "old"),
        (4, 3, "old"),
        (7, 2, "added"),
    ]
    assert sorted(table.read().collect()) == expected


def test_upsert_handles_replaced_keys_exceeding_batch_limit(
    table, as_if_large, shuffled_writes, monkeypatch
):
    def exclude_last_key(changes, stored):
        return changes.join(stored.filter("id < 4"), "id", "left_semi")

    monkeypatch.setattr(tables, "KEYS_AT_ONCE", 1)
    table.upsert(
        make_table_df(table, *((key, 5, "moved") for key in (1, 2, 3, 4))),
        exclude_last_key,
    )
    assert shuffled_writes[f"{table.path}/_pending/rows/changed=0"] == [
        True,
        False,
        False,
    ]
    expected = [(1, 5, "moved"), (2, 5, "moved"), (3, 5, "moved"), (4, 3, "old")]
    assert sorted(table.read().collect()) == expected


def test_upsert_prunes_partitions_without_matching_keys(table):
    initial_versions = table.versions()
    # Add a corrupt file so that any Spark read of this partition fails.
    (Path(table.path) / "day=3" / "unreadable.parquet").write_text("not Parquet")
    table.upsert(make_table_df(table, (1, 2, "moved")))
    table.upsert(make_table_df(table, (1, 1, "back")))
    assert sorted(table.read([1, 2]).collect()) == [
        (1, 1, "back"),
        (2, 1, "old"),
        (3, 2, "old"),
    ]
    assert [
        day
        for day in initial_versions
        if initial_versions[day] == table.versions()[day]
    ] == ["3"]
