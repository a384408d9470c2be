"""Tests for feed ingestion and prediction publishing: outputs, reruns and failure recovery."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ebbwatch.errors import SchemaError
from ebbwatch.operators.events import filter_time_range
from ebbwatch.plans import feeds, scoring, upkeep
from ebbwatch.queries.logs_sql import MERGE_FEED_INTO_LOG
from ebbwatch.sources.catalog import read_table, table_path, train_log
from ebbwatch.sources.tables import PartitionedTable
from tests.compare import assert_same_rows, read_csv_folder, run_sql
from tests.made_up import (
    FEED_ARROW_SCHEMA,
    LOG_ARROW_SCHEMA,
    event,
    assign_event_ids,
    write,
)


def make_delivery(event_id, batch_no, ts, **extra_fields):
    return {"event_id": event_id, "batch_no": batch_no, "ts": ts, **extra_fields}


def test_normalize_quarantines_invalid_rows_and_rerun_overwrites_outputs(
    spark, tmp_path
):
    # The malformed timestamps in the second and third rows are synthetic.
    rows = [
        make_delivery(1, 1, "2018-11-20 10:00:00"),
        make_delivery(2, 1, "20/11/2018", registration="2018-01-01 00:00:00"),
        make_delivery(3, 1, "2018-11-21 10:00:00", registration=""),
    ]
    output_dir = tmp_path / "out"
    feeds.normalize_feed(
        spark,
        write(tmp_path / "first.parquet", rows, FEED_ARROW_SCHEMA),
        str(output_dir),
    )
    assert [path.name for path in output_dir.glob("events/event_date=*")] == [
        "event_date=2018-11-20"
    ]
    quarantine_df = spark.read.parquet(f"{output_dir}/quarantine")
    raw_values_df = quarantine_df.select(
        "event_id", "status", "ts_text", "registration_text"
    )
    assert sorted(raw_values_df.collect()) == [
        (2, "bad_ts", "20/11/2018", "2018-01-01 00:00:00"),
        (3, "bad_registration", "2018-11-21 10:00:00", ""),
    ]

    second_path = write(
        tmp_path / "second.parquet",
        [make_delivery(4, 2, "2018-11-25 10:00:00")],
        FEED_ARROW_SCHEMA,
    )
    rerun_df = feeds.normalize_feed(spark, second_path, str(output_dir))
    assert rerun_df.select("event_id", "status").collect() == [(4, "ok")]


def test_feed_with_missing_column_is_rejected_before_writing(spark, tmp_path):
    path = write(
        tmp_path / "feed.parquet",
        [],
        FEED_ARROW_SCHEMA.remove(FEED_ARROW_SCHEMA.get_field_index("batch_no")),
    )
    with pytest.raises(SchemaError, match="batch_no is missing"):
        feeds.normalize_feed(spark, path, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_upsert_moves_event_to_new_date_partition(spark, tmp_path):
    existing_events = assign_event_ids(
        [event(1, "2018-11-01 10:00", item_in_session=4, level="paid")]
    )
    log_path = write(tmp_path / "log.parquet", existing_events, LOG_ARROW_SCHEMA)
    versions = [
        make_delivery(1, 1, "2018-11-02 10:00:00"),
        make_delivery(1, 2, "unreadable", level="free"),
    ]
    feed_path = write(tmp_path / "feed.parquet", versions, FEED_ARROW_SCHEMA)
    (merged,) = feeds.merge_feed_into_log(
        spark, log_path, feed_path, f"{tmp_path}/out"
    ).collect()
    assert (merged.ts.day, merged.item_in_session, merged.level, merged.batch_no) == (
        2,
        4,
        None,
        1,
    )


def test_partial_and_corrected_batches_are_applied_regardless_of_row_count(
    spark, tmp_path
):
    log_path = write(tmp_path / "log.parquet", [], LOG_ARROW_SCHEMA)
    output_dir = f"{tmp_path}/out"
    noon = "2018-11-02 12:00:00"

    def merge(name, *rows):
        feed_path = write(tmp_path / f"{name}.parquet", rows * 2, FEED_ARROW_SCHEMA)
        merged_df = feeds.merge_feed_into_log(spark, log_path, feed_path, output_dir)
        return sorted(row.event_id for row in merged_df.collect())

    # The malformed timestamps are synthetic.
    assert merge("first", make_delivery(1, 1, noon), make_delivery(2, 1, "broken")) == [
        1
    ]
    assert merge(
        "second", make_delivery(3, 1, noon), make_delivery(4, 1, "broken")
    ) == [1, 3]
    assert merge(
        "repaired", make_delivery(2, 1, noon), make_delivery(4, 1, "broken")
    ) == [1, 2, 3]
    quarantined_rows = spark.read.parquet(f"{output_dir}/quarantine").collect()
    assert sorted(row.event_id for row in quarantined_rows) == [2, 2, 4, 4]


def test_merge_handles_out_of_order_batches_and_interrupted_writes(
    spark, odd_dir, tmp_path, monkeypatch
):
    rows = pq.read_table(table_path(odd_dir, "log_feed")).to_pylist()
    feed_dir = tmp_path / "inbox"
    output_dir = f"{tmp_path}/out"

    def write_batches(*batch_numbers):
        for batch_no in batch_numbers:
            write(
                feed_dir / f"{batch_no}.parquet",
                [r for r in rows if r["batch_no"] == batch_no],
                FEED_ARROW_SCHEMA,
            )

    def merge():
        log_path = table_path(odd_dir, "train_log")
        return feeds.merge_feed_into_log(
            spark, log_path, str(feed_dir), output_dir, deliveries_at_once=2
        )

    write_batches(5, 3)
    merge()

    original_replace_partitions = PartitionedTable.replace_partitions

    def fail_after_partial_write(table, pending):
        if table.partition != "event_date":
            return original_replace_partitions(table, pending)
        original_replace_partitions(table, pending.limit(5))
        raise InterruptedError

    write_batches(4)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "replace_partitions", fail_after_partial_write)
        merge()

    write_batches(1, 2)
    merged_df = merge()
    assert_same_rows(merged_df, run_sql(MERGE_FEED_INTO_LOG, odd_dir))
    applied_batches = spark.read.parquet(f"{output_dir}/applied").collect()
    assert sorted(row.batch_no for row in applied_batches) == [1, 2, 3, 4, 5]
    normalized_df = feeds.normalize_feed(spark, str(feed_dir), f"{tmp_path}/check")
    assert (
        spark.read.parquet(f"{output_dir}/quarantine").count()
        == normalized_df.filter("status != 'ok'").count()
    )
    assert set(merge().inputFiles()) == set(merged_df.inputFiles())


def test_write_time_ordered_sorts_each_file_by_timestamp(
    spark, odd_dir, tmp_path, as_if_large
):
    log_df = train_log(spark, odd_dir)
    upkeep.write_time_ordered(log_df, str(tmp_path))
    row_count = 0
    for path in tmp_path.glob("ordered/event_date=*/*.parquet"):
        columns = pq.ParquetFile(path).read().to_pydict()
        sort_keys = list(zip(columns["ts"], columns["event_id"]))
        assert sort_keys == sorted(sort_keys)
        assert {f"event_date={ts.date()}" for ts in columns["ts"]} == {path.parent.name}
        row_count += len(sort_keys)
    assert row_count == log_df.count()

    start = datetime(2018, 11, 3, 12)
    end = datetime(2018, 11, 6)
    range_df = upkeep.read_time_range(spark, f"{tmp_path}/ordered", start, end)
    assert_same_rows(
        range_df.select(log_df.columns), filter_time_range(log_df, start, end)
    )
    assert (
        upkeep.write_time_ordered(log_df.filter("event_id <= 3"), str(tmp_path)).count()
        == 3
    )


def test_publish_overwrites_only_affected_run_partitions(spark, odd_dir, tmp_path):
    scores_path = table_path(odd_dir, "member_scores")
    runs_path = table_path(odd_dir, "model_runs")
    predictions = scoring.publish_predictions(
        spark, scores_path, runs_path, str(tmp_path)
    ).collect()

    def read_published():
        run_dirs = Path(tmp_path).glob("runs/run_id=*")
        return {
            int(path.name[7:]): read_csv_folder(path, "id,target") for path in run_dirs
        }

    expected = {
        run_id: sorted(
            (row.user_id, row.target) for row in predictions if row.run_id == run_id
        )
        for run_id in (1, 2, 3, 4)
    }
    assert read_published() == expected

    single_user_df = read_table(spark, odd_dir, "member_scores").filter(
        "run_id = 2 AND user_id = 0"
    )
    single_user_df.write.parquet(f"{tmp_path}/retry")
    scoring.publish_predictions(spark, f"{tmp_path}/retry", runs_path, str(tmp_path))
    assert read_published() == expected | {2: expected[2][:1]}
