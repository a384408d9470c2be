"""Tests for incremental refresh: the training table tracks the log, rebuilding only changed windows."""

from datetime import timedelta

import pytest

from ebbwatch.operators.window_features import training_set
from ebbwatch.operators.windows import WindowGrid
from ebbwatch.plans.refresh import refresh_training_set
from ebbwatch.sources.tables import PartitionedTable
from tests.compare import assert_same_rows
from tests.made_up import (
    CANCEL_PAGE,
    FEED_ARROW_SCHEMA,
    LOG_ARROW_SCHEMA,
    START,
    event,
    assign_event_ids,
    write,
)


def day(offset):
    return START + timedelta(days=offset)


def test_refresh_rewrites_only_added_updated_or_shifted_windows(
    spark, tmp_path, monkeypatch
):
    events = assign_event_ids(
        event(1, day(offset)) for offset in (0, 10, 18, 25, 33, 40, 44)
    )
    log_path = write(tmp_path / "log.parquet", events, LOG_ARROW_SCHEMA)
    output_dir = tmp_path / "out"

    def refresh_with_event(batch_no, event_id, offset, page="Home"):
        """Refresh with one feed event, compare with a full rebuild, and return each window's files."""
        row = dict(
            event_id=event_id,
            user_id=1,
            ts=str(day(offset)),
            page=page,
            batch_no=batch_no,
        )
        feed_path = write(tmp_path / f"{batch_no}.parquet", [row], FEED_ARROW_SCHEMA)
        refreshed_df = refresh_training_set(spark, log_path, feed_path, str(output_dir))
        merged_df = spark.read.parquet(f"{output_dir}/events")
        assert_same_rows(
            refreshed_df, training_set(merged_df, WindowGrid.over(merged_df))
        )
        window_dirs = sorted(output_dir.glob("training_set/window_id=*"))
        return [set(window_dir.glob("*.parquet")) for window_dir in window_dirs]

    # The second batch is a late event on window 1's start date, an hour before the window starts.
    first = refresh_with_event(1, 20, 3)
    second = refresh_with_event(2, 21, 7 - 1 / 24)
    assert len(first) == 3 and second[0] != first[0] and second[1:] == first[1:]
    third = refresh_with_event(3, 22, 51, CANCEL_PAGE)
    assert len(third) == 4 and third[:3] == second

    original_set_partitions = PartitionedTable.set_partitions

    def fail_mid_write(table, rows, partitions):
        if table.partition != "window_id":
            return original_set_partitions(table, rows, partitions)
        original_set_partitions(table, rows.limit(0), partitions)
        raise InterruptedError

    # Backdating the latest event to be the earliest shifts every window and removes the fourth.
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "set_partitions", fail_mid_write)
        refresh_with_event(4, 22, -2)
    refresh_with_event(4, 22, -2)


@pytest.mark.parametrize(("dates", "shuffled"), [(2, False), (40, True)])
def test_log_write_shuffles_only_to_avoid_small_files(
    spark, tmp_path, shuffled_writes, dates, shuffled
):
    events = assign_event_ids(event(1, day(i % dates)) for i in range(12_000))
    log_path = write(tmp_path / "log.parquet", events, LOG_ARROW_SCHEMA)
    output_dir = f"{tmp_path}/out"
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    refresh_training_set(
        spark,
        log_path,
        write(tmp_path / "feed.parquet", [], FEED_ARROW_SCHEMA),
        output_dir,
    )
    assert shuffled_writes[f"{output_dir}/events"] == [shuffled]
    stored_df = spark.read.parquet(f"{output_dir}/events")
    assert (stored_df.count(), len(stored_df.inputFiles())) == (12_000, dates)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == max_partition_bytes
