"""Tests that streams match batch results across micro-batches, late events, failures and restarts."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ebbwatch.errors import SettingsError
from ebbwatch.operators.window_features import scoring_frame
from ebbwatch.operators.windows import WindowGrid
from ebbwatch.plans.examples import TrainingExamples
from ebbwatch.plans.training import fit_untuned
from ebbwatch.queries import logs_sql, streams_sql
from ebbwatch.settings import QUICK_SETTINGS
from ebbwatch.sources.catalog import score_log, table_path, train_log
from ebbwatch.sources.feed import stream_feed
from ebbwatch.sources.logs import stream_log
from ebbwatch.sources.scratch import get_checkpoint_dir
from ebbwatch.sources.tables import KeyedTable
from ebbwatch.streaming import runs
from ebbwatch.streaming.daily import track_daily_activity
from ebbwatch.streaming.ingest import ingest_feed
from ebbwatch.streaming.journal import MicroBatchTable
from ebbwatch.streaming.sessions import track_sessions
from ebbwatch.streaming.windows import read_current_risk, track_engagement, track_risk
from tests.compare import assert_same_rows, run_sql
from tests.made_up import LOG_ARROW_SCHEMA, event, assign_event_ids, write


@pytest.fixture
def run_with_a_failure(odd_dir, tmp_path, monkeypatch):
    """Return a function that streams a randomly ordered table in three runs and returns the result.

    The second run fails after its micro-batch's last write but before the commit. The third
    replays that micro-batch, then processes a large, a tiny and an empty one. The compaction
    fan-in is set to 2, so both the failure and the replay coincide with a compaction.
    """
    monkeypatch.setattr(runs, "FAN_IN", 2)

    def run(table_name, start_stream, last_write=(KeyedTable, "upsert")):
        table = pq.read_table(table_path(odd_dir, table_name))
        rows = table.to_pylist()
        input_dir = tmp_path / "inbox"
        bulk_rows, late_rows = rows[:-3], rows[-3:]

        def process_files(**files):
            for name, file_rows in files.items():
                write(input_dir / f"{name}.parquet", file_rows, table.schema)
            return start_stream(str(input_dir), f"{tmp_path}/out").result()

        process_files(first=bulk_rows[0::3])

        original_write = getattr(*last_write)

        def write_then_fail(target, *args):
            result = original_write(target, *args)
            if target.path.endswith("digests"):
                return result
            raise InterruptedError

        expect_failure = pytest.raises(
            StreamingQueryException, match="InterruptedError"
        )
        with monkeypatch.context() as patch, expect_failure:
            patch.setattr(*last_write, write_then_fail)
            process_files(second=bulk_rows[1::3])
        return process_files(third=bulk_rows[2::3], tiny=late_rows, empty=[])

    return run


@pytest.mark.parametrize(
    ("track", "table_name", "sql"),
    [
        (track_daily_activity, "train_log", streams_sql.STREAM_DAILY_ACTIVITY),
        (track_sessions, "train_log", streams_sql.STREAM_SESSIONS),
        (track_engagement, "score_log", streams_sql.STREAM_SLIDING_ENGAGEMENT),
    ],
    ids=["daily", "sessions", "engagement"],
)
def test_events_are_processed_exactly_once(
    spark, odd_dir, run_with_a_failure, track, table_name, sql
):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_tables = set(checkpoint_dir.glob("table-*"))
    result = run_with_a_failure(
        table_name,
        lambda input_dir, output_dir: track(
            stream_log(spark, input_dir, files_per_batch=1), output_dir
        ),
    )
    expected = run_sql(sql, odd_dir)
    assert_same_rows(result.select(expected.schema.names), expected)
    assert set(checkpoint_dir.glob("table-*")) == existing_tables


def test_ingest_deduplicates_retries_across_batches(
    spark, odd_dir, tmp_path, run_with_a_failure
):
    result = run_with_a_failure(
        "log_feed",
        lambda input_dir, output_dir: ingest_feed(
            stream_feed(spark, input_dir, files_per_batch=1), output_dir
        ),
        last_write=(MicroBatchTable, "append"),
    )
    expected = run_sql(streams_sql.STREAM_INGEST_FEED, odd_dir)
    assert_same_rows(result.select(expected.schema.names), expected)

    invalid_rows_sql = (
        f"SELECT event_id, status FROM ({logs_sql.NORMALIZE_FEED}) WHERE status != 'ok'"
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine").select(
        "event_id", "status"
    )
    assert_same_rows(quarantine_df, run_sql(invalid_rows_sql, odd_dir))


def test_streaming_risk_scores_match_batch_scores(
    spark, odd_dir, tmp_path, run_with_a_failure
):
    settings = QUICK_SETTINGS.updated(
        {"search": {"trees": [4]}, "training": {"member_seeds": [1, 2]}}
    )
    ensemble = fit_untuned(TrainingExamples.of(train_log(spark, odd_dir)), settings)
    ensemble.save(spark, f"{tmp_path}/model")
    streamed_df = run_with_a_failure(
        "score_log",
        lambda input_dir, output_dir: track_risk(
            stream_log(spark, input_dir, 1), f"{tmp_path}/model", output_dir
        ),
        last_write=(runs.SortedRunStore, "append"),
    )
    features = scoring_frame(
        score_log(spark, odd_dir), WindowGrid.ending_at(settings.as_of)
    )
    event_count = (
        features.is_night
        + features.is_morning
        + features.is_afternoon
        + features.is_evening
    )
    batch_df = ensemble.decide(features.withColumn("observed_events", event_count))
    columns = ["user_id", "observed_events", "has_activity", "risk_score", "target"]
    assert batch_df.select("risk_score").distinct().count() > 2
    assert_same_rows(streamed_df.select(columns), batch_df.select(columns))
    assert_same_rows(read_current_risk(spark, f"{tmp_path}/out"), streamed_df)


def make_sum_run_store(spark, folder, df):
    def merge(partials):
        return partials.groupBy("user_id", "item").agg(F.sum("n").alias("n"))

    return runs.SortedRunStore(spark, str(folder), df.schema, ["user_id"], merge)


def test_runs_are_compacted_as_they_accumulate(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runs, "FAN_IN", 3)
    df = spark.sql("SELECT 1 AS user_id, 1 AS item, 1L AS n")
    store = make_sum_run_store(spark, tmp_path, df)
    for batch_id in range(10):
        assert store.append(df, batch_id).collect() == [(1, 1, 1)]
    assert sorted(store.before(10).collect()) == [(1, 1, 1), (1, 1, 9)]
    assert store.read().collect() == [(1, 1, 10)]


def test_small_lookup_and_append_avoid_full_scan_and_rewrite(spark, tmp_path):
    df = spark.range(200_000).selectExpr(
        "id % 2000 AS user_id", "id AS item", "1L AS n"
    )
    store = make_sum_run_store(spark, tmp_path, df)
    initial_files = set(store.append(df, 0).inputFiles())
    users = spark.range(0, 2000, 50).toDF("user_id")
    matched_df = runs.apply_pushdown_filter(store.before(1), users, "user_id")
    assert len(matched_df.collect()) == 4_000
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 20_000
    store.append(matched_df, 1)
    assert initial_files < set(store.before(2).inputFiles())


def test_stream_accepts_string_ids_and_timestamps(spark, tmp_path):
    string_columns = ("user_id", "ts")
    schema = pa.schema(
        [
            f.with_type(pa.string()) if f.name in string_columns else f
            for f in LOG_ARROW_SCHEMA
        ]
    )
    for i in (1, 2):
        row = dict(event_id=i, user_id="u", ts="2018-11-19 10:00:00", session_id=i)
        write(tmp_path / "inbox" / f"{i}.parquet", [row], schema)
    log = stream_log(spark, f"{tmp_path}/inbox", files_per_batch=1)
    windows = track_engagement(log, f"{tmp_path}/out").result().orderBy("obs_end")
    counts = windows.select("user_id", "total_sessions", "sessions_3d").collect()
    assert counts == [("u", 2, 2), ("u", 2, 0), ("u", 2, 0)]


def test_stream_accepts_export_without_event_ids(spark, tmp_path):
    schema = LOG_ARROW_SCHEMA.remove(LOG_ARROW_SCHEMA.get_field_index("event_id"))
    write(
        tmp_path / "inbox" / "1.parquet",
        [event(1, "2018-11-19", session_id=1)] * 2,
        schema,
    )
    windows = track_engagement(
        stream_log(spark, f"{tmp_path}/inbox"), f"{tmp_path}/out"
    ).result()
    assert [row.total_sessions for row in windows.collect()] == [1, 1, 1]


def test_rejects_restart_with_different_window_grid_or_stream(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    log = stream_log(spark, f"{tmp_path}/inbox")
    output_dir = f"{tmp_path}/out"
    assert track_engagement(log, output_dir).result().isEmpty()
    with pytest.raises(SettingsError, match="another window grid"):
        track_engagement(
            log, output_dir, QUICK_SETTINGS.updated({"as_of": "2018-11-21"})
        )
    with pytest.raises(SettingsError, match="another stream"):
        track_sessions(log, output_dir)


def test_polling_stream_picks_up_new_files(spark, tmp_path):
    events = assign_event_ids(
        event(1, f"2018-11-0{day} 10:00", session_id=7) for day in (2, 1)
    )
    write(tmp_path / "inbox" / "first.parquet", events[:1], LOG_ARROW_SCHEMA)
    stream = track_sessions(
        stream_log(spark, f"{tmp_path}/inbox"), f"{tmp_path}/out", poll_seconds=1
    )
    try:
        stream.query.processAllAvailable()
        # Hard-link the file once it is fully written, so the stream never reads a partial file.
        write(tmp_path / "late.parquet", events[1:], LOG_ARROW_SCHEMA)
        (tmp_path / "inbox" / "late.parquet").hardlink_to(tmp_path / "late.parquet")
        # The first call may return based on a directory listing started before the file existed.
        stream.query.processAllAvailable()
        stream.query.processAllAvailable()
    finally:
        stream.query.stop()
    assert stream.result().select("event_count", "duration_seconds").collect() == [
        (2, 86_400)
    ]
