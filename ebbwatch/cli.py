"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.errors import EbbwatchError, SettingsError
from ebbwatch.plans import (
    backtest,
    comparison,
    feeds,
    refresh,
    reports,
    scoring,
    sequence_training,
    training,
    upkeep,
)
from ebbwatch.session import build_session
from ebbwatch.settings import DEFAULT_SETTINGS, QUICK_SETTINGS, Settings
from ebbwatch.sources.feed import stream_feed
from ebbwatch.sources.logs import read_log, stream_log
from ebbwatch.sources.scratch import temporary_tables
from ebbwatch.sources.tables import materialize_table
from ebbwatch.streaming.daily import track_daily_activity
from ebbwatch.streaming.ingest import ingest_feed
from ebbwatch.streaming.sessions import track_sessions
from ebbwatch.streaming.windows import track_engagement, track_risk

Job = Callable[[SparkSession, Namespace, Settings], None]


def _read_input_log(
    spark: SparkSession, args: Namespace, settings: Settings
) -> DataFrame:
    return read_log(spark, args.log, settings.epoch_unit)


def _read_input_stream(
    spark: SparkSession, args: Namespace, settings: Settings
) -> DataFrame:
    return stream_log(spark, args.log, epoch_unit=settings.epoch_unit)


def _profile(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Profile a log's columns and audit its cancellations."""
    reports.profile_report(spark, args.log, args.out, settings)


def _compare_cohorts(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Compare the last days of activity of churned and retained users."""
    reports.cohort_report(spark, args.log, args.out, settings, args.users_per_class)


def _train(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Tune and fit the boosted ensemble, then predict churn for users in the scoring log."""
    training.train_and_score(spark, args.train_log, args.score_log, args.out, settings)


def _score(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Predict churn for a log's users with a saved ensemble."""
    scoring.score_with_saved_model(
        spark, args.model, args.log, settings.as_of, args.out, settings.epoch_unit
    )


def _backtest(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Score and evaluate each historical window with a model trained on point-in-time data."""
    backtest.backtest(spark, args.log, args.out, settings)


def _publish_predictions(spark: SparkSession, args: Namespace, _: Settings) -> None:
    """Convert logged ensemble member probabilities into binary predictions for each run."""
    scoring.publish_predictions(spark, args.member_scores, args.runs, args.out)


def _train_sequences(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Fit the sequence model, then predict churn for users in the scoring log."""
    sequence_training.train_and_score(
        spark, args.train_log, args.score_log, args.out, settings
    )


def _compute_training_curve(
    spark: SparkSession, args: Namespace, settings: Settings
) -> None:
    """Report the sequence model's loss and accuracy for each training epoch."""
    curve_df = sequence_training.training_curve(
        _read_input_log(spark, args, settings), settings
    )
    materialize_table(curve_df, args.out, "training_curve").orderBy("pass_no").show(
        settings.sequences.passes
    )


def _compare_models(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Compare the sequence model with the boosted ensemble."""
    comparison_df = comparison.compare_model_families(
        _read_input_log(spark, args, settings), settings
    )
    materialize_table(comparison_df, args.out, "model_families").show(vertical=True)


def _normalize_feed(spark: SparkSession, args: Namespace, _: Settings) -> None:
    """Split a feed into typed events and quarantined records."""
    feeds.normalize_feed(spark, args.feed, args.out)


def _merge_feed(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Upsert a feed's new deliveries into a stored copy of the log."""
    feeds.merge_feed_into_log(spark, args.log, args.feed, args.out, settings.epoch_unit)


def _refresh_examples(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Merge a feed into the stored log and rebuild the affected training windows."""
    refresh.refresh_training_set(spark, args.log, args.feed, args.out, settings)


def _sort_log(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Rewrite a log sorted by time and partitioned by date."""
    upkeep.write_time_ordered(_read_input_log(spark, args, settings), args.out)


def _sketch_log(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Refresh a log's daily sketches and use them to estimate distinct counts."""
    estimates_df = upkeep.refresh_distinct_counts(
        _read_input_log(spark, args, settings), args.out
    )
    materialize_table(estimates_df, args.out, "distinct_counts")


def _stream_feed(spark: SparkSession, args: Namespace, _: Settings) -> None:
    """Ingest incoming deliveries into an append-only event table."""
    ingest_feed(stream_feed(spark, args.feed), args.out, args.poll_seconds).wait()


def _stream_daily(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Incrementally update each user's daily activity counts."""
    log = _read_input_stream(spark, args, settings)
    track_daily_activity(log, args.out, settings.pages, args.poll_seconds).wait()


def _stream_sessions(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Incrementally update the listening sessions table."""
    log = _read_input_stream(spark, args, settings)
    track_sessions(log, args.out, settings.pages, args.poll_seconds).wait()


def _stream_engagement(
    spark: SparkSession, args: Namespace, settings: Settings
) -> None:
    """Incrementally update each user's sliding-window engagement metrics."""
    track_engagement(
        _read_input_stream(spark, args, settings), args.out, settings, args.poll_seconds
    ).wait()


def _stream_risk(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Incrementally update each user's churn risk score with a saved ensemble."""
    log = _read_input_stream(spark, args, settings)
    track_risk(log, args.model, args.out, settings.as_of, args.poll_seconds).wait()


_OPTIONS = {
    "--log": {"required": True, "help": "activity log, a Parquet file or folder"},
    "--train-log": {"required": True, "help": "activity log to learn from"},
    "--score-log": {"required": True, "help": "activity log of the users to score"},
    "--feed": {"required": True, "help": "deliveries, a Parquet file or folder"},
    "--model": {"required": True, "help": "the model folder that 'train' wrote"},
    "--member-scores": {
        "required": True,
        "help": "table of the members' probabilities",
    },
    "--runs": {
        "required": True,
        "help": "table of each run's threshold and inactive rate",
    },
    "--users-per-class": {
        "type": int,
        "help": "look at a small cohort instead of all users",
    },
    "--poll-seconds": {
        "type": int,
        "help": "keep running and look for new files this often",
    },
    "--out": {"required": True, "help": "folder for the job's outputs"},
    "--settings": {"type": Path, "help": "JSON file that overrides settings"},
    "--as-of": {"help": "scoring time, such as 2018-11-20"},
    "--quick": {
        "action": "store_true",
        "help": "start from few trials and small trees",
    },
    "--cores": {
        "type": int,
        "help": "run on this many local cores; omit under spark-submit",
    },
}
_SHARED_OPTIONS = ("--out", "--settings", "--as-of", "--quick", "--cores")

_COMMANDS: dict[str, tuple[Job, tuple[str, ...]]] = {
    "profile": (_profile, ("--log",)),
    "cohorts": (_compare_cohorts, ("--log", "--users-per-class")),
    "train": (_train, ("--train-log", "--score-log")),
    "score": (_score, ("--model", "--log")),
    "backtest": (_backtest, ("--log",)),
    "publish": (_publish_predictions, ("--member-scores", "--runs")),
    "train-sequences": (_train_sequences, ("--train-log", "--score-log")),
    "training-curve": (_compute_training_curve, ("--log",)),
    "compare-models": (_compare_models, ("--log",)),
    "normalize-feed": (_normalize_feed, ("--feed",)),
    "merge-feed": (_merge_feed, ("--log", "--feed")),
    "refresh-examples": (_refresh_examples, ("--log", "--feed")),
    "order-log": (_sort_log, ("--log",)),
    "sketch-log": (_sketch_log, ("--log",)),
    "stream-feed": (_stream_feed, ("--feed", "--poll-seconds")),
    "stream-daily": (_stream_daily, ("--log", "--poll-seconds")),
    "stream-sessions": (_stream_sessions, ("--log", "--poll-seconds")),
    "stream-engagement": (_stream_engagement, ("--log", "--poll-seconds")),
    "stream-risk": (_stream_risk, ("--model", "--log", "--poll-seconds")),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "ebbwatch", description="Retention analytics on PySpark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options + _SHARED_OPTIONS:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _resolve_settings(args: Namespace) -> Settings:
    settings = QUICK_SETTINGS if args.quick else DEFAULT_SETTINGS
    if args.settings:
        try:
            overrides = json.loads(args.settings.read_text())
        except (OSError, json.JSONDecodeError) as error:
            raise SettingsError(f"cannot read {args.settings}: {error}") from error
        settings = settings.updated(overrides)
    return settings.updated({"as_of": args.as_of}) if args.as_of else settings


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return 0 on success; on invalid input or settings, print an error and return 2."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ebbwatch").setLevel(logging.INFO)
    try:
        settings = _resolve_settings(args)
        spark = SparkSession.getActiveSession() or build_session(args.cores)
        with temporary_tables():
            args.job(spark, args, settings)
    except EbbwatchError as error:
        print(f"ebbwatch: {error}", file=sys.stderr)
        return 2
    return 0
