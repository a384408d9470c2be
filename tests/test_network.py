"""Tests for the sequence network: holdout accuracy, training curve and model comparison."""

import json
from types import SimpleNamespace

import pytest

from ebbwatch.errors import TrainingDataError
from ebbwatch.models.network import SequenceTrainer
from ebbwatch.plans import comparison, sequence_training
from ebbwatch.queries.series_sql import SCALE_SEQUENCES
from ebbwatch.settings import QUICK_SETTINGS, SequenceSpec
from ebbwatch.sources.catalog import score_log, table_path, train_log
from tests.compare import read_csv_folder, run_sql


def run_job(spark, data_dir, output_dir):
    paths = table_path(data_dir, "train_log"), table_path(data_dir, "score_log")
    scores = sequence_training.train_and_score(spark, *paths, str(output_dir))
    return scores.toArrow().to_pandas().set_index("user_id").sort_index()


def test_job_meets_holdout_metric_thresholds(spark, data_root, tmp_path):
    scores = run_job(spark, data_root / "sf0.1", tmp_path)
    holdout = json.loads((tmp_path / "report.json").read_text())["holdout"]
    assert set(scores.holdout_auc) == {holdout["auc"]} and holdout["auc"] >= 0.68
    assert holdout["accuracy"] > 0.55 and holdout["weighted_loss"] > 0


def test_edge_case_users_get_one_prediction_each(spark, odd_dir, tmp_path):
    scores = run_job(spark, odd_dir, tmp_path)
    sequences = run_sql(
        f"""SELECT user_id, sum(mask) AS days,
                   list((scaled_length, scaled_sessions) ORDER BY step)::VARCHAR AS steps
            FROM ({SCALE_SEQUENCES}) WHERE source_table = 'score_log' GROUP BY ALL ORDER BY ALL""",
        odd_dir,
    )
    sequences = sequences.to_pandas().set_index("user_id")
    assert (scores.listening_days == sequences.days).all()
    assert (scores.risk_score.groupby(sequences.steps).nunique() == 1).all()
    assert (
        scores.risk_score.between(0, 1).all()
        and (scores.target == (scores.risk_score > 0.5)).all()
    )
    assert read_csv_folder(tmp_path / "predictions", "userId,target") == list(
        scores.target.items()
    )


def test_training_loss_decreases_over_epochs(spark, data_root):
    settings = QUICK_SETTINGS.updated({"sequences": {"passes": 6}})
    curve = sequence_training.training_curve(
        train_log(spark, data_root / "sf0.01"), settings
    )
    epochs = curve.orderBy("pass_no").collect()
    assert [row.pass_no for row in epochs] == [1, 2, 3, 4, 5, 6]
    assert epochs[-1].train_loss < epochs[2].train_loss < epochs[0].train_loss
    assert all(
        row.holdout_loss > 0 and 0 <= row.holdout_accuracy <= 1 for row in epochs
    )


def test_snapshot_cost_is_linear_in_epoch_count(spark, monkeypatch):
    requested_passes = []

    def fake_fit(_, passes, weights):
        requested_passes.append(passes)
        return SimpleNamespace(network=SimpleNamespace(weights=(weights or 0) + passes))

    monkeypatch.setattr(SequenceTrainer, "fit", fake_fit)
    trainer = SequenceTrainer(
        spark.range(1), None, 1.0, SequenceSpec(passes=42), seed=0
    )
    assert [model.network.weights for model in trainer.snapshots(2)] == list(
        range(1, 43)
    )
    assert sum(requested_passes) <= 3 * 42


def test_model_families_are_evaluated_on_same_holdout(spark, data_root):
    log = train_log(spark, data_root / "sf0.1")
    trees, network = (
        comparison.compare_model_families(log, QUICK_SETTINGS)
        .orderBy("family")
        .collect()
    )
    assert trees.holdout_rows == network.holdout_rows
    assert trees.holdout_auc >= 0.72 and trees.holdout_auc > network.holdout_auc
    assert trees.recommended and not network.recommended
    assert min(trees.recall_value, network.recall_value) >= 0.55


def test_rejects_log_without_cancellations(spark, data_root):
    with pytest.raises(TrainingDataError, match="0 with a cancellation"):
        sequence_training.prepare_sequence_training(
            score_log(spark, data_root / "sf0.001")
        )
