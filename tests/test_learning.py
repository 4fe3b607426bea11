"""Tests for the training, evaluation and scoring jobs on the sample tables, evaluated on holdout rows."""

import math
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from roadpulse.jobs import evaluation, preparation, training
from roadpulse.models import severity
from roadpulse.models.classifier import Classifier
from roadpulse.models.forest import ForestSettings
from roadpulse.operators.cases import LIVE_FEATURES
from roadpulse.operators.detector import TIME_ORDER, TRIP_KEYS
from roadpulse.operators.motion_features import WINDOW_KEY, live_features
from roadpulse.plans import cases, detection_sql, learning, motion
from roadpulse.sources.tables import load, write_table
from tests.brute_force import mean_recall, group_series
from tests.compare import (
    assert_same_rows,
    assert_valid_predictions,
    column_values,
    collect_records,
    run_sql,
)

pytestmark = pytest.mark.slow

SMALL_FOREST = ForestSettings(trees=5, max_depth=3)


def held_out(rows: list[dict]) -> list[dict]:
    return [row for row in rows if row["is_test"]]


@pytest.fixture(scope="module")
def table_path(spark, data_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("severity") / "table.csv")
    write_table(cases.severity_rows(spark, data_dir), path)
    return path


@pytest.mark.parametrize(
    ("job", "label", "least_recall"),
    [
        (learning.severity_training_job, "severity", 0.45),
        (learning.severity_outcome_training_job, "severity", 0.85),
        (learning.behaviour_training_job, "drive_class", 0.6),
    ],
)
def test_trained_models_meet_min_holdout_recall(
    spark, data_dir, job, label, least_recall
):
    rows = collect_records(job(spark, data_dir))
    assert_valid_predictions(rows)
    assert len(held_out(rows)) == math.ceil(len(rows) / 5)
    assert mean_recall(held_out(rows), label) >= least_recall


def test_live_model_excludes_outcomes_and_live_scoring_rejects_outcome_model(
    spark, table_path, tmp_path
):
    live_report = training.train_severity_model(
        spark, table_path, str(tmp_path / "live"), SMALL_FOREST
    )
    assert live_report.features == list(LIVE_FEATURES)
    sparse_columns = dict.fromkeys(("impactsp", "rolldist", "weather"), "SPARSE")
    assert live_report.removed_columns == {
        **sparse_columns,
        "bagdepfv": "CONSTANT",
        "bagdepov": "EMPTY",
    }
    n_correct = sum(
        row[f"predicted_{row['actual'].lower()}"]
        for row in live_report.confusion_matrix
    )
    assert live_report.accuracy == pytest.approx(
        n_correct / live_report.class_report[-1]["support"]
    )

    outcome_report = training.train_outcome_model(
        spark, table_path, str(tmp_path / "outcome"), SMALL_FOREST
    )
    assert set(outcome_report.features) - set(live_report.features) == {
        "bagdepfv",
        "mais",
        "iss",
        "fatal",
    }
    with pytest.raises(ValueError, match="hospital outcomes"):
        severity.score_impacts(
            spark.range(1), "id", Classifier.load(spark, str(tmp_path / "outcome"))
        )


def test_target_leakage_inflates_balanced_accuracy(spark, data_dir):
    baseline, leaky = collect_records(
        learning.leakage_comparison(spark, data_dir), "input_set"
    )
    assert (baseline["n_features"], leaky["n_features"]) == (40, 43)
    assert (
        baseline["n_test"]
        == leaky["n_test"]
        == math.ceil((baseline["n_train"] + baseline["n_test"]) / 5)
    )
    assert 0.45 <= baseline["balanced_accuracy"] < 0.85 <= leaky["balanced_accuracy"]


def test_split_job_writes_same_holdout_as_training(spark, data_dir, tmp_path):
    split_df = preparation.split_cases(spark, data_dir, str(tmp_path))
    expected = severity.split_train_test(cases.severity_rows(spark, data_dir)).select(
        "row_id", "is_test"
    )
    assert_same_rows(split_df.select("row_id", "is_test"), expected)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "test")).select("row_id", "is_test"),
        expected.where("is_test"),
    )


def test_evaluates_both_saved_models(spark, data_dir, shared_models):
    behaviour, crash_severity = collect_records(
        learning.model_evaluation_job(spark, data_dir), "model_name"
    )
    assert (
        behaviour["balanced_accuracy"] >= 60
        and crash_severity["balanced_accuracy"] >= 45
    )
    assert min(behaviour["roc_auc"], crash_severity["roc_auc"]) >= 70


def test_evaluation_continues_after_model_failure_and_metrics_match_predictions(
    spark, severity_model_path, table_path, tmp_path
):
    missing = str(tmp_path / "absent")
    report = evaluation.evaluate_models(
        spark, missing, missing, severity_model_path, table_path, str(tmp_path)
    )
    assert list(report.failures) == ["behaviour"]
    assert (
        collect_records(evaluation.read_scores(spark, str(tmp_path))) == report.scores
    )
    assert {path.name for path in (tmp_path / "severity").iterdir()} >= {
        "class_report.csv",
        "confusion_matrix.csv",
    }

    rows = collect_records(
        spark.read.parquet(str(tmp_path / "severity" / "predictions"))
    )

    def one_vs_rest_auc(label: str) -> float:
        positive_scores = [
            row[f"p_{label.lower()}"] for row in rows if row["severity"] == label
        ]
        negative_scores = [
            row[f"p_{label.lower()}"] for row in rows if row["severity"] != label
        ]
        return fmean(
            (pos > neg) + (pos == neg) / 2
            for pos in positive_scores
            for neg in negative_scores
        )

    (scores,) = report.scores
    assert scores["n_test"] == len(rows)
    assert scores["balanced_accuracy"] == round(100 * mean_recall(rows, "severity"), 2)
    assert scores["roc_auc"] == round(
        100 * fmean(map(one_vs_rest_auc, ("MINOR", "SERIOUS", "CRITICAL"))), 2
    )


def test_critical_impacts_have_higher_critical_probability_than_minor_impacts(
    spark, data_dir, shared_models
):
    rows = collect_records(learning.accident_severity_scoring(spark, data_dir))
    assert_valid_predictions(rows)
    minor_mean, critical_mean = (
        fmean(r["p_critical"] for r in rows if r["reported_severity"] == s)
        for s in ("MINOR", "CRITICAL")
    )
    assert critical_mean > minor_mean


def test_prediction_check_covers_all_windows_and_samples_one_for_spot_check(
    spark, data_dir, shared_models
):
    rows = collect_records(learning.behaviour_prediction_check(spark, data_dir))
    assert (
        len(rows) == motion.motion_windows(spark, data_dir).count()
        and sum(column_values(rows, "spot_check")) == 1
    )
    assert all(
        (row["verdict"] == "CORRECT") == (row["predicted"] == row["drive_class"])
        for row in rows
    )
    assert fmean(row["verdict"] == "CORRECT" for row in rows) >= 0.6


def test_holdout_scoring_meets_min_recall_and_ignores_holdout_labels(
    spark, data_dir, tmp_path
):
    rows = collect_records(learning.behaviour_holdout_scoring(spark, data_dir))
    test_recordings = run_sql(
        data_dir,
        "SELECT DISTINCT recording_id FROM motion_samples WHERE data_split = 'test'",
    )
    test_ids = column_values(test_recordings, "recording_id")
    assert (
        set(column_values(rows, "recording_id")) <= set(test_ids)
        and mean_recall(rows, "drive_class") >= 0.55
    )

    label = F.col("drive_class")
    new_label = F.when(
        F.col("recording_id").isin(test_ids) & (label == "SLOW"), "NORMAL"
    ).otherwise(label)
    samples = load(spark, data_dir, "motion_samples").withColumn(
        "drive_class", new_label
    )
    write_table(samples, f"{tmp_path}/motion_samples")
    relabelled = learning.behaviour_holdout_scoring(spark, str(tmp_path))
    assert column_values(relabelled, "p_slow", *WINDOW_KEY) == column_values(
        rows, "p_slow", *WINDOW_KEY
    )


def test_vehicle_summary_counts_styles_and_aggressive_runs_across_chunks(
    spark, rough_dir, behaviour_model_path, shared_models, small_pieces
):
    scored = Classifier.load(spark, behaviour_model_path).score(
        live_features(load(spark, rough_dir, "telemetry")).rows
    )

    def summarise(windows: list[dict]) -> dict:
        trips = [
            "".join(row["predicted"][0] for row in series)
            for series in group_series(windows, TRIP_KEYS, TIME_ORDER)
        ]
        counts = {
            style: "".join(trips).count(style[0])
            for style in ("AGGRESSIVE", "NORMAL", "SLOW")
        }
        return {
            "vehicle_id": windows[0]["vehicle_id"],
            "n_trips": len(trips),
            "n_windows": len(windows),
            **{f"n_{style.lower()}": count for style, count in counts.items()},
            "aggressive_share": counts["AGGRESSIVE"] / len(windows),
            "dominant_style": max(counts, key=counts.get),
            "n_warnings": sum(
                styles.startswith("A") + styles.count("NA") + styles.count("SA")
                for styles in trips
            ),
        }

    by_vehicle = group_series(
        collect_records(scored.select(*TRIP_KEYS, *TIME_ORDER, "predicted")),
        ("vehicle_id",),
        (),
    )
    assert_same_rows(
        learning.vehicle_behaviour_summary(spark, rough_dir),
        [summarise(windows) for windows in by_vehicle],
    )


def test_learned_detector_detects_crashes_on_holdout_vehicles(spark, data_dir):
    result = learning.learned_crash_detector(spark, data_dir).toArrow()
    splits = {(row["vehicle_id"], row["is_test"]) for row in collect_records(result)}
    assert len(splits) == len(dict(splits)) and sum(
        is_test for _, is_test in splits
    ) == math.ceil(len(splits) / 5)
    assert (
        mean_recall(held_out(collect_records(result)), "is_crash", "predicted_crash")
        >= 0.7
    )
    labels_sql = f"""
    SELECT reading_id, crash_status AS rule_status,
        bool_or(drive_mode IS NOT DISTINCT FROM 'CRASH') OVER ({detection_sql.TRIP_WINDOW_SPEC} ROWS 19 PRECEDING) AS is_crash
    FROM ({detection_sql.CLASSIFIED_READINGS}) QUALIFY place >= 20"""
    assert_same_rows(
        result.select(["reading_id", "rule_status", "is_crash"]),
        run_sql(data_dir, labels_sql),
    )
