"""Tests for train/test splits, imputation and the classifier, using small synthetic tables."""

import json
import random
from collections import Counter
from statistics import median

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from roadpulse.models import forest, pruning
from roadpulse.models.classifier import (
    Classifier,
    ModelNotFoundError,
    Target,
    balancing_weights,
)
from roadpulse.models.forest import ForestSettings
from roadpulse.models.imputation import exact_medians
from roadpulse.models.split import class_quotas, group_split, stratified_split
from roadpulse.operators.skew import CHUNK_ROWS_SETTING
from tests.builders import INF, NAN, frame
from tests.compare import assert_valid_predictions, column_values, collect_records

EXAMPLES_SCHEMA = "id long, x double, y double, road string, label string"
TARGET = Target(["id"], "label", ["LOW", "HIGH", "NEVER"])
TWO_SUBFORESTS = ForestSettings(trees=25, max_depth=4)


def make_examples(n_rows: int = 300) -> list[dict]:
    """Generate rows labelled HIGH when x > 0.7 or the road is icy, with 5% label noise."""
    rng, rows = random.Random(1), []
    for i in range(n_rows):
        x = rng.random()
        road = rng.choice(["dry", "dry", "ice", None])
        is_high = (x > 0.7 or road == "ice") != (rng.random() < 0.05)
        y = rng.choice([None, NAN, 1.0, 2.0])
        rows.append(
            {"id": i, "x": x, "y": y, "road": road, "label": TARGET.classes[is_high]}
        )
    return rows


@pytest.fixture(scope="module")
def model_path(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model"))
    Classifier.train(
        frame(spark, make_examples(), EXAMPLES_SCHEMA),
        TARGET,
        ["x", "y"],
        TWO_SUBFORESTS,
        path,
    )
    return path


def test_class_quotas_use_largest_remainder_and_break_ties_by_name():
    assert class_quotas({"a": 320, "b": 1616, "c": 165}) == {"a": 64, "b": 324, "c": 33}
    assert class_quotas({"c": 2, "a": 2, "b": 2}) == {"a": 1, "b": 1, "c": 0}


def test_stratified_split_has_exact_proportions_and_ignores_order_and_partitioning(
    spark,
):
    def collect_holdout(input_df, seed=42):
        split_df = stratified_split(input_df, "label", ["id"], seed)
        return {
            (row["label"], row["id"])
            for row in collect_records(split_df.where("is_test"))
        }

    label = (
        F.when(F.col("id") == 0, "rare")
        .when(F.col("id") % 4 == 0, "few")
        .otherwise("many")
    )
    df = spark.range(100_001).withColumn("label", label)
    holdout = collect_holdout(df)
    assert Counter(label for label, _ in holdout) == {"few": 5000, "many": 15_001}
    assert all(
        1850 < count < 2150
        for count in Counter(i % 100_000 // 10_000 for _, i in holdout).values()
    )
    assert (
        collect_holdout(df.orderBy(F.desc("id")).repartition(7))
        == holdout
        != collect_holdout(df, seed=1)
    )
    assert collect_holdout(df.limit(0)) == set()


def test_group_split_assigns_each_group_to_one_split(spark):
    rows = collect_records(
        group_split(
            spark.range(1000).withColumn("vehicle", F.col("id") % 21), "vehicle"
        )
    )
    splits = {(row["vehicle"], row["is_test"]) for row in rows}
    assert Counter(is_test for _, is_test in splits) == {True: 5, False: 16}


@pytest.mark.parametrize("chunk_rows", [9, 100_000])
def test_medians_are_exact_and_interpolated(spark, configure, chunk_rows):
    configure(CHUNK_ROWS_SETTING, chunk_rows)
    a_values = [row["x"] for row in make_examples(201)]
    b_values = [1.0, 2.0, 3.0, 10.0, INF, NAN]
    rows = [{"a": value} for value in a_values] + [{"b": value} for value in b_values]
    medians = exact_medians(
        frame(spark, rows, "a double, b double, c double"), ["a", "b", "c"]
    )
    assert medians == {"a": median(a_values), "b": 2.5}


def test_column_is_sparse_only_above_eighty_percent_missing(spark):
    rows = [
        {"edge": 1.0, "sparse": 1.0, "same": "a"},
        {"edge": 2.0, "same": "a"},
        *[{"same": "a"}] * 8,
    ]
    df = frame(spark, rows, "edge double, sparse double, same string, empty double")

    def get_pruning_decisions(input_df):
        return list(
            pruning.decisions_by_column(
                pruning.profile_columns(input_df, input_df.columns), input_df
            ).values()
        )

    assert get_pruning_decisions(df) == ["KEPT", "SPARSE", "CONSTANT", "EMPTY"]
    assert get_pruning_decisions(df.limit(0)) == ["EMPTY"] * 4


def test_class_weights_are_inversely_proportional_to_frequency():
    assert balancing_weights({"a": 10, "b": 20, "c": 70}) == pytest.approx(
        {"a": 10 / 3, "b": 5 / 3, "c": 10 / 21}
    )


def test_fits_capped_stratified_sample_with_same_min_leaf_size_and_scores_all_rows(
    spark, tmp_path
):
    rows = [
        {"id": i, "x": float(i), "label": "HIGH" if i >= 4_970 else "LOW"}
        for i in range(5_000)
    ]
    settings = ForestSettings(
        trees=5, max_depth=30, min_leaf_rows=2, max_training_rows=200
    )
    Classifier.train(
        frame(spark, rows, EXAMPLES_SCHEMA), TARGET, ["x"], settings, str(tmp_path)
    )
    model = Classifier.load(spark, str(tmp_path))
    manifest = json.loads((tmp_path / "manifest.json").read_text())
    assert (
        manifest["fitted_rows"] == {"HIGH": 30, "LOW": 170}
        and manifest["settings"]["max_training_rows"] == 200
    )
    assert [
        subforest.getMinInstancesPerNode() for subforest in model.forest.groves
    ] == [2]
    assert model.inputs.fills == {"x": 2_499.5}
    predicted = column_values(
        model.score(frame(spark, rows, EXAMPLES_SCHEMA)), "predicted", "id"
    )
    assert (
        len(predicted) == 5_000
        and set(predicted[:4_500]) == {"LOW"}
        and predicted[-1] == "HIGH"
    )


def test_scores_match_saved_mllib_models(spark, model_path):
    models = [
        RandomForestClassificationModel.load(
            forest.subforest_path(f"{model_path}/forest", i)
        )
        for i in range(2)
    ]
    assert [model.getNumTrees for model in models] == [13, 12]
    points = [{"x": i / 29, "y": (1.0, 1.5, 2.0)[i % 3]} for i in range(30)]
    scored = collect_records(
        Classifier.load(spark, model_path).score(
            frame(spark, points, "x double, y double")
        )
    )
    assert_valid_predictions(scored)
    for row in scored:
        probabilities = [
            model.predictProbability(Vectors.dense(row["x"], row["y"])).toArray()
            for model in models
        ]
        expected = np.average(probabilities, axis=0, weights=[13, 12])
        assert [row["p_low"], row["p_high"], row["p_never"]] == pytest.approx(
            expected, abs=1e-12
        )
        assert row["p_never"] == 0


def test_training_is_independent_of_row_order_and_partitioning(spark, model_path):
    df = frame(spark, make_examples()[::-1], EXAMPLES_SCHEMA).repartition(5)
    retrained = Classifier.train(df, TARGET, ["x", "y"], TWO_SUBFORESTS)
    original = Classifier.load(spark, model_path)
    assert column_values(retrained.score(df), "p_high", "id") == column_values(
        original.score(df), "p_high", "id"
    )


def test_null_non_finite_and_missing_features_are_imputed_with_training_median(
    spark, model_path
):
    model = Classifier.load(spark, model_path)
    median_x = median(row["x"] for row in make_examples())
    scored = model.score(
        frame(
            spark,
            [{"x": x, "y": 1.0} for x in (median_x, None, NAN, INF)],
            "x double, y double",
        )
    )
    assert set(column_values(scored, "p_high")) == set(
        column_values(model.score(frame(spark, [{"y": 1.0}], "y double")), "p_high")
    )


def test_categorical_features_are_encoded_and_retraining_overwrites_model(
    spark, tmp_path
):
    df = frame(spark, make_examples(), EXAMPLES_SCHEMA)
    Classifier.train(df, TARGET, ["y"], TWO_SUBFORESTS, str(tmp_path))
    Classifier.train(
        df, TARGET, ["road", "x"], ForestSettings(trees=10, max_depth=4), str(tmp_path)
    )
    model = Classifier.load(spark, str(tmp_path))
    rows = [
        {"id": i, "x": 0.2, "road": road}
        for i, road in enumerate(["ice", "dry", None, "gravel"])
    ]
    scored = collect_records(model.score(frame(spark, rows, EXAMPLES_SCHEMA)), "id")
    assert model.inputs.names == ["x", "road"]
    assert (
        column_values(scored[:2], "predicted") == ["HIGH", "LOW"]
        and scored[2]["p_high"] == scored[1]["p_high"]
    )
    assert_valid_predictions(scored)


def test_rejects_missing_model_incomplete_model_and_empty_training_set(
    spark, model_path, tmp_path
):
    with pytest.raises(ModelNotFoundError, match="training job"):
        Classifier.load(spark, str(tmp_path))
    with pytest.raises(ValueError, match="incomplete"):
        forest.Forest.load(spark, f"{model_path}/forest", grove_nodes=[1, 1])
    with pytest.raises(ValueError, match="from 0 rows"):
        Classifier.train(
            frame(spark, [], EXAMPLES_SCHEMA), TARGET, ["x"], TWO_SUBFORESTS
        )
