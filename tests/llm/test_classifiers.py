"""Tests for the quality and toxicity classifiers, including evaluation on holdout labels."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.llm import plans, quality, toxicity
from roadpulse.llm.labelled import training_sample
from roadpulse.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble, lasso_logistic
from roadpulse.llm.tables import SCHEMAS
from roadpulse.llm.text_statistics import STATISTICS, text_statistics
from tests.builders import frame
from tests.compare import column_values, physical_plan, collect_records
from tests.llm import corpus
from tests.llm.corpus import (
    INSULTS,
    make_documents_df,
    make_labelled_corpus,
    numbered,
    generate_words,
)

parametrize_queries = pytest.mark.parametrize(
    ("query", "label"),
    [(plans.quality_scores, "quality"), (plans.toxicity_scores, "toxic")],
)


@pytest.fixture(scope="module")
def training(spark) -> tuple:
    rows, labels = make_labelled_corpus()
    return corpus.with_conflicting_columns(make_documents_df(spark, rows)), frame(
        spark, labels, SCHEMAS["labels"]
    )


@pytest.mark.slow
@parametrize_queries
def test_predicts_holdout_labels_of_sample_corpus(spark, large_dir, query, label):
    true_labels = {
        row["doc_id"]: row[label]
        for row in corpus.read_corpus(large_dir)["labels"].to_pylist()
    }
    scored_rows = collect_records(query(spark, large_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in scored_rows
    )
    for value in (0, 1):
        predictions = [
            row["predicted"]
            for row in scored_rows
            if row["held_out"] and true_labels.get(row["doc_id"]) == value
        ]
        assert predictions.count(value) >= 0.93 * len(predictions) > 0


@parametrize_queries
def test_holdout_labels_and_metadata_do_not_leak_into_scores(
    spark, tmp_path_factory, query, label
):
    rows, labels = make_labelled_corpus()
    baseline = collect_records(
        query(
            spark,
            corpus.write_corpus(
                tmp_path_factory.mktemp("a"), documents=rows, labels=labels
            ),
        )
    )
    holdout_ids = {row["doc_id"] for row in baseline if row["held_out"]}
    flipped_labels = [
        row | {label: row[label] ^ (row["doc_id"] in holdout_ids)} for row in labels
    ]
    leaky_rows = [
        row | dict.fromkeys(("lang", "source"), str(label_row[label]))
        for row, label_row in zip(rows, labels)
    ]
    actual_df = query(
        spark,
        corpus.write_corpus(
            tmp_path_factory.mktemp("b"),
            documents=leaky_rows[::-1],
            labels=flipped_labels,
        ),
    )
    assert column_values(actual_df, "score", "doc_id") == pytest.approx(
        column_values(baseline, "score", "doc_id"), abs=1e-6
    )


def test_drop_toxic_handles_unseen_misspellings_padding_and_edge_cases(spark, training):
    clean_words = generate_words(999, 60)
    # These synthetic misspellings do not appear in the training data.
    toxic_texts = [
        clean_words + ["grumbelfritz", "VORPWHIZLE!", "xdratchbogs"],
        [*INSULTS, *["an"] * 500],
    ]
    toxic_texts.append(generate_words(1, 200_000) + list(INSULTS) * 2_000)
    rows = numbered([*toxic_texts, clean_words, "", None, "?!"])
    docs_df = corpus.with_conflicting_columns(
        make_documents_df(spark, [*rows, rows[3], {"text": " ".join(INSULTS)}])
    )
    filtered_rows = collect_records(
        toxicity.drop_toxic(docs_df, toxicity.fit_toxicity(*training)), "doc_id"
    )
    assert column_values(filtered_rows, "doc_id") == [3, 3, 4, 5, 6]
    corpus.assert_conflicting_columns_preserved(filtered_rows)


def test_sparse_quality_model_scores_full_texts_and_edge_cases(spark, training):
    model = quality.fit_quality(*training)
    rows = numbered(
        [
            generate_words(999, 80),
            " ".join(generate_words(1, 500)) + " | ".join(generate_words(2, 100_000)),
            "",
            None,
        ]
    )
    docs_df = corpus.with_conflicting_columns(
        make_documents_df(spark, [*rows, rows[3]])
    ).withColumn("score", F.lit("old"))
    scored_rows = collect_records(quality.score_quality(docs_df, model), "doc_id")
    prose_score, menu_score, *blank_scores = column_values(scored_rows, "score")
    assert 1 <= len(model.rules) <= 3 and " if " in str(model)
    assert (
        prose_score > 0.9
        and menu_score < 0.1
        and len(set(blank_scores)) == 1
        and 0 <= blank_scores[0] <= 1
    )
    corpus.assert_conflicting_columns_preserved(scored_rows)


@pytest.mark.parametrize("value", [0, 1])
def test_models_trained_on_single_class_always_predict_it(spark, training, value):
    docs_df = training[0]
    labels_df = training[1].withColumns(
        dict.fromkeys(("quality", "toxic"), F.lit(value))
    )
    scores = column_values(
        quality.score_quality(docs_df, quality.fit_quality(docs_df, labels_df)), "score"
    )
    scores += column_values(
        docs_df.select(
            toxicity.fit_toxicity(docs_df, labels_df).score().alias("score")
        ),
        "score",
    )
    assert scores == pytest.approx([value] * len(scores), abs=0.01)


@pytest.mark.parametrize("has_labels", [True, False])
def test_save_load_round_trip_preserves_scores(spark, tmp_path, training, has_labels):
    docs_df = training[0]
    labels_df = training[1].where(F.lit(has_labels))

    def collect_scores(
        quality_model: RuleEnsemble, toxicity_model: toxicity.ToxicityModel
    ) -> list[dict]:
        scored_df = quality.score_quality(docs_df, quality_model).select(
            "doc_id", "score", toxicity_model.score().alias("toxicity")
        )
        return collect_records(scored_df, "doc_id")

    quality_model = quality.fit_quality(docs_df, labels_df)
    toxicity_model = toxicity.fit_toxicity(docs_df, labels_df)
    quality_model.save(spark, quality_path := f"{tmp_path}/quality.json")
    toxicity_model.save(spark, toxicity_path := f"{tmp_path}/toxicity.json")
    loaded_models = RuleEnsemble.load(spark, quality_path), toxicity.ToxicityModel.load(
        spark, toxicity_path
    )
    assert loaded_models[0] == quality_model and collect_scores(
        *loaded_models
    ) == collect_scores(quality_model, toxicity_model)


def test_training_sample_is_bounded_and_skips_invalid_labels(spark):
    label_pairs = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (4, 0),
        (5, 0),
        (None, 1),
        (99, 1),
    ]
    labels_df = frame(
        spark,
        [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in label_pairs],
        SCHEMAS["labels"],
    )
    docs_df = make_documents_df(spark, numbered(["a", "b", "c", "d", None, "f"]) * 2)
    assert column_values(
        training_sample(docs_df, labels_df, "toxic", 10), "doc_id", "doc_id"
    ) == [0, 4, 5]
    assert training_sample(docs_df, labels_df, "toxic", 2).count() == 2


def test_text_statistics_match_hand_computed_values(spark):
    docs_df = make_documents_df(
        spark, numbered(["Go on, go!\r\nx 12 #\nx 12 #\n", None])
    )
    text_stats, null_stats = column_values(
        docs_df.select("doc_id", text_statistics().alias("all")), "all", "doc_id"
    )
    expected = [
        9,
        16 / 9,
        3,
        7 / 16,
        1 / 16,
        4 / 16,
        1 / 16,
        1 / 16,
        2 / 16,
        5 / 9,
        6 / 9,
        2 / 9,
        1 / 7,
        1 / 3,
        1 / 3,
    ]
    assert text_stats == pytest.approx(
        dict(zip(STATISTICS, expected, strict=True))
    ) and set(null_stats.values()) == {0}


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.random((40, 2_000)) < 0.3
    labels = (
        rng.random(2_000) < 1 / (1 + np.exp(1 - 3.0 * features[0] + 2.0 * features[1]))
    ).astype(int)
    intercept, weights = lasso_logistic(list(features), labels, 0.02)
    residuals = labels - 1 / (1 + np.exp(-intercept - weights @ features))
    gradient = features @ residuals / 2_000
    assert list(np.flatnonzero(weights)) == [0, 1] and abs(residuals.mean()) < 1e-4
    assert (
        gradient[:2] == pytest.approx([0.02, -0.02], abs=1e-4)
        and np.abs(gradient[2:]).max() <= 0.02
    )


def test_rule_ensemble_learns_conjunction_and_compiles_to_native_expressions(spark):
    x, y, noise = np.random.default_rng(1).random((3, 2_000))
    model = fit_rule_ensemble(
        {"x": x, "y": y, "noise": noise},
        ((x > 0.5) & (y < 0.3)).astype(int),
        20,
        3,
        1e-3,
    )
    grid_points = [
        {"x": x, "y": y, "noise": 0.5} for x in (0.2, 0.8) for y in (0.1, 0.6)
    ]
    points_df = frame(spark, grid_points, "x double, y double, noise double")
    scored_df = points_df.withColumn(
        "score", model.probability(F.struct("x", "y", "noise"))
    )
    assert [round(score) for score in column_values(scored_df, "score", "x", "y")] == [
        0,
        0,
        1,
        0,
    ]
    assert {condition.feature for condition in model.rules[0][0]} == {"x", "y"}
    assert "Python" not in physical_plan(scored_df)
