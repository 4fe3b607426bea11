"""Models that predict crash severity from the investigation table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.severity import CRITICAL, SEVERITIES
from roadpulse.models import pruning
from roadpulse.models.classifier import Classifier, LearnFills, Target
from roadpulse.models.forest import DEEPEST_TREE, ForestSettings
from roadpulse.models.imputation import exact_medians, means
from roadpulse.models.split import stratified_split
from roadpulse.operators import metrics
from roadpulse.operators.cases import HOSPITAL_OUTCOMES, IDENTIFIERS, OUTCOMES
from roadpulse.operators.cleaning import union_all
from roadpulse.operators.impacts import with_severity_inputs
from roadpulse.workspace import materialize

SEVERITY = Target(["row_id"], "severity", SEVERITIES)
# The size of a deep tree grows with the training set, so these forests use a lower row limit than shallow ones.
LIVE_FOREST = ForestSettings(
    trees=400, max_depth=15, min_leaf_rows=2, max_training_rows=20_000
)
RETROSPECTIVE_FOREST = ForestSettings(
    trees=500, max_depth=DEEPEST_TREE, min_leaf_rows=2, max_training_rows=20_000
)


def judge_columns(df: DataFrame, with_hospital_outcomes: bool = False) -> DataFrame:
    """Return the pruning decision for every column of a severity table except ``row_id``."""
    outcomes = [
        name
        for name in OUTCOMES
        if not (with_hospital_outcomes and name in HOSPITAL_OUTCOMES)
    ]
    columns = [name for name in df.columns if name != "row_id"]
    return pruning.profile_columns(df, columns, (*IDENTIFIERS, "caseyear"), outcomes)


def columns_with_decision(decisions: dict[str, str], *wanted: str) -> list[str]:
    """Return the columns whose pruning decision is in ``wanted``, in table order."""
    return [name for name, decision in decisions.items() if decision in wanted]


def leakage_free_features(df: DataFrame) -> list[str]:
    """Return the usable features available at the crash scene, before any hospital outcome is known."""
    return columns_with_decision(
        pruning.decisions_by_column(judge_columns(df), df), pruning.KEPT
    )


def split_train_test(df: DataFrame) -> DataFrame:
    """Add ``is_test`` using the stratified split shared by severity model training and evaluation."""
    return stratified_split(df, "severity", ["row_id"]).drop("class_test_rows")


def train(
    split_df: DataFrame,
    features: Sequence[str],
    settings: ForestSettings,
    path: str | None = None,
    learn_fills: LearnFills = exact_medians,
) -> Classifier:
    """Train a severity model on the rows outside the holdout set."""
    return Classifier.train(
        split_df.where(~F.col("is_test")),
        SEVERITY,
        features,
        settings,
        path,
        learn_fills,
    )


def score_impacts(
    impacts: DataFrame, key: str, model: Classifier, confidence_col: str = "confidence"
) -> DataFrame:
    """Add the estimated model inputs and the prediction to a table of impacts."""
    leaky_features = [name for name in model.inputs.names if name in HOSPITAL_OUTCOMES]
    if leaky_features:
        raise ValueError(
            f"this model needs hospital outcomes ({', '.join(leaky_features)}) and can't score live impacts"
        )
    return model.score(with_severity_inputs(impacts, key), confidence_col)


def leakage_comparison(
    df: DataFrame, settings: ForestSettings = LIVE_FOREST
) -> DataFrame:
    """Hold-out scores of the same forest with and without the hospital outcomes among its inputs."""
    baseline_features = leakage_free_features(df)
    split_df = split_train_test(df)
    n_rows = df.count()
    support = F.col("support")
    recall = F.col("class_recall")

    def evaluate(input_set: str, features: list[str]) -> DataFrame:
        scored = train(split_df, features, settings, learn_fills=means).score(
            split_df.where("is_test")
        )
        counts = materialize(
            metrics.confusion_counts(scored, F.col("severity"), F.col("predicted"))
        )
        return metrics.class_scores(counts).agg(
            F.lit(input_set).alias("input_set"),
            F.lit(len(features)).alias("n_features"),
            (n_rows - F.sum(support)).alias("n_train"),
            F.sum(support).alias("n_test"),
            (F.sum(recall * support) / F.sum(support)).alias("accuracy"),
            F.avg(F.when(support > 0, recall)).alias("balanced_accuracy"),
            F.max(F.when(F.col("label") == CRITICAL, recall).otherwise(0.0)).alias(
                "critical_recall"
            ),
            (F.max(support) / F.sum(support)).alias("majority_accuracy"),
        )

    return union_all(
        [
            evaluate("honest", baseline_features),
            evaluate("leaky", [*baseline_features, *HOSPITAL_OUTCOMES]),
        ]
    )
