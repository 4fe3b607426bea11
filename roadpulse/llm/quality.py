"""Score document quality with a small rule ensemble trained on text statistics."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.labelled import training_sample
from roadpulse.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from roadpulse.llm.tables import unique_column_name
from roadpulse.llm.text_statistics import STATISTICS, text_statistics

THRESHOLD = 0.7


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters for the quality model.

    Training uses at most ``max_training_rows`` documents. A higher ``penalty`` yields fewer rules.
    """

    max_training_rows: int = 20_000
    trees: int = 40
    depth: int = 3
    penalty: float = 1e-3
    seed: int = 0


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> RuleEnsemble:
    """Fit the quality model on a bounded sample of labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1) columns. If it contains only one class, every score is close
    to that label. With no labels, every score is 0.5.
    """
    sample = training_sample(documents, labels, "quality", settings.max_training_rows)
    sample_stats = sample.select("draw", "label", text_statistics().alias("statistics"))
    table = (
        sample_stats.select("draw", "label", "statistics.*").toArrow().sort_by("draw")
    )
    features = {name: table[name].to_numpy() for name in STATISTICS}
    targets = table["label"].to_numpy()
    return fit_rule_ensemble(
        features,
        targets,
        settings.trees,
        settings.depth,
        settings.penalty,
        settings.seed,
    )


def score_quality(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add a ``score`` column with the probability that each document is high quality.

    The score depends only on the row's text. Null text is treated as empty.
    """
    stats_col = unique_column_name(documents, "statistics")
    docs_with_stats = documents.withColumn(stats_col, text_statistics())
    return docs_with_stats.withColumn(
        "score", model.probability(F.col(stats_col))
    ).drop(stats_col)
