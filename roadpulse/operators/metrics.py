"""Classification metrics.

Predictions are first aggregated into counts per (actual, predicted) class pair. All metrics except
ROC AUC are derived from that small table.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.numbers import ratio
from roadpulse.operators.series import Series, running_sum
from roadpulse.workspace import materialize

CLASS_SCORES = ("class_precision", "class_recall", "f1")
SUMMARY_SCORES = (
    "accuracy",
    "balanced_accuracy",
    "macro_precision",
    "macro_recall",
    "macro_f1",
    "weighted_f1",
)


def values_to_df(spark: SparkSession, values: Sequence, column: str) -> DataFrame:
    """Create one row per value, used to pad a report with entries that are absent from the data."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(column)
    )


def confusion_counts(df: DataFrame, actual: Column, predicted: Column) -> DataFrame:
    """Return ``n_rows`` for each pair of ``actual`` and ``predicted`` class."""
    return df.groupBy(actual.alias("actual"), predicted.alias("predicted")).agg(
        F.count("*").alias("n_rows")
    )


def majority_baseline_counts(counts: DataFrame) -> DataFrame:
    """Return the confusion counts for always predicting the majority class, breaking ties alphabetically."""
    class_counts = counts.groupBy("actual").agg(F.sum("n_rows").alias("n_rows"))
    return class_counts.agg(
        F.min_by("actual", F.struct(-F.col("n_rows"), "actual")).alias("predicted"),
        F.collect_list(F.struct("actual", "n_rows")).alias("classes"),
    ).select("predicted", F.inline("classes"))


def confusion_matrix(counts: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Pivot the counts to a row per actual label and a column per predicted label, including labels with no data."""
    predicted_columns = [
        F.sum(F.when(F.col("predicted") == label, F.col("n_rows")).otherwise(0)).alias(
            f"predicted_{label.lower()}"
        )
        for label in labels
    ]
    padded = counts.unionByName(
        values_to_df(counts.sparkSession, labels, "actual"), allowMissingColumns=True
    )
    return padded.groupBy("actual").agg(*predicted_columns)


def class_scores(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 and support for each observed class. Division by zero yields 0."""
    is_actual = F.col("label") == F.col("actual")
    is_predicted = F.col("label") == F.col("predicted")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n_rows")).otherwise(0))

    true_positives = count_where(is_actual & is_predicted)
    support = count_where(is_actual)
    n_predicted = count_where(is_predicted)
    return (
        counts.withColumn(
            "label", F.explode(F.array_distinct(F.array("actual", "predicted")))
        )
        .groupBy(*by, "label")
        .agg(
            ratio(true_positives, n_predicted).alias("class_precision"),
            ratio(true_positives, support).alias("class_recall"),
            ratio(2 * true_positives, support + n_predicted).alias("f1"),
            support.alias("support"),
        )
    )


def _weighted_mean(score: str) -> Column:
    return ratio(F.sum(F.col(score) * F.col("support")), F.sum("support"))


def class_report(counts: DataFrame) -> DataFrame:
    """Return the per-class scores, followed by ``macro_avg`` and ``weighted_avg`` rows."""
    scores = class_scores(counts)
    averages = [
        F.struct(
            F.lit(label).alias("label"),
            *[mean_fn(score).alias(score) for score in CLASS_SCORES],
            F.sum("support").alias("support"),
        )
        for label, mean_fn in (("macro_avg", F.avg), ("weighted_avg", _weighted_mean))
    ]
    report_rows = F.concat(
        F.collect_list(F.struct(*scores.columns)), F.array(*averages)
    )
    return (
        scores.agg(report_rows.alias("lines"))
        .select(F.inline("lines"))
        .where(F.col("support").isNotNull())
    )


def summary_scores(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows`` and the ``SUMMARY_SCORES``, which range from 0 to 1."""
    return (
        class_scores(counts, by)
        .groupBy(*by)
        .agg(
            F.sum("support").alias("n_rows"),
            _weighted_mean("class_recall").alias("accuracy"),
            F.avg(F.when(F.col("support") > 0, F.col("class_recall"))).alias(
                "balanced_accuracy"
            ),
            F.avg("class_precision").alias("macro_precision"),
            F.avg("class_recall").alias("macro_recall"),
            F.avg("f1").alias("macro_f1"),
            _weighted_mean("f1").alias("weighted_f1"),
        )
    )


def roc_auc(
    df: DataFrame, columns_by_label: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Compute the exact ROC AUC for each label from its score column and is-positive flag.

    AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with ties counting half.
    Pairs are counted with a running sum of negatives in score order, which avoids a cross join.
    """
    entries = [
        F.struct(
            F.lit(label).alias("label"),
            score.cast("double").alias("score"),
            is_positive.alias("positive"),
        )
        for label, (score, is_positive) in columns_by_label.items()
    ]
    score_counts = materialize(
        df.select(F.inline(F.array(*entries)))
        .groupBy("label", "score")
        .agg(
            F.count_if("positive").alias("positives"),
            F.count_if(~F.col("positive")).alias("negatives"),
        )
    )
    positives = F.col("positives")
    negatives = F.col("negatives")
    cumulative_counts = (
        Series.of(score_counts, ["label"], ["score"])
        .accumulate(not_above=running_sum(negatives))
        .rows
    )
    u_statistic = F.sum(positives * (F.col("not_above") - negatives / 2.0))
    return (
        cumulative_counts.unionByName(
            values_to_df(df.sparkSession, list(columns_by_label), "label"),
            allowMissingColumns=True,
        )
        .groupBy("label")
        .agg(
            F.coalesce(F.sum(positives), F.lit(0)).alias("n_positive"),
            F.coalesce(F.sum(negatives), F.lit(0)).alias("n_negative"),
            F.try_divide(
                u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("auc"),
        )
    )


def one_vs_rest_auc(
    df: DataFrame, actual: Column, scores: Mapping[str, Column]
) -> DataFrame:
    """Compute the one-vs-rest ROC AUC per class, plus a ``macro_avg`` that is null if any class's AUC is null."""
    class_aucs = roc_auc(
        df, {label: (score, actual == label) for label, score in scores.items()}
    )
    null_long = F.lit(None).cast("long")
    macro_avg = F.struct(
        F.lit("macro_avg").alias("label"),
        null_long.alias("n_positive"),
        null_long.alias("n_negative"),
        F.when(F.count("auc") == len(scores), F.avg("auc")).alias("auc"),
    )
    report_rows = F.concat(
        F.collect_list(F.struct(*class_aucs.columns)), F.array(macro_avg)
    )
    return class_aucs.agg(report_rows.alias("lines")).select(F.inline("lines"))
