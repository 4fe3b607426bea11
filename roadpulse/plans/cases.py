"""Crash investigation queries: data profiling, the training table, feature preparation and baselines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.severity import SEVERITIES, delta_v_rule, delta_v_scores
from roadpulse.jobs import preparation
from roadpulse.jobs.severity_table import build_severity_table, read_severity_table
from roadpulse.operators import cases, metrics, profiling
from roadpulse.operators.cleaning import conform_to_schema, union_all
from roadpulse.sources.catalogue import describe_tables
from roadpulse.sources.schemas import CASE_TABLES
from roadpulse.sources.tables import load, load_raw_table
from roadpulse.workspace import unique_folder_path

CATALOGUED_TABLES = (*CASE_TABLES, "case_injuries")
PROFILED_COLUMNS = {
    "crash_cases": ("fatal", "mais", "iss"),
    "case_vehicles": (
        "dvtotal",
        "dvest",
        "dvbasis",
        "dvconfid",
        "dvlat",
        "dvlong",
        "energy",
        "impactsp",
        "travelsp",
        "maneuver",
        "premove",
        "rollover",
        "rolldist",
    ),
    "case_damage": cases.DAMAGE_FEATURES,
}


def _load_raw_case_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: load_raw_table(spark, data_dir, name) for name in CASE_TABLES}


def severity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the severity training table without writing it."""
    return cases.severity_table(*[load(spark, data_dir, name) for name in CASE_TABLES])


def severity_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table as CSV and read it back, restoring dropped empty features as null columns."""
    path = f"{unique_folder_path(spark, 'severity-table')}.csv"
    build_severity_table(spark, data_dir, path)
    return conform_to_schema(
        read_severity_table(spark, path), cases.SEVERITY_TABLE_SCHEMA
    )


def case_table_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the row count and columns of each investigation table, flagging missing tables."""
    return describe_tables(spark, data_dir, CATALOGUED_TABLES)


def case_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and most frequent values of the main investigation columns, before cleaning."""
    return profiling.value_profile(
        _load_raw_case_tables(spark, data_dir), PROFILED_COLUMNS
    )


def case_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cheap, approximate profile of every numeric investigation column using sketches."""
    return profiling.approximate_profile(_load_raw_case_tables(spark, data_dir))


def case_first_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first vehicle and damage record for each vehicle, and report conflicting duplicates."""
    return preparation.keep_first_records(
        spark, data_dir, unique_folder_path(spark, "first-records")
    )


def case_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per case year, the occupants dropped for an invalid injury grade and those with no matching records."""
    return cases.audit_case_joins(
        *[load(spark, data_dir, name) for name in CASE_TABLES]
    )


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share and balanced class weight of each injury grade and severity class."""
    grades = cases.label_cases(load(spark, data_dir, "crash_cases")).select(
        F.col("mais").cast("int").cast("string"), "severity"
    )
    labels = grades.unpivot([], ["mais", "severity"], "grain", "label")
    return profiling.label_distribution(labels, "label").drop("class_rank")


def severity_missing_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty columns of the written training table with the most nulls."""
    training_df = severity_rows(spark, data_dir).drop("row_id")
    is_empty_feature = F.col("column_name").isin(*cases.FEATURES) & (
        F.col("n_missing") == F.col("n_rows")
    )
    return profiling.rank_columns_by_missing(
        profiling.column_summary(training_df, training_df.columns).where(
            ~is_empty_feature
        )
    )


def severity_feature_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pruned table and report whether each column is kept as a model feature or why it is dropped."""
    return preparation.prune_features(
        spark, data_dir, unique_folder_path(spark, "pruned-table")
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a stratified train/test split of the labelled occupants with exact class proportions."""
    return preparation.split_cases(
        spark, data_dir, unique_folder_path(spark, "split")
    ).select("row_id", "severity", "class_test_rows", "is_test")


def numeric_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the live model's missing inputs with saved medians, fitted with the latest case year held out."""
    return preparation.impute_features(
        spark, data_dir, f"{unique_folder_path(spark, 'medians')}.json"
    )


def categorical_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the categorical features with a saved vocabulary, fitted with the latest case year held out."""
    return preparation.encode_texts(
        spark, data_dir, unique_folder_path(spark, "vocabulary")
    )


def _baseline_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(
        severity_rows(spark, data_dir), F.col("severity"), delta_v_rule("dvtotal")
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix of actual severity against the delta-v baseline's predictions."""
    return metrics.confusion_matrix(_baseline_counts(spark, data_dir), SEVERITIES)


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and averaged precision, recall and F1 for the delta-v baseline."""
    return metrics.class_report(_baseline_counts(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics, in percent, for the delta-v and majority-class baselines that a trained model must beat."""
    counts = _baseline_counts(spark, data_dir)
    baselines = {
        "delta_v_rule": counts,
        "majority": metrics.majority_baseline_counts(counts),
    }
    counts_by_model = union_all(
        df.withColumn("model_name", F.lit(name)) for name, df in baselines.items()
    )
    scores = metrics.summary_scores(counts_by_model, ["model_name"])
    return scores.withColumns(
        {name: 100 * F.col(name) for name in metrics.SUMMARY_SCORES}
    )


def severity_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delta-v baseline's exact one-vs-rest ROC AUC per class, and the macro average."""
    return metrics.one_vs_rest_auc(
        severity_rows(spark, data_dir), F.col("severity"), delta_v_scores("dvtotal")
    )
