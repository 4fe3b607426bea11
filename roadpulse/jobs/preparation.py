"""Standalone preprocessing steps for the crash investigation data. Each step saves its output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.models import encoding, imputation, severity
from roadpulse.models.pruning import KEPT, decisions_by_column
from roadpulse.models.split import SEED, stratified_split
from roadpulse.operators import cases
from roadpulse.sources.schemas import CASE_TABLES
from roadpulse.sources.tables import load, load_raw_table, write_and_reload, write_table
from roadpulse.workspace import materialize

TEXT_FEATURES = ("dvbasis", "dvconfid")


def keep_first_records(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Write the first vehicle and damage record per vehicle and return a report of conflicting duplicates."""
    raw_tables = {
        name: load_raw_table(spark, data_dir, name)
        for name in ("case_vehicles", "case_damage")
    }
    for name, raw_df in raw_tables.items():
        write_table(
            cases.get_first_vehicle_records(raw_df), f"{output_dir}/{name}.parquet"
        )
    return cases.count_record_versions(raw_tables)


def prune_features(spark: SparkSession, data_dir: str, table_path: str) -> DataFrame:
    """Write the severity table with only the usable features and return each column's pruning decision."""
    severity_df = materialize(
        cases.severity_table(*[load(spark, data_dir, name) for name in CASE_TABLES])
    )
    profile_df = materialize(severity.judge_columns(severity_df))
    feature_cols = severity.columns_with_decision(
        decisions_by_column(profile_df, severity_df), KEPT
    )
    write_table(severity_df.select("row_id", *feature_cols, "severity"), table_path)
    return profile_df


def split_cases(
    spark: SparkSession, data_dir: str, output_dir: str, seed: int = SEED
) -> DataFrame:
    """Write an exact stratified ``train``/``test`` split of the labelled occupants and return their union."""
    split_df = stratified_split(
        cases.label_cases(load(spark, data_dir, "crash_cases")),
        "severity",
        ["row_id"],
        seed,
    )
    train_df = write_and_reload(
        split_df.where(~F.col("is_test")), f"{output_dir}/train"
    )
    return train_df.unionByName(
        write_and_reload(split_df.where("is_test"), f"{output_dir}/test")
    )


def impute_features(spark: SparkSession, data_dir: str, medians_path: str) -> DataFrame:
    """Save medians fitted on all but the latest year and return the live model's features imputed with them."""
    occupants_df, vehicles_df, damage_df = (
        load(spark, data_dir, name) for name in CASE_TABLES
    )
    split_df = occupants_df.withColumn("is_train", cases.is_training_year(occupants_df))
    severity_df = materialize(
        cases.severity_table(split_df, vehicles_df, damage_df, keep=["is_train"])
    )
    medians = imputation.exact_medians(
        severity_df.where("is_train"), cases.LIVE_FEATURES
    )
    imputation.save_fill_values(spark, medians, medians_path)
    imputed_df = imputation.impute(
        severity_df, imputation.load_fill_values(spark, medians_path)
    )
    return imputed_df.select("row_id", "is_train", "n_imputed", *cases.LIVE_FEATURES)


def encode_texts(
    spark: SparkSession,
    data_dir: str,
    vocabulary_path: str,
    names: Sequence[str] = TEXT_FEATURES,
) -> DataFrame:
    """Save a vocabulary fitted on all but the latest year and return every vehicle record's encoded text columns."""
    vehicles_df = load(spark, data_dir, "case_vehicles")
    vocabulary_df = encoding.learn_vocabulary(
        vehicles_df.where(cases.is_training_year(vehicles_df)), names
    )
    encoded_df = encoding.encode(
        vehicles_df.select("row_id", *names),
        write_and_reload(vocabulary_df, vocabulary_path),
        names,
    )
    code_cols = [F.col(f"{name}_code").alias(name) for name in names]
    return encoded_df.unpivot("row_id", code_cols, "column_name", "code").select(
        "row_id", "column_name", "code.*"
    )
