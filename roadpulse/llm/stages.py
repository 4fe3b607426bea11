"""Run corpus stages with checkpointing, so a restarted job resumes after the last completed stage."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import load_documents
from roadpulse.operators.cleaning import union_all
from roadpulse.sources import files
from roadpulse.workspace import written

CorpusStage = Callable[[SparkSession, DataFrame, str], DataFrame]
INPUT = "input"


def _claim_work_dir(spark: SparkSession, work_dir: str, data_dir: str) -> None:
    """Record ``data_dir`` in a marker file, raising if ``work_dir`` was already used for a different input."""
    marker_path = f"{work_dir}/{INPUT}.txt"
    data_dir = data_dir.rstrip("/")
    recorded_dir = (
        files.read_text(spark, marker_path) if files.exists(spark, marker_path) else ""
    )
    if not recorded_dir:
        files.write_text(spark, marker_path, data_dir)
    elif recorded_dir != data_dir:
        raise ValueError(
            f"{work_dir} holds the stages of {recorded_dir}, not of {data_dir}"
        )


def run_stages(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[tuple[str, CorpusStage]],
    work_dir: str,
) -> dict[str, DataFrame]:
    """Run the stages in order and return their outputs by name, with the source documents under ``input``.

    Each output is written to ``work_dir`` as Parquet and committed with a single rename. Stages with existing
    output are skipped, so use a new work directory after changing the data or a stage.
    """
    _claim_work_dir(spark, work_dir, data_dir)
    docs = load_documents(spark, data_dir)
    results = {INPUT: docs}
    for step, (name, stage) in enumerate(stages, start=1):
        path = f"{work_dir}/{step}-{name}"
        if not files.exists(spark, path):
            with files.temporary_folder(spark, work_dir, "attempt") as temp_dir:
                written(stage(spark, docs, data_dir), f"{temp_dir}/rows")
                files.move(spark, f"{temp_dir}/rows", path)
        results[name] = docs = spark.read.parquet(path)
    return results


def summarise_stages(results: dict[str, DataFrame]) -> DataFrame:
    """Return ``n_docs`` and ``n_bytes`` of text remaining after each ``step`` and ``stage`` of :func:`run_stages`."""
    metrics = F.count("*").alias("n_docs"), F.coalesce(
        F.sum(F.octet_length("text")), F.lit(0)
    ).alias("n_bytes")
    return union_all(
        docs.agg(*metrics).select(
            F.lit(step).alias("step"), F.lit(name).alias("stage"), "*"
        )
        for step, (name, docs) in enumerate(results.items())
    )
