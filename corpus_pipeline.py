"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate, then balance sources.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with the labels and the benchmark.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roadpulse.llm.decontamination import drop_contaminated
from roadpulse.llm.mixing import mix_sources
from roadpulse.llm.near_duplicates import drop_near_duplicates
from roadpulse.llm.plans import training_labels
from roadpulse.llm.stages import run_stages, summarise_stages
from roadpulse.llm.substrings import remove_repeats
from roadpulse.llm.tables import load
from roadpulse.llm.toxicity import drop_toxic, fit_toxicity
from roadpulse.session import build_session
from roadpulse.workspace import unique_folder_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier and drop the documents it flags. Nothing is dropped if no label is toxic."""
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (5-word shingles, 0.8 similarity). Blank texts are kept."""
    return drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 20-word spans that occurred earlier, dropping fully duplicated documents. Blank texts are kept."""
    return remove_repeats(docs)


def without_contaminated(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Blank texts are kept."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by temperature-scaled source weights, one row per sample. Blank texts are excluded."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_dedup", without_near_duplicates),
    ("substring_dedup", without_repeats),
    ("decontamination", without_contaminated),
    ("mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    *_, mix_df = run_stages(
        spark, sf_dir, STAGES, unique_folder_path(spark, "pipeline")
    ).values()
    return mix_df


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print a summary of each stage's output."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a new folder for the mix")
    parser.add_argument(
        "--work-dir",
        help="keep the stages' results here, and go on from those that are there",
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    results = run_stages(
        spark,
        args.data_dir,
        STAGES,
        args.work_dir or unique_folder_path(spark, "pipeline"),
    )
    *_, mix_df = results.values()
    mix_df.write.parquet(args.output)
    summarise_stages(results).orderBy("step").show()


if __name__ == "__main__":
    main()
