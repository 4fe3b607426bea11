"""Tests that a pipeline resumes after its last completed stage."""

import os

import pytest
from pyspark.sql import functions as F

from roadpulse.llm.stages import run_stages, summarise_stages
from tests.compare import column_values, collect_records
from tests.llm.corpus import numbered, write_corpus


def test_restart_reruns_only_failed_stage(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, documents=numbered(["é", "bb", None, ""]))
    work_dir = f"{tmp_path}/work"
    calls = []

    def drop_empty_texts(spark, docs_df, data_dir):
        calls.append("with_text")
        return docs_df.where("text != ''")

    def double_text(spark, docs_df, data_dir):
        calls.append("doubled")
        should_fail = F.lit(calls.count("doubled") == 1) & (F.col("doc_id") == 1)
        text = F.when(should_fail, F.raise_error("deliberate failure")).otherwise(
            F.repeat("text", 2)
        )
        return docs_df.withColumn("text", text)

    stages = [("with_text", drop_empty_texts), ("doubled", double_text)]
    with pytest.raises(Exception, match="deliberate failure"):
        run_stages(spark, corpus_dir, stages, work_dir)
    assert "2-doubled" not in os.listdir(work_dir)

    results = run_stages(spark, f"{corpus_dir}/", stages, work_dir)
    assert calls == ["with_text", "doubled", "doubled"]
    assert column_values(results["doubled"], "text", "doc_id") == ["éé", "bbbb"]
    summary_rows = [
        tuple(row.values())
        for row in collect_records(summarise_stages(results), "step")
    ]
    assert summary_rows == [
        (0, "input", 4, 4),
        (1, "with_text", 2, 4),
        (2, "doubled", 2, 8),
    ]


def test_stores_empty_results_and_rejects_work_dir_of_another_corpus(
    spark, tmp_path, tmp_path_factory
):
    first_dir, second_dir = (
        write_corpus(tmp_path_factory.mktemp("corpus")) for _ in range(2)
    )
    stages = [("same", lambda spark, docs_df, data_dir: docs_df)]
    assert column_values(
        summarise_stages(run_stages(spark, first_dir, stages, str(tmp_path))), "n_bytes"
    ) == [0, 0]
    with pytest.raises(ValueError, match="holds the stages of"):
        run_stages(spark, second_dir, stages, str(tmp_path))
