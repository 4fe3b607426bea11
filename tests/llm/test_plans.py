"""Tests for the named corpus queries and the pipeline on sample, dirty, synthetic and empty tables."""

import os

import pytest

import corpus_pipeline
from roadpulse.llm import plans, plans_sql
from roadpulse.llm.__main__ import main
from roadpulse.llm.tables import load
from roadpulse.llm.token_counts import Tokenizer
from roadpulse.workspace import stage_to_parquet
from tests.builders import NAN
from tests.compare import assert_same_rows, column_values, collect_records, run_sql
from tests.llm import corpus

pytestmark = pytest.mark.slow
needs_vocabulary = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)

SQL_BY_QUERY = {
    plans.repeated_passages: plans_sql.REPEATED_PASSAGES,
    plans.benchmark_overlap: plans_sql.BENCHMARK_OVERLAP,
    plans.url_verdicts: plans_sql.URL_VERDICTS,
    plans.near_duplicate_groups: plans_sql.NEAR_DUPLICATE_GROUPS,
    plans.nearest_embeddings: plans_sql.NEAREST_EMBEDDINGS,
}
QUERIES_WITHOUT_SQL = [
    plans.document_licenses,
    plans.quality_scores,
    plans.toxicity_scores,
    plans.training_mix,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def spoiled_dir(spark, data_dir, tmp_path_factory) -> str:
    """Write a copy of the sample corpus with nulls in every non-ID column, blank texts and invalid embeddings."""
    tables = {
        name: table.to_pylist() for name, table in corpus.read_corpus(data_dir).items()
    }
    for rows in tables.values():
        for offset, name in enumerate(list(rows[0])[1:], start=1):
            for row in rows[offset::23]:
                row[name] = None
    tables["documents"][7]["text"], tables["documents"][8]["text"] = "", "\t \n"
    tables["benchmark"][0]["text"] = "of the"
    tables["embeddings"][100]["embedding"][3] = NAN
    return corpus.write_corpus(tmp_path_factory.mktemp("spoiled"), **tables)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, spoiled_dir, query):
    expected = run_sql(
        spoiled_dir, SQL_BY_QUERY[query], **corpus.read_corpus(spoiled_dir)
    )
    actual = query(spark, spoiled_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


@needs_vocabulary
def test_token_totals_match_direct_count(spark, spoiled_dir):
    encoding = Tokenizer.load(spark).encoding.value
    rows = corpus.read_corpus(spoiled_dir)["documents"].to_pylist()
    totals = collect_records(plans.token_totals(spark, spoiled_dir))
    assert sum(column_values(totals, "n_docs")) == len(rows) and set(
        column_values(totals, "tokenizer")
    ) == {encoding.name}
    for total in totals:
        texts = [
            row["text"]
            for row in rows
            if (row["source"], row["lang"]) == (total["source"], total["lang"])
        ]
        assert total["n_tokens"] == sum(
            len(encoding.encode_ordinary(text or "")) for text in texts
        )


@pytest.mark.parametrize(
    "query",
    [
        *SQL_BY_QUERY,
        *QUERIES_WITHOUT_SQL,
        pytest.param(plans.token_totals, marks=needs_vocabulary),
    ],
)
def test_empty_tables_give_empty_results(spark, tmp_path, query):
    assert collect_records(query(spark, corpus.write_corpus(tmp_path))) == []


def test_cli_writes_query_results(spark, tmp_path):
    corpus_dir = corpus.write_corpus(
        tmp_path, pages=[{"page_id": 1, "url": "https://example.net/de/"}]
    )
    main(["url_verdicts", corpus_dir, "--output", f"{tmp_path}/verdicts"])
    assert column_values(spark.read.parquet(f"{tmp_path}/verdicts"), "verdict") == [
        "block"
    ]


def test_pipeline_cli_reuses_stage_outputs_from_work_dir(
    spark, tmp_path, capsys, monkeypatch
):
    rows, labels = corpus.make_labelled_corpus(100)
    corpus_dir = corpus.write_corpus(tmp_path, documents=rows, labels=labels)
    work_dir_args = ["--work-dir", f"{tmp_path}/work"]
    corpus_pipeline.main([corpus_dir, f"{tmp_path}/first", *work_dir_args])
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    corpus_pipeline.main([corpus_dir, f"{tmp_path}/second", *work_dir_args])
    first_run, second_run = (
        collect_records(spark.read.parquet(f"{tmp_path}/{name}"), "doc_id")
        for name in ("first", "second")
    )
    assert (
        first_run == second_run
        and len(first_run) == 80
        and "decontamination" in capsys.readouterr().out
    )


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    rows, labels = corpus.make_labelled_corpus(100)
    original = corpus.generate_words(500, 200)
    question = corpus.generate_words(501, 30)
    injected_docs = {
        100: original,
        101: original,
        102: corpus.replace_random_words(original, 2, 0),
        103: corpus.generate_words(502, 200) + original[:60],
        104: corpus.generate_words(503, 100) + question,
        105: corpus.generate_words(504, 700) + question[:14],
    }
    rows += [
        {"doc_id": doc_id, "text": " ".join(words)}
        for doc_id, words in injected_docs.items()
    ] + [{"doc_id": 106}]
    benchmark = [{"item_id": 1, "text": " ".join(question)}]
    corpus_dir = corpus.write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=benchmark
    )

    docs_df, dropped_ids = (
        corpus.with_conflicting_columns(load(spark, corpus_dir, "documents")),
        {},
    )
    for name, stage in corpus_pipeline.STAGES:
        input_df, docs_df = docs_df, stage_to_parquet(
            stage(spark, docs_df, corpus_dir), name
        )
        dropped_ids[name] = sorted(
            {*column_values(input_df, "doc_id")} - {*column_values(docs_df, "doc_id")}
        )
        assert docs_df.dtypes == input_df.dtypes or name == "mixing"
    toxic_ids = list(range(0, 100, 5))
    assert list(dropped_ids.values()) == [toxic_ids, [101, 102], [], [104], [106]]
    texts_by_id = {row["doc_id"]: row["text"] for row in collect_records(docs_df)}
    assert corpus.split(texts_by_id.pop(103)) == injected_docs[103][:200]
    assert all(text == rows[doc_id]["text"] for doc_id, text in texts_by_id.items())
    corpus.assert_conflicting_columns_preserved(collect_records(docs_df))
