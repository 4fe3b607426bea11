"""Tests that source mixing respects the target entropy, epoch limit and token budget."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.llm.mixing import MixSettings, choose_exponent, mix_sources
from tests.compare import assert_same_rows, column_values, collect_records
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    split,
    with_conflicting_columns,
)

SIZES = np.array([900.0, 90.0, 10.0])
ONE_EACH = np.ones(3)


def make_skewed_corpus() -> list[dict]:
    rng = random.Random(0)
    sources = ["web"] * 900 + ["books"] * 150 + [None] * 60
    texts = ["word " * rng.randint(1, 20) for _ in sources]
    return [
        {"doc_id": doc_id, "text": texts[doc_id], "source": source}
        for doc_id, source in enumerate(sources)
    ]


def tokens_by_source(rows: list[dict]) -> Counter:
    return sum(
        (Counter({row["source"]: len(split(row["text"]))}) for row in rows), Counter()
    )


def normalized_entropy(weights) -> float:
    probabilities = np.array(list(weights)) / sum(weights)
    return -probabilities @ np.log(probabilities) / math.log(len(probabilities))


def test_exponent_meets_target_entropy_unless_limited_by_max_epochs():
    unconstrained = choose_exponent(
        SIZES, ONE_EACH, 1000, MixSettings(target_entropy=0.8, max_epochs=100)
    )
    constrained = choose_exponent(
        SIZES, ONE_EACH, 1000, MixSettings(target_entropy=0.8, max_epochs=3)
    )
    assert (
        normalized_entropy(SIZES**unconstrained) == pytest.approx(0.8)
        and unconstrained < constrained < 1
    )
    assert 1000 * 10**constrained / (SIZES**constrained).sum() / 10 == pytest.approx(3)
    assert choose_exponent(SIZES, ONE_EACH, 1000, MixSettings(target_entropy=0.1)) == 1
    with pytest.raises(ValueError, match="epochs"):
        choose_exponent(SIZES, ONE_EACH, 4001, MixSettings())


@pytest.mark.parametrize("block_tokens", [3, 200])
def test_each_source_fills_its_quota_epoch_by_epoch(spark, block_tokens):
    rows = make_skewed_corpus()
    settings = MixSettings(
        target_entropy=0.95,
        max_epochs=10,
        budget_tokens=12_000,
        block_tokens=block_tokens,
    )
    mix = collect_records(mix_sources(make_documents_df(spark, rows), settings))
    weights = {row["source"]: row["weight"] for row in mix}
    sample_counts = Counter(column_values(mix, "doc_id"))
    assert sum(weights.values()) == pytest.approx(1) and normalized_entropy(
        weights.values()
    ) == pytest.approx(0.95)
    assert len({(row["doc_id"], row["epoch"]) for row in mix}) == len(mix)
    first_half_tokens = tokens_by_source([row for row in mix if row["position"] < 0.5])
    for source, sampled_tokens in tokens_by_source(mix).items():
        epochs = sampled_tokens / tokens_by_source(rows)[source]
        assert (
            0 <= 12_000 * weights[source] - sampled_tokens <= 20
            and abs(first_half_tokens[source] - sampled_tokens / 2) <= 30
        )
        assert {
            sample_counts[row["doc_id"]] for row in rows if row["source"] == source
        } == {int(epochs), int(epochs) + 1}


def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(spark):
    rows = make_skewed_corpus()
    settings = MixSettings(block_tokens=100)
    mix = collect_records(mix_sources(make_documents_df(spark, rows), settings))
    assert_same_rows(
        mix_sources(make_documents_df(spark, rows[::-1], 7), settings), mix
    )
    reseeded_df = mix_sources(
        make_documents_df(spark, rows), MixSettings(block_tokens=100, seed=1)
    )
    assert set(column_values(reseeded_df, "doc_id")) != set(
        column_values(mix, "doc_id")
    )


def test_balanced_corpus_is_sampled_once_excluding_rows_without_tokens(spark):
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate([None, " ", "a b", "c " * 300_000])
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, rows[2], {"text": "d"}])
    ).withColumn("epoch", F.lit("old"))
    mix = collect_records(mix_sources(docs_df), "doc_id")
    expected = [(None, 1, 0), (2, 2, 0), (2, 2, 0), (3, 300_000, 0)]
    assert [(row["doc_id"], row["n_tokens"], row["epoch"]) for row in mix] == expected
    assert_conflicting_columns_preserved(mix)
    assert column_values(
        mix_sources(docs_df, tokens=F.length("text")), "n_tokens", "doc_id"
    ) == [1, 1, 3, 3, 600_000]
    assert mix_sources(docs_df, MixSettings(budget_tokens=0)).isEmpty()
