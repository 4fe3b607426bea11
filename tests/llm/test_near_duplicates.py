"""Tests for near-duplicate detection, checked against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from roadpulse.llm import near_duplicates, set_join
from roadpulse.llm.components import connected_components
from roadpulse.llm.minhash import MinMaxHash, shingle_sets
from roadpulse.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from roadpulse.llm.plans import NEAR_DUPLICATE_SETTINGS
from roadpulse.workspace import scratch
from tests.builders import frame
from tests.compare import assert_same_rows, column_values, collect_records
from tests.llm import corpus
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    numbered,
    generate_words,
)


def brute_force_duplicate_groups(
    rows: list[dict], settings: NearDuplicateSettings
) -> list[dict]:
    shingle_size = settings.shingle_words
    shingles_by_id = {}
    for row in rows:
        words = corpus.split(corpus.ascii_lower(row["text"]))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles_by_id[row["doc_id"]] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    groups = {doc_id: {doc_id} for doc_id in shingles_by_id}
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(
        shingles_by_id.items(), 2
    ):
        if shingles_a and len(shingles_a & shingles_b) >= Fraction(
            str(settings.similarity)
        ) * len(shingles_a | shingles_b):
            groups |= dict.fromkeys(
                groups[id_a] | groups[id_b], groups[id_a] | groups[id_b]
            )
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles_by_id[doc_id]),
            "component_id": min(group),
            "kept": doc_id == min(group),
        }
        for doc_id, group in groups.items()
    ]


@pytest.mark.parametrize("settings", [NEAR_DUPLICATE_SETTINGS, NearDuplicateSettings()])
def test_groups_match_brute_force_for_edit_chains_clusters_and_boilerplate(
    spark, settings
):
    edit_chain = [generate_words(1, 150)]
    for step in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], 3, step))
    cluster = [
        replace_random_words(generate_words(2, 120), 1 + seed % 6, 100 + seed)
        for seed in range(80)
    ]
    truncated = [generate_words(3, 200)[:length] for length in range(40, 200, 9)]
    boilerplate = [
        generate_words(4, 60) + generate_words(200 + seed, seed % 25)
        for seed in range(60)
    ]
    texts = (
        edit_chain
        + cluster
        + truncated
        + boilerplate
        + [generate_words(seed, 50) for seed in range(300, 320)] * 2
    )
    random.Random(0).shuffle(texts)
    expected = brute_force_duplicate_groups(numbered(texts), settings)
    assert 30 < sum(column_values(expected, "kept")) < 180
    assert_same_rows(
        find_near_duplicates(make_documents_df(spark, numbered(texts)), settings),
        expected,
    )


def test_threshold_is_inclusive_and_edge_cases_match_brute_force(spark):
    long_text = generate_words(7, 200_000)
    at_threshold = [generate_words(5, 22), generate_words(5, 19)]
    below_threshold = [generate_words(6, 21), generate_words(6, 18)]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "Hi",
        "hI\n",
        "hi there",
        "É",
        "é",
        "a a a",
        "a a a a a",
        long_text,
        long_text[5_000:],
    ]
    rows = numbered(at_threshold + below_threshold + edge_cases)
    actual_df = find_near_duplicates(
        make_documents_df(spark, rows), NEAR_DUPLICATE_SETTINGS
    )
    assert_same_rows(
        actual_df, brute_force_duplicate_groups(rows, NEAR_DUPLICATE_SETTINGS)
    )
    assert column_values(actual_df, "component_id", "doc_id") == [
        0,
        0,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        8,
        10,
        11,
        12,
        13,
        13,
        15,
        15,
    ]


def test_large_clusters_with_shared_passage_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    pair_counts = []
    original_confirmed = set_join.confirmed

    def spy_confirmed(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    for module in (set_join, near_duplicates):
        monkeypatch.setattr(module, "confirmed", spy_confirmed)
    originals = [
        generate_words(8, 120) + generate_words(version, 30)
        for version in range(20, 24)
    ]
    texts = [
        replace_random_words(originals[seed % 4], (2, 3, 8)[seed % 3], seed)
        for seed in range(3_000)
    ] + originals
    component_ids = column_values(
        find_near_duplicates(
            make_documents_df(spark, numbered(texts)), NEAR_DUPLICATE_SETTINGS
        ),
        "component_id",
    )
    assert [size for _, size in Counter(component_ids).most_common(5)] == [501] * 4 + [
        1
    ]
    assert len(pair_counts) == 2 and sum(pair_counts) < 3 * len(texts)


def test_deduplication_preserves_other_columns_repeated_rows_and_null_ids(spark):
    rows = numbered(
        [
            generate_words(9, 100),
            replace_random_words(generate_words(9, 100), 1, 0),
            None,
        ]
    )
    rows += [rows[0], rows[1], {"text": rows[0]["text"]}]
    deduplicated_rows = collect_records(
        drop_near_duplicates(
            corpus.with_conflicting_columns(make_documents_df(spark, rows))
        ),
        "doc_id",
    )
    assert column_values(deduplicated_rows, "doc_id") == [None, 0, 0, 2]
    corpus.assert_conflicting_columns_preserved(deduplicated_rows)


def test_min_and_max_hashes_estimate_jaccard_with_lower_combined_variance():
    words = [f"w{index}" for index in range(6)]
    signatures = MinMaxHash(20_000, 1).signatures(
        *shingle_sets(pa.array([" ".join(words[:3]), " ".join(words)]), 1)
    )
    matches = signatures[:, :, 0] == signatures[:, :, 1]
    assert matches.mean(axis=0) == pytest.approx([0.5, 0.5], abs=0.02)
    assert np.var(matches.mean(axis=1)) < 0.9 * 0.5 * 0.5 / 2


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *pairwise(path),
        *((199, leaf) for leaf in range(100, 199)),
        (7, 7),
        (500, 500),
        (101, 199),
    ]
    with scratch(spark, "test") as stage:
        components_df = connected_components(
            frame(spark, [{"a": a, "b": b} for a, b in edges], "a long, b long"), stage
        )
        assert sorted(components_df.collect()) == [
            (node, 0) for node in range(1, 40)
        ] + [(node, 100) for node in range(101, 200)]
