"""Tests that top-k search with no random access (NRA) matches brute-force scoring of all pairs."""

import math
from operator import mul

import numpy as np
import pytest

from roadpulse.llm.tables import SCHEMAS
from roadpulse.llm.top_k import top_k_in_block, threshold_top_k, top_inner_products
from tests.builders import INF, NAN, frame
from tests.compare import assert_same_rows, collect_records


def brute_force_top_k(queries: list[dict], vectors: list[dict], k: int) -> list[dict]:
    def quantize_valid_vectors(rows: list[dict]) -> dict[int, list[int]]:
        non_null = (
            row
            for row in rows
            if None not in (row["vec_id"], row["embedding"], *(row["embedding"] or ()))
        )
        finite = (row for row in non_null if all(map(math.isfinite, row["embedding"])))
        return {
            row["vec_id"]: [math.floor(1024 * x) for x in row["embedding"]]
            for row in finite
        }

    results = []
    candidates = quantize_valid_vectors(vectors)
    for query_id, query in quantize_valid_vectors(queries).items():
        scores = {
            vec_id: sum(map(mul, query, vector))
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        }
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k], start=1
        ):
            results.append(
                {
                    "query_id": query_id,
                    "rank": rank,
                    "vec_id": vec_id,
                    "score": scores[vec_id],
                }
            )
    return results


@pytest.mark.parametrize("seed", range(40))
def test_top_k_in_block_handles_ties_and_mixed_signs(seed):
    rng = np.random.default_rng(seed)
    size, dimensions, k, max_abs = (
        int(rng.integers(1, high)) for high in (3 + 10 * seed, 9, 12, 30)
    )
    queries, vectors = (
        rng.integers(-max_abs, max_abs + 1, (n, dimensions)).astype(float)
        for n in (20, size)
    )
    indices, scores = top_k_in_block(queries, vectors, k)
    expected = np.argsort(-queries @ vectors.T, axis=1, kind="stable")[:, :k]
    assert (np.sort(indices) == np.sort(expected)).all()
    assert (scores == np.take_along_axis(queries @ vectors.T, indices, axis=1)).all()


def test_threshold_top_k_terminates_early():
    vectors = np.random.default_rng(0).integers(-10, 10, (5_000, 8)).astype(float)
    vectors[[7, 70, 700]] += 500
    top_indices, n_read = threshold_top_k(
        np.ones((1, 8)), np.argsort(vectors, axis=0), np.sort(vectors, axis=0), 3
    )
    assert sorted(top_indices[0]) == [7, 70, 700] and n_read < 1_000


@pytest.mark.parametrize(
    "block_cells", [1 << 20, 150], ids=["one block", "many blocks"]
)
def test_top_k_matches_brute_force_on_edge_case_vectors(spark, block_cells):
    regular = np.random.default_rng(1).normal(size=(200, 6)).tolist()
    edge_cases = [
        None,
        [NAN] * 6,
        [1.0, None],
        [-INF],
        [],
        [0.0] * 6,
        [9.0],
        [3e9, -1.0],
        [-1e-9] * 6,
    ]
    rows = [
        {"vec_id": vec_id, "embedding": vector}
        for vec_id, vector in enumerate(edge_cases + regular + [regular[1]] * 30)
    ]
    vectors = frame(
        spark, [*rows, *rows[5:15], {"embedding": [5.0] * 6}], SCHEMAS["embeddings"]
    )
    queries = vectors.where("vec_id < 60")
    actual = top_inner_products(
        queries, vectors.withColumnRenamed("label", "id"), block_cells=block_cells
    )
    assert_same_rows(
        actual,
        brute_force_top_k(collect_records(queries), collect_records(vectors), 10),
    )


def test_returns_all_candidates_when_fewer_than_k_and_clamps_scores_to_int64(spark):
    rows = [
        {"vec_id": vec_id, "embedding": [x]}
        for vec_id, x in enumerate([1e30, 1e30, -1e30, 0.0])
    ]
    vectors = frame(spark, rows, SCHEMAS["embeddings"])
    actual = collect_records(
        top_inner_products(vectors.where("vec_id = 0"), vectors), "rank"
    )
    assert [(row["vec_id"], row["score"]) for row in actual] == [
        (1, 2**63 - 1),
        (3, 0),
        (2, -(2**63)),
    ]
    assert top_inner_products(vectors, vectors.limit(0)).isEmpty()
