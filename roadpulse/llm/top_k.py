"""Exact top-k search by inner product, with no-random-access aggregation (Fagin, Lotem and Naor, PODS 2001).

Vectors and queries are hash-partitioned into size-bounded blocks, and each pair of blocks (a tile) is processed
by one task. Within a tile, each dimension is a sorted list that is scanned sequentially. A query stops scanning
once no other vector can enter its top ``k``, and only then are exact scores computed for those ``k``. Spark
merges the results of all tiles.
"""

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.operators.skew import force_repartition

SCALE = 1024
# Size limits: components per vector or query block, and score bounds a task holds in memory at once.
BLOCK_CELLS = 1 << 21
_BOUND_CELLS = 1 << 20
_MIN_BLOCK_SIZE = 1_024
_TILE_KEYS = ("query_block", "vector_block")


def threshold_top_k(
    queries: np.ndarray, order: np.ndarray, sorted_values: np.ndarray, k: int
) -> tuple[np.ndarray, int]:
    """Return each query's top ``k`` row indices (lower index wins ties) and the number of entries read per list.

    ``sorted_values[:, d]`` holds dimension ``d`` in ascending order, and ``order[:, d]`` holds the row indices.
    Query weights can be positive or negative, so the lists are scanned from both ends. Unread values lie between
    the two cursors, which gives a lower and an upper bound for every score.
    """
    n_rows, dimensions = sorted_values.shape
    read_values = np.zeros_like(sorted_values)
    is_read = np.zeros(sorted_values.shape, bool)
    top_rows = np.empty((len(queries), k), np.int64)
    pending = np.arange(len(queries))
    candidates = np.arange(n_rows)
    low, high = 0, n_rows
    while len(pending):
        step = math.ceil(min(max(3 * low, k, n_rows / 16), (high - low) / 4))
        for entries in (slice(low, low + step), slice(high - step, high)):
            read_values[order[entries], np.arange(dimensions)] = sorted_values[entries]
            is_read[order[entries], np.arange(dimensions)] = True
        low, high = low + step, high - step
        unread_min = sorted_values[low - 1]
        unread_max = sorted_values[high]

        # Double all bounds so that range midpoints remain integers.
        midpoint = (
            queries[pending]
            @ np.where(
                is_read[candidates],
                2 * read_values[candidates],
                unread_min + unread_max,
            ).T
        )
        radius = (
            np.abs(queries[pending])
            @ np.where(is_read[candidates], 0, unread_max - unread_min).T
        )
        lower = midpoint - radius
        upper = midpoint + radius
        can_qualify = upper >= np.partition(lower, -k, axis=1)[:, [-k]]
        is_resolved = (can_qualify.sum(axis=1) == k) | (low >= high)
        top_rows[pending[is_resolved]] = candidates[
            np.argsort(-lower[is_resolved], axis=1, kind="stable")[:, :k]
        ]
        pending = pending[~is_resolved]
        candidates = candidates[can_qualify[~is_resolved].any(axis=0)]
    return top_rows, min(2 * low, n_rows)


def top_k_in_block(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and scores of each query's top ``k`` vectors, or of all vectors if there are fewer."""
    order = np.argsort(vectors, axis=0)
    sorted_values = np.take_along_axis(vectors, order, axis=0)
    rows = []
    scores = []
    for query_batch in np.array_split(
        queries, math.ceil(len(queries) * len(vectors) / _BOUND_CELLS)
    ):
        top_rows, _ = threshold_top_k(
            query_batch, order, sorted_values, min(k, len(vectors))
        )
        rows.append(top_rows)
        scores.append(
            np.column_stack(
                [(vectors[indices] * query_batch).sum(axis=1) for indices in top_rows.T]
            )
        )
    return np.concatenate(rows), np.concatenate(scores)


def _quantise_block(
    block: pa.Table, dimensions: int, scale: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return sorted distinct ids and their quantised vectors, split by whether float64 products are exact."""
    ids, rows = np.unique(block["id"].to_numpy(), return_index=True)
    embeddings = block["embedding"].take(rows).combine_chunks()
    matrix = np.zeros((len(ids), dimensions))
    matrix[np.arange(dimensions) < embeddings.value_lengths().to_numpy()[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    matrix = np.floor(np.nan_to_num(matrix * scale))
    fits_float64 = np.abs(matrix).max(axis=1) < math.sqrt(2**50 / dimensions)
    groups = [
        (ids[fits_float64], matrix[fits_float64]),
        (ids[~fits_float64], _to_python_ints(matrix[~fits_float64])),
    ]
    return [group for group in groups if len(group[0])]


def _to_python_ints(matrix: np.ndarray) -> np.ndarray:
    return np.frompyfunc(int, 1, 1)(matrix)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(component: Column) -> Column:
        return F.abs(component) < math.inf

    df = vectors.select(F.col("vec_id").cast("long").alias("id"), "embedding")
    return df.where(F.col("id").isNotNull() & F.forall("embedding", is_finite))


def _partition_by_tile(
    df: DataFrame,
    block_col: str,
    n_blocks: int,
    other_block_col: str,
    n_other_blocks: int,
) -> DataFrame:
    tile_columns = {
        block_col: F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int"),
        other_block_col: F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1))),
    }
    return force_repartition(df.withColumns(tile_columns), *_TILE_KEYS)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    scale: int = SCALE,
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` of each query's top ``k``, excluding itself.

    Both inputs have ``vec_id`` and ``embedding``. Each component x is quantised to ``floor(scale * x)``, and the
    score is the exact integer inner product, clamped to the range of a long. Ties go to the smaller id. Rows with
    a null id or vector, or a null or non-finite component, are ignored. Short vectors are zero-padded, and
    duplicate rows count once.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, vectors = _filter_valid_vectors(queries), _filter_valid_vectors(vectors)
    (n_queries, query_dim), (n_vectors, vector_dim) = (
        df.agg(F.count("*"), F.max(F.size("embedding"))).first()
        for df in (queries, vectors)
    )
    dimensions = max(query_dim or 1, vector_dim or 1)
    parallelism = min(
        vectors.sparkSession.sparkContext.defaultParallelism,
        n_vectors // _MIN_BLOCK_SIZE,
    )
    n_vector_blocks = max(
        math.ceil(n_vectors * dimensions / block_cells), parallelism, 1
    )
    n_query_blocks = max(math.ceil(n_queries * dimensions / block_cells), 1)

    def search_tile(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        results = [np.zeros((3, 0), np.int64)]
        groups = (
            _quantise_block(block, dimensions, scale)
            for block in (query_block, vector_block)
        )
        for (query_ids, query_matrix), (vec_ids, vector_matrix) in itertools.product(
            *groups
        ):
            if query_matrix.dtype != vector_matrix.dtype:
                query_matrix = _to_python_ints(query_matrix)
                vector_matrix = _to_python_ints(vector_matrix)
            # Fetch one extra result because a query may match itself.
            rows, scores = top_k_in_block(query_matrix, vector_matrix, k + 1)
            scores = np.clip(scores, -(2**63), 2**63 - 1).astype(np.int64)
            results.append(
                np.stack(
                    [
                        np.repeat(query_ids, rows.shape[1]),
                        vec_ids[rows].ravel(),
                        scores.ravel(),
                    ]
                )
            )
        return pa.table(
            list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
        )

    tiled_queries = _partition_by_tile(
        queries, "query_block", n_query_blocks, "vector_block", n_vector_blocks
    )
    tiled_vectors = _partition_by_tile(
        vectors, "vector_block", n_vector_blocks, "query_block", n_query_blocks
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        tiled_queries.groupBy(*_TILE_KEYS)
        .cogroup(tiled_vectors.groupBy(*_TILE_KEYS))
        .applyInArrow(search_tile, "query_id long, vec_id long, score long")
        .where("query_id != vec_id")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
    )
