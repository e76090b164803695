"""Exact top-k by inner product of integer vectors, with bounds from segment statistics.

A vector is cut into segments.  For a segment of n components with means m and
deviations s, two vectors are at least n ((m1 - m2)^2 + (s1 - s2)^2) apart, squared.
The lower bound on the distance is an upper bound on the inner product, which is half
of what the squared distance lacks to the sum of both squared norms:

    q . v  <=  sum over segments of n (m_q m_v + s_q s_v)

Bounds are taken from coarse to fine: few segments cost little and discard some rows,
more segments discard more.  Only rows whose bound reaches the k-th best exact score
known so far get their exact product, in integers.  So no row of the result is missed.

Components may be as large as 2^28 in size; beyond that products could overflow.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from nextwatch.llm.vectors import Index, kth_best, search

SEGMENTS = (2, 8, 16)


def statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, both times the root of its length, side by side."""
    columns = []
    for part in np.array_split(vectors, min(segments, vectors.shape[1]), axis=1):
        root = np.sqrt(part.shape[1])
        columns += [part.mean(1) * root, part.std(1) * root]
    return np.stack(columns, 1)


def build_levels(ids: np.ndarray, vectors: np.ndarray, k: int, scale: int) -> Index:
    """Index of one block: its integer vectors and their statistics at every resolution."""
    whole = np.floor(vectors * scale)
    integers = whole.astype(np.int64)
    levels = [statistics(whole, s) for s in SEGMENTS]

    def products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        return (integers[rows] * query).sum(1)

    def best(query: np.ndarray, query_id: int) -> tuple[np.ndarray, np.ndarray]:
        query = np.floor(query * scale)[None]
        exact = query[0].astype(np.int64)
        rows, least = np.flatnonzero(ids != query_id), -np.inf
        seeds = min(2 * k, len(rows))
        for segments, level in zip(SEGMENTS, levels):
            own = statistics(query, segments)[0]
            bounds = level[rows] @ own
            if len(rows) > seeds:
                first = rows[np.argpartition(-bounds, seeds - 1)[:seeds]]
                least = max(least, kth_best(ids[first], products(first, exact), k))
            # Rounding must not discard a row whose bound is exact.
            rows = rows[bounds >= least - 1e-9 * (1 + np.abs(bounds))]
        return rows, products(rows, exact)

    return best


def top_inner_products(table: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                       k: int = 10, scale: int = 1024) -> DataFrame:
    """For each query the ``k`` rows with the largest inner product of floor(``scale`` * x).

    Returns ``query_id, rank, vec_id, score`` with an integer score.
    """
    def build(ids: np.ndarray, vectors: np.ndarray, k: int) -> Index:
        return build_levels(ids, vectors, k, scale)

    return search(table, queries, id_col, vector_col, k, build, "long")
