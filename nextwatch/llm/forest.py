"""Approximate nearest neighbours by cosine, with a forest of hash prefixes.

Each tree gives every vector a long string of bits, one per random hyperplane, and
keeps the strings sorted.  A query descends each tree to the rows with its longest
matching prefix.  If those are too few, it ascends: the prefix is shortened by one
bit in all trees at once, which widens the range of matches in every sorted array,
until the trees together offer ``share`` times the rows of the block.  Matches of
the whole string do not count towards that, as the query and its copies have them in every
tree, and ``k`` ids other than the query's own must be among the rows, or all there are.
The prefix length so adapts to crowded and to empty regions, and no bucket is ever cut.

Candidates get their exact cosine on the original vectors in double precision.
Zero vectors have no direction and take no part.  Vectors without any structure
need a large ``share`` for high recall; clustered ones are found with far less.
"""

from __future__ import annotations

from functools import lru_cache, partial

import numpy as np
from pyspark.sql import DataFrame

from nextwatch.llm.vectors import Index, kth_best, search

TREES = 64
BITS = 16


@lru_cache(maxsize=4)
def hyperplanes(size: int, seed: int = 11) -> np.ndarray:
    """Random normals for every bit of every tree, equal in all tasks."""
    return np.random.default_rng(seed).normal(size=(size, TREES * BITS))


def hash_strings(vectors: np.ndarray) -> np.ndarray:
    """The bit strings of vectors in every tree, as numbers: trees x vectors."""
    bits = (vectors @ hyperplanes(vectors.shape[1]) > 0).reshape(len(vectors), TREES, BITS)
    return (bits @ (1 << np.arange(BITS)[::-1])).T


def build_forest(ids: np.ndarray, vectors: np.ndarray, k: int, share: float) -> Index:
    """Index of one block: each tree's sorted strings and the rows they belong to."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    alive = np.flatnonzero(norms > 0)
    strings = hash_strings(vectors[alive])
    order = np.argsort(strings, axis=1, kind="stable")
    trees = np.take_along_axis(strings, order, 1)
    wanted = max(share * len(alive), 2 * k)

    def nearest(query: np.ndarray, query_id: int) -> tuple[np.ndarray, np.ndarray]:
        length = np.sqrt(np.einsum("j,j->", query, query))
        if not length or not len(alive):
            return np.empty(0, int), np.empty(0)
        own = hash_strings(query[None])[:, 0]
        others = ids[alive] != query_id
        equal = None
        for free in range(BITS + 1):  # bits of the string that may differ, the same in every tree
            low = own >> free << free
            ranges = [np.searchsorted(tree, (a, a + (1 << free))) for tree, a in zip(trees, low)]
            offered = sum(b - a for a, b in ranges)
            equal = offered if equal is None else equal
            if offered - equal < wanted and free < BITS:
                continue
            near = np.zeros(len(alive), bool)
            for rows, (a, b) in zip(order, ranges):
                near[rows[a:b]] = True
            where = alive[near & others]
            if len(np.unique(ids[where])) >= k:
                break
        scores = np.einsum("ij,j->i", vectors[where], query) / (norms[where] * length)
        if len(where) > 4 * k:  # all that tie with the last place stay
            kept = scores >= kth_best(ids[where], scores, k)
            where, scores = where[kept], scores[kept]
        return where, scores

    return nearest


def nearest_neighbours(table: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                       k: int = 5, share: float = 1.0) -> DataFrame:
    """For each query its ``k`` nearest rows found: ``query_id, rank, vec_id, score`` (the cosine)."""
    return search(table, queries, id_col, vector_col, k, partial(build_forest, share=share), "double")
