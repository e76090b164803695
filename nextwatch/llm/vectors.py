"""Searches of a set of query vectors against every row of a vector table, in blocks.

Vectors are packed into blocks of bounded size where they are read.  Every block of
the table meets every block of queries in some task, which returns its best ``k``
rows per query; those few rows are merged per query.  No task holds more than two
blocks, and neither side is broadcast or collected.

Vectors that are null, empty or hold a null or non-finite component take no part;
vectors meet only queries of their own length.  Rows that share an id count as one
candidate, with its best score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextwatch.functions.ranking import top_per_group

BLOCK_ROWS = 8192
QUERY_ROWS = 1024
SLICES = 16
BLOCK = "size int, ids binary, vectors binary"

# Builds an index of (ids, vectors); the index maps one query vector and its id to the
# positions of its best rows under other ids and their scores.
Index = Callable[[np.ndarray, int], tuple[np.ndarray, np.ndarray]]
BuildIndex = Callable[[np.ndarray, np.ndarray, int], Index]


def kth_best(ids: np.ndarray, scores: np.ndarray, k: int) -> float:
    """The k-th highest score when every id counts once, with its best; minus infinity if there are fewer ids."""
    size = 2 * k
    while True:
        top = np.argpartition(-scores, size - 1)[:size] if size < len(scores) else np.arange(len(scores))
        top = top[np.argsort(-scores[top])]
        first = np.sort(np.unique(ids[top], return_index=True)[1])
        if len(first) >= k:
            return scores[top[first[k - 1]]]
        if size >= len(scores):
            return -np.inf
        size *= 2


def pack(df: DataFrame, id_col: str, vector_col: str, rows: int) -> DataFrame:
    """The usable vectors of ``df`` as blocks of at most ``rows`` rows, made within each input partition."""
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[int, list[tuple[int, np.ndarray]]] = {}

        def block(size: int) -> pd.DataFrame:
            found = waiting.pop(size)
            return pd.DataFrame({"size": [size], "ids": [np.array([i for i, _ in found], np.int64).tobytes()],
                                 "vectors": [np.stack([v for _, v in found]).tobytes()]})

        for batch in batches:
            for key, vector in zip(batch["id"], batch["vector"]):
                vector = None if vector is None else np.asarray(vector, np.float64)
                if vector is not None and len(vector) and np.isfinite(vector).all():
                    waiting.setdefault(len(vector), []).append((key, vector))
                    if len(waiting[len(vector)]) >= rows:
                        yield block(len(vector))
        for size in list(waiting):
            yield block(size)

    usable = df.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull())
    return usable.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).mapInPandas(blocks, BLOCK)


def search(table: DataFrame, queries: DataFrame, id_col: str, vector_col: str, k: int, build: BuildIndex,
           score_type: str) -> DataFrame:
    """The ``k`` best rows of ``table`` for each row of ``queries``, other than the query's own id.

    Returns ``query_id, rank, vec_id, score``: highest score first, ties to the smaller id.
    """
    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, index, ids = None, None, None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.ids != last:
                    last, ids = row.ids, np.frombuffer(row.ids, np.int64)
                    index = build(ids, np.frombuffer(row.vectors).reshape(-1, row.size), k)
                found = []
                for query, vector in zip(np.frombuffer(row.query_ids, np.int64),
                                         np.frombuffer(row.query_vectors).reshape(-1, row.size)):
                    where, scores = index(vector, query)
                    best: dict[int, float] = {}
                    for i in np.lexsort((ids[where], -scores)):
                        best.setdefault(int(ids[where[i]]), scores[i])
                        if len(best) == k:
                            break
                    found.extend((query, other, score) for other, score in best.items())
                yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    blocks = (pack(table, id_col, vector_col, BLOCK_ROWS)
              .withColumn("slice", F.pmod(F.xxhash64("ids"), F.lit(SLICES)).cast("int")))
    asked = (pack(queries, id_col, vector_col, QUERY_ROWS)
             .select("size", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"),
                     F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("slice")))
    pairs = blocks.join(asked, ["slice", "size"])
    found = pairs.select("size", "ids", "vectors", "query_ids", "query_vectors").mapInPandas(
        match, f"query_id long, vec_id long, score {score_type}")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return (top_per_group(best, ["query_id"], [F.desc("score"), F.col("vec_id")], k)
            .select("query_id", "rank", "vec_id", "score"))
