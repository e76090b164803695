"""Hard negatives for training embeddings: near rows of another label, but not nearer than a positive.

An anchor's positives are its best rows of the same label, by integer inner product of the
scaled vectors.  For each positive, its hard negatives are the best rows of other labels that
score between two shares of the positive's own score.

Every anchor meets every row once for positives and once for negatives, in tiles: a slice of the
table with a share of the anchors, both of bounded size, so neither a label, a
vector that many rows share, nor the table's size decides how much one task holds.  Within a
slice, rows are put into buckets of similar length, longest first, and every bucket keeps a sorted
list of each coordinate of its unit vectors.  A score that a row must reach limits its angle
to the anchor, and so the values that its coordinates may take.  Where the ranges of the anchor's
largest coordinates are narrow, only rows in all of them get their exact product; otherwise the
whole bucket does.  For positives, the score to reach rises with each bucket to the worst of the best so far.

Rows with a null id, label or vector, an empty vector, or a null or non-finite component take
no part.  Vectors meet only vectors of their own length.  Of rows that share an id, the one with the largest
label and then vector counts.  Products are exact while no sum of products exceeds 2^53.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextwatch.functions.ranking import top_per_group
from nextwatch.llm.staging import staged

SLICE_ROWS = 32_768
TILE_ANCHORS = 1024
BUCKET_ROWS = 4096
FOCUS = 3           # coordinates of an anchor whose value ranges are intersected
NARROW = 0.3        # share of a bucket up to which a range is worth following
ROUNDING = 1e-9


class LengthBucket:
    """Rows of similar length with a sorted list of each coordinate of their unit vectors."""

    def __init__(self, rows: pd.DataFrame, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), vectors
        self.longest, self.shortest = lengths.max(), lengths.min()
        self.units = vectors / np.maximum(lengths, 1)[:, None]  # a vector of integers is null or no shorter than 1
        self.order = np.argsort(self.units, axis=0)
        self.sorted = np.take_along_axis(self.units, self.order, 0).T.copy()

    def products(self, anchors: np.ndarray, lengths: np.ndarray, least: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(anchor, rows, exact products) with every row whose product reaches the anchor's ``least``."""
        reach = np.where(least > 0, self.longest, self.shortest) * lengths
        with np.errstate(invalid="ignore", divide="ignore"):
            cosine = np.where(np.isneginf(least) | ((reach == 0) & (least <= 0)), -1.0, least / reach)
        alive = np.flatnonzero(cosine <= 1 + ROUNDING)
        units = anchors / np.maximum(lengths, 1)[:, None]
        focus = np.argsort(-np.abs(units), axis=1)[:, :FOCUS]
        own = np.arccos(np.clip(np.take_along_axis(units, focus, 1), -1, 1))
        angle = np.arccos(np.clip(cosine, -1, 1))[:, None]
        low = np.cos(np.minimum(own + angle, np.pi)) - ROUNDING
        high = np.cos(np.maximum(own - angle, 0)) + ROUNDING
        whole = []
        for i in alive:
            spans = [self.sorted[c].searchsorted((a, b)) for c, a, b in zip(focus[i], low[i], high[i])]
            best = min(range(len(spans)), key=lambda f: spans[f][1] - spans[f][0])
            first, last = spans[best]
            if last - first > NARROW * len(self.ids):
                whole.append(i)
                continue
            rows = self.order[first:last, focus[i, best]]
            values = self.units[rows[:, None], focus[i]]
            rows = rows[((values >= low[i]) & (values <= high[i])).all(1)]
            yield i, rows, self.vectors[rows] @ anchors[i]
        if whole:
            everything = np.arange(len(self.ids))
            for i, scores in zip(whole, anchors[whole] @ self.vectors.T):
                yield i, everything, scores


def buckets(rows: pd.DataFrame, scale: int) -> Iterator[LengthBucket]:
    """A slice of the table as buckets of similar length, longest first."""
    vectors = np.floor(np.stack(rows["vector"].to_numpy()) * scale)
    lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    order = np.argsort(-lengths, kind="stable")
    for start in range(0, len(order), BUCKET_ROWS):
        part = order[start:start + BUCKET_ROWS]
        yield LengthBucket(rows.iloc[part], vectors[part], lengths[part])


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``k`` by score, highest first, ties by id."""
    if len(ids) > 4 * k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        ids, scores = ids[near], scores[near]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def find_positives(rows: pd.DataFrame, anchors: pd.DataFrame, k: int, scale: int) -> pd.DataFrame:
    """The best ``k`` rows of each anchor's own label in one slice."""
    found = []
    if len(rows) and len(anchors):
        vectors = np.floor(np.stack(anchors["vector"].to_numpy()) * scale)
        lengths, least = np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), np.full(len(anchors), -np.inf)
        own_ids, own_labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        kept = [(np.empty(0, np.int64), np.empty(0))] * len(anchors)
        for bucket in buckets(rows, scale):
            for i, at, scores in bucket.products(vectors, lengths, least):
                wanted = (scores >= least[i]) & (bucket.labels[at] == own_labels[i]) & (bucket.ids[at] != own_ids[i])
                kept[i] = best(np.append(kept[i][0], bucket.ids[at][wanted]), np.append(kept[i][1], scores[wanted]), k)
                if len(kept[i][0]) == k:
                    least[i] = kept[i][1][-1]
        found = [(anchor, *pair) for anchor, pairs in zip(own_ids, kept) for pair in zip(*pairs)]
    return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score"])


def find_negatives(rows: pd.DataFrame, anchors: pd.DataFrame, k: int, scale: int, low: int, high: int) -> pd.DataFrame:
    """For each positive score of each anchor, the best ``k`` rows of other labels in one slice within its bounds."""
    found = []
    if len(rows) and len(anchors):
        vectors = np.floor(np.stack(anchors["vector"].to_numpy()) * scale)
        lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        own_labels, positives = anchors["label"].to_numpy(), [np.unique(scores) for scores in anchors["scores"]]
        least = np.array([min(scores) * low / 100 for scores in positives])
        kept = {(i, score): (np.empty(0, np.int64), np.empty(0)) for i, scores in enumerate(positives) for score in scores}
        for bucket in buckets(rows, scale):
            for i, at, scores in bucket.products(vectors, lengths, least - ROUNDING * (1 + np.abs(least))):
                other = bucket.labels[at] != own_labels[i]
                ids, scores = bucket.ids[at][other], scores[other]
                for score in positives[i]:
                    within = (100 * scores >= low * score) & (100 * scores <= high * score)
                    if within.any():
                        old = kept[i, score]
                        kept[i, score] = best(np.append(old[0], ids[within]), np.append(old[1], scores[within]), k)
        own_ids = anchors["id"].to_numpy()
        found = [(own_ids[i], score, *pair) for (i, score), pairs in kept.items() for pair in zip(*pairs)]
    return pd.DataFrame(found, columns=["anchor_id", "positive_score", "negative_id", "negative_score"])


def usable_rows(table: DataFrame, id_col: str, label_col: str, vector_col: str, anchor: Column) -> DataFrame:
    """``id, label, vector, anchor, size`` of the rows that take part, one for each id."""
    vector = F.col(vector_col).cast("array<double>")
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = table.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector) > 0) & ~broken)
    one = rows.groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.struct(F.col(label_col).alias("label"), vector.alias("vector"), anchor.alias("anchor"))).alias("row"))
    return one.select("id", "row.*", F.size("row.vector").alias("size"))


def hard_negatives(table: DataFrame, anchor: Column, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding", positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
                   scale: int = 256) -> DataFrame:
    """Hard negatives of the rows of ``table`` for which ``anchor`` is true.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``: for each
    of an anchor's ``positives`` best rows of its label, up to ``negatives`` rows of other labels
    with ``low`` to ``high`` percent of its score, best first, ties by id.
    """
    rows = staged(usable_rows(table, id_col, label_col, vector_col, anchor), "negatives-rows")
    anchors = rows.where("anchor").drop("anchor")
    slices, tiles = max(1, -(-rows.count() // SLICE_ROWS)), max(1, -(-anchors.count() // TILE_ANCHORS))

    def share(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    tiled = rows.drop("anchor").select("*", share(slices).alias("slice"), every(tiles).alias("tile")).groupBy("size", "slice", "tile")

    def meet(asking: DataFrame, function, schema: str) -> DataFrame:
        asked = asking.select("*", every(slices).alias("slice"), share(tiles).alias("tile")).groupBy("size", "slice", "tile")
        return tiled.cogroup(asked).applyInPandas(function, schema)

    near = meet(anchors, partial(_positives, positives, scale), "anchor_id long, positive_id long, positive_score long")
    near = staged(top_per_group(near, ["anchor_id"], [F.desc("positive_score"), F.col("positive_id")], positives), "positives").drop("rank")
    wanted = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("scores"))
    scored = staged(anchors.join(wanted, "id"), "scored-anchors")
    far = meet(scored, partial(_negatives, negatives, scale, low, high),
               "anchor_id long, positive_score long, negative_id long, negative_score long")
    ranked = top_per_group(far, ["anchor_id", "positive_score"], [F.desc("negative_score"), F.col("negative_id")], negatives)
    return (near.join(ranked, ["anchor_id", "positive_score"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def _positives(k: int, scale: int, rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
    return find_positives(rows, anchors, k, scale)


def _negatives(k: int, scale: int, low: int, high: int, rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
    return find_negatives(rows, anchors, k, scale, low, high)
