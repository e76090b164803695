"""Viewers in taste segments: k-means over genre profiles, with the same result on every run.

A profile holds the share of a viewer's titles that have each genre, in whole millionths, so sums do
not depend on the order of rows.  Equal profiles are one weighted point.  Starting
means come from a bounded sample, chosen by hash: each next one is the sampled profile farthest
from those before it, and they settle on the sample before all profiles are used.  Every pass then assigns all
profiles in parallel and returns one sum per segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 1_000_000


def profile_vectors(profile: DataFrame, genres: list[str]) -> DataFrame:
    """``user_id, vector``: each viewer's share of every genre in ``genres``, in millionths."""
    shares = profile.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("genre", F.round(F.col("share") * SCALE).cast("long")))).alias("shares"))
    values = [F.coalesce(F.try_element_at("shares", F.lit(g)), F.lit(0)).cast("long") for g in genres]
    return shares.select("user_id", F.array(*values).alias("vector"))


def nearest(vectors: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Number of the nearest mean for each vector, the first of equal ones."""
    return np.stack([((vectors - mean) ** 2).sum(1) for mean in means], 1).argmin(1)


def starting_means(sample: np.ndarray, weights: np.ndarray, k: int, passes: int = 100) -> np.ndarray:
    """Means that have settled on a sample of profiles, at most ``k``."""
    means = sample[[weights.argmax()]].astype(float)
    while len(means) < min(k, len(sample)):
        distance = np.min([((sample - mean) ** 2).sum(1) for mean in means], 0)
        means = np.vstack([means, sample[distance.argmax()]])
    for _ in range(passes):
        chosen = nearest(sample, means)
        settled = np.array([np.average(sample[chosen == i], axis=0, weights=weights[chosen == i]) if (chosen == i).any() else mean
                            for i, mean in enumerate(means)])
        if np.array_equal(settled, means):
            break
        means = settled
    return means


def assigned_sums(points: DataFrame, means: np.ndarray) -> pd.DataFrame:
    """Per segment: its viewers ``n``, the ``sums`` of their vectors, and its farthest profile with the ``distance``."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors, weights = np.stack(batch["vector"].to_numpy()), batch["n"].to_numpy()
            chosen = nearest(vectors, means)
            distance = ((vectors - means[chosen]) ** 2).sum(1)
            for i in np.unique(chosen):
                own = np.flatnonzero(chosen == i)
                far = max(own, key=lambda j: (distance[j], *vectors[j]))
                yield pd.DataFrame({"segment": [i], "n": [weights[own].sum()], "sums": [(vectors[own] * weights[own, None]).sum(0)],
                                    "distance": [distance[far]], "farthest": [vectors[far]]})

    parts = points.mapInPandas(add, "segment int, n long, sums array<long>, distance double, farthest array<long>")
    sums = F.array(*[F.sum(F.col("sums")[i]) for i in range(means.shape[1])])
    return (parts.groupBy("segment").agg(F.sum("n").alias("n"), sums.alias("sums"),
                                         F.max(F.struct("distance", "farthest")).alias("far"))
            .select("segment", "n", "sums", "far.distance", "far.farthest").orderBy("segment").toPandas())


def fit_segments(points: DataFrame, k: int = 8, sample_rows: int = 4096, passes: int = 50, settled: float = 1.0) -> np.ndarray:
    """Mean profiles of at most ``k`` segments of ``points``: distinct profiles ``vector`` of ``n`` viewers each.

    Stops once no mean moves by more than ``settled`` millionths, or after ``passes`` passes.  A segment that
    loses its last viewer starts again at the profile farthest from its mean.
    """
    sample = points.orderBy(F.xxhash64("vector"), "vector").limit(sample_rows).toPandas()
    if not len(sample):
        return np.zeros((0, 0))
    means = starting_means(np.stack(sample["vector"].to_numpy()), sample["n"].to_numpy(), k)
    for _ in range(passes):
        found, moved = assigned_sums(points, means), means.copy()
        moved[found["segment"]] = np.stack(found["sums"].to_numpy()) / found["n"].to_numpy()[:, None]
        empty = np.setdiff1d(np.arange(len(means)), found["segment"])
        for i, row in zip(empty, found.sort_values("distance", ascending=False).itertuples()):
            moved[i] = row.farthest
        step, means = np.abs(moved - means).max(), moved
        if step <= settled and not len(empty):
            break
    return means


def segment_of(vector: Column | str, means: np.ndarray) -> Column:
    """Number of the nearest segment for a vector column."""
    @F.pandas_udf("int")
    def assign(vectors: pd.Series) -> pd.Series:
        return pd.Series(nearest(np.stack(vectors.to_numpy()), means), dtype="int32") if len(vectors) else pd.Series([], dtype="int32")

    return assign(vector)


def segment_profiles(segments: DataFrame, profile: DataFrame) -> DataFrame:
    """Per segment and genre: ``n_users`` of the segment and the genre's ``mean_share``."""
    sizes = segments.groupBy("segment").agg(F.count(F.lit(1)).alias("n_users"))
    shares = profile.join(segments, "user_id").groupBy("segment", "genre").agg(F.sum("share").alias("total"))
    return shares.join(F.broadcast(sizes), "segment").select("segment", "n_users", "genre", (F.col("total") / F.col("n_users")).alias("mean_share"))
