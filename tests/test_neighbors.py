"""Pairs of titles are counted in slices of fixed size; the result is that of counting them one by one."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from nextwatch.operators import neighbors


@pytest.mark.parametrize("cells, at_once", [(1 << 24, 1 << 21), (60, 7)])
def test_slices_count_every_pair(spark, monkeypatch, cells, at_once):
    """Made-up histories, with ids beyond 32 bits, rows without viewer or title, and a repeated row."""
    monkeypatch.setattr(neighbors, "CELLS_PER_SLICE", cells)
    monkeypatch.setattr(neighbors, "PAIRS_AT_ONCE", at_once)
    rng = random.Random(3)
    rows = [(2**33 + v, 2**32 * t + 5) for v in range(60) for t in rng.sample(range(40), rng.randrange(1, 25))]
    held = [*rows, rows[0]]
    pairs = Counter((x, y) for viewer in {u for u, _ in held}
                    for x, y in itertools.product([t for u, t in held if u == viewer], repeat=2) if x != y)
    history = spark.createDataFrame([*held, (None, 5), (7, None)], "user_id long, anime_id long")
    got = {(r.x, r.y): r.c for r in neighbors.pair_counts(history).collect()}
    assert got == {(x, y): c for (x, y), c in pairs.items() if x < y}

    audience = Counter(t for _, t in held) + Counter([5])
    sims = {(x, y): math.floor(c / math.sqrt(audience[x] * audience[y]) * 1e6 + 0.5) for (x, y), c in pairs.items()}
    best = {(x, y, sims[x, y]) for x in audience for y in sorted((b for a, b in sims if a == x), key=lambda y: (-sims[x, y], y))[:4]}
    assert {tuple(r) for r in neighbors.cooccurrence_neighbors(history, 4).collect()} == best


def test_pairs_are_not_shuffled(spark):
    """However many pairs viewers hold, only their lists of titles travel."""
    history = spark.createDataFrame([(v, t) for v in range(9) for t in range(9)], "user_id long, anime_id long")
    plan = neighbors.pair_counts(history)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [x" not in plan and "repartition" in plan.lower()


def test_slices_follow_viewers_pairs_and_not_the_catalog(spark, monkeypatch):
    """Many titles that nobody watches together need no cells and no further slices."""
    monkeypatch.setattr(neighbors, "CELLS_PER_SLICE", 5000)
    history = spark.createDataFrame([(v, v) for v in range(1000)] + [(5, 6)], "user_id long, anime_id long")
    counts = neighbors.pair_counts(history)
    assert [tuple(r) for r in counts.collect()] == [(5, 6, 1)]
    assert counts.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("longest", [10, 2])
def test_content_neighbors_equal_comparing_all_titles(spark, monkeypatch, longest):
    """Random feature sets in two blocks, some with more features than have their subsets looked up."""
    monkeypatch.setattr(neighbors, "MAX_FEATURES", longest)
    rng = random.Random(5)
    sets = {i * 7: (sorted(rng.sample("abcdef", rng.randrange(0, 6))), rng.choice(["x", "y", None])) for i in range(120)}
    features = spark.createDataFrame([(i, f, len(f), b) for i, (f, b) in sets.items()],
                                     "anime_id long, features array<string>, n_features int, studio string")
    for block in (None, "studio"):
        expected = set()
        for x, (f, b) in sets.items():
            sims = {y: len({*f} & {*g}) * 1_000_000 // len({*f, *g}) for y, (g, c) in sets.items()
                    if y != x and {*f} & {*g} and (block is None or (b is not None and b == c))}
            expected |= {(x, y, sims[y]) for y in sorted(sims, key=lambda y: (-sims[y], y))[:4]}
        assert {tuple(r) for r in neighbors.jaccard_neighbors(features, 4, block).collect()} == expected


def test_content_neighbors_of_a_large_studio(spark):
    """A tag that 100,000 titles of one studio share makes five billion pairs, which are not formed."""
    titles = spark.range(100_000).select(F.col("id").alias("anime_id"), F.lit("s").alias("studio"),
                                         F.expr("if(id % 2 = 0, array('drama', 'war'), array('drama'))").alias("features"))
    near = neighbors.jaccard_neighbors(titles.withColumn("n_features", F.size("features")), 2, "studio")
    assert near.count() == 200_000
    assert {tuple(r) for r in near.where("anime_id in (0, 99999)").collect()} == {
        (0, 2, 1_000_000), (0, 4, 1_000_000), (99999, 1, 1_000_000), (99999, 3, 1_000_000)}
