"""Hard negatives against a plain double loop."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from nextwatch.llm import hardneg

COLUMNS = "vec_id long, label int, embedding array<double>, rank int, size string"


def brute_force(rows, positives, negatives, scale=256):
    best = {}
    for vec_id, label, vector in rows:
        if None not in (vec_id, label, vector) and vector and all(x is not None and math.isfinite(x) for x in vector):
            best[vec_id] = max(best.get(vec_id, (label, vector)), (label, vector))
    kept = {i: (label, [math.floor(x * scale) for x in vector]) for i, (label, vector) in best.items()}
    found = []
    for anchor, (label, vector) in kept.items():
        if anchor % 10:
            continue
        scores = sorted((-sum(map(int.__mul__, vector, other)), i) for i, (_, other) in kept.items()
                        if i != anchor and len(other) == len(vector))
        for minus, positive in [(s, i) for s, i in scores if kept[i][0] == label][:positives]:
            window = [(s, i) for s, i in scores if kept[i][0] != label and 80 * -minus <= 100 * -s <= 100 * -minus]
            found += [(anchor, positive, rank, i, -minus, -s) for rank, (s, i) in enumerate(window[:negatives], 1)]
    return sorted(found)


def made_up_rows(n, seed):
    rng = random.Random(seed)
    centers = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(n):
        center, far = rng.choice(centers), rng.choice([0.3, 1.0, 4.0])
        rows.append((i - 20, rng.randrange(3), [far * (c + rng.gauss(0, 0.2)) for c in center]))
    rows += [(1000 + i, i % 3, rows[0][2]) for i in range(60)]  # one vector that many rows share
    rows += [(2000, 1, None), (2001, None, [1.0] * 6), (2002, 1, [1.0, None, 1.0]), (2010, 1, [math.nan] * 6), (2020, 2, []),
             (2030, 1, [0.0] * 6), (2040, 1, [1.0, 2.0]), (2041, 1, [1.0, 1.0]), (2042, 0, [1.0, 1.9]), (None, 1, [1.0] * 6)]
    return rows + rows[5:9] + [(10, 2, [1.0] * 6)]  # repeated rows and a repeated id


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_a_double_loop(spark, monkeypatch, seed):
    for name, value in {"SLICE_ROWS": 90, "TILE_ANCHORS": 7}.items():
        monkeypatch.setattr(hardneg, name, value)
    rows = made_up_rows(300, seed)
    table = spark.createDataFrame([(*r, 9, "clash") for r in rows], COLUMNS)
    got = hardneg.hard_negatives(table, F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 3, 4)


def test_empty_table(spark):
    assert hardneg.hard_negatives(spark.createDataFrame([], COLUMNS), F.col("vec_id") % 10 == 0).collect() == []


@pytest.mark.parametrize("spread", [0.05, 2.0])
def test_value_ranges_lose_no_row_and_spare_most_of_clustered_ones(spread):
    import pandas as pd
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.normal(size=(40, 16)), 50, 0) + rng.normal(size=(2000, 16)) * spread
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)  # a bucket holds vectors of similar length
    table = pd.DataFrame({"id": range(2000), "label": 0, "vector": list(vectors)})
    bucket, = hardneg.buckets(table, 256)
    anchors = np.floor(vectors[::100] * 256)
    exact = anchors @ bucket.vectors.T
    least, checked = np.sort(exact, axis=1)[:, -20], 0
    lengths = np.linalg.norm(anchors, axis=1)
    found = {i: set(rows[scores >= least[i]]) for i, rows, scores in bucket.products(anchors, lengths, least) if [checked := checked + len(rows)]}
    assert found == {i: set(np.flatnonzero(row >= least[i])) for i, row in enumerate(exact)}
    if spread < 1:
        assert checked < 0.2 * exact.size
