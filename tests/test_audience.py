"""Taste segments, audiences of new titles, erased accounts and the search for blend weights."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from nextwatch.operators import segments
from nextwatch.plans import audience, audience_sql, evaluate, evaluate_sql, recommend
from nextwatch.sources.tables import read_table
from tests.oracle import assert_same, rows_of_spark


@pytest.mark.parametrize("which", ["tiny_root", "odd_root"])
@pytest.mark.parametrize("name", ["new_title_audience_job", "viewer_erasure_job"])
def test_matches_reference_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    found = assert_same(getattr(audience, name)(spark, root), root, getattr(audience_sql, f"{name.upper()}_SQL"))
    assert found > 0 or which == "tiny_root"  # whose catalog has no new title


def test_erased_copies_keep_all_other_rows_and_serve_as_tables(spark, odd_root, tmp_path):
    audience.viewer_erasure_job(spark, odd_root, str(tmp_path))
    deleted = {r.user_id for r in read_table(spark, odd_root, "viewers").where("handle IS NULL").collect()}
    for name in audience.VIEWER_TABLES:
        source, copy = (spark.read.parquet(f"{root}/{name}.parquet") for root in (odd_root, str(tmp_path)))
        assert copy.columns == source.columns
        expected = Counter(map(repr, (r for r in source.collect() if r.user_id not in deleted)))
        assert Counter(map(repr, copy.collect())) == expected
    assert recommend.build_interactions(spark, str(tmp_path)).count() > 0


@pytest.mark.parametrize("which", ["tiny_root", "odd_root"])
def test_segments_keep_their_laws(spark, request, which, tmp_path):
    root = request.getfixturevalue(which)
    found = audience.viewer_taste_segments(spark, root, str(tmp_path))
    assert dict(found.dtypes) == {"user_id": "bigint", "segment": "int"}
    segment = {r.user_id: r.segment for r in found.collect()}
    profile = recommend.user_genre_profile(spark, root).collect()
    genres = {g: i for i, g in enumerate(sorted({r.genre for r in profile}))}
    vectors = {u: np.zeros(len(genres)) for u in segment}
    for r in profile:
        vectors[r.user_id][genres[r.genre]] = r.share
    assert segment.keys() == {r.user_id for r in profile} and set(segment.values()) == set(range(8))
    x, own = np.array([vectors[u] for u in segment]), np.array(list(segment.values()))
    means = np.array([x[own == i].mean(0) for i in range(8)])
    distance = ((x[:, None] - means[None]) ** 2).sum(2)
    assert (distance[np.arange(len(x)), own] <= distance.min(1) + 1e-6).mean() >= 0.99
    same = {}
    assert all(same.setdefault(tuple(v), s) == s for v, s in zip(x, own))
    assert rows_of_spark(audience.viewer_taste_segments(spark, root)) == rows_of_spark(found)
    sizes = {r.segment: r.n_users for r in spark.read.parquet(f"{tmp_path}/segment_profiles").collect()}
    assert sizes == Counter(segment.values())


def test_planted_segments_and_few_profiles(spark):
    """Made-up profiles in three tight groups are found again; fewer profiles than segments each get their own."""
    rows = [(u, [1_000_000 * (g == u % 3) + (u // 3) % 50 for g in range(4)]) for u in range(600)]
    points = spark.createDataFrame(rows, "user_id long, vector array<long>").selectExpr("vector", "1L AS n").groupBy("vector").agg({"n": "sum"})
    points = points.toDF("vector", "n")
    means = segments.fit_segments(points, 3)
    assert sorted(int(m.argmax()) for m in means) == [0, 1, 2]
    assert len(segments.fit_segments(points.limit(2), 8)) == 2 and len(segments.fit_segments(points.limit(0), 8)) == 0


def test_blend_weights(spark, tiny_root, tmp_path):
    found = evaluate.blend_weight_search_job(spark, tiny_root, str(tmp_path))
    assert assert_same(found.drop("best"), tiny_root, f"SELECT * EXCLUDE (best) FROM ({evaluate_sql.BLEND_WEIGHT_SEARCH_JOB_SQL})") == 11
    rows = found.collect()
    best, = [r for r in rows if r.best]
    assert best.ndcg == max(r.ndcg for r in rows)
    weights = evaluate.chosen_weights(spark, str(tmp_path))
    assert weights.get("cooccurrence", 0) == best.cooccurrence_weight and sum(weights.values()) == 100
    assert evaluate.hybrid_recommendations_job(spark, tiny_root, weights=weights).count() > 0
