"""Matrix factorization: planted taste groups, save and load round trip, output laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from nextwatch.operators import factorization as fz
from nextwatch.plans import recommend
from nextwatch.plans.hybrid import TableExists


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up activity: users 0-39 and items 0-19 in two taste groups (id % 2);
    # each user has every item of its group except item user_id % 20.
    rows = [(u + 5_000_000_000, i + 9_000_000_000, 1, 100, dt.datetime(2024, 1, 1 + i))
            for u in range(40) for i in range(20) if i % 2 == u % 2 and i != u % 20]
    return spark.createDataFrame(rows, "user_id long, anime_id long, n_events long, strength long, first_ts timestamp")


def test_dense_ids_are_dense_and_ordered(spark):
    df = spark.createDataFrame([(v,) for v in [7, 3, 3, None, 2 ** 40, 11]], "k long")
    got = sorted((r.k, r.idx) for r in fz.dense_ids(df, "k", "idx", partitions=3).collect())
    assert got == [(3, 0), (7, 1), (11, 2), (2 ** 40, 3)]


def test_dense_ids_do_not_rely_on_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = fz.dense_ids(spark.range(50_000).selectExpr("id * 7 AS k"), "k", "idx", partitions=16)
        assert got.selectExpr("count(DISTINCT idx)", "min(idx)", "max(idx)").first()[:] == (50_000, 0, 49_999)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_known_viewers_without_current_rows_are_scored(spark, planted, tmp_path):
    fm = fz.fit_factors(planted, str(tmp_path / "fit"), rank=2, max_iter=3)
    current = planted.where("user_id % 2 = 0")
    assert fz.top_unseen(fm, current, 3).select("user_id").distinct().count() == 40


def test_planted_groups_recovered(spark, planted, tmp_path):
    fm = fz.fit_factors(planted, str(tmp_path / "fit"), rank=2, reg_param=0.01, alpha=1.0, max_iter=15)
    top = {r.user_id: r.anime_id for r in fz.top_unseen(fm, planted, 1).collect()}
    assert len(top) == 40
    assert sum(top[u + 5_000_000_000] == u % 20 + 9_000_000_000 for u in range(40)) >= 36


def test_laws_and_round_trip(spark, planted, tmp_path):
    fm = fz.fit_factors(planted, str(tmp_path / "fit"), rank=4, max_iter=5)
    first = fz.top_unseen(fm, planted, 5)
    fz.save_factor_model(fm, str(tmp_path / "model"))
    with pytest.raises(Exception):
        fz.save_factor_model(fm, str(tmp_path / "model"))
    again = fz.top_unseen(fz.load_factor_model(spark, str(tmp_path / "model")), planted, 5)
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0
    assert first.join(planted, ["user_id", "anime_id"]).count() == 0
    w = Window.partitionBy("user_id").orderBy("rank")
    checked = first.withColumn("prev", F.lag("score").over(w))
    assert checked.where("prev < score").count() == 0
    gaps = first.groupBy("user_id").agg(F.count("*").alias("n"), F.max("rank").alias("mx"))
    assert gaps.where("n <> mx OR n > 5").count() == 0


def test_block_sizes_do_not_change_the_result(spark, tiny_root, tmp_path):
    interactions = recommend.build_interactions(spark, tiny_root)
    fm = fz.fit_factors(interactions, str(tmp_path / "fit"), rank=4, max_iter=3)
    whole = fz.top_unseen(fm, interactions, 10).collect()
    blocks = fz.top_unseen(fm, interactions, 10, user_block=50, item_block=70).collect()
    assert len(whole) > 0 and sorted(whole) == sorted(blocks)
    # Brute force from the factors themselves.
    factors = {r.id: r.features for r in fm.model.userFactors.collect()}
    titles = {r.id: r.features for r in fm.model.itemFactors.collect()}
    names = {r.iidx: r.anime_id for r in fm.items.collect()}
    seen = {(r.user_id, r.anime_id) for r in interactions.collect()}
    for user in fm.users.orderBy("user_id").limit(20).collect():
        scores = [(-round(sum(a * b for a, b in zip(factors[user.uidx], f)) * fz.SCALE), names[i])
                  for i, f in titles.items() if (user.user_id, names[i]) not in seen]
        expected = [(anime_id, -s) for s, anime_id in sorted(scores) if s < 0][:10]
        assert [(r.anime_id, r.score) for r in sorted(whole) if r.user_id == user.user_id] == expected


def test_folded_in_viewers_match_the_last_half_step(spark, tiny_root, tmp_path):
    interactions = recommend.build_interactions(spark, tiny_root)
    fm = fz.fit_factors(interactions, str(tmp_path / "fit"), rank=4, reg_param=0.2, alpha=0.05, max_iter=3)
    solved = {r.uidx: r.features for r in fz.fold_in_viewers(fm, interactions, fm.users).collect()}
    fitted = {r.id: r.features for r in fm.model.userFactors.collect()}
    assert solved.keys() == fitted.keys() and len(fitted) > 100
    for uidx, features in fitted.items():
        assert solved[uidx] == pytest.approx(features, rel=1e-3, abs=1e-4)


def test_viewers_unknown_to_a_model_get_lists(spark, planted, tmp_path):
    fm = fz.fit_factors(planted, str(tmp_path / "fit"), rank=2, reg_param=0.01, alpha=1.0, max_iter=15)
    newcomers = spark.createDataFrame(
        [(u, i + 9_000_000_000, 100) for u, titles in {1: (0, 2, 4), 2: (1, 3, 5), 3: (0, 2, 4), 4: (77,)}.items() for i in titles]
        + [(5, 9_000_000_000, 0)], "user_id long, anime_id long, strength long")
    index = fz.dense_ids(newcomers, "user_id", "uidx")
    lists = {}
    for r in fz.best_for_factors(fm, fz.fold_in_viewers(fm, newcomers, index), index, newcomers, 7).orderBy("user_id", "rank").collect():
        lists.setdefault(r.user_id, []).append((r.anime_id - 9_000_000_000, r.score))
    assert {i for i, _ in lists[1]} == set(range(6, 20, 2)) and {i for i, _ in lists[2]} == set(range(7, 20, 2))
    assert lists[1] == lists[3] and lists.keys() == {1, 2, 3}  # no known title, or none watched: no list


def test_titles_are_copied_to_few_blocks_of_viewers():
    assert [fz.viewers_per_block(n, 12) for n in (1000, 1_500_000, 9_000_000)] == [4096, 31_250, 65_536]
