"""Recommender queries agree with brute-force reference SQL on small and odd tables."""

from __future__ import annotations

import pytest

from nextwatch.plans import recommend, recommend_sql
from tests.oracle import assert_same

CASES = [
    ("dedupe_watch_events", recommend_sql.DEDUPE_WATCH_EVENTS_SQL),
    ("build_interactions", recommend_sql.BUILD_INTERACTIONS_SQL),
    ("popular_items", recommend_sql.POPULAR_ITEMS_SQL),
    ("recent_history", recommend_sql.RECENT_HISTORY_SQL),
    ("cooccurrence_neighbors", recommend_sql.COOCCURRENCE_NEIGHBORS_SQL),
    ("title_features", recommend_sql.TITLE_FEATURES_SQL),
    ("content_neighbors", recommend_sql.CONTENT_NEIGHBORS_SQL),
    ("content_neighbors_by_studio", recommend_sql.CONTENT_NEIGHBORS_BY_STUDIO_SQL),
    ("score_from_cooccurrence", recommend_sql.SCORE_FROM_COOCCURRENCE_SQL),
    ("score_from_content", recommend_sql.SCORE_FROM_CONTENT_SQL),
    ("blend_scores", recommend_sql.BLEND_SCORES_SQL),
    ("recommend_next", recommend_sql.RECOMMEND_NEXT_SQL),
    ("popular_by_genre", recommend_sql.POPULAR_BY_GENRE_SQL),
    ("trending_titles", recommend_sql.TRENDING_TITLES_SQL),
    ("user_genre_profile", recommend_sql.USER_GENRE_PROFILE_SQL),
    ("cold_start_viewers", recommend_sql.COLD_START_VIEWERS_SQL),
    ("completion_rate_by_title", recommend_sql.COMPLETION_RATE_BY_TITLE_SQL),
    ("viewer_sessions", recommend_sql.VIEWER_SESSIONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_tiny(spark, tiny_root, name, sql):
    assert_same(getattr(recommend, name)(spark, tiny_root), tiny_root, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_odd(spark, odd_root, name, sql):
    assert_same(getattr(recommend, name)(spark, odd_root), odd_root, sql)


def test_approx_audience_within_five_percent(spark, odd_root):
    approx = {r.anime_id: r.n_users_approx for r in recommend.approx_title_audience(spark, odd_root).collect()}
    exact = {r.anime_id: r.n_users for r in
             recommend.build_interactions(spark, odd_root).groupBy("anime_id").count()
             .withColumnRenamed("count", "n_users").collect()}
    assert approx.keys() == exact.keys()
    for anime_id, n in exact.items():
        assert abs(approx[anime_id] - n) <= 0.05 * n


_TRUE_PAIRS_SQL = recommend_sql.TITLE_FEATURES_SQL.replace("SELECT * FROM feat", """,
tags AS (SELECT anime_id, n_features, unnest(features) AS g FROM feat WHERE n_features > 0),
p AS (SELECT a.anime_id, b.anime_id AS neighbor_id, a.n_features AS na, b.n_features AS nb, count(*) AS c
      FROM tags a JOIN tags b ON a.g = b.g AND a.anime_id < b.anime_id GROUP BY ALL)
SELECT anime_id, neighbor_id, CAST(c * 1000000 // (na + nb - c) AS BIGINT) AS sim FROM p
WHERE c * 1000000 // (na + nb - c) >= 600000""")


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_minhash_pairs_exact_sims_and_recall(spark, request, which):
    from tests.oracle import rows_of_sql
    root = request.getfixturevalue(which)
    got = {(r.anime_id, r.neighbor_id): r.sim for r in recommend.minhash_content_neighbors(spark, root).collect()}
    _, truth = rows_of_sql(root, _TRUE_PAIRS_SQL)
    true_pairs = {(a, b): s for a, b, s in truth}
    assert len(got) == len(set(got))
    assert all(pair in true_pairs and true_pairs[pair] == sim for pair, sim in got.items())
    assert len(got) >= 0.95 * len(true_pairs)


def test_sessions_across_midnight(spark):
    import datetime as dt

    from nextwatch.operators.sessions import viewer_sessions
    t = dt.datetime
    rows = [(1, 1, 10, t(2024, 1, 1, 23, 50), 60), (2, 1, 10, t(2024, 1, 2, 0, 10), 60),
            (3, 1, 11, t(2024, 1, 2, 0, 35), -1), (4, 1, 11, t(2024, 1, 2, 2, 0), 30),
            (5, 1, 12, t(2024, 1, 3, 0, 0), 5), (6, 1, 12, t(2024, 1, 3, 0, 0), 5),
            (7, 2, 10, t(2024, 1, 1, 0, 0), None)]
    df = spark.createDataFrame(rows, "event_id long, user_id long, anime_id long, ts timestamp_ntz, watched_sec int")
    got = sorted(tuple(r) for r in viewer_sessions(df).collect())
    assert got == [(1, t(2024, 1, 1, 23, 50), t(2024, 1, 2, 0, 35), 3, 2, 120),
                   (1, t(2024, 1, 2, 2, 0), t(2024, 1, 2, 2, 0), 1, 1, 30),
                   (1, t(2024, 1, 3, 0, 0), t(2024, 1, 3, 0, 0), 2, 1, 10),
                   (2, t(2024, 1, 1, 0, 0), t(2024, 1, 1, 0, 0), 1, 1, 0)]
