"""A five-viewer catalog whose neighbors, blend and lists are worked out by hand.

Viewers 1-5; viewer 5 has no history and title 50 has no audience.  All
titles share one studio, so studio-blocked content neighbors equal the
unblocked ones.  Days are in January 2024.
"""

from __future__ import annotations

import datetime as dt

import pytest

from nextwatch.operators import catalog, events, interactions, neighbors, popularity
from nextwatch.plans import hybrid

# (user_id, anime_id, day, watched_sec)
ACTIVITY = [(1, 10, 1, 60), (1, 20, 2, 60), (1, 10, 3, 120), (2, 10, 1, 60), (2, 20, 2, 60), (2, 30, 4, 60),
            (3, 20, 1, 60), (3, 30, 2, 60), (3, 40, 5, 60), (4, 40, 1, 60)]
GENRES = {10: ["Action", "mecha "], 20: ["action", "Comedy"], 30: ["comedy", "Romance"], 40: ["ROMANCE"],
          50: ["Action", "Mecha", "action"]}


def _events(spark, rows):
    data = [(100 + i, u, a, 1, "start", sec, dt.datetime(2024, 1, day), dt.datetime(2024, 1, day, 0, 1), "web", None)
            for i, (u, a, day, sec) in enumerate(rows)]
    # A repeated delivery of the first event, arriving later: counts once.
    data.append((100, 1, 10, 1, "start", 60, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), "web", None))
    return spark.createDataFrame(data, "event_id long, user_id long, anime_id long, episode int, action string, "
                                       "watched_sec int, ts timestamp_ntz, received_at timestamp_ntz, "
                                       "client string, props string")


@pytest.fixture(scope="module")
def tables(spark):
    titles = spark.createDataFrame([(a, f"t{a}", None, "TV", g, "Studio", 12, 2020, None) for a, g in GENRES.items()],
                                   "anime_id long, title string, alt_title string, kind string, genres array<string>, "
                                   "studio string, episodes int, start_year int, age_rating string")
    viewers = spark.createDataFrame([(u,) for u in range(1, 6)], "user_id long")
    return _events(spark, ACTIVITY), titles, viewers


def test_neighbors(spark, tables):
    ev, titles, _ = tables
    inter = interactions.build_interactions(events.watch_activity(ev))
    assert {(r.user_id, r.anime_id): (r.n_events, r.strength) for r in inter.collect()}[(1, 10)] == (2, 180)
    co = {(r.anime_id, r.neighbor_id): r.sim for r in
          neighbors.cooccurrence_neighbors(interactions.recent_history(inter)).collect()}
    assert co == {(10, 20): 816497, (10, 30): 500000, (20, 10): 816497, (20, 30): 816497, (20, 40): 408248,
                  (30, 20): 816497, (30, 10): 500000, (30, 40): 500000, (40, 30): 500000, (40, 20): 408248}
    ct = {(r.anime_id, r.neighbor_id): r.sim for r in
          neighbors.content_neighbors(catalog.title_features(titles), spread=3).collect()}
    assert ct == {(10, 50): 1000000, (10, 20): 333333, (20, 10): 333333, (20, 30): 333333, (20, 50): 333333,
                  (30, 40): 500000, (30, 20): 333333, (40, 30): 500000, (50, 10): 1000000, (50, 20): 333333}
    pop = [(r.anime_id, r.rank) for r in popularity.popular_items(inter).orderBy("rank").collect()]
    assert pop == [(20, 1), (10, 2), (30, 3), (40, 4)]


def test_recommendations(spark, tables):
    ev, titles, viewers = tables
    fitted = hybrid.fit_hybrid(events.watch_activity(ev), titles, spread=3)
    recs = {(r.user_id, r.rank): (r.anime_id, r.score, r.origin)
            for r in hybrid.hybrid_recommend(fitted, viewers, k=2).collect()}
    assert recs == {(1, 1): (30, 774999, "model"), (1, 2): (50, 300000, "model"),
                    (2, 1): (40, 812500, "model"), (2, 2): (50, 300000, "model"),
                    (3, 1): (10, 1000000, "model"), (3, 2): (50, 300000, "model"),
                    (4, 1): (30, 1000000, "model"), (4, 2): (20, 571547, "model"),
                    (5, 1): (20, 0, "popular"), (5, 2): (10, 0, "popular")}
