"""Varied lists, reasons for recommendations and planned titles in order."""

from __future__ import annotations

import pytest

from nextwatch.operators import reasons


def _jaccard(a: set, b: set) -> int:
    return len(a & b) * 1_000_000 // len(a | b) if a & b else 0


def _greedy(scores: dict[int, int], genres: dict[int, set], k: int = 10) -> list[int]:
    """The rule in plain loops over all of a viewer's scored titles."""
    chosen: list[int] = []
    while len(chosen) < min(k, len(scores)):
        def gain(t):
            return 70 * scores[t] - 30 * max((_jaccard(genres.get(t, set()), genres.get(c, set())) for c in chosen), default=0)
        chosen.append(min((t for t in scores if t not in chosen), key=lambda t: (-gain(t), t)))
    return chosen


def test_reasons_do_not_pair_seen_and_recommended_titles(spark):
    """Seen titles meet their neighbors in blocks of viewers; ties go to the smaller id, and both tables count."""
    frame = spark.createDataFrame
    recs = frame([(1, 1, 50, "model"), (1, 2, 60, "popular"), (2, 1, 50, "model")], "user_id long, rank int, anime_id long, origin string")
    seen = frame([(1, 10), (1, 11), (1, 12), (2, 12), (2, 13)], "user_id long, anime_id long")
    tables = {"a": frame([(10, 50, 30), (11, 50, 30), (12, 50, 20), (12, 60, 90)], "anime_id long, neighbor_id long, sim long"),
              "b": frame([(12, 50, 5), (13, 50, 1)], "anime_id long, neighbor_id long, sim long")}
    tops = frame([(1, 100, 0), (2, 100, 10)], "user_id long, top_a long, top_b long")
    found = reasons.strongest_reasons(recs, seen, tables, tops, {"a": 7, "b": 3})
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, 1, 50, 10, 7 * 300_000), (1, 2, 60, None, None), (2, 1, 50, 12, 7 * 200_000 + 3 * 500_000)]
    assert "Join Inner, ((reason_id" not in found._jdf.queryExecution().optimizedPlan().toString()
