"""Scores and blends by blocks of viewers against a plain loop."""

import re
from collections import defaultdict

from nextwatch.operators import scoring

SEEN = [(u, t) for u in range(40) for t in range(12) if (u * 7 + t * 5) % 4 == 0]
TABLES = {"a": [(x, y, (x * 31 + y * 17) % 90 + 1) for x in range(12) for y in range(12) if x != y and (x + y) % 3],
          "b": [(x, (x + 1) % 14, 50 + x) for x in range(12)]}


def _sums():
    held, sums = set(SEEN), {name: defaultdict(int) for name in TABLES}
    for name, rows in TABLES.items():
        for u, t in SEEN:
            for x, y, sim in rows:
                if x == t and (u, y) not in held:
                    sums[name][u, y] += sim
    return sums


def _blend(sums, weights):
    top = {m: defaultdict(int) for m in weights}
    for m in weights:
        for (u, _), s in sums[m].items():
            top[m][u] = max(top[m][u], s)
    pairs = {p for m in weights for p in sums[m]}
    return {(u, y): sum(w * (sums[m].get((u, y), 0) * 1_000_000 // max(top[m][u], 1)) for m, w in weights.items())
            // sum(weights.values()) for u, y in pairs}


def _inputs(spark):
    seen = spark.createDataFrame(SEEN, "user_id long, anime_id long")
    return seen, {m: spark.createDataFrame(rows, "anime_id long, neighbor_id long, sim long") for m, rows in TABLES.items()}


def test_scores_of_small_blocks_equal_a_plain_loop(spark):
    seen, tables = _inputs(spark)
    sums = _sums()
    expected = {(*p, sums["a"].get(p), sums["b"].get(p)) for p in sums["a"].keys() | sums["b"].keys()}
    for broadcast in (1000, 0):
        scores = scoring.neighbor_scores(seen, tables, broadcast, rows_per_block=9)
        assert sorted(map(tuple, scores.collect()), key=str) == sorted(expected, key=str)


def test_blocks_grow_in_number_and_not_in_size(spark):
    seen, tables = _inputs(spark)
    blends = scoring.neighbor_blends(seen, tables, [{"a": 1}], rows_per_block=9)
    assert blends.rdd.getNumPartitions() >= len(SEEN) // 9


def test_blends_keep_the_best_titles_of_each_weighting(spark):
    seen, tables = _inputs(spark)
    weightings, sums = [{"a": 70, "b": 30}, {"b": 100}], _sums()
    for k, reach in ((None, -1), (3, -1), (2, 200_000)):
        rows = scoring.neighbor_blends(seen, tables, weightings, k, reach, rows_per_block=25).collect()
        for i, weights in enumerate(weightings):
            expected = defaultdict(list)
            for (u, y), score in _blend(sums, weights).items():
                expected[u].append((-score, y))
            wanted = set()
            for u, scored in expected.items():
                scored.sort()
                kth = scored[min(k or len(scored), len(scored)) - 1][0]
                wanted |= {(u, y, -s) for place, (s, y) in enumerate(scored) if k is None or place < k or s - kth <= reach}
            assert {(r.user_id, r.anime_id, r.score) for r in rows if r.blend == i} == wanted


def test_neighbors_travel_once_to_each_block(spark):
    """Viewers of a block who have seen the same title share its neighbors."""
    seen, tables = _inputs(spark)
    for broadcast in (1000, 0):
        plan = scoring.neighbor_scores(seen, tables, broadcast)._jdf.queryExecution().optimizedPlan().toString()
        assert re.search(r"Aggregate \[anime_id#\d+L, block#\d+\]", plan)
