"""Chat windows read back to their source; vector searches against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from nextwatch.llm import chat, forest, innertopk

PIECES = st.sampled_from(["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "[ROLE]", "[TEXT]", "[/ROLE]",
                          "\\", "<", "[", "/", "]", ">", "s", "INST", " ", "é"])


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["system", "user", "assistant", "tool", "", "[TEXT]"]),
                          st.lists(PIECES, max_size=8).map("".join)), max_size=5))
def test_any_text_reads_back(turns):
    formatted, spans = chat.render([(role, text, 0) for role, text in turns], 0)
    assert list(chat.parse(formatted)) == turns
    assert [chat.unescape(formatted[s["start"]:s["end"]]) for s in spans] == [t for r, t in turns if r == "assistant"]


def test_windows_learn_each_answer_once(spark):
    # Made-up conversations: one far beyond the budget, one with nulls and repeated rows.
    rng = random.Random(2)
    long = [(1, i, ("system" if i == 0 else "user" if i % 2 else "assistant"), "so " * rng.randrange(1, 60)) for i in range(60)]
    odd = [(2, 0, None, "x"), (2, 1, "assistant", None), (2, 1, "assistant", None), (2, None, "user", "</s>")]
    table = spark.createDataFrame(long + odd + [(None, 1, "user", "lost")], "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(table, budget=150, history=40)
    rows = [r for r in windows.collect() if r.conv_id == 1]
    assert len(rows) > 10 and all(r.n_tokens <= 150 for r in rows)
    assert all(next(chat.parse(r.formatted))[0] == "system" for r in rows)
    assert any(r.n_repeated > 1 for r in rows)
    digests = {r.conv_id: r for r in chat.digest_windows(windows).collect()}
    answers = "".join(t for _, _, role, t in long if role == "assistant")
    assert digests[1].n_turns == 60 and digests[2].n_turns == 4 and len(digests) == 2
    assert digests[1].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, _, r, t in long).encode()).hexdigest()
    assert digests[1].loss_sha256 == hashlib.sha256(answers.encode()).hexdigest()
    assert chat.digest_windows(chat.format_conversations(table.where("false"))).count() == 0


def test_a_huge_system_turn_is_written_once(spark):
    turns = [(1, 0, "system", "rule " * 1000)] + [(1, i, ("user", "assistant")[i % 2], "so " * 8) for i in range(1, 21)]
    windows = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), 100, 20).collect()
    assert sum("rule" in w.formatted for w in windows) == 1
    assert sum(len(w.formatted) for w in windows) <= 2 * sum(len(t) for *_, t in turns)
    assert chat.digest_windows(spark.createDataFrame(windows)).first().n_turns == 21


def vectors(spark):
    """Made-up vectors: random ones, a tight cluster, copies, and rows that take no part."""
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=16).tolist()) for i in range(400)]
    centre = rng.normal(size=16)
    rows += [(400 + i, (centre + rng.normal(size=16) * 0.02).tolist()) for i in range(150)]
    rows += [(600 + i, rows[i % 3][1]) for i in range(20)]
    odd = [(700, None), (701, [None] * 16), (702, [float("nan")] * 16), (703, [0.0] * 16), (704, [1.0, 2.0]), (705, [])]
    return rows, spark.createDataFrame([(i, v, "x", 1) for i, v in rows + odd], "vec_id long, embedding array<double>, score string, size int")


def test_nearest_neighbours_recall_and_scores(spark):
    rows, table = vectors(spark)
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    got = forest.nearest_neighbours(table, table.where("vec_id % 10 = 0"), k=5).collect()
    hits = total = 0
    for i in np.flatnonzero(ids % 10 == 0):
        scores = unit @ unit[i]
        scores[i] = -2
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == ids[i])
        assert [r for r, _, _ in mine] == [1, 2, 3, 4, 5]
        hits += sum(s >= np.sort(scores)[-5] - 1e-9 for _, _, s in mine)
        total += 5
        assert all(abs(scores[np.flatnonzero(ids == v)[0]] - s) < 1e-12 for _, v, s in mine)
    assert hits >= 0.95 * total
    assert forest.nearest_neighbours(table.where("false"), table, k=5).count() == 0


def test_small_tables_give_all_the_neighbours_they_hold(spark):
    rng = np.random.default_rng(8)
    for n in (3, 20):
        rows = [(i, rng.normal(size=16).tolist()) for i in range(n)]
        rows[2] = (2, rows[0][1])
        table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
        got = forest.nearest_neighbours(table, table, k=5).groupBy("query_id").count().collect()
        assert {r.query_id: r["count"] for r in got} == {i: min(n - 1, 5) for i in range(n)}


def test_repeated_rows_count_as_one_candidate(spark):
    rng = np.random.default_rng(9)
    # Vectors of equal components have exact bounds, so a bound that is too high loses rows.
    flat = [(i, [float(i)] * 16) for i in range(1, 61)]
    table = spark.createDataFrame(flat * 3, "vec_id long, embedding array<double>").coalesce(1)
    got = innertopk.top_inner_products(table, table.where("vec_id = 60"), k=10).orderBy("rank").collect()
    assert [r.vec_id for r in got] == list(range(59, 49, -1))
    rows = [(i, rng.normal(size=16).tolist()) for i in range(60)]
    table = spark.createDataFrame(rows * 3, "vec_id long, embedding array<double>").coalesce(1)
    got = forest.nearest_neighbours(table, table, k=5).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in got} == {i: 5 for i in range(60)}


def test_inner_products_equal_brute_force(spark):
    rows, table = vectors(spark)
    rows = rows + [(703, [0.0] * 16)]
    ids, whole = np.array([i for i, _ in rows]), np.floor(np.array([v for _, v in rows]) * 1024).astype(int)
    got = innertopk.top_inner_products(table, table.where("vec_id % 10 = 0 and vec_id <> 704"), k=10)
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for i in np.flatnonzero(ids % 10 == 0):
        scores = whole @ whole[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:10]
        assert found[ids[i]] == [(ids[j], scores[j]) for j in order]
