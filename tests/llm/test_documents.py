"""Operators on documents: brute-force versions, exact round trips, held-out accuracy, odd rows."""

from __future__ import annotations

import itertools
import os
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from nextwatch.llm import bpe, jobs, language, mixing, neardup, quality, samples, toxicity, unigram

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, size string, label string"


def table(spark, rows):
    """Documents made up for the test, with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, s, None, None, "x", "y") for i, t, s in rows], SCHEMA)


def words(n, seed):
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    base = words(100, 1)
    near = base[:50] + ["changed"] + base[51:]
    far = [w if i % 6 else "other" for i, w in enumerate(base)]
    texts = [" ".join(base), " ".join(base).upper(), " ".join(near), " ".join(far), None, "", " \n\t ", "one two", "ONE\ttwo",
             "one", "a b c d", "a b c d e", " ".join(words(30_000, 2)), "x" * 50_000, "İstanbul ΑΣ é ½ <|endoftext|> 's"]
    return [(i, t, ("a", "b", None)[i % 3]) for i, t in enumerate(texts)]


def test_bpe_matches_library_and_round_trips(spark, odd_docs):
    from tokenizers import Tokenizer

    path = jobs.word_vocabulary()
    library = Tokenizer.from_file(path)
    encoded = bpe.encode_texts(table(spark, odd_docs), path, ["doc_id", "size"])
    got = {r.doc_id: r for r in encoded.withColumn("back", bpe.decode_ids("token_ids", path)).collect()}
    assert len(got) == len(odd_docs)
    for i, text, _ in odd_docs:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].token_ids == ids
        assert got[i].back == library.decode(ids, skip_special_tokens=False)


def test_short_and_long_merges_agree():
    vocabulary = bpe.vocabulary(jobs.word_vocabulary())
    rng = random.Random(3)
    for _ in range(300):
        parts = [rng.choice("aetinos") for _ in range(rng.randrange(1, 40))]
        assert vocabulary._merge_short(list(parts)) == vocabulary._merge_long(list(parts))


def test_token_counts_equal_best_of_all_segmentations(spark):
    pieces = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.0, "▁a": -2.2, "ba": -2.4, "aba": -5.5}
    counter = unigram.TokenCounter(pieces)

    def brute(word):
        best = (-1e9, 0)
        for cuts in itertools.product([0, 1], repeat=len(word) - 1):
            ends = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(word)]
            parts = [word[a:b] for a, b in zip(ends, ends[1:])]
            if all(p in pieces or len(p) == 1 for p in parts):
                size = [1 if p in pieces else len(p.encode()) for p in parts]
                best = max(best, (sum(pieces.get(p, counter.unknown * n) for p, n in zip(parts, size)), -sum(size)))
        return -best[1]

    every = ["".join(letters) for n in range(1, 6) for letters in itertools.product("abé", repeat=n)]
    assert counter.count_texts(every) == [brute("▁" + word) for word in every] == counter.count_texts(every)
    rows = table(spark, [(1, None, "a"), (2, " ", "a"), (3, "ab ab", "a")])
    assert [r.n for r in rows.orderBy("doc_id").select(unigram.count_tokens("text", pieces).alias("n")).collect()] == [
        0, 0, 2 * brute("▁ab")]


def test_one_very_long_word_needs_little_memory():
    counter, word = unigram.TokenCounter({"▁": -3.0, "a": -2.0, "ab": -3.0}), "ab" * 1_000_000
    tracemalloc.start()
    assert counter.count_texts([word]) == [1_000_001]
    assert tracemalloc.get_traced_memory()[1] < 200_000_000
    tracemalloc.stop()


def brute_components(rows, size, percent):
    sets = {}
    for i, text, _ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[j:j + size]) for j in range(max(len(w) - size + 1, min(len(w), 1)))}
    label = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                label[a] = label[b] = min(label[a], label[b])
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_near_duplicates_equal_brute_force(spark, odd_docs):
    rng, base = random.Random(9), words(80, 4)
    group = [(100 + i, " ".join(f"e{i}" if rng.random() < 0.03 else w for w in base), "a") for i in range(40)]
    rows = odd_docs + group
    got = neardup.near_duplicates(table(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_components(rows, 4, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert neardup.near_duplicates(table(spark, []).where("false")).count() == 0


def plain_targets(sizes, weights, volume, most):
    """Words that each source should give, by handing out what is left until no source is above its room."""
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, left, found = {s: weights[i % len(weights)] for i, s in enumerate(ordered)}, volume * sum(sizes.values()), {}
    while True:
        rest = [s for s in ordered if s not in found]
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        full = [s for s in rest if share[s] > most * sizes[s]]
        if not full:
            return found | share
        for s in full:
            found[s] = most * sizes[s]
            left -= found[s]


def test_mix_meets_targets_and_repeats_whole_words(spark, odd_docs):
    rows = odd_docs + [(50 + i, " ".join(words(200 + i, i)), ("a", "b", "c", "d", None)[i % 5]) for i in range(60)]
    docs = table(spark, rows)
    mixed = mixing.mix(docs, (5, 2, 1))
    got = mixed.collect()
    count = {i: len((t or "").encode().split()) for i, t, _ in rows}
    assert {r.doc_id: r["size"] for r in got} == count
    assert all(r.taken <= 2 * r["size"] for r in got)
    taken = {}
    for r in got:
        taken[r.source, r.source_size, r.target] = taken.get((r.source, r.source_size, r.target), 0) + r.taken
    assert abs(sum(t for _, _, t in taken) - 1.5 * sum(count.values())) < 1e-6 * sum(count.values())
    assert all(abs(n - target) <= 2 * mixing.BLOCK_WORDS for (_, _, target), n in taken.items())
    assert sorted(map(repr, got)) == sorted(map(repr, mixing.mix(docs, (5, 2, 1)).collect()))
    sizes = {source: size for source, size, _ in taken}
    plain = plain_targets(sizes, (5, 2, 1), 1.5, 2.0)
    assert {source: target for source, _, target in taken} == pytest.approx(plain)
    applied = mixing.apply_mix(docs, mixed)
    assert applied.columns == docs.columns
    assert applied.agg(F.sum(mixing.word_count("text"))).first()[0] == sum(r.taken for r in got)
    assert mixing.mix(docs.where("false"), (5, 2, 1)).count() == 0


def test_maximal_segments_equal_brute_force():
    def brute(s, a, b):
        best = max(((sum(s[i:j]), -(j - i), -i) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0, 0, 0))
        if best[0] <= 0:
            return []
        i, j = -best[2], -best[2] - best[1]
        return brute(s, a, i) + [(i, j, best[0])] + brute(s, j, b)

    rng = random.Random(5)
    for _ in range(400):
        scores = [rng.choice([-7, -4, -2, -1, 1, 3, 5, 8]) + rng.random() / 64 for _ in range(rng.randrange(14))]
        got = toxicity.maximal_segments(scores)
        expected = brute(scores, 0, len(scores))
        assert [x[:2] for x in got] == [x[:2] for x in expected]


def test_toxic_words_are_counted_in_every_text_but_once_in_near_copies(spark):
    # Made-up texts: all share their common words, but in another order.
    rng = random.Random(6)

    def text(*extra):
        return " ".join(rng.sample([f"common{i}" for i in range(30)] + list(extra), 30 + len(extra)))

    copied = text("copied").split()
    rows = [(text("vile"), 1) for _ in range(40)] + [(text(), 0) for _ in range(40)]
    rows += [(" ".join([*copied, f"end{i}"]), 1) for i in range(30)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, label int"))
    assert "vile" in model.terms and "copied" not in model.terms


def test_fewer_clean_occurrences_never_count_against_a_toxic_word(spark):
    for toxic, clean in ((342, 2709), (3000, 3000), (30, 300)):
        counts = spark.range(1, 31).selectExpr("'w' as term", "id as y1", "explode(sequence(0, 5)) as y0")
        least = []
        for y0 in range(6):
            rows = toxicity.with_log_odds(counts.where(F.col("y0") == y0), toxic, clean, 10.0)
            least.append(rows.where("odds >= 3 and at_least >= 0").agg(F.min("y1")).first()[0] or 31)
        assert least == sorted(least)


def test_classifiers_on_held_out_rows(spark, small_root):
    labels = jobs.read(spark, small_root, "labels")
    rows = jobs.score_quality(spark, small_root).where("held_out").join(labels, "doc_id").where("quality IS NOT NULL").collect()
    assert len(rows) > 30 and sum(r.predicted == r.quality for r in rows) >= 0.9 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)
    rows = (jobs.detect_language(spark, small_root).where("held_out")
            .join(jobs.read(spark, small_root, "documents").select("doc_id", "lang"), "doc_id").collect())
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.9 * len(rows)


def test_toxicity_finds_toxic_rows_and_spares_others(spark, large_root):
    labels = jobs.read(spark, large_root, "labels")
    rows = jobs.score_toxicity(spark, large_root).where("held_out").join(labels, "doc_id").where("toxic IS NOT NULL").collect()
    toxic, clean = [r.predicted for r in rows if r.toxic], [r.predicted for r in rows if not r.toxic]
    assert sum(toxic) >= 0.9 * len(toxic) > 50 and sum(clean) <= 0.025 * len(clean)


def test_pair_terms_equal_a_double_loop():
    machine, rng = quality.FactorisationMachine(), np.random.default_rng(8)
    machine.table[:500] = rng.normal(size=(500, machine.table.shape[1]))
    texts = [(rng.choice(500, size, replace=False), rng.normal(size=size)) for size in (1, 4, 9)]
    index, values = (np.concatenate(parts) for parts in zip(*texts))
    margins, _ = machine.margins(index, values, np.array([0, 1, 5]))
    for (features, x), margin in zip(texts, margins):
        linear, factors = machine.table[features, 0], machine.table[features, 1:]
        pairs = sum(factors[i] @ factors[j] * x[i] * x[j] for i in range(len(x)) for j in range(i))
        assert margin == pytest.approx(machine.bias + linear @ x + pairs, rel=1e-4, abs=1e-4)


def test_shared_beginnings_still_teach_the_language(spark):
    """Made-up texts in two languages, all of which start with the same long notice."""
    rng, notice = random.Random(2), " ".join(f"notice{i}" for i in range(200))
    own = {"xx": ["kolu", "vesta", "mirno", "plaka", "dorim"], "yy": ["shaw", "thorpe", "wick", "glen", "firth"]}
    docs = spark.createDataFrame([(i, lang, notice + " " + " ".join(rng.choice(own[lang]) for _ in range(600)))
                                  for i in range(40) for lang in own], "doc_id long, lang string, text string")
    dictionaries = language.language_dictionaries(docs)
    found = docs.select("lang", F.substring("text", len(notice) + 1, 400).alias("t")).select("lang", language.predict_language("t", dictionaries)["lang_pred"])
    assert all(lang == predicted for lang, predicted in found.collect())


def test_classifiers_without_training_rows(spark, odd_docs):
    docs = table(spark, odd_docs)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    machine = quality.fit_quality(samples.labelled_sample(docs.drop("label"), labels, "quality", 10))
    assert docs.where(quality.quality_score(machine, "text").between(0, 1)).count() == len(odd_docs)
    model = toxicity.fit_toxicity(samples.labelled_sample(docs.drop("label"), labels, "toxic", 10))
    assert {r[0] for r in docs.select(toxicity.toxic_passages(model, "text")["score"]).collect()} == {0.0}
    assert language.language_dictionaries(docs) == {}
    assert {r[0] for r in docs.select(language.predict_language("text", {})["lang_pred"]).collect()} == {"und"}


def test_vocabularies_come_from_the_environment():
    assert os.path.exists(jobs.word_vocabulary()) and os.path.exists(jobs.piece_vocabulary())
