"""The corpus pipeline on odd documents: repeated rows, null ids, empty texts and columns with clashing names."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from nextwatch.llm import mixing
from nextwatch.llm.jobs import read

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, label string, size int, taken int, row_no string"


def made_up_documents(spark):
    def text(seed, n=200):
        rng = random.Random(seed)
        return " ".join(f"{rng.choice('abcdefgh')}{rng.choice('aeiou')}word{rng.randrange(900)}" for _ in range(n))

    rows = [(i, text(i), "en", ("web", "book", None)[i % 3]) for i in range(40)]
    rows += [rows[3], rows[3], rows[4]]                         # repeated rows
    rows += [(None, text(100), "en", "web"), (None, text(101), "en", "web")]
    rows += [(7, text(102), "en", "web"), (50, None, None, "web"), (51, "", "en", "web"), (52, " \n", None, None)]
    return spark.createDataFrame([(*r, len(r[1] or ""), "label", 1, 2, "x") for r in rows], COLUMNS)


def run_stages(spark, docs, folder):
    kept = {"documents": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.staged(stage(spark, docs, folder), name)
        kept[name] = docs
    return kept


def test_odd_rows_pass_all_stages(spark, tiny_root):
    docs = made_up_documents(spark)
    kept = run_stages(spark, docs, tiny_root)
    assert all(kept[name].columns == docs.columns for name in ("toxicity", "quality", "near_dedup", "mixing"))
    assert kept["toxicity"].count() == docs.count()
    unique = kept["near_dedup"]
    assert unique.where("text LIKE '%word%'").count() == kept["quality"].where("text LIKE '%word%'").select("text").distinct().count()
    assert unique.where("doc_id IS NULL").count() == kept["quality"].where("doc_id IS NULL").count()
    words = F.sum(mixing.word_count("text"))
    before = {tuple(r)[:2]: r.n for r in unique.groupBy("doc_id", F.substring("text", 1, 40)).agg(words.alias("n")).collect()}
    after = {tuple(r)[:2]: r.n for r in kept["mixing"].groupBy("doc_id", F.substring("text", 1, 40)).agg(words.alias("n")).collect()}
    assert after and all(0 < n <= 2 * before[key] for key, n in after.items())
    assert kept["bpe"].count() == kept["mixing"].count()


def test_stages_on_repeated_rows_by_themselves(spark, tiny_root):
    docs = made_up_documents(spark).where("text LIKE '%word%'")
    words = docs.agg(F.sum(mixing.word_count("text"))).first()[0]
    mixed = corpus_pipeline.mix_sources(spark, docs, tiny_root)
    assert abs(mixed.agg(F.sum(mixing.word_count("text"))).first()[0] - 1.5 * words) < 200
    assert corpus_pipeline.drop_near_duplicates(spark, docs, tiny_root).count() == docs.count() - 3


def test_empty_table(spark, tiny_root):
    kept = run_stages(spark, read(spark, tiny_root, "documents").limit(0), tiny_root)
    assert all(docs.count() == 0 for docs in kept.values())
