"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes ``(spark, docs, tables_folder)`` and works on all documents that the
stage before it kept.  All but the last return the columns of ``documents``:

1. ``toxicity``      drops documents with significant toxic passages;
2. ``quality``       drops documents that the quality classifier rejects;
3. ``near_dedup``    keeps one document of each group of near copies (five-word runs);
4. ``mixing``        repeats and cuts documents so that sources reach their target weights;
5. ``bpe``           turns the texts into token ids.

``run`` writes every stage as a Parquet table and hands it to the next.

Decisions hold for rows, not for ids: documents whose ids are null or repeated are each judged by
themselves, equal rows count as copies, and columns other than those of ``documents`` come along, whatever
their names.  Null and empty texts pass the first three stages and have no words to mix.  An empty table
stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextwatch.llm import bpe, jobs, mixing, neardup, quality, toxicity
from nextwatch.llm.staging import numbered, staged


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without toxic passages."""
    model = jobs.fit_toxicity(docs, jobs.read(spark, folder, "labels"))
    return docs.where(toxicity.toxic_passages(model, "text")["score"] < jobs.TOXICITY_THRESHOLD)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    machine = jobs.fit_quality(docs, jobs.read(spark, folder, "labels"))
    return docs.where(quality.quality_score(machine, "text", ["n_chars"]) >= jobs.QUALITY_THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the first in the table."""
    rows, row = numbered(docs)
    groups = neardup.near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), shingle=5)
    dropped = staged(groups.where(~F.col("kept")).select(F.col("doc_id").alias(row)), "dropped")
    return rows.join(dropped, row, "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often and as far as the mix of sources takes them."""
    rows, row = numbered(docs)
    return mixing.apply_mix(rows, staged(mixing.mix(rows, jobs.MIX_WEIGHTS, row_col=row), "mix"), row).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_texts(docs, jobs.word_vocabulary(), ["doc_id", "source"])


STAGES = [("toxicity", drop_toxic), ("quality", drop_low_quality), ("near_dedup", drop_near_duplicates),
          ("mixing", mix_sources), ("bpe", encode)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``; returns the last stage's table."""
    docs = jobs.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"corpus-{name}")
    return docs
