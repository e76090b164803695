"""The corpus operators applied to a folder of tables, one function per result.

Each function takes ``(spark, tables_folder)``, reads whole tables and whole texts
and returns one row per document, query or conversation.
"""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextwatch.llm import bpe, forest, innertopk, language, mixing, neardup, pagetext, quality, samples, toxicity, unigram
from nextwatch.session import table_path

MIX_WEIGHTS = (5, 2, 1)
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
QUALITY_SAMPLE = 4000     # labelled rows of each class that the quality classifier is fitted on
TOXICITY_SAMPLE = 3000    # and the toxicity classifier


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of the folder as it is."""
    return spark.read.parquet(table_path(folder, table))


def word_vocabulary() -> str:
    """Path of the word-end vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def piece_vocabulary() -> str:
    """Path of the piece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the token ids and of the decoded text, per document."""
    path = word_vocabulary()

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pd.Series) -> pd.DataFrame:
        words, found = bpe.vocabulary(path), []
        for text in texts:  # one text's ids at a time
            ids = words.encode(text).tolist()
            found.append((len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                          hashlib.sha256(words.decode(ids).encode("utf-8")).hexdigest()))
        return pd.DataFrame(found, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    docs = read(spark, folder, "documents")
    return docs.select("doc_id", digest("text").alias("d")).select("doc_id", "d.*")


def detect_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; the fold of every third document is held out of training."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = samples.fold("doc_id", 3) == 1
    dictionaries = language.language_dictionaries(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language.predict_language("text", dictionaries).alias("p"))
            .select("doc_id", "held_out", "p.*"))


def count_unigram_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document under the unigram vocabulary."""
    pieces = unigram.ranked_pieces(piece_vocabulary())
    return read(spark, folder, "documents").select("doc_id", unigram.count_tokens("text", pieces).alias("n_tokens"))


def fit_quality(docs: DataFrame, labels: DataFrame) -> quality.FactorisationMachine:
    """The quality classifier, fitted on labelled rows outside the held-out fold."""
    return quality.fit_quality(samples.labelled_sample(docs, labels, "quality", QUALITY_SAMPLE), ["n_chars"])


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; 1 means worth keeping."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "n_chars")
    machine = fit_quality(docs, read(spark, folder, "labels"))
    scored = docs.select("doc_id", (samples.fold("doc_id", 5) == 0).alias("held_out"),
                         quality.quality_score(machine, "text", ["n_chars"]).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicModel:
    """The toxicity model, fitted on labelled rows outside the held-out fold."""
    return toxicity.fit_toxicity(samples.labelled_sample(docs.select("doc_id", "text"), labels, "toxic", TOXICITY_SAMPLE))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document and its significant passages as word ranges."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read(spark, folder, "labels"))
    scored = docs.select("doc_id", (samples.fold("doc_id", 5) == 0).alias("held_out"),
                         toxicity.toxic_passages(model, "text").alias("t"))
    return scored.select("doc_id", "held_out", "t.score", (F.col("t.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
                         "t.passages")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows by cosine for every fiftieth vector."""
    table = read(spark, folder, "embeddings").select("vec_id", "embedding")
    return forest.nearest_neighbours(table, table.where(F.col("vec_id") % 50 == 0), k=5)


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten rows with the largest integer inner product for every hundredth vector."""
    table = read(spark, folder, "embeddings").select("vec_id", "embedding")
    return innertopk.top_inner_products(table, table.where(F.col("vec_id") % 100 == 0), k=10)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150 % of all words takes from each document, sources weighing 5, 2, 1 in turn."""
    return mixing.mix(read(spark, folder, "documents"), MIX_WEIGHTS)


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near-duplicates for every document, at 80 % of shared four-word runs."""
    return neardup.near_duplicates(read(spark, folder, "documents"))


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length."""
    return pagetext.extract_pages(read(spark, folder, "pages").select("page_id", "url", "html"))
