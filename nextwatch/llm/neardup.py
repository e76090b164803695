"""Near-duplicate documents by min-max hashing, with links confirmed on full sets.

A document is the set of its distinct runs of ``SHINGLE`` words, lower-cased in A-Z and
split at ASCII white space; a shorter text is one run, an empty one has no set and no
links.  Two documents are linked when their sets' Jaccard similarity is at least
``percent`` / 100, and documents connected by links form a component.

1. Signatures: each permutation of the set gives two values, its minimum and its
   maximum, so half as many hash evaluations fill a signature.  Bands of ``BAND`` values
   name the buckets a document falls into; a pair at 0.8 similarity shares none of the
   ``BANDS`` buckets with probability 3e-5.
2. Documents with equal sets are one class and go on as one representative.
3. Links: every member of a bucket is compared with one leader, ``STARS`` times over with
   other leaders, which joins a large group of copies in linear time.  A leader then
   leaves the bucket, as all its links there are known, and so does every bucket whose
   members are connected.  What remains is compared in full, in pairs of blocks of at most
   about ``BLOCK`` members, each of which reports only the links that connect it.  So no
   bucket is capped, and no table of all pairs is ever made.

Null ids are dropped.  Repeated ids count as copies under one id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextwatch.llm.staging import staged

SHINGLE, BANDS, BAND = 4, 26, 5
STARS = 3
BLOCK = 512
CHUNK = 1 << 14
CACHED_WORDS = 300_000
MIX = np.uint64(0x9E3779B97F4A7C15)
FACTORS = np.random.default_rng(5).integers(0, 1 << 63, BANDS * BAND // 2, np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """64-bit hashes of the words met so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def shingles(self, text: str | None, size: int) -> np.ndarray:
        """Sorted distinct hashes of the word runs of a text."""
        words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
        if not words:
            return np.empty(0, np.uint64)
        hashes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        length = min(size, len(hashes))
        runs = np.full(len(hashes) - length + 1, length, np.uint64)
        for i in range(length):
            runs = (runs ^ (runs >> np.uint64(29))) * MIX + hashes[i:len(hashes) - length + 1 + i]
        runs = (runs ^ (runs >> np.uint64(32))) * MIX
        return np.unique(runs ^ (runs >> np.uint64(29)))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """Bucket names of a set: hashes of bands of its minima and maxima."""
    low = np.full(len(FACTORS), np.iinfo(np.uint64).max)
    high = np.zeros(len(FACTORS), np.uint64)
    for i in range(0, len(shingles), CHUNK):
        permuted = np.multiply.outer(FACTORS, shingles[i:i + CHUNK])
        np.minimum(low, permuted.min(1), out=low)
        np.maximum(high, permuted.max(1), out=high)
    values = np.concatenate([low, high]).reshape(BANDS, BAND)
    return np.array([xxhash.xxh3_64_intdigest(band.tobytes(), i) for i, band in enumerate(values)], np.uint64).view(np.int64)


def signatures(text: Column | str, size: int) -> Column:
    """Struct column: number of shingles, a 128-bit digest of the set, and its bucket names."""
    @F.pandas_udf("n_shingles long, content binary, bands array<long>")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for texts in batches:
            sets = (hashes.shingles(t, size) for t in texts)
            yield pd.DataFrame([(len(s), xxhash.xxh3_128_digest(s.tobytes()), band_keys(s) if len(s) else [])
                                for s in sets], columns=["n_shingles", "content", "bands"])

    return sign(text)


def shingle_sets(text: Column | str, size: int) -> Column:
    """Column of a text's distinct shingle hashes (``array<long>``)."""
    @F.pandas_udf("array<long>")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = WordHashes()
        for texts in batches:
            yield pd.Series([hashes.shingles(t, size).view(np.int64) for t in texts], dtype=object)

    return hashed(text)


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - F.col("shared")
    return (pairs.join(right, "b").join(left, "a").select("a", "b", "set_a", "set_b", shared.alias("shared"))
            .where(100 * F.col("shared") >= percent * union).select("a", "b"))


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (``a, b``): the smallest id it is connected to.

    Every round passes the smallest label on to neighbours and then follows labels to
    their own label, so chains shrink by half or more.  Each round is a written table.
    """
    edges = staged(links.union(links.select("b", "a")).distinct(), "links")
    labels = staged(edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("least"))
                    .select("id", F.least("id", "least").alias("component")), "components")
    while True:
        old = labels.select(F.col("id").alias("b"), F.col("component").alias("near"))
        near = edges.join(old, "b").groupBy(F.col("a").alias("id")).agg(F.min("near").alias("near"))
        lower = labels.join(near, "id").select("id", "component", F.least("component", "near").alias("lower"))
        further = labels.select(F.col("id").alias("lower"), F.col("component").alias("further"))
        found = staged(lower.join(further, "lower").select("id", F.least("lower", "further").alias("component"),
                                                           (F.least("lower", "further") < F.col("component")).alias("moved")),
                       "components")
        labels = found.select("id", "component")
        if found.where("moved").isEmpty():
            return labels


def connecting_links(ids: list[int], groups: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between rows of different ``groups``, as few as connect what all such links connect."""
    sizes = np.array([len(s) for s in sets])
    values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, common = np.repeat(np.arange(len(sets)), sizes), counts > 1
    number = np.cumsum(common) - 1  # columns of the shingles that at least two sets hold
    shared = np.zeros((len(sets), len(sets)), np.float32)
    kept = common[column]
    row, column = row[kept], number[column[kept]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(common.sum()), 4096):
        low, high = np.searchsorted(column, (start, start + 4096))
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[row[low:high], column[low:high] - start] = 1
        shared += holds @ holds.T
    near = (100 * shared >= percent * (sizes[:, None] + sizes - shared)) & (groups[:, None] != groups)
    found, fresh = [], near.any(1)
    while fresh.any():
        waiting = [int(fresh.argmax())]
        fresh[waiting] = False
        while waiting:
            at = waiting.pop()
            reached = np.flatnonzero(near[at] & fresh)
            fresh[reached] = False
            found += [(ids[at], ids[i]) for i in reached]
            waiting += reached.tolist()
    return found


def compare_blocks(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` among all ``members`` (``bucket, id, component``) of each bucket."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, rows = None, []

        def links() -> pd.DataFrame:
            ids, groups, hashes = zip(*rows)
            found = connecting_links(ids, np.array(groups), hashes, percent) if len(set(groups)) > 1 else []
            return pd.DataFrame(found, columns=["a", "b"])

        for batch in batches:
            for *place, id_, group, hashes in batch.itertuples(index=False):
                if place != key:
                    if rows:
                        yield links()
                    key, rows = place, []
                rows.append((id_, group, np.asarray(hashes)))
        if rows:
            yield links()

    blocks = members.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = (members.join(blocks, "bucket").withColumn("mine", F.pmod(F.xxhash64("id"), "blocks")).withColumn("other", other)
              .select("bucket", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"), "id", "component"))
    return (placed.join(sets, "id").select("bucket", "low", "high", "id", "component", "shingles")
            .repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
            .mapInPandas(compare, "a long, b long"))


def find_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components (``id, component``) of the documents in shared buckets (``bucket, id, size``)."""
    similar_size = 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")
    links, left = None, members.withColumn("component", F.col("id"))
    for seed in range(STARS):
        leader = F.min_by(F.struct(F.col("id").alias("a"), F.col("size").alias("size_a"), F.col("component").alias("to")),
                          F.xxhash64("id", "bucket", F.lit(seed)))
        leaders = (left.groupBy("bucket").agg(leader.alias("leader"), F.min("component").alias("low"), F.max("component").alias("high"))
                   .where(F.col("low") < F.col("high")).select("bucket", "leader.*"))
        compared = staged(left.withColumnsRenamed({"id": "b", "size": "size_b"}).join(leaders, "bucket")
                          .where(F.col("a") != F.col("b")), "members")
        pairs = (compared.where((F.col("component") != F.col("to")) & similar_size)
                 .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        found = staged(confirm(pairs, sets, percent), "links")
        links = found if links is None else links.union(found)
        labels = components(links)
        left = (compared.select("bucket", F.col("b").alias("id"), F.col("size_b").alias("size")).join(labels, "id", "left")
                .select("bucket", "id", "size", F.coalesce("component", "id").alias("component")))
    spread = left.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_buckets = spread.where(F.col("low") < F.col("high")).select("bucket")
    rest = staged(left.join(open_buckets, "bucket").select("bucket", "id", "component"), "members")
    return components(links.union(staged(compare_blocks(rest, sets, percent), "links")))


def near_duplicates(docs: DataFrame, percent: int = 80, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    ``component_id`` is the smallest ``doc_id`` of the component; that document is kept.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    signed = staged(texts.select("doc_id", signatures("text", shingle).alias("s")).select("doc_id", "s.*"), "signatures")
    classes = staged(signed.where(F.col("n_shingles") > 0).groupBy("content")
                     .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands")),
                     "classes")
    buckets = classes.select("id", "size", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("bucket")
    members = staged(buckets.join(shared, "bucket").select("bucket", "id", "size"), "members")
    wanted = staged(members.select(F.col("id").alias("doc_id")).distinct(), "candidates")
    sets = staged(texts.join(wanted, "doc_id", "left_semi")
                  .select(F.col("doc_id").alias("id"), shingle_sets("text", shingle).alias("shingles")), "sets")
    labels = find_links(members, sets, percent)
    named = (classes.select("content", "id").join(labels, "id", "left")
             .select("content", F.coalesce("component", "id").alias("component")))
    component = F.coalesce("component", "doc_id")
    return (signed.join(named, "content", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")))
