"""Item-to-item neighbor tables: collaborative, content-based and approximate.

All similarities are integer millionths (1.0 = 1,000,000), so sums and
rankings do not depend on partition order.  Content neighbors are looked up by the
features that titles have in common, without comparing all pairs; collaborative
pairs are counted by slices of the titles, each of about as many pairs.

Pair growth is bounded where it can be: collaborative pairs come from each
viewer's capped recent history (at most n^2 pairs per viewer); content candidates
are at most n + 1 titles for each subset of a title's features.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextwatch.functions.packing import unpack, with_packed
from nextwatch.functions.pairs import pairs_within_groups
from nextwatch.functions.ranking import stable_order, top_per_group
from nextwatch.functions.sizing import broadcast_if_small
from nextwatch.operators.factorization import dense_ids
from nextwatch.session import new_run_dir

NEIGHBOR_COLUMNS = ["anime_id", "neighbor_id", "sim"]
CELLS_PER_SLICE = 1 << 25  # pairs of viewers' titles that one task counts on average; different ones take 12 bytes each
PAIRS_AT_ONCE = 1 << 21  # pairs of one step of counting
TITLES_PER_ROW = 1 << 14  # titles whose ids and audiences travel together
MAX_FEATURES = 10  # features of a title up to which all their subsets are looked up


def _mirror(pairs: DataFrame, value_cols: list[str]) -> DataFrame:
    """From rows (x, y, ...) with x < y, rows for both (x, y) and (y, x), without computing ``pairs`` twice."""
    both = F.array(*[F.struct(F.col(a).alias("anime_id"), F.col(b).alias("neighbor_id")) for a, b in (("x", "y"), ("y", "x"))])
    return pairs.select(F.explode(both).alias("pair"), *value_cols).select("pair.*", *value_cols)


def _keep_top(sims: DataFrame, n: int) -> DataFrame:
    ranked = top_per_group(sims, ["anime_id"], [F.col("sim").desc(), F.col("neighbor_id").asc()], n)
    return ranked.select(*NEIGHBOR_COLUMNS)


class _Counts:
    """How many viewers the titles of one slice share with other titles; titles go by their place in the order of ids."""

    def __init__(self, n_titles: int) -> None:
        self.ids, self.audience = np.zeros(n_titles, np.int64), np.zeros(n_titles, np.int64)
        self.pairs, self.shared = np.zeros(0, np.int64), np.zeros(0, np.int32)  # title of the slice * n_titles + other title
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0

    def add(self, lists: pa.ListArray, place: int, n_slices: int) -> None:
        """Count the pairs of viewers' titles whose first title is in the slice ``place``."""
        titles, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        own = np.flatnonzero(titles % n_slices == place)
        viewer = np.repeat(np.arange(len(sizes)), sizes)[own]
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes[viewer]) // PAIRS_AT_ONCE)) + 1
        for mine, viewers in zip(np.split(own, cuts), np.split(viewer, cuts)):
            n_pairs = sizes[viewers]
            first = np.cumsum(n_pairs) - n_pairs
            other = titles[np.arange(n_pairs.sum()) + np.repeat(starts[viewers] - first, n_pairs)]
            self.waiting.append(np.repeat(titles[mine].astype(np.int64) * len(self.ids), n_pairs) + other)
            self.n_waiting += len(other)
            if self.n_waiting >= max(PAIRS_AT_ONCE, len(self.pairs)):
                self.settle()

    def settle(self) -> None:
        """Add the waiting pairs to the counts.  They are never more than the different pairs so far, or one step's."""
        pairs = np.sort(np.concatenate([*self.waiting, np.zeros(0, np.int64)]))
        self.waiting, self.n_waiting = [], 0
        starts = np.flatnonzero(np.diff(pairs, prepend=-1))
        pairs, shared = np.concatenate([self.pairs, pairs[starts]]), np.concatenate([self.shared, np.diff(starts, append=len(pairs)).astype(np.int32)])
        order = np.argsort(pairs, kind="stable")  # merges two sorted runs
        pairs, shared = pairs[order], shared[order]
        starts = np.flatnonzero(np.diff(pairs, prepend=-1))
        self.pairs, self.shared = pairs[starts], np.add.reduceat(shared, starts) if len(starts) else shared

    def by_title(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Title, other title and shared viewers of every pair, in this order, some whole titles at once."""
        self.settle()
        start = 0
        while start < len(self.pairs):
            last = self.pairs[min(start + PAIRS_AT_ONCE, len(self.pairs)) - 1] // len(self.ids)
            end = np.searchsorted(self.pairs, (last + 1) * len(self.ids))
            title, other = np.divmod(self.pairs[start:end], len(self.ids))
            yield title, other, self.shared[start:end]
            start = end


def _count_in_slices(history: DataFrame, finish: Callable[[np.ndarray, np.ndarray, np.ndarray, _Counts], pa.RecordBatch], schema: str) -> DataFrame:
    """What ``finish`` makes of all pairs of titles that share viewers, given by places, with the number of these viewers.

    Titles are dealt to slices, and a viewer's titles go to each slice that holds one of them.  A slice counts
    only pairs that occur, so neither pairs nor partial counts are shuffled.  There are as many slices as
    the pairs of all viewers need, so a task's memory grows neither with the viewers nor with the catalog squared.
    """
    spark = history.sparkSession
    path = new_run_dir(spark, "histories")
    history.select("user_id", "anime_id").where(F.col("anime_id").isNotNull()).write.parquet(f"{path}/rows")
    history = spark.read.schema("user_id long, anime_id long").parquet(f"{path}/rows")
    places = dense_ids(history, "anime_id", "place")
    n_titles = places.count()
    lists = (history.where(F.col("user_id").isNotNull()).join(broadcast_if_small(places), "anime_id")
             .groupBy("user_id").agg(F.collect_list("place").alias("titles")).select("titles"))
    with_packed(lists, {"packed": "titles"}).write.parquet(f"{path}/lists")
    lists = spark.read.schema("titles array<int>, packed binary").parquet(f"{path}/lists")
    n_pairs = lists.agg(F.sum(F.size("titles").cast("long") * F.size("titles"))).first()[0] or 0
    n_slices = max(n_pairs // CELLS_PER_SLICE + 1, spark.sparkContext.defaultParallelism)
    held = lists.select(F.explode(F.array_distinct(F.transform("titles", lambda t: (t % n_slices).cast("int")))).alias("slice"), F.col("packed").alias("titles"),
                        *[F.lit(None).cast("binary").alias(c) for c in ("ids", "audiences")])
    title = F.struct("place", "anime_id", "audience")
    known = (audiences(history).withColumnsRenamed({"x": "anime_id", "a": "audience"}).join(places, "anime_id")
             .groupBy(F.floor(F.col("place") / TITLES_PER_ROW)).agg(F.collect_list(title).alias("t"))
             .select("t.place", "t.anime_id", "t.audience"))
    known = (with_packed(known, {"titles": "place", "ids": "anime_id", "audiences": "audience"})
             .select(F.explode(F.sequence(F.lit(0), F.lit(n_slices - 1))).alias("slice"), "titles", "ids", "audiences"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices: dict[int, _Counts] = {}
        for batch in batches:
            for place in pc.unique(batch["slice"]).to_pylist():
                counts = slices[place] = slices.get(place) or _Counts(n_titles)
                rows = batch.filter(pc.equal(batch["slice"], place))
                of_titles = rows["ids"].is_valid()
                titles = rows.filter(of_titles)
                at = unpack(titles["titles"], np.int32).flatten().to_numpy()
                counts.ids[at] = unpack(titles["ids"], np.int64).flatten().to_numpy()
                counts.audience[at] = unpack(titles["audiences"], np.int64).flatten().to_numpy()
                counts.add(unpack(rows.filter(pc.invert(of_titles))["titles"], np.int32), place, n_slices)
        for counts in slices.values():
            for pairs in counts.by_title():
                yield finish(*pairs, counts)

    return held.unionByName(known).repartitionById(n_slices, "slice").mapInArrow(count, schema)


def cooccurrence_neighbors(history: DataFrame, n: int = 20) -> DataFrame:
    """Cosine similarity of titles' viewer sets, ``floor(c / sqrt(a*b) * 1e6 + 0.5)``, top ``n`` each.

    ``history`` holds (user_id, anime_id) pairs, normally :func:`recent_history`,
    whose cap bounds the pairs to n^2 per viewer.  A title's best neighbors are
    cut where its pairs are counted.
    """
    def nearest(title: np.ndarray, other: np.ndarray, shared: np.ndarray, counts: _Counts) -> pa.RecordBatch:
        others = title != other
        title, other, shared = title[others], other[others], shared[others]
        both = counts.audience[title].astype(np.float64) * counts.audience[other].astype(np.float64)
        sim = np.floor(shared.astype(np.float64) / np.sqrt(both) * 1_000_000.0 + 0.5).astype(np.int64)
        # Pairs come in the order of ids, which a stable sort keeps among equal similarities.
        top = sim.max(initial=0)
        order = stable_order((title - title.min(initial=len(counts.ids))) * (top + 1) + top - sim)
        first = np.flatnonzero(np.diff(title, prepend=-1))
        best = order[np.arange(len(title)) - np.repeat(first, np.diff(first, append=len(title))) < n]
        return pa.record_batch({"anime_id": counts.ids[title[best]], "neighbor_id": counts.ids[other[best]], "sim": sim[best]})

    return _count_in_slices(history, nearest, "anime_id long, neighbor_id long, sim long")


def pair_counts(history: DataFrame) -> DataFrame:
    """Viewers that hold both titles of a pair: ``x, y, c`` with x < y."""
    def later(title: np.ndarray, other: np.ndarray, shared: np.ndarray, counts: _Counts) -> pa.RecordBatch:
        kept = title < other
        return pa.record_batch({"x": counts.ids[title[kept]], "y": counts.ids[other[kept]], "c": shared[kept].astype(np.int64)})

    return _count_in_slices(history, later, "x long, y long, c long")


def audiences(history: DataFrame) -> DataFrame:
    """Viewers that hold each title: ``x, a``."""
    return history.groupBy(F.col("anime_id").alias("x")).agg(F.count(F.lit(1)).alias("a"))


def pair_similarities(counts: DataFrame, audience: DataFrame) -> DataFrame:
    """Cosine similarity of every counted pair: ``x, y, sim`` with x < y."""
    both = counts.join(audience, "x").join(audience.withColumnsRenamed({"x": "y", "a": "b"}), "y")
    ab = F.col("a").cast("double") * F.col("b").cast("double")
    sim = F.floor(F.col("c").cast("double") / F.sqrt(ab) * F.lit(1_000_000.0) + F.lit(0.5)).cast("long")
    return both.select("x", "y", sim.alias("sim"))


def neighbors_from_counts(counts: DataFrame, audience: DataFrame, n: int = 20) -> DataFrame:
    """The neighbor table of :func:`cooccurrence_neighbors` from its pair counts and audiences."""
    return _keep_top(_mirror(pair_similarities(counts, audience), ["sim"]), n)


def genre_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two feature sets, as in :func:`jaccard_neighbors`; 0 without a shared feature."""
    shared = F.size(F.array_intersect(a, b))
    union = F.greatest(F.size(a) + F.size(b) - shared, F.lit(1))
    return F.call_function("div", shared.cast("long") * 1_000_000, union.cast("long"))


def _parts(features: Column) -> Column:
    """Every non-empty subset of a feature set, in the order of the set."""
    masks = F.sequence(F.lit(1), F.call_function("shiftleft", F.lit(1), F.size(features)) - 1)
    return F.transform(masks, lambda mask: F.filter(features, lambda _, i: F.call_function("getbit", mask, i) == 1))


def _millionths(shared: Column, a: Column, b: Column) -> Column:
    """Jaccard similarity of sets of sizes ``a`` and ``b`` that share so many features."""
    return F.call_function("div", shared.cast("long") * 1_000_000, (a + b - shared).cast("long"))


def _nearest_by_parts(titles: DataFrame, blocks: list[str], n: int) -> DataFrame:
    """Each title's ``n`` nearest by Jaccard similarity, looked up under the subsets of its feature set.

    For every subset and set size, only the ``n + 1`` smallest ids with these features are kept.  A title's neighbor
    with exactly this subset in common is among them, or that many titles at least as similar come before it.
    The work grows with the titles and the subsets of their features, not with the pairs that share a feature.
    """
    by_id = [F.col("anime_id").asc()]
    first = top_per_group(titles, [*blocks, "features"], by_id, n + 1)
    parts = first.select(*blocks, "anime_id", F.size("features").alias("size"), F.explode(_parts(F.col("features"))).alias("part"))
    holders = (top_per_group(parts, [*blocks, "part", "size"], by_id, n + 1)
               .groupBy(*blocks, "part", "size").agg(F.collect_list("anime_id").alias("ids")))
    sets = titles.select(*blocks, "features").distinct()
    sim = _millionths(F.size("part"), F.size("features"), F.col("size"))
    found = (sets.select("*", F.explode(_parts(F.col("features"))).alias("part")).join(holders, [*blocks, "part"])
             .select(*blocks, "features", sim.alias("sim"), "ids"))
    # Where one subset has n + 1 titles, less similar ones cannot be among the nearest.
    enough = F.max(F.when(F.size("ids") > n, F.col("sim"))).over(Window.partitionBy(*blocks, "features"))
    nearest = (found.withColumn("enough", enough).where(F.col("sim") >= F.coalesce("enough", F.lit(0)))
               .select(*blocks, "features", "sim", F.explode("ids").alias("neighbor_id"))
               .groupBy(*blocks, "features", "neighbor_id").agg(F.max("sim").alias("sim")))
    nearest = (top_per_group(nearest, [*blocks, "features"], [F.col("sim").desc(), F.col("neighbor_id").asc()], n + 1)
               .groupBy(*blocks, "features")
               .agg(F.array_sort(F.collect_list(F.struct("rank", "neighbor_id", "sim"))).alias("nearest")))
    others = F.filter("nearest", lambda near: near["neighbor_id"] != F.col("anime_id"))
    return (titles.join(nearest, [*blocks, "features"]).select("anime_id", F.explode(F.slice(others, 1, n)).alias("near"))
            .select("anime_id", "near.neighbor_id", "near.sim"))


def jaccard_neighbors(features: DataFrame, n: int = 20, block_col: str | None = None,
                      spread: int = 8) -> DataFrame:
    """Jaccard similarity of feature sets, ``c * 1e6 div (a + b - c)``, top ``n`` per title.

    ``features`` holds ``anime_id, features, n_features`` (and ``block_col`` when
    given: only titles with the same non-null block value are compared).  Titles with more than
    ``MAX_FEATURES`` features have too many subsets to look up, so they are joined with all titles
    by tag, with hot tags sliced ``spread`` ways.
    """
    blocks = [block_col] if block_col else []
    base = features.where((F.col("n_features") > 0) & F.col("anime_id").isNotNull()).select("anime_id", "features", "n_features", *blocks)
    if block_col:
        base = base.where(F.col(block_col).isNotNull())
    is_long = F.col("n_features") > MAX_FEATURES
    near = _nearest_by_parts(base.where(~is_long), blocks, n)
    if base.where(is_long).isEmpty():
        return near
    tags = base.select("anime_id", "n_features", *blocks, F.explode("features").alias("feature"))
    shared = (pairs_within_groups(tags.where(is_long), ["feature", *blocks], "anime_id", carry_cols=["n_features"],
                                  spread=spread, ordered=False, others=tags)
              .groupBy(F.col("left_anime_id").alias("x"), F.col("right_anime_id").alias("y"),
                       F.col("left_n_features").alias("a"), F.col("right_n_features").alias("b"))
              .agg(F.count(F.lit(1)).alias("c"))
              .where((F.col("b") <= MAX_FEATURES) | (F.col("x") < F.col("y"))))
    pairs = shared.select("x", "y", _millionths(F.col("c"), F.col("a"), F.col("b")).alias("sim"))
    return _keep_top(near.unionByName(_mirror(pairs, ["sim"])), n)


def content_neighbors(features: DataFrame, n: int = 20, spread: int = 8) -> DataFrame:
    """Jaccard genre neighbors over the whole catalog."""
    return jaccard_neighbors(features, n=n, spread=spread)


def content_neighbors_by_block(features: DataFrame, titles: DataFrame, block_col: str = "studio",
                               n: int = 20, spread: int = 8) -> DataFrame:
    """Jaccard genre neighbors only between titles sharing ``block_col`` (e.g. studio)."""
    blocked = features.join(titles.select("anime_id", block_col), "anime_id")
    return jaccard_neighbors(blocked, n=n, block_col=block_col, spread=spread)


def minhash_similar_pairs(features: DataFrame, threshold: int = 600_000, bands: int = 60, rows: int = 5,
                          spread: int = 8) -> DataFrame:
    """Title pairs whose Jaccard similarity is at least ``threshold`` millionths, found by banded MinHash.

    Titles with identical feature sets are collapsed first, so a popular set
    costs one signature.  Each distinct set gets ``bands * rows`` MinHash
    values (built-in 64-bit hashes); sets sharing any band's hash become
    candidates and are verified exactly, so no pair below the threshold is
    returned.  A pair at similarity s is found with probability
    1 - (1 - s^rows)^bands (above 99% at s = 0.6 with the defaults).
    Output: ``anime_id < neighbor_id`` with the exact ``sim``.
    """
    titled = features.where(F.col("n_features") > 0).select("anime_id", "features")
    sets = titled.select("features").distinct()
    n_hashes = bands * rows
    signature = F.transform(F.sequence(F.lit(0), F.lit(n_hashes - 1)),
                            lambda j: F.array_min(F.transform("features", lambda f: F.xxhash64(f, j))))
    band_keys = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                            lambda b: F.struct(b.alias("band"),
                                               F.xxhash64(F.slice("sig", b * rows + 1, rows)).alias("bucket")))
    buckets = (sets.withColumn("sig", signature)
               .select("features", F.explode(band_keys).alias("k"))
               .select("features", "k.band", "k.bucket"))
    candidates = (pairs_within_groups(buckets, ["band", "bucket"], "features", spread=spread)
                  .select(F.col("left_features").alias("f1"), F.col("right_features").alias("f2"))
                  .distinct())
    c = F.size(F.array_intersect("f1", "f2"))
    sim = F.expr("CAST(size(array_intersect(f1, f2)) * 1000000 "
                 "DIV (size(f1) + size(f2) - size(array_intersect(f1, f2))) AS BIGINT)")
    close_sets = candidates.where(c > 0).select("f1", "f2", sim.alias("sim")).where(F.col("sim") >= threshold)
    left = titled.select(F.col("features").alias("f1"), F.col("anime_id").alias("x"))
    right = titled.select(F.col("features").alias("f2"), F.col("anime_id").alias("y"))
    across = (close_sets.join(left, "f1").join(right, "f2")
              .select(F.least("x", "y").alias("anime_id"), F.greatest("x", "y").alias("neighbor_id"), "sim"))
    within = (pairs_within_groups(titled, ["features"], "anime_id", spread=spread)
              .select(F.col("left_anime_id").alias("anime_id"), F.col("right_anime_id").alias("neighbor_id"),
                      F.lit(1_000_000).cast("long").alias("sim")))
    return across.unionByName(within)
