"""Scoring unseen titles, blending scorers, and building each viewer's list.

Everything here is keyed by ``user_id``.  A viewer's seen titles list many times
as many neighbors, so scores are summed, blended and cut in blocks of viewers
of a bounded number of rows: seen titles are shuffled, and the neighbors of each title
once for every block that has seen it.  A task's memory does not grow with the number
of viewers.  Each viewer's work is bounded by
the catalog size, so a heavy viewer is no hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextwatch.functions.packing import unpack, with_packed
from nextwatch.functions.ranking import stable_order, top_per_group
from nextwatch.functions.sizing import DEFAULT_MAX_BROADCAST_ROWS, fits_broadcast
from nextwatch.session import new_run_dir

RECOMMENDATION_COLUMNS = ["user_id", "rank", "anime_id", "score", "origin"]
SCALE = 1_000_000
ROWS_PER_BLOCK = 2_000_000  # seen titles of the viewers that share one copy of the neighbor lists
ROWS_PER_STEP = 30_000  # seen titles scored at once; each lists up to n neighbors per table


def by_blocks(seen: DataFrame, neighbor_tables: Mapping[str, DataFrame], scores: Mapping[str, DataFrame],
              finish: Callable[[pa.Table], pa.Table], schema: str, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
              rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """What ``finish`` makes of seen titles with the neighbors they list, ``ids_<name>`` and ``sims_<name>``, for some whole viewers at once.

    ``scores`` of other scorers (``user_id, anime_id, score``) come along as one more row per viewer.  A title's neighbors
    travel once to each block whose viewers have seen it, not once for every viewer.
    """
    spark = seen.sparkSession
    path = new_run_dir(spark, "seen-titles")
    seen.select("user_id", "anime_id").where(F.col("anime_id").isNotNull()).write.parquet(path)
    seen = spark.read.schema("user_id long, anime_id long").parquet(path)
    n_rows = seen.count()
    n_blocks = max(n_rows // rows_per_block, min(n_rows // ROWS_PER_STEP, 4 * spark.sparkContext.defaultParallelism)) + 1
    listed = None
    for name, table in neighbor_tables.items():
        lists = (table.groupBy("anime_id")
                 .agg(F.collect_list(F.struct("neighbor_id", F.col("sim").cast("long").alias("sim"))).alias("listed"))
                 .select("anime_id", F.col("listed.neighbor_id").alias(f"ids_{name}"), F.col("listed.sim").alias(f"sims_{name}")))
        listed = lists if listed is None else listed.join(lists, "anime_id", "full_outer")
    columns = [f"{kind}_{name}" for name in neighbor_tables for kind in ("ids", "sims")]
    listed = with_packed(listed, {f"packed_{c}": c for c in columns}).select("anime_id", *[F.col(f"packed_{c}").alias(c) for c in columns])
    if all(fits_broadcast(table, max_broadcast_rows) for table in neighbor_tables.values()):
        listed = F.broadcast(listed)
    block = F.pmod(F.xxhash64("user_id"), F.lit(n_blocks)).cast("int").alias("block")
    rows = (seen.select("anime_id", block).distinct().join(listed, "anime_id").withColumn("of_title", F.lit(True))
            .unionByName(seen.select("*", block), allowMissingColumns=True))
    for name, table in scores.items():
        lists = table.groupBy("user_id").agg(F.collect_list(F.struct("anime_id", F.col("score").cast("long").alias("score"))).alias("listed"))
        lists = with_packed(lists.select("user_id", F.col("listed.anime_id").alias("ids"), F.col("listed.score").alias("sims")),
                            {f"ids_{name}": "ids", f"sims_{name}": "sims"})
        rows = rows.unionByName(lists.select("user_id", block, f"ids_{name}", f"sims_{name}"), allowMissingColumns=True)

    own = [f"{kind}_{name}" for name in scores for kind in ("ids", "sims")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        titles, viewers = [], []
        for batch in batches:
            of_title = batch["of_title"].is_valid()
            titles.append(batch.filter(of_title))
            viewers.append(batch.filter(pc.invert(of_title)))
        if not viewers:
            return
        lists, of_viewers = pa.Table.from_batches(titles).combine_chunks(), pa.Table.from_batches(viewers)
        del titles, viewers
        users = of_viewers["user_id"].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy().astype(np.int64)
        order = stable_order(users)
        starts = np.flatnonzero(np.diff(users[order], prepend=-1))
        cuts = starts[np.flatnonzero(np.diff(starts // ROWS_PER_STEP, prepend=-1))]
        for some in np.split(order, cuts[1:]):
            part = of_viewers.take(pa.array(some))
            found = pc.index_in(part["anime_id"], value_set=lists["anime_id"], skip_nulls=True).combine_chunks()
            for column in [*columns, *own]:
                packed = lists[column].take(found) if column in columns else part[column]
                part = part.set_column(part.column_names.index(column), column, unpack(packed.combine_chunks(), np.int64))
            yield from finish(part).to_batches()

    return rows.repartitionById(n_blocks, "block").mapInArrow(score, schema)


@dataclass
class _Sums:
    """Sums of a block per viewer and unseen title, in the order of viewers and, within a viewer, of title ids."""

    users: pa.Array
    titles: np.ndarray
    viewer: np.ndarray  # place in ``users``
    title: np.ndarray  # place in ``titles``
    sums: dict[str, np.ndarray]
    listed: dict[str, np.ndarray]  # whether the scorer has the title at all, if asked for

    def table(self, rows: np.ndarray | slice, **columns: np.ndarray | pa.Array) -> pa.Table:
        return pa.table({"user_id": self.users.take(pa.array(self.viewer[rows])),
                         "anime_id": self.titles[self.title[rows]], **columns})


def _sum_block(rows: pa.Table, names: Sequence[str], with_listed: bool = False) -> _Sums:
    users = rows["user_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    viewer = users.indices.to_numpy().astype(np.int64)
    is_seen = rows["anime_id"].is_valid().to_numpy()
    ids, owners, sims = [rows["anime_id"].drop_null().to_numpy()], [viewer[is_seen]], []
    for name in names:
        lists = rows[f"ids_{name}"].combine_chunks()
        ids.append(lists.flatten().to_numpy())
        owners.append(np.repeat(viewer, lists.value_lengths().fill_null(0).to_numpy()))
        sims.append(rows[f"sims_{name}"].combine_chunks().flatten().to_numpy())
    codes, titles = pd.factorize(np.concatenate(ids))
    by_title = np.argsort(titles)
    by_id = np.empty(len(titles), np.int64)
    by_id[by_title] = np.arange(len(titles))
    pairs = np.concatenate(owners) * len(titles) + by_id[codes]
    order = stable_order(pairs)
    pairs = pairs[order]
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    bounds = np.cumsum([len(part) for part in ids])

    def per_pair(start: int, end: int, values: np.ndarray | int) -> np.ndarray:
        spread = np.zeros(len(pairs), np.int64)
        spread[start:end] = values
        return np.add.reduceat(spread[order], starts) if len(starts) else spread

    unseen = per_pair(0, bounds[0], 1) == 0
    sums = {m: per_pair(start, end, values)[unseen] for m, start, end, values in zip(names, bounds, bounds[1:], sims)}
    listed = {m: per_pair(start, end, 1)[unseen] > 0 for m, start, end in zip(names, bounds, bounds[1:])} if with_listed else {}
    return _Sums(users.dictionary, titles[by_title], *np.divmod(pairs[starts][unseen], max(len(titles), 1)), sums, listed)


def neighbor_scores(seen: DataFrame, neighbor_tables: Mapping[str, DataFrame],
                    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Scores of unseen titles from several neighbor tables in one pass.

    For viewer u and unseen title y, ``score_<name>`` is the sum of ``sim`` over
    the titles x seen by u whose rows in that table include (x, y); null when
    no seen title lists y.  One row per (user_id, anime_id) with any score.
    """
    names = list(neighbor_tables)

    def score(rows: pa.Table) -> pa.Table:
        found = _sum_block(rows, names, with_listed=True)
        return found.table(slice(None), **{f"score_{m}": pa.array(found.sums[m], mask=~found.listed[m]) for m in names})

    return by_blocks(seen, neighbor_tables, {}, score, "user_id long, anime_id long, " + ", ".join(f"score_{m} long" for m in names),
                     max_broadcast_rows, rows_per_block)


def neighbor_blends(seen: DataFrame, neighbor_tables: Mapping[str, DataFrame], weightings: Sequence[Mapping[str, int]],
                    k: int | None = None, reach: int = -1, scores: Mapping[str, DataFrame] | None = None,
                    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """The blend of :func:`blend_wide` over :func:`neighbor_scores`, for each of ``weightings``, without the table between.

    ``blend`` is the place of the weighting in ``weightings``, ``top_<name>`` the viewer's greatest score from a scorer.
    With ``k``, only each viewer's ``k`` best titles are returned (ties by anime_id), and those whose score is at
    most ``reach`` below the k-th.  ``scores`` adds scorers that have score tables instead of neighbor tables.
    """
    names = [*neighbor_tables, *(scores or {})]

    def blend(rows: pa.Table) -> pa.Table:
        found = _sum_block(rows, names)
        viewer = found.viewer
        starts = np.flatnonzero(np.diff(viewer, prepend=-1))
        group = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(viewer)))
        positive = {m: np.maximum(found.sums[m], 0) for m in names}
        tops = {m: np.maximum.reduceat(positive[m], starts)[group] if len(starts) else positive[m] for m in names}
        norms = {m: positive[m] * SCALE // np.maximum(tops[m], 1) for m in names}
        parts = []
        for i, weights in enumerate(weightings):
            kept = np.flatnonzero(np.any([positive[m] > 0 for m in weights], axis=0))
            score = sum(int(w) * norms[m][kept] for m, w in weights.items()) // int(sum(weights.values()))
            if k is not None and len(kept):
                # Rows are in title order within a viewer, which a stable sort keeps among equal scores.
                order = stable_order(viewer[kept] * (SCALE + 1) + SCALE - score)
                kept, score = kept[order], score[order]
                first = np.flatnonzero(np.diff(viewer[kept], prepend=-1))
                size = np.diff(first, append=len(kept))
                kth = np.repeat(score[first + np.minimum(size, k) - 1], size)
                near = (np.arange(len(kept)) - np.repeat(first, size) < k) | (kth - score <= reach)
                kept, score = kept[near], score[near]
            parts.append(found.table(kept, score=score, blend=np.full(len(kept), i, np.int32),
                                     **{f"top_{m}": tops[m][kept] for m in names}))
        return pa.concat_tables(parts)

    return by_blocks(seen, neighbor_tables, scores or {}, blend,
                     "user_id long, anime_id long, score long, blend int, " + ", ".join(f"top_{m} long" for m in names),
                     max_broadcast_rows, rows_per_block)


def single_score(wide: DataFrame, name: str) -> DataFrame:
    """One scorer's rows with a positive score: ``user_id, anime_id, score``."""
    col = F.col(f"score_{name}")
    return wide.where(col > 0).select("user_id", "anime_id", col.alias("score"))


def score_from_neighbors(seen: DataFrame, neighbors: DataFrame,
                         max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Scores of unseen titles from one neighbor table (sum of ``sim`` over seen titles)."""
    return single_score(neighbor_scores(seen, {"nb": neighbors}, max_broadcast_rows), "nb")


def blend_wide(wide: DataFrame, weights: Mapping[str, int]) -> DataFrame:
    """Blend columns ``score_<name>`` of a wide score table with integer weights.

    Per scorer and viewer ``norm = score * 1e6 div max(score)`` over that
    viewer's positive scores; the blend is ``sum(weight * norm) div sum(weight)``,
    a missing scorer adding 0.  Rows with no positive score are dropped.
    Integer arithmetic throughout, so results do not depend on row order.
    """
    by_user = Window.partitionBy("user_id")
    total = sum(weights.values())
    out = wide
    terms = []
    any_positive = F.lit(False)
    for name, weight in weights.items():
        pos = f"_pos_{name}"
        out = (out.withColumn(pos, F.when(F.col(f"score_{name}") > 0, F.col(f"score_{name}")))
               .withColumn(f"_max_{name}", F.max(pos).over(by_user)))
        terms.append(f"{int(weight)} * coalesce({pos} * {SCALE} DIV _max_{name}, 0)")
        any_positive = any_positive | F.col(pos).isNotNull()
    blended = F.expr(f"CAST(({' + '.join(terms)}) DIV {int(total)} AS BIGINT)")
    return out.where(any_positive).select("user_id", "anime_id", blended.alias("score"))


def blend_scores(scored: Sequence[tuple[DataFrame, int]]) -> DataFrame:
    """Weighted hybrid of score tables ``(user_id, anime_id, score)``; see :func:`blend_wide`."""
    names = [f"s{i}" for i in range(len(scored))]
    parts = []
    for i, (df, _) in enumerate(scored):
        values = [F.lit(None).cast("long").alias(f"score_{m}") for m in names]
        values[i] = F.col("score").cast("long").alias(f"score_{names[i]}")
        parts.append(df.select("user_id", "anime_id", *values))
    tagged = parts[0]
    for part in parts[1:]:
        tagged = tagged.unionByName(part)
    wide = tagged.groupBy("user_id", "anime_id").agg(*[F.max(f"score_{m}").alias(f"score_{m}") for m in names])
    return blend_wide(wide, {m: w for m, (_, w) in zip(names, scored)})


def recommend_next(viewers: DataFrame, blended: DataFrame, seen: DataFrame, popular: DataFrame,
                   k: int = 10) -> DataFrame:
    """Each viewer's top ``k``: blended titles by score, then popular titles as fill.

    Model rows rank by score descending, ties by anime_id.  Fill takes popular
    titles in popular rank order that the viewer has neither seen nor got a
    blended row for.  The fill is computed per viewer from a small array of the
    popular ranks to skip, joined to the popular table (bounded by its own top
    n, so it is broadcast), never by pairing every viewer with every title.
    """
    viewer_ids = viewers.select("user_id").distinct()
    scored = blended.join(viewer_ids, "user_id", "left_semi")
    model = top_per_group(scored, ["user_id"], [F.col("score").desc(), F.col("anime_id").asc()], k)
    model = model.select("user_id", F.col("rank").cast("int"), "anime_id", "score",
                         F.lit("model").alias("origin"))
    pop = F.broadcast(popular.select("anime_id", F.col("rank").cast("int").alias("prank")))
    n_popular = popular.agg(F.coalesce(F.max("rank"), F.lit(0)).cast("int")).scalar()
    n_model = scored.groupBy("user_id").agg(F.least(F.count(F.lit(1)), F.lit(k)).alias("n_model"))
    excluded = (seen.select("user_id", "anime_id")
                .unionByName(blended.select("user_id", "anime_id"))
                .join(pop, "anime_id")
                .groupBy("user_id").agg(F.collect_set("prank").alias("skip")))
    need = F.lit(k) - F.coalesce(F.col("n_model"), F.lit(0))
    skip = F.coalesce(F.col("skip"), F.array().cast("array<int>"))
    # Popular ranks 1..n in order, minus the ranks this viewer must skip.
    candidates = F.filter(F.sequence(F.lit(1), F.greatest(F.col("_n_popular"), F.lit(1))),
                          lambda r: ~F.array_contains(skip, r) & (r <= F.col("_n_popular")))
    wanted = (viewer_ids.join(n_model, "user_id", "left").join(excluded, "user_id", "left")
              .where(need > 0)
              .withColumn("_n_popular", n_popular)
              .select("user_id", F.coalesce(F.col("n_model"), F.lit(0)).alias("n_model"),
                      F.posexplode(F.slice(candidates, 1, need)).alias("pos", "prank")))
    fill = (wanted.join(pop, "prank")
            .select("user_id", (F.col("n_model") + F.col("pos") + 1).cast("int").alias("rank"),
                    "anime_id", F.lit(0).cast("long").alias("score"), F.lit("popular").alias("origin")))
    return model.unionByName(fill)


def recommendation_export(recs: DataFrame) -> DataFrame:
    """One record per viewer: ``anime_ids`` and ``scores`` in rank order, and ``n_popular``."""
    per_user = (recs.groupBy("user_id")
                .agg(F.array_sort(F.collect_list(F.struct("rank", "anime_id", "score"))).alias("items"),
                     F.count_if(F.col("origin") == "popular").cast("int").alias("n_popular")))
    return per_user.select("user_id",
                           F.transform("items", lambda x: x["anime_id"]).alias("anime_ids"),
                           F.transform("items", lambda x: x["score"]).alias("scores"),
                           "n_popular")


def recommendation_coverage(recs: DataFrame, titles: DataFrame) -> DataFrame:
    """Spread of the recommendations over the catalog and the share of popular fill."""
    n_catalog = titles.select("anime_id").distinct().agg(F.count(F.lit(1))).scalar()
    in_catalog = (recs.select("anime_id").distinct()
                  .join(titles.select("anime_id"), "anime_id", "left_semi")
                  .agg(F.count(F.lit(1))).scalar())
    stats = recs.agg(F.count_distinct("user_id").alias("n_users"),
                     F.count(F.lit(1)).alias("n_rows"),
                     F.count_distinct("anime_id").alias("n_titles"),
                     F.count_if(F.col("origin") == "popular").alias("n_popular"))
    return stats.select(
        "n_users", "n_rows", "n_titles",
        F.when(n_catalog > 0, in_catalog / n_catalog).otherwise(F.lit(0.0)).alias("catalog_coverage"),
        F.when(F.col("n_rows") > 0, F.col("n_popular") / F.col("n_rows")).otherwise(F.lit(0.0))
        .alias("popular_share"))
