"""The seen title behind each recommendation, and planned titles in the order of their appeal."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextwatch.functions.sizing import broadcast_if_small
from nextwatch.operators.neighbors import audiences, genre_similarity
from nextwatch.operators.scoring import SCALE, by_blocks


def strongest_reasons(recs: DataFrame, seen: DataFrame, neighbor_tables: Mapping[str, DataFrame], tops: DataFrame,
                      weights: Mapping[str, int]) -> DataFrame:
    """For each recommendation the seen title that contributed most: ``user_id, rank, anime_id, reason_id, contribution``.

    ``tops`` holds each viewer's greatest score from a table as ``top_<name>``, in one or more rows.  A seen title contributes, per neighbor table that lists the
    recommended title as its neighbor, ``weight * (sim * 1e6 div top)``, where ``top`` is the viewer's greatest
    score from that table.  Ties go to the smaller id; popular fill has no reason.  Seen titles meet their neighbors in
    blocks of viewers, so no row is made for each pair of a seen and a recommended title.
    """
    names = list(neighbor_tables)
    tops = tops.groupBy("user_id").agg(*[F.max(f"top_{m}").alias(f"top_{m}") for m in names])
    model = recs.where((F.col("origin") == "model") & F.col("user_id").isNotNull())
    # Each recommended title comes along once per neighbor table, with the viewer's greatest score from it.
    wanted = {f"wanted_{m}": model.join(tops, "user_id").select("user_id", "anime_id", F.coalesce(f"top_{m}", F.lit(0)).alias("score")) for m in names}

    def strongest(rows: pa.Table) -> pa.Table:
        users = rows["user_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        viewer = users.indices.to_numpy().astype(np.int64)

        def listed(name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            ids, values = (rows[f"{kind}_{name}"].combine_chunks() for kind in ("ids", "sims"))
            return np.repeat(np.arange(len(viewer)), ids.value_lengths().to_numpy()), ids.flatten().to_numpy(), values.flatten().to_numpy()

        found = []
        for name in names:
            row, title, top = listed(f"wanted_{name}")
            titles = np.unique(title)
            pairs = viewer[row] * len(titles) + np.searchsorted(titles, title)
            order = np.argsort(pairs)
            pairs, top = pairs[order], top[order]
            row, title, sim = listed(name)
            if not len(pairs) or not len(title):
                continue
            place = np.minimum(np.searchsorted(titles, title), len(titles) - 1)
            pair = viewer[row] * len(titles) + place
            at = np.minimum(np.searchsorted(pairs, pair), len(pairs) - 1)
            hits = np.flatnonzero((titles[place] == title) & (pairs[at] == pair))
            share = np.where(top[at[hits]] > 0, int(weights[name]) * (sim[hits] * SCALE // np.maximum(top[at[hits]], 1)), 0)
            found.append(pd.DataFrame({"viewer": viewer[row[hits]], "anime_id": title[hits],
                                       "reason_id": rows["anime_id"].take(pa.array(row[hits])).to_numpy(), "contribution": share}))
        if not found:
            return pa.table({c: pa.array([], pa.int64()) for c in ("user_id", "anime_id", "reason_id", "contribution")})
        best = (pd.concat(found).groupby(["viewer", "anime_id", "reason_id"], as_index=False)["contribution"].sum()
                .sort_values(["viewer", "anime_id", "contribution", "reason_id"], ascending=[True, True, False, True])
                .drop_duplicates(["viewer", "anime_id"]))
        return pa.table({"user_id": users.dictionary.take(pa.array(best["viewer"].to_numpy())),
                         **{c: best[c].to_numpy() for c in ("anime_id", "reason_id", "contribution")}})

    best = by_blocks(seen, neighbor_tables, wanted, strongest, "user_id long, anime_id long, reason_id long, contribution long")
    return recs.join(best, ["user_id", "anime_id"], "left").select("user_id", "rank", "anime_id", "reason_id", "contribution")


def order_planned(planned: DataFrame, interactions: DataFrame, together: DataFrame, features: DataFrame,
                  weights: Mapping[str, int]) -> DataFrame:
    """Planned titles (``user_id, anime_id``) ranked by their similarity to everything else the viewer has seen.

    ``together`` holds the co-occurrence similarity of title pairs (``x < y``), ``features`` the genre sets.
    Each sum is scaled by the viewer's greatest one before the weights apply; ties go to the larger audience,
    then to the smaller id.  Only pairs of a planned and a seen title are compared, so a viewer's work is
    bounded by list times history.
    """
    genres = broadcast_if_small(features.select("anime_id", "features"))
    seen = (interactions.select("user_id", F.col("anime_id").alias("seen_id"))
            .join(genres.withColumnsRenamed({"anime_id": "seen_id", "features": "seen_features"}), "seen_id", "left"))
    pairs = (planned.join(genres, "anime_id", "left").join(seen, "user_id").where(F.col("anime_id") != F.col("seen_id"))
             .withColumns({"x": F.least("anime_id", "seen_id"), "y": F.greatest("anime_id", "seen_id")})
             .join(broadcast_if_small(together), ["x", "y"], "left"))
    sums = pairs.groupBy("user_id", "anime_id").agg(
        F.sum("sim").alias("cooccurrence"), F.sum(genre_similarity(F.col("features"), F.col("seen_features"))).alias("content"))
    rows = (planned.join(sums, ["user_id", "anime_id"], "left").fillna(0, ["cooccurrence", "content"])
            .join(broadcast_if_small(audiences(interactions)).withColumnRenamed("x", "anime_id"), "anime_id", "left"))
    viewer = Window.partitionBy("user_id")
    terms = []
    for name, weight in weights.items():
        rows = rows.withColumn(f"top_{name}", F.max(name).over(viewer))
        terms.append(f"{int(weight)} * coalesce({name} * {SCALE} DIV nullif(top_{name}, 0), 0)")
    rows = rows.withColumn("score", F.expr(f"({' + '.join(terms)}) DIV {sum(weights.values())}"))
    order = viewer.orderBy(F.desc("score"), F.coalesce("a", F.lit(0)).desc(), "anime_id")
    return rows.select("user_id", F.row_number().over(order).alias("rank"), "anime_id", "cooccurrence", "content", "score")
