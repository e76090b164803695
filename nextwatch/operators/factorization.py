"""Implicit-feedback matrix factorization (Spark MLlib ALS) with 64-bit ids.

ALS needs 32-bit integer ids.  :func:`dense_ids` numbers the distinct ids
0..n-1 in ascending order without a single-partition window: the ids are
range-partitioned and sorted, each row's position inside its partition comes
from its row id, and a table with one row per partition supplies the offsets.
The mapping is saved with the model, so scoring later uses the same numbers.

:func:`top_unseen` scores blocks of viewers against blocks of titles, each pair
of blocks in its own group, with seen titles masked.  A group's size is fixed
whatever the catalog, nothing passes through the driver, and merging the best
``n`` of every block gives the exact best ``n`` overall.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextwatch.functions.ranking import top_per_group
from nextwatch.session import new_run_dir

SCALE = 1_000_000
USER_BLOCK, MAX_USER_BLOCK, ITEM_BLOCK = 4096, 65_536, 65_536  # viewers and titles scored together in one group
CHUNK = 64  # viewers whose scores are in memory at once


def dense_ids(ids: DataFrame, col: str, index_col: str, partitions: int | None = None) -> DataFrame:
    """Map the distinct non-null values of ``col`` to ``index_col`` = 0..n-1 in ascending order."""
    spark = ids.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (ids.select(col).where(F.col(col).isNotNull()).distinct()
               .repartitionByRange(partitions, col).sortWithinPartitions(col)
               .select(col, F.spark_partition_id().alias("_part"),
                       F.monotonically_increasing_id().alias("_row")))
    # Positions and offsets must come from one and the same partitioning, so it is written once.
    path = new_run_dir(spark, "dense-ids")
    ordered.write.parquet(path)
    ordered = spark.read.parquet(path)
    local = ordered.withColumn("_pos", F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
               .select("_part", "_offset"))
    # One row per partition: a bounded table, safe to broadcast.
    return (local.join(F.broadcast(offsets), "_part")
            .select(col, (F.col("_offset") + F.col("_pos")).cast("int").alias(index_col)))


@dataclass
class FactorModel:
    """A fitted ALS model with the id mappings it was trained on."""

    model: ALSModel
    users: DataFrame  # user_id, uidx
    items: DataFrame  # anime_id, iidx
    params: dict


def fit_factors(interactions: DataFrame, work_dir: str, rank: int = 16, reg_param: float = 0.1,
                alpha: float = 0.01, max_iter: int = 10, seed: int = 42) -> FactorModel:
    """Fit implicit ALS on ``strength``; the id mappings are written under ``work_dir`` first."""
    spark = interactions.sparkSession
    dense_ids(interactions, "user_id", "uidx").write.mode("overwrite").parquet(f"{work_dir}/user_index")
    dense_ids(interactions, "anime_id", "iidx").write.mode("overwrite").parquet(f"{work_dir}/item_index")
    users = spark.read.parquet(f"{work_dir}/user_index")
    items = spark.read.parquet(f"{work_dir}/item_index")
    ratings = (interactions.join(users, "user_id").join(items, "anime_id")
               .select("uidx", "iidx", F.col("strength").cast("float").alias("rating")))
    blocks = max(1, spark.sparkContext.defaultParallelism)
    als = ALS(rank=rank, regParam=reg_param, alpha=alpha, maxIter=max_iter, seed=seed, implicitPrefs=True,
              userCol="uidx", itemCol="iidx", ratingCol="rating", nonnegative=False,
              coldStartStrategy="drop", checkpointInterval=5, numUserBlocks=blocks, numItemBlocks=blocks)
    params = {"rank": rank, "reg_param": reg_param, "alpha": alpha, "max_iter": max_iter, "seed": seed}
    return FactorModel(als.fit(ratings), users, items, params)


def save_factor_model(fm: FactorModel, path: str, overwrite: bool = False) -> None:
    """Save the model, its id mappings and parameters; refuse to replace a saved model by default."""
    writer = fm.model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(f"{path}/model")
    mode = "overwrite" if overwrite else "errorifexists"
    fm.users.write.mode(mode).parquet(f"{path}/user_index")
    fm.items.write.mode(mode).parquet(f"{path}/item_index")
    spark = fm.users.sparkSession
    spark.createDataFrame([{"params": json.dumps(fm.params)}]).coalesce(1).write.mode(mode).text(f"{path}/params")


def load_factor_model(spark: SparkSession, path: str) -> FactorModel:
    """A model saved by :func:`save_factor_model`."""
    params = json.loads(spark.read.text(f"{path}/params").first()[0])
    return FactorModel(ALSModel.load(f"{path}/model"), spark.read.parquet(f"{path}/user_index"),
                       spark.read.parquet(f"{path}/item_index"), params)


def _best_in_block(viewers: pd.DataFrame, items: pd.DataFrame, n: int) -> pd.DataFrame:
    """The ``n`` best unseen ``items`` of each viewer, ties by item number."""
    users, titles, values = [np.empty(0, np.int32)], [np.empty(0, np.int32)], [np.empty(0, np.int64)]
    if len(viewers) and len(items):
        items = items.sort_values("iidx")
        ids = items["iidx"].to_numpy()
        # Products of 32-bit factors are exact in 64 bits, so scores do not depend on block sizes.
        matrix = np.stack(items["features"].to_numpy()).astype(np.float64).T
        for start in range(0, len(viewers), CHUNK):
            part = viewers.iloc[start:start + CHUNK]
            factors = np.stack(part["features"].to_numpy()).astype(np.float64)
            scores = np.rint(factors @ matrix * SCALE).astype(np.int64)
            for uidx, seen, row in zip(part["uidx"], part["seen"], scores):
                if seen is not None:
                    row[np.searchsorted(ids, seen)] = 0
                unseen = np.flatnonzero(row > 0)
                if len(unseen) > n:
                    unseen = unseen[row[unseen] >= np.partition(row[unseen], -n)[-n]]
                best = unseen[np.argsort(-row[unseen], kind="stable")[:n]]
                users.append(np.full(len(best), uidx, np.int32))
                titles.append(ids[best])
                values.append(row[best])
    return pd.DataFrame({"uidx": np.concatenate(users), "iidx": np.concatenate(titles), "score": np.concatenate(values)})


def top_unseen(fm: FactorModel, interactions: DataFrame, n: int = 100, users: DataFrame | None = None,
               user_block: int | None = None, item_block: int = ITEM_BLOCK) -> DataFrame:
    """Per viewer known to the model: up to ``n`` unseen known titles by predicted preference.

    ``score`` is the prediction times 1,000,000 rounded to a long; only
    positive scores count; ranks follow score descending, then anime_id.
    ``users`` restricts the viewers (default: every viewer the model knows).
    Block sizes bound the memory of a task and do not change the result.
    """
    factors = fm.model.userFactors.withColumnRenamed("id", "uidx")
    if users is not None:
        factors = factors.join(fm.users.join(users.select("user_id"), "user_id", "left_semi"), "uidx", "left_semi")
    return best_for_factors(fm, factors, fm.users, interactions, n, user_block, item_block)


def viewers_per_block(n_viewers: int, cores: int) -> int:
    """As every block of viewers gets a copy of all titles, blocks are as large as leaves enough of them for all cores, up to a limit."""
    return min(max(n_viewers // (4 * cores), USER_BLOCK), MAX_USER_BLOCK)


def best_for_factors(fm: FactorModel, factors: DataFrame, index: DataFrame, interactions: DataFrame, n: int = 100,
                     user_block: int | None = None, item_block: int = ITEM_BLOCK) -> DataFrame:
    """As :func:`top_unseen` for viewers with the given ``factors`` (``uidx, features``).

    ``index`` numbers the viewers densely (``user_id, uidx``); they need not be known to the model.
    """
    user_block = user_block or viewers_per_block(index.count(), index.sparkSession.sparkContext.defaultParallelism)

    def block_of(index_col: str, size: int) -> Column:
        return F.floor(F.col(index_col) / size).cast("int")

    def every_block(ids: DataFrame, size: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(max(0, ids.count() - 1) // size)))

    seen = (interactions.join(index, "user_id").join(fm.items, "anime_id")
            .groupBy("uidx", block_of("iidx", item_block).alias("item_block")).agg(F.collect_set("iidx").alias("seen")))
    viewers = (factors.select("uidx", "features", block_of("uidx", user_block).alias("user_block"),
                              every_block(fm.items, item_block).alias("item_block"))
               .join(seen, ["uidx", "item_block"], "left"))
    items = (fm.model.itemFactors.withColumnRenamed("id", "iidx")
             .select("iidx", "features", block_of("iidx", item_block).alias("item_block"),
                     every_block(index, user_block).alias("user_block")))
    pair = ["user_block", "item_block"]
    best = (viewers.groupBy(*pair).cogroup(items.groupBy(*pair))
            .applyInPandas(lambda left, right: _best_in_block(left, right, n), "uidx int, iidx int, score long"))
    # Numbers follow the order of anime_id, so ties may be broken by either.
    ranked = top_per_group(best, ["uidx"], [F.col("score").desc(), F.col("iidx")], n)
    return (ranked.join(index, "uidx").join(fm.items, "iidx")
            .select("user_id", F.col("rank").cast("int"), "anime_id", "score"))


def gramian(factors: DataFrame, rank: int) -> np.ndarray:
    """Sum of the outer products of all ``features`` with themselves, a ``rank`` x ``rank`` matrix."""
    def partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((rank, rank))
        for batch in batches:
            if len(batch):
                part = np.stack(batch["features"].to_numpy()).astype(np.float64)
                total += part.T @ part
        yield pd.DataFrame({"cell": range(rank * rank), "value": total.ravel()})

    cells = factors.select("features").mapInPandas(partial_sums, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    found = np.zeros(rank * rank)
    for row in cells.collect():
        found[row.cell] = row.value
    return found.reshape(rank, rank)


def fold_in_viewers(fm: FactorModel, interactions: DataFrame, index: DataFrame) -> DataFrame:
    """Preference vectors of viewers for the model's title factors as they are: ``uidx, features``.

    The vector of a viewer is the least-squares solution that an ALS half-step would give for the
    viewer's ``interactions``: confidence 1 + alpha * strength for titles with a strength, 1 for
    all others, and regularization in proportion to the number of titles with a strength.  Titles that
    the model does not know play no part; viewers without any known title have no row.
    """
    rank, alpha, reg = fm.model.rank, float(fm.params["alpha"]), float(fm.params["reg_param"])
    every_title = gramian(fm.model.itemFactors, rank)
    factors = fm.items.join(fm.model.itemFactors.withColumnRenamed("id", "iidx"), "iidx")
    # One row a viewer, with no more entries than the catalog has titles; sorted, so that sums repeat.
    rows = (interactions.join(index, "user_id").join(factors, "anime_id")
            .groupBy("uidx").agg(F.array_sort(F.collect_list(F.struct("iidx", "strength", "features"))).alias("seen"))
            .select("uidx", F.transform("seen", lambda s: s["strength"].cast("float")).alias("strengths"),
                    F.flatten(F.transform("seen", lambda s: s["features"])).alias("flat")))

    @F.pandas_udf("array<float>")
    def solve(strengths: pd.Series, flat: pd.Series) -> pd.Series:
        found = []
        for strength, values in zip(strengths, flat):
            titles = np.asarray(values, np.float64).reshape(-1, rank)
            extra = alpha * np.abs(np.asarray(strength, np.float64))
            liked = np.asarray(strength) > 0
            left = every_title + (titles * extra[:, None]).T @ titles + reg * liked.sum() * np.eye(rank)
            right = ((1 + extra) * liked) @ titles
            found.append(np.linalg.solve(left, right).astype(np.float32) if liked.any() else np.zeros(rank, np.float32))
        return pd.Series(found)

    return rows.select("uidx", solve("strengths", "flat").alias("features"))
