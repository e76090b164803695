"""The hybrid recommender: interactions, neighbor tables, scores, blend, lists.

``fit_hybrid`` builds every stage from activity and the catalog; with a
``work_dir`` each stage table is written once and read back, which cuts the
lineage, lets later stages count the small neighbor tables cheaply before
broadcasting them, and leaves the tables for inspection or reuse.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextwatch.operators.catalog import title_features
from nextwatch.operators.interactions import build_interactions, recent_history
from nextwatch.operators.neighbors import content_neighbors_by_block, cooccurrence_neighbors
from nextwatch.operators.popularity import popular_items
from nextwatch.operators.scoring import neighbor_blends, recommend_next
from nextwatch.session import path_exists

# Blend weights of the two scorers: collaborative 70, content 30.
DEFAULT_WEIGHTS = {"cooccurrence": 70, "content": 30}


@dataclass
class HybridTables:
    """Fitted stage tables of the hybrid recommender."""

    interactions: DataFrame
    popular: DataFrame
    cooccurrence: DataFrame
    content: DataFrame
    work_dir: str | None = None


def _stage(df: DataFrame, work_dir: str | None, name: str) -> DataFrame:
    if work_dir is None:
        return df
    path = f"{work_dir}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def fit_content(titles: DataFrame, work_dir: str | None = None, n_neighbors: int = 20,
                spread: int = 8) -> DataFrame:
    """Studio-blocked genre neighbors; they depend on the catalog only, not on activity."""
    return _stage(content_neighbors_by_block(title_features(titles), titles, "studio",
                                             n=n_neighbors, spread=spread),
                  work_dir, "content_neighbors")


def fit_hybrid(activity: DataFrame | None, titles: DataFrame, work_dir: str | None = None,
               history_cap: int = 200, n_neighbors: int = 20, n_popular: int = 100,
               spread: int = 8, interactions: DataFrame | None = None,
               content: DataFrame | None = None) -> HybridTables:
    """Fit every stage of the hybrid on ``activity`` (deduplicated, non-null ids) and ``titles``.

    Pass ``interactions`` instead of ``activity`` when they are already built,
    and ``content`` to reuse a content neighbor table fitted on the same catalog.
    """
    if interactions is None:
        interactions = build_interactions(activity)
    interactions = _stage(interactions, work_dir, "interactions")
    popular = _stage(popular_items(interactions, n_popular), work_dir, "popular_titles")
    co = _stage(cooccurrence_neighbors(recent_history(interactions, history_cap), n_neighbors),
                work_dir, "cooccurrence_neighbors")
    if content is None:
        content = fit_content(titles, work_dir, n_neighbors, spread)
    return HybridTables(interactions, popular, co, content, work_dir)


def hybrid_blends(fitted: HybridTables, weightings: Sequence[dict[str, int]], k: int | None = None, reach: int = -1) -> DataFrame:
    """Blended scores of unseen titles for several weightings at once; see :func:`neighbor_blends`."""
    return neighbor_blends(fitted.interactions, {"cooccurrence": fitted.cooccurrence, "content": fitted.content},
                           weightings, k, reach)


def hybrid_blend(fitted: HybridTables, weights: dict[str, int] | None = None, k: int | None = None, reach: int = -1) -> DataFrame:
    """Blended scores of unseen titles (70/30 by default), all or those that lists of ``k`` depend on."""
    return hybrid_blends(fitted, [weights or DEFAULT_WEIGHTS], k, reach).select("user_id", "anime_id", "score")


def hybrid_recommend(fitted: HybridTables, users: DataFrame, k: int = 10,
                     weights: dict[str, int] | None = None) -> DataFrame:
    """Top ``k`` recommendations for every user_id in ``users``.

    Only these viewers are scored.  Of a viewer's blended scores the lists need the
    ``k`` best: the popular fill must skip scored titles only where there are fewer.
    With a ``work_dir`` these few are written once, as several steps read them.
    """
    seen = fitted.interactions.join(users_of(users), "user_id", "left_semi")
    needed = hybrid_blend(replace(fitted, interactions=seen), weights, k)
    return recommend_next(users, _stage(needed, fitted.work_dir, "blended_scores"), seen, fitted.popular, k)


def stage_tables(spark: SparkSession, work_dir: str) -> HybridTables:
    """Stage tables previously written by :func:`fit_hybrid` with this ``work_dir``."""
    read = spark.read.parquet
    return HybridTables(read(f"{work_dir}/interactions"),
                        read(f"{work_dir}/popular_titles"),
                        read(f"{work_dir}/cooccurrence_neighbors"),
                        read(f"{work_dir}/content_neighbors"))


def users_of(df: DataFrame) -> DataFrame:
    """Distinct non-null user ids of ``df``."""
    return df.select("user_id").where(F.col("user_id").isNotNull()).distinct()


class TableExists(FileExistsError):
    """A saved table is already at the target path and overwriting was not asked for."""


def save_neighbor_tables(fitted: HybridTables, path: str, overwrite: bool = False) -> None:
    """Save the neighbor and popular tables under ``path``; refuse to replace a saved set by default."""
    spark = fitted.cooccurrence.sparkSession
    if path_exists(spark, path) and not overwrite:
        raise TableExists(f"{path} already holds saved tables; pass overwrite=True to replace them")
    mode = "overwrite" if overwrite else "errorifexists"
    fitted.cooccurrence.write.mode(mode).parquet(f"{path}/cooccurrence_neighbors")
    fitted.content.write.mode(mode).parquet(f"{path}/content_neighbors")
    fitted.popular.write.mode(mode).parquet(f"{path}/popular_titles")


def load_neighbor_tables(spark: SparkSession, path: str, interactions: DataFrame) -> HybridTables:
    """Saved neighbor and popular tables, paired with current ``interactions`` for scoring."""
    return HybridTables(interactions, spark.read.parquet(f"{path}/popular_titles"),
                        spark.read.parquet(f"{path}/cooccurrence_neighbors"),
                        spark.read.parquet(f"{path}/content_neighbors"))
