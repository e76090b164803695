"""The batch hybrid job, its exports, and offline evaluation with a time split."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextwatch.operators import evaluation, resampling, scoring
from nextwatch.operators import events as ev
from nextwatch.operators import interactions as inter
from nextwatch.operators.popularity import popular_items
from nextwatch.plans.hybrid import (HybridTables, fit_content, fit_hybrid, hybrid_blend, hybrid_blends,
                                    hybrid_recommend, load_neighbor_tables, save_neighbor_tables, users_of)
from nextwatch.session import new_run_dir
from nextwatch.sources import versions
from nextwatch.sources.tables import read_table

# Start of the hold-out period for offline evaluation.
CUTOFF = "2024-11-01 00:00:00"
# Monthly backtest cutoffs: the first day of July to December 2024.
ROLLING_CUTOFFS = [dt.datetime(2024, m, 1) for m in range(7, 13)]
K = 10


def _activity(spark: SparkSession, root: str) -> DataFrame:
    return ev.watch_activity(read_table(spark, root, "watch_events"))


def hybrid_recommendations_job(spark: SparkSession, root: str, out_dir: str | None = None, k: int = K,
                               weights: dict[str, int] | None = None) -> DataFrame:
    """Batch run: stage tables and every viewer's ``k`` next titles, written under ``out_dir``.

    Input schemas are checked first.  Writes ``interactions``,
    ``popular_titles``, ``cooccurrence_neighbors``, ``content_neighbors`` and
    ``recommendations`` (each replacing an earlier run) and returns the
    recommendations.  ``weights`` replace the 70/30 blend, for example by :func:`chosen_weights`.
    """
    out_dir = out_dir or new_run_dir(spark, "hybrid")
    events = read_table(spark, root, "watch_events")
    titles = read_table(spark, root, "titles")
    viewers = read_table(spark, root, "viewers")
    fitted = fit_hybrid(ev.watch_activity(events), titles, work_dir=out_dir)
    recs = hybrid_recommend(fitted, viewers, k, weights)
    recs.write.mode("overwrite").parquet(f"{out_dir}/recommendations")
    return spark.read.parquet(f"{out_dir}/recommendations")


def recommendation_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run the hybrid job and export one JSON record per viewer to ``<out_dir>/export``."""
    out_dir = out_dir or new_run_dir(spark, "export")
    recs = hybrid_recommendations_job(spark, root, out_dir=f"{out_dir}/hybrid")
    records = scoring.recommendation_export(recs)
    records.write.mode("overwrite").json(f"{out_dir}/export")
    return records


def recommendation_coverage(spark: SparkSession, root: str) -> DataFrame:
    recs = hybrid_recommendations_job(spark, root)
    return scoring.recommendation_coverage(recs, read_table(spark, root, "titles"))


def neighbor_tables_roundtrip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Save the fitted neighbor tables, load them back and blend scores from the loaded copies."""
    out_dir = out_dir or new_run_dir(spark, "neighbor-roundtrip")
    fitted = fit_hybrid(_activity(spark, root), read_table(spark, root, "titles"), work_dir=f"{out_dir}/fit")
    save_neighbor_tables(fitted, f"{out_dir}/saved")
    loaded = load_neighbor_tables(spark, f"{out_dir}/saved", fitted.interactions)
    return hybrid_blend(loaded)


def holdout_pairs(spark: SparkSession, root: str) -> DataFrame:
    return inter.holdout_pairs(inter.build_interactions(_activity(spark, root)), CUTOFF)


def train_interactions(spark: SparkSession, root: str) -> DataFrame:
    return inter.build_interactions(inter.activity_before(_activity(spark, root), CUTOFF))


def _fit_before(spark: SparkSession, root: str, cutoff: dt.datetime | str, until: dt.datetime | str | None, work_dir: str,
                content: DataFrame | None = None, activity: DataFrame | None = None) -> tuple[HybridTables, DataFrame]:
    """The hybrid fitted on activity before ``cutoff``, and the pairs first seen after it (and before ``until``)."""
    split = inter.split_interactions(activity or _activity(spark, root), cutoff, until)
    split.write.mode("overwrite").parquet(f"{work_dir}/split")
    split = spark.read.parquet(f"{work_dir}/split")
    fitted = fit_hybrid(None, read_table(spark, root, "titles"), work_dir=work_dir,
                        interactions=inter.train_side(split), content=content)
    return fitted, inter.holdout_side(split)


def _evaluate_hybrid(spark: SparkSession, root: str, cutoff: dt.datetime | str,
                     until: dt.datetime | str | None, work_dir: str, k: int = K,
                     content: DataFrame | None = None, activity: DataFrame | None = None) -> DataFrame:
    """Fit the hybrid on activity before ``cutoff`` and score it on the pairs first seen after it."""
    fitted, test = _fit_before(spark, root, cutoff, until, work_dir, content, activity)
    recs = hybrid_recommend(fitted, users_of(test), k)
    return evaluation.ranking_metrics_per_user(recs, test, k)


def ranking_metrics_per_user(spark: SparkSession, root: str) -> DataFrame:
    return _evaluate_hybrid(spark, root, CUTOFF, None, new_run_dir(spark, "metrics-per-user"))


def offline_evaluation_job(spark: SparkSession, root: str, out_dir: str | None = None, k: int = K) -> DataFrame:
    """Fit the hybrid before the cutoff, score its top ``k`` against later first watches.

    Writes the per-viewer metrics and a JSON run record (cutoff, k, metrics)
    under ``out_dir``; returns the one-row mean metrics.
    """
    out_dir = out_dir or new_run_dir(spark, "offline-evaluation")
    per_user = _evaluate_hybrid(spark, root, CUTOFF, None, f"{out_dir}/fit", k)
    per_user.write.mode("overwrite").parquet(f"{out_dir}/per_user")
    metrics = evaluation.mean_metrics(spark.read.parquet(f"{out_dir}/per_user"))
    row = metrics.first().asDict()
    record = {"cutoff": CUTOFF, "k": k, **row}
    spark.createDataFrame([{"record": json.dumps(record)}]).coalesce(1).write.mode("overwrite").text(
        f"{out_dir}/run_record")
    return metrics


def _popular_unseen(users: DataFrame, train: DataFrame, popular: DataFrame, k: int) -> DataFrame:
    """The most popular titles that each of ``users`` has not seen: the lists of the popularity baseline."""
    no_scores = train.select("user_id", "anime_id", F.lit(0).cast("long").alias("score")).limit(0)
    return scoring.recommend_next(users, no_scores, train, popular, k)


def popularity_baseline_metrics(spark: SparkSession, root: str, k: int = K) -> DataFrame:
    """Metrics of recommending the most popular titles (from training data) not yet seen."""
    split = inter.split_interactions(_activity(spark, root), CUTOFF)
    train, test = inter.train_side(split), inter.holdout_side(split)
    recs = _popular_unseen(users_of(test), train, popular_items(train), k)
    return evaluation.mean_metrics(evaluation.ranking_metrics_per_user(recs, test, k))


def evaluation_bounds_job(spark: SparkSession, root: str, out_dir: str | None = None, k: int = K,
                          resamples: int = 2000, seed: int = 7) -> DataFrame:
    """95% bounds on the hybrid's offline metrics and on its gain over the popularity baseline, one row per metric.

    Both recommenders are fitted once on activity before the cutoff; the bounds come from resampled test viewers.
    Writes the per-viewer metrics to ``<out_dir>/per_user``.  Without test viewers every number is 0.
    """
    out_dir = out_dir or new_run_dir(spark, "evaluation-bounds")
    fitted, test = _fit_before(spark, root, CUTOFF, None, new_run_dir(spark, "evaluation-bounds-fit"))
    users, names = users_of(test), ["precision", "recall", "ndcg"]
    hybrid = evaluation.ranking_metrics_per_user(hybrid_recommend(fitted, users, k), test, k)
    popular = evaluation.ranking_metrics_per_user(_popular_unseen(users, fitted.interactions, fitted.popular, k), test, k)
    (hybrid.select("user_id", *names)
     .join(popular.select("user_id", *[F.col(m).alias(f"popular_{m}") for m in names]), "user_id")
     .select("*", *[(F.col(m) - F.col(f"popular_{m}")).alias(f"gain_{m}") for m in names])
     .write.mode("overwrite").parquet(f"{out_dir}/per_user"))
    per_user = spark.read.parquet(f"{out_dir}/per_user")
    varying = [*names, *[f"gain_{m}" for m in names]]
    limits = resampling.bounds(resampling.resampled_means(per_user, varying, resamples, seed), varying)
    means = per_user.agg(F.count(F.lit(1)).alias("n_users"), *[
        F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for m in names for c in (m, f"popular_{m}")])
    row = {**means.first().asDict(), **limits.first().asDict()}
    return spark.createDataFrame(
        [(m, row["n_users"], row[m], row[f"{m}_lower"], row[f"{m}_upper"], row[f"popular_{m}"], row[f"gain_{m}_lower"],
          row[f"gain_{m}_upper"]) for m in names],
        "metric string, n_users long, hybrid double, hybrid_lower double, hybrid_upper double, popularity double, "
        "gain_lower double, gain_upper double")


def random_baseline_precision(spark: SparkSession, root: str, k: int = K) -> DataFrame:
    split = inter.split_interactions(_activity(spark, root), CUTOFF)
    return evaluation.random_baseline_precision(inter.train_side(split), inter.holdout_side(split), k)


def _next_month(day: dt.datetime) -> dt.datetime:
    return day.replace(year=day.year + 1, month=1) if day.month == 12 else day.replace(month=day.month + 1)


def rolling_cutoff_evaluation(spark: SparkSession, root: str, cutoffs: list[dt.datetime] | None = None,
                              k: int = K) -> DataFrame:
    """Backtest: one metrics row per monthly cutoff, test pairs first seen within the month after it."""
    run = new_run_dir(spark, "rolling-evaluation")
    content = fit_content(read_table(spark, root, "titles"), f"{run}/catalog")
    _activity(spark, root).write.parquet(f"{run}/activity")  # repeated deliveries are dropped once for all cutoffs
    activity = spark.read.parquet(f"{run}/activity")
    rows = None
    for cutoff in cutoffs or ROLLING_CUTOFFS:
        work = f"{run}/{cutoff:%Y-%m-%d}"
        per_user = _evaluate_hybrid(spark, root, cutoff, _next_month(cutoff), work, k, content, activity)
        per_user.write.mode("overwrite").parquet(f"{work}/per_user")
        metrics = evaluation.mean_metrics(spark.read.parquet(f"{work}/per_user")).select(
            inter.as_timestamp(cutoff).alias("cutoff"), *evaluation.METRIC_COLUMNS)
        rows = metrics if rows is None else rows.unionByName(metrics)
    return rows


# Start of the month on which blend weights are chosen; it ends where the final hold-out begins.
VALIDATION_CUTOFF = dt.datetime(2024, 10, 1)


def blend_weight_search_job(spark: SparkSession, root: str, out_dir: str | None = None,
                            cooccurrence_weights: Sequence[int] = range(0, 101, 10), k: int = K) -> DataFrame:
    """Metrics of the hybrid for each weight of the co-occurrence scores, out of 100, on the month before the hold-out.

    The hybrid is fitted and test viewers are scored once; only the blend differs between rows.  A scorer
    of weight 0 is left out.  ``best`` marks the row with the greatest NDCG, the smallest weight among equal
    ones, and its weights are recorded under ``out_dir`` for :func:`chosen_weights`.
    """
    out_dir = out_dir or new_run_dir(spark, "blend-weights")
    work = new_run_dir(spark, "blend-weights-fit")
    fitted, test = _fit_before(spark, root, VALIDATION_CUTOFF, _next_month(VALIDATION_CUTOFF), work)
    viewers = users_of(test)
    seen = fitted.interactions.join(viewers, "user_id", "left_semi")
    weightings = [{name: w for name, w in {"cooccurrence": weight, "content": 100 - weight}.items() if w}
                  for weight in cooccurrence_weights]
    hybrid_blends(replace(fitted, interactions=seen), weightings, k).write.partitionBy("blend").parquet(f"{work}/blends")
    blends = spark.read.parquet(f"{work}/blends")
    for i, weight in enumerate(cooccurrence_weights):
        blended = blends.where(F.col("blend") == i).select("user_id", "anime_id", "score")
        recs = scoring.recommend_next(viewers, blended, seen, fitted.popular, k)
        metrics = evaluation.mean_metrics(evaluation.ranking_metrics_per_user(recs, test, k))
        (metrics.select(F.lit(weight).alias("cooccurrence_weight"), *evaluation.METRIC_COLUMNS)
         .write.parquet(f"{work}/metrics/{weight}"))
    metrics = spark.read.parquet(*[f"{work}/metrics/{weight}" for weight in cooccurrence_weights])
    best = metrics.orderBy(F.desc("ndcg"), "cooccurrence_weight").first()
    versions.commit(spark, out_dir, {"weights": {"cooccurrence": best.cooccurrence_weight, "content": 100 - best.cooccurrence_weight},
                                     "cutoff": str(VALIDATION_CUTOFF), "k": k, "ndcg": best.ndcg})
    return metrics.withColumn("best", F.col("cooccurrence_weight") == best.cooccurrence_weight)


def chosen_weights(spark: SparkSession, weights_dir: str) -> dict[str, int]:
    """The blend weights last chosen by :func:`blend_weight_search_job`, without scorers of weight 0."""
    return {name: weight for name, weight in versions.latest(spark, weights_dir)["weights"].items() if weight}
