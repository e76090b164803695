"""Choosing among recommenders on one hold-out and releasing the winner's lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextwatch.operators import evaluation
from nextwatch.operators import events as ev
from nextwatch.operators import interactions as inter
from nextwatch.operators.popularity import popular_items
from nextwatch.operators.scoring import recommend_next
from nextwatch.plans.evaluate import CUTOFF, K
from nextwatch.plans.hybrid import fit_hybrid, hybrid_recommend, users_of
from nextwatch.plans.viewing import sequence_lists
from nextwatch.session import new_run_dir
from nextwatch.sources import versions
from nextwatch.sources.tables import read_table


def hybrid_lists(seen: DataFrame, viewers: DataFrame, titles: DataFrame, work: str, k: int) -> DataFrame:
    return hybrid_recommend(fit_hybrid(None, titles, work_dir=work, interactions=seen), viewers, k)


def ordered_lists(seen: DataFrame, viewers: DataFrame, titles: DataFrame, work: str, k: int) -> DataFrame:
    return sequence_lists(seen, viewers, work, k)


def popular_lists(seen: DataFrame, viewers: DataFrame, titles: DataFrame, work: str, k: int) -> DataFrame:
    no_scores = seen.select("user_id", "anime_id", F.lit(0).cast("long").alias("score")).limit(0)
    return recommend_next(viewers, no_scores, seen, popular_items(seen), k)


# Recommenders in the order in which ties are decided; each fits on interactions and serves viewers.
MODELS = {"hybrid": hybrid_lists, "sequence": ordered_lists, "popularity": popular_lists}


def compare_models(spark: SparkSession, root: str, work: str, cutoff: str = CUTOFF, k: int = K) -> DataFrame:
    """One row of hold-out metrics per model, each fitted on the same activity before ``cutoff``."""
    activity = ev.watch_activity(read_table(spark, root, "watch_events"))
    inter.split_interactions(activity, cutoff).write.mode("overwrite").parquet(f"{work}/split")
    split = spark.read.parquet(f"{work}/split")
    train, test = inter.train_side(split), inter.holdout_side(split)
    for name, lists in MODELS.items():
        recs = lists(train, users_of(test), read_table(spark, root, "titles"), f"{work}/{name}", k)
        metrics = evaluation.mean_metrics(evaluation.ranking_metrics_per_user(recs, test, k))
        metrics.select(F.lit(name).alias("model"), *evaluation.METRIC_COLUMNS).write.mode("overwrite").parquet(f"{work}/metrics/{name}")
    return spark.read.parquet(*[f"{work}/metrics/{name}" for name in MODELS])


def model_release_job(spark: SparkSession, root: str, out_dir: str | None = None, cutoff: str = CUTOFF, k: int = K) -> DataFrame:
    """Evaluate every model on one hold-out, refit the one with the greatest NDCG and release its lists.

    The winner is fitted on all activity and recommends ``k`` titles to every registered viewer.
    Its lists replace the live ones under ``<out_dir>/live`` as a whole, by a commit that also
    records the metrics of all models, the cutoff and ``k``; read them with
    :func:`live_recommendations`.  Returns the metrics, with ``released`` true for the winner.
    """
    out_dir = out_dir or new_run_dir(spark, "release")
    work = new_run_dir(spark, "release-fit")
    metrics = compare_models(spark, root, work, cutoff, k)
    rows = {row.model: row.asDict() for row in metrics.collect()}
    winner = max(MODELS, key=lambda name: rows[name]["ndcg"])  # the first of equal ones
    inter.build_interactions(ev.watch_activity(read_table(spark, root, "watch_events"))).write.parquet(f"{work}/all")
    viewers = users_of(read_table(spark, root, "viewers"))
    recs = MODELS[winner](spark.read.parquet(f"{work}/all"), viewers, read_table(spark, root, "titles"), f"{work}/refit", k)
    path = versions.write_version(recs, f"{out_dir}/live", "recommendations")
    versions.commit(spark, f"{out_dir}/live", {"recommendations": path, "model": winner, "cutoff": cutoff, "k": k,
                                               "metrics": [rows[name] for name in MODELS]})
    return metrics.withColumn("released", F.col("model") == winner)


def live_recommendations(spark: SparkSession, live_dir: str) -> DataFrame:
    """The lists released last: ``user_id, rank, anime_id, score, origin``."""
    return spark.read.parquet(versions.latest(spark, live_dir)["recommendations"])
