"""Batch hybrid job, exports and offline evaluation against reference SQL and their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nextwatch.plans import evaluate, evaluate_sql, hybrid, recommend
from nextwatch.operators.events import watch_activity
from tests.oracle import assert_same

CASES = [
    ("hybrid_recommendations_job", evaluate_sql.HYBRID_RECOMMENDATIONS_JOB_SQL),
    ("recommendation_export", evaluate_sql.RECOMMENDATION_EXPORT_SQL),
    ("recommendation_coverage", evaluate_sql.RECOMMENDATION_COVERAGE_SQL),
    ("neighbor_tables_roundtrip", evaluate_sql.NEIGHBOR_TABLES_ROUNDTRIP_SQL),
    ("holdout_pairs", evaluate_sql.HOLDOUT_PAIRS_SQL),
    ("train_interactions", evaluate_sql.TRAIN_INTERACTIONS_SQL),
    ("ranking_metrics_per_user", evaluate_sql.RANKING_METRICS_PER_USER_SQL),
    ("offline_evaluation_job", evaluate_sql.OFFLINE_EVALUATION_JOB_SQL),
    ("popularity_baseline_metrics", evaluate_sql.POPULARITY_BASELINE_METRICS_SQL),
    ("random_baseline_precision", evaluate_sql.RANDOM_BASELINE_PRECISION_SQL),
    ("rolling_cutoff_evaluation", evaluate_sql.ROLLING_CUTOFF_EVALUATION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_reference_sql(spark, request, which, name, sql):
    root = request.getfixturevalue(which)
    assert_same(getattr(evaluate, name)(spark, root), root, sql, float_tol=1e-9)


def test_split_laws(spark, odd_root):
    train = evaluate.train_interactions(spark, odd_root).select("user_id", "anime_id")
    test = evaluate.holdout_pairs(spark, odd_root).select("user_id", "anime_id")
    full = recommend.build_interactions(spark, odd_root).select("user_id", "anime_id")
    assert train.join(test, ["user_id", "anime_id"]).count() == 0
    both = train.unionByName(test)
    assert both.exceptAll(full).count() == 0 and full.exceptAll(both).count() == 0
    assert evaluate.train_interactions(spark, odd_root).where(
        F.col("last_ts") >= F.lit(evaluate.CUTOFF).cast("timestamp_ntz")).count() == 0


def test_recommendation_laws(spark, small_root):
    recs = evaluate.hybrid_recommendations_job(spark, small_root)
    seen = recommend.build_interactions(spark, small_root)
    assert recs.join(seen, ["user_id", "anime_id"]).count() == 0
    ranks = recs.groupBy("user_id").agg(F.count("*").alias("n"), F.max("rank").alias("mx"),
                                        F.countDistinct("anime_id").alias("d"))
    assert ranks.where("n <> mx OR d <> n OR n > 10").count() == 0
    shuffled = spark.read.parquet(f"{small_root}/watch_events.parquet").repartition(7, "props")
    titles = spark.read.parquet(f"{small_root}/titles.parquet")
    viewers = spark.read.parquet(f"{small_root}/viewers.parquet")
    again = hybrid.hybrid_recommend(hybrid.fit_hybrid(watch_activity(shuffled), titles), viewers)
    assert again.exceptAll(recs).count() == 0 and recs.exceptAll(again).count() == 0


def test_roundtrip_refuses_overwrite(spark, tiny_root, tmp_path):
    fitted = hybrid.fit_hybrid(watch_activity(spark.read.parquet(f"{tiny_root}/watch_events.parquet")),
                               spark.read.parquet(f"{tiny_root}/titles.parquet"))
    hybrid.save_neighbor_tables(fitted, str(tmp_path / "nb"))
    with pytest.raises(hybrid.TableExists):
        hybrid.save_neighbor_tables(fitted, str(tmp_path / "nb"))
    hybrid.save_neighbor_tables(fitted, str(tmp_path / "nb"), overwrite=True)


def test_run_record_holds_the_returned_metrics(spark, tiny_root, tmp_path):
    import json
    metrics = evaluate.offline_evaluation_job(spark, tiny_root, out_dir=str(tmp_path)).first().asDict()
    lines = spark.read.text(str(tmp_path / "run_record")).collect()
    assert [json.loads(r.value) for r in lines] == [{"cutoff": evaluate.CUTOFF, "k": evaluate.K, **metrics}]


def test_exported_files_hold_the_returned_records(spark, tiny_root, tmp_path):
    records = evaluate.recommendation_export(spark, tiny_root, out_dir=str(tmp_path))
    written = spark.read.schema(records.schema).json(str(tmp_path / "export"))
    assert written.count() > 0 and sorted(written.collect()) == sorted(records.collect())
