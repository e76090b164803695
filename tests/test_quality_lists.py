"""Ingest, data quality, ratings and watch lists against reference SQL and their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nextwatch.operators import quality as qops
from nextwatch.operators.events import dedupe_watch_events
from nextwatch.plans import lists, quality, quality_sql, recommend
from tests.oracle import assert_same

CASES = [
    (quality.quarantine_bad_events, quality_sql.QUARANTINE_BAD_EVENTS_SQL),
    (quality.watch_event_ingest_job, quality_sql.WATCH_EVENT_INGEST_JOB_SQL),
    (quality.late_arrival_report, quality_sql.LATE_ARRIVAL_REPORT_SQL),
    (quality.orphan_references, quality_sql.ORPHAN_REFERENCES_SQL),
    (quality.catalog_validation, quality_sql.CATALOG_VALIDATION_SQL),
    (lists.ratings_upsert_job, quality_sql.RATINGS_UPSERT_JOB_SQL),
    (lists.title_rating_summary, quality_sql.TITLE_RATING_SUMMARY_SQL),
    (lists.watchlist_merge_job, quality_sql.WATCHLIST_MERGE_JOB_SQL),
    (lists.watchlist_status_summary, quality_sql.WATCHLIST_STATUS_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny_root", "odd_root"])
def test_matches_reference_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert_same(query(spark, root), root, sql)


def test_quarantine_and_clean_partition_event_ids(spark, odd_root, tmp_path):
    clean = quality.watch_event_ingest_job(spark, odd_root, out_dir=str(tmp_path / "ingest"))
    bad = quality.quarantine_bad_events(spark, odd_root)
    all_ids = spark.read.parquet(f"{odd_root}/watch_events.parquet").select("event_id").distinct()
    assert clean.join(bad, "event_id").count() == 0
    assert clean.select("event_id").union(bad.select("event_id")).distinct().count() == all_ids.count()
    n_clean = clean.count()
    assert n_clean + bad.count() == all_ids.count()
    again = quality.watch_event_ingest_job(spark, odd_root, out_dir=str(tmp_path / "ingest"))
    assert again.count() == n_clean


def test_incremental_merge_equals_rebuild(spark, odd_root, tmp_path):
    merged = lists.interactions_incremental_merge(spark, odd_root, out_dir=str(tmp_path / "m"))
    full = recommend.build_interactions(spark, odd_root)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0
    raw = spark.read.parquet(f"{odd_root}/watch_events.parquet")
    new = raw.where(F.col("received_at") >= F.lit("2024-12-01 00:00:00").cast("timestamp_ntz"))
    twice = lists.merge_new_events(spark, str(tmp_path / "m" / "merged" / "table"),
                                   str(tmp_path / "m" / "merged" / "ids"), new, str(tmp_path / "m2"))
    assert twice.exceptAll(full).count() == 0 and full.exceptAll(twice).count() == 0


def test_ratings_upsert_in_two_steps(spark, odd_root, tmp_path):
    ratings = spark.read.parquet(f"{odd_root}/ratings.parquet")
    cut = ratings.approxQuantile("rating_id", [0.5], 0.0)[0]
    first, second = tmp_path / "first", tmp_path / "second"
    ratings.where(F.col("rating_id") <= cut).write.parquet(str(first / "ratings.parquet"))
    ratings.where(F.col("rating_id") > cut).write.parquet(str(second / "ratings.parquet"))
    lists.ratings_upsert_job(spark, str(first), out_dir=str(tmp_path / "r1"))
    stepwise = lists.ratings_upsert_job(spark, str(second), out_dir=str(tmp_path / "r2"),
                                        previous_state=str(tmp_path / "r1" / "state"))
    full = lists.ratings_upsert_job(spark, odd_root, out_dir=str(tmp_path / "r3"))
    assert stepwise.exceptAll(full).count() == 0 and full.exceptAll(stepwise).count() == 0


def test_watch_time_quantiles_within_rank_error(spark, odd_root):
    dedup = dedupe_watch_events(spark.read.parquet(f"{odd_root}/watch_events.parquet"))
    got = {r.anime_id: r for r in qops.approx_watch_time_quantiles(dedup).collect()}
    values = {}
    for r in dedup.where("anime_id IS NOT NULL AND watched_sec > 0").select("anime_id", "watched_sec").collect():
        values.setdefault(r.anime_id, []).append(r.watched_sec)
    assert got.keys() == values.keys()
    for anime_id, vals in values.items():
        n = len(vals)
        assert got[anime_id].n == n
        for q, v in ((0.5, got[anime_id].p50), (0.9, got[anime_id].p90)):
            assert v in vals
            assert sum(x <= v for x in vals) >= (q - 0.01) * n
            assert sum(x < v for x in vals) <= (q + 0.01) * n
