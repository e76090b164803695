"""Results do not depend on the session time zone, and edge cases of times and levels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from nextwatch.functions.timeparse import truncated
from nextwatch.operators import logs
from nextwatch.plans import commits, evaluate, quality, recommend
from nextwatch.plans import logs as log_plans


def test_same_rows_in_another_session_zone(spark, tiny_root):
    jobs = [log_plans.log_level_counts_hourly, commits.rejection_rate_by_month, evaluate.train_interactions,
            evaluate.holdout_pairs, recommend.trending_titles]
    before = spark.conf.get("spark.sql.session.timeZone")
    found = []
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found.append([sorted(map(str, job(spark, tiny_root).collect())) for job in jobs])
            # An hour that the clocks of New York skip.
            hour = spark.sql("SELECT timestamp_ntz'2024-03-10 02:30:00' AS ts").select(truncated("ts", "hour")).first()[0]
            assert hour == dt.datetime(2024, 3, 10, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found[0] == found[1]


def test_second_sixty_and_level_with_line_end_do_not_parse(spark):
    lines = [("f", 1, "2024-01-01T12:00:60.000000+0000 - INFO - x"), ("f", 2, "2024-01-01T12:00:59.000000+0000 - INFO\n - x"),
             ("f", 3, "2024-01-01T12:00:59.000000+0000 - INFO - x")]
    parsed = logs.parse_logs(spark.createDataFrame(lines, "file_path string, line_no long, value string"))
    assert [r.line_no for r in parsed.where(F.col("level").isNotNull()).collect()] == [3]


def test_ingest_without_good_events(spark, tiny_root, tmp_path):
    events = spark.read.parquet(f"{tiny_root}/watch_events.parquet")
    events.where("false").write.parquet(str(tmp_path / "watch_events.parquet"))
    assert quality.watch_event_ingest_job(spark, str(tmp_path), out_dir=str(tmp_path / "out")).count() == 0
