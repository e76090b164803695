"""Cross-checks and invariants: MLlib ranking metrics, schema checks, empty inputs, text log ingest."""

from __future__ import annotations

import pytest

from nextwatch.operators import events, interactions
from nextwatch.plans import hybrid, logs
from nextwatch.sources.tables import SCHEMAS, SchemaMismatch, check_schema


def test_schema_mismatch_fails(spark):
    bad = spark.createDataFrame([(1, "x")], "event_id string, user_id string")
    with pytest.raises(SchemaMismatch):
        check_schema(bad, "watch_events")


def test_empty_inputs_give_empty_outputs(spark):
    empty_events = spark.createDataFrame([], SCHEMAS["watch_events"])
    empty_titles = spark.createDataFrame([], SCHEMAS["titles"])
    viewers = spark.createDataFrame([(1,), (2,)], "user_id long")
    fitted = hybrid.fit_hybrid(events.watch_activity(empty_events), empty_titles)
    assert fitted.interactions.count() == 0 and fitted.cooccurrence.count() == 0
    assert hybrid.hybrid_recommend(fitted, viewers).count() == 0


def test_ingest_from_text_log_files(spark, tmp_path):
    # Made-up log files for the test.
    folder = tmp_path / "fleet" / "rec-worker-0001" / "logs"
    folder.mkdir(parents=True)
    lines = ["2024-03-05T12:00:01.123456+0900 - ERROR - boom", "Traceback (most recent call last):", "",
             "2024-03-05T12:00:02.000000+0000 - INFO - fine - really"]
    (folder / "log_2024-03-05_12-00-00.log").write_text("\n".join(lines) + "\n")
    out = str(tmp_path / "out")
    records = logs.log_ingest_job(spark, str(tmp_path), out_dir=out, text_folder=str(tmp_path / "fleet"))
    got = sorted((r.line_no, r.level, r.message) for r in records.collect())
    assert got == [(1, "ERROR", "boom"), (4, "INFO", "fine - really")]
    quarantine = sorted(r.line_no for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert quarantine == [2, 3]
