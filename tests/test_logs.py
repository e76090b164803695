"""Log parsing and reports: reference SQL, hand-written lines, quantile bounds, text files."""

from __future__ import annotations

import datetime as dt

import pytest

from nextwatch.operators import logs as ops
from nextwatch.plans import logs, logs_sql
from nextwatch.sources.logfiles import read_log_files
from tests.oracle import assert_same

CASES = [
    ("parse_logs", logs_sql.PARSE_LOGS_SQL),
    ("filter_level", logs_sql.FILTER_LEVEL_SQL),
    ("log_level_counts_hourly", logs_sql.LOG_LEVEL_COUNTS_HOURLY_SQL),
    ("log_parse_failures_by_file", logs_sql.LOG_PARSE_FAILURES_BY_FILE_SQL),
    ("top_error_messages", logs_sql.TOP_ERROR_MESSAGES_SQL),
    ("log_error_tracebacks", logs_sql.LOG_ERROR_TRACEBACKS_SQL),
    ("log_file_summary", logs_sql.LOG_FILE_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["tiny_root", "odd_root"])
def test_matches_reference_sql(spark, request, which, name, sql):
    root = request.getfixturevalue(which)
    assert_same(getattr(logs, name)(spark, root), root, sql)


def test_hand_written_lines(spark):
    lines = [
        "2024-01-01T00:00:01.000000+0000 - INFO - started",
        "2024-01-01T02:00:02.000000+0200 - ERROR - load - failed",
        "2024-01-01T00:00:03.000000+0000 - DEBUG - detail ",
        "Traceback (most recent call last):",
        "yesterday - INFO - bad time",
        "2024-02-30T00:00:00.000000+0000 - INFO - impossible date",
        "2024-01-01T00:00:00.000000+09:00 - INFO - colon offset",
        "2024-01-01T00:00:00.000000+0000 - info - lower case",
        "2024-01-01T00:00:00.000000+0000 - AUDIT - ",
        "",
    ]
    df = spark.createDataFrame([("h/logs/log_2024-01-01_00-00-00.log", i + 1, v) for i, v in enumerate(lines)],
                               "file_path string, line_no long, value string")
    got = {r.line_no: r for r in ops.parse_logs(df).collect()}
    assert got[1].ts == dt.datetime(2024, 1, 1, 0, 0, 1) and got[1].level == "INFO"
    assert got[2].ts == dt.datetime(2024, 1, 1, 0, 0, 2) and got[2].message == "load - failed"
    assert got[3].message == "detail "
    for line in (4, 5, 6, 7, 8, 10):
        assert got[line].ts is None and got[line].level is None and got[line].message is None
        assert got[line].raw == lines[line - 1]
    assert got[9].level == "AUDIT" and got[9].message == ""
    kept = {r.line_no for r in ops.filter_level(ops.parse_logs(df)).collect()}
    assert kept == {1, 2}
    tb = ops.error_tracebacks(ops.parse_logs(df), block_lines=2).collect()
    assert len(tb) == 1 and tb[0].n_continuation == 0 and tb[0].traceback is None


def test_traceback_spans_blocks(spark):
    # Made-up error with a traceback that crosses several line-number blocks.
    lines = ["not a record", "2024-01-01T00:00:01.000000+0000 - ERROR - boom",
             "Traceback (most recent call last):", '  File "x.py", line 1', "", "ValueError: x",
             "2024-01-01T00:00:02.000000+0000 - CRITICAL - down", "tail 1", "tail 2"]
    df = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(lines)],
                               "file_path string, line_no long, value string")
    for block in (2, 3, 100):
        got = {r.line_no: r for r in ops.error_tracebacks(ops.parse_logs(df), block_lines=block).collect()}
        assert got[2].n_continuation == 4 and got[2].traceback == "\n".join(lines[2:6])
        assert got[7].n_continuation == 2 and got[7].traceback == "tail 1\ntail 2"


def _rank_ok(values, q, v):
    n = len(values)
    return v in values and sum(x <= v for x in values) >= (q - 0.01) * n and sum(x < v for x in values) <= (q + 0.01) * n


def test_latency_quantiles_within_rank_error(spark, small_root):
    parsed = ops.parse_logs(spark.read.parquet(f"{small_root}/log_lines.parquet"))
    result = ops.request_latency_quantiles(parsed).collect()
    assert result
    pattern = ops.REQUEST_PATTERN
    from pyspark.sql import functions as F
    raw = (parsed.where(parsed.message.rlike(pattern))
           .select(F.regexp_extract("message", pattern, 1).cast("int").alias("s"),
                   F.regexp_extract("message", pattern, 2).cast("double").alias("ms")).collect())
    for row in result:
        values = [r.ms for r in raw if r.s == row.status]
        assert row.n == len(values)
        for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert _rank_ok(values, q, v)


def test_text_files_get_line_numbers(spark, tmp_path):
    # Made-up log files for the test; one is large enough to span several splits.
    folder = tmp_path / "fleet"
    (folder / "w1" / "logs").mkdir(parents=True)
    (folder / "w2" / "logs").mkdir(parents=True)
    small = ["2024-01-01T00:00:01.000000+0000 - INFO - a", "", "  trailing  "]
    big = [f"2024-01-01T00:00:01.000000+0000 - INFO - line {i}" for i in range(60_000)]
    (folder / "w1" / "logs" / "log_2024-01-01_00-00-00.log").write_text("\n".join(small) + "\n")
    (folder / "w2" / "logs" / "log_2024-01-02_00-00-00.log").write_text("\n".join(big) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        rows = read_log_files(spark, str(folder)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_path, {})[r.line_no] = r.value
    assert by_file["w1/logs/log_2024-01-01_00-00-00.log"] == {1: small[0], 2: "", 3: small[2]}
    numbered = by_file["w2/logs/log_2024-01-02_00-00-00.log"]
    assert numbered == {i + 1: v for i, v in enumerate(big)}


def test_reparse_recovers_colon_offsets_once(spark, odd_root, tmp_path):
    from nextwatch.plans import logs as plans
    from nextwatch.plans import logs_sql
    from tests.oracle import assert_same
    got = plans.log_reparse_job(spark, odd_root, out_dir=str(tmp_path / "a"))
    assert_same(got, odd_root, logs_sql.LOG_REPARSE_JOB_SQL)
    assert got.count() > spark.read.parquet(str(tmp_path / "a/ingested/records")).count()
    rest = spark.read.parquet(str(tmp_path / "a/reparsed/quarantine"))
    assert got.count() + rest.count() == spark.read.parquet(f"{odd_root}/log_lines.parquet").count()
    again = plans.reparse_quarantine(spark, str(tmp_path / "a/reparsed"), str(tmp_path / "b"))
    assert sorted(again.collect()) == sorted(got.collect())
