"""Commit test gate: reference SQL on the tables, and hand-checked change sets."""

from __future__ import annotations

import pytest

from nextwatch.operators import commits as ops
from nextwatch.plans import commits, commits_sql
from tests.oracle import assert_same

CASES = [
    ("classify_changes", commits_sql.CLASSIFY_CHANGES_SQL),
    ("untested_sources", commits_sql.UNTESTED_SOURCES_SQL),
    ("change_verdicts", commits_sql.CHANGE_VERDICTS_SQL),
    ("change_verdicts_custom_prefixes", commits_sql.CHANGE_VERDICTS_CUSTOM_PREFIXES_SQL),
    ("untested_rate_by_folder", commits_sql.UNTESTED_RATE_BY_FOLDER_SQL),
    ("rejection_rate_by_month", commits_sql.REJECTION_RATE_BY_MONTH_SQL),
    ("most_untested_stems", commits_sql.MOST_UNTESTED_STEMS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["tiny_root", "small_root", "odd_root"])
def test_matches_reference_sql(spark, request, which, name, sql):
    root = request.getfixturevalue(which)
    assert_same(getattr(commits, name)(spark, root), root, sql)


# Fourteen small change sets whose verdicts follow from the matching rule.
CHANGE_SETS = [
    (1, [("M", "src/a/logger.py"), ("A", "tests/test_logger.py")], "passed"),
    (2, [("M", "src/a/logger.py")], "rejected"),
    (3, [("M", "README.md")], "no_sources"),
    (4, [("M", "pipelines/run.py")], "no_sources"),
    (5, [("A", "src/__init__.py"), ("A", "src/my__init__.py")], "no_sources"),
    (6, [("M", "src/log.py"), ("M", "tests/test_catalog.py")], "passed"),
    (7, [("M", "src/model.py"), ("D", "tests/test_model.py")], "rejected"),
    (8, [("D", "src/old.py")], "no_changes"),
    (9, [("A", "application.py"), ("A", "tests/application/test_x.py")], "rejected"),
    (10, [("M", "api/Users.py"), ("M", "tests/test_users.py")], "rejected"),
    (11, [("M", "utils/a_b.py"), ("M", "tests/test_axb.py")], "rejected"),
    (12, [("M", "src/x/io.py"), ("M", "src/y/io.py"), ("M", "src/db.py"), ("M", "tests/test_io.py")], "rejected"),
    (13, [("A", "src/init.py"), ("A", "tests/__init__.py")], "passed"),
    (14, [("R", "src/a.b.py"), ("M", "tests/test_a.py")], "rejected"),
]


def _history(spark):
    rows = [(cid, "0" * 40, status, f" {path} " if cid % 3 == 0 else path)
            for cid, files, _ in CHANGE_SETS for status, path in files]
    rows.append((2, "0" * 40, "M", "src/a/logger.py"))  # repeated row
    rows.append((3, "0" * 40, "M", "   "))  # blank path
    rows.append((3, "0" * 40, "M", None))
    df = spark.createDataFrame(rows, "change_id long, commit_sha string, status string, path string")
    return df.withColumn("committed_at", df.change_id.cast("timestamp").cast("timestamp_ntz"))


def test_change_sets(spark):
    classified, untested, verdicts = ops.check_commits(_history(spark))
    got = {r.change_id: r.verdict for r in verdicts.collect()}
    assert got == {cid: verdict for cid, _, verdict in CHANGE_SETS}
    by_id = {r.change_id: (r.n_sources, r.n_untested) for r in verdicts.collect()}
    assert by_id[12] == (3, 1)
    assert {r.path for r in untested.where("change_id = 12").collect()} == {"src/db.py"}
    stems = {r.path: r.stem for r in classified.collect()}
    assert stems["src/a.b.py"] == "a.b" and stems["tests/__init__.py"] == "__init__"


def test_stems(spark):
    df = spark.createDataFrame([(p,) for p in ["a.py", ".py", "..py", "a.tar.gz", "Makefile", "d/.gitignore", "x/a."]],
                               "path string")
    from nextwatch.functions.text import file_stem
    got = {r.path: r.stem for r in df.select("path", file_stem("path").alias("stem")).collect()}
    assert got == {"a.py": "a", ".py": ".py", "..py": ".", "a.tar.gz": "a.tar", "Makefile": "Makefile",
                   "d/.gitignore": ".gitignore", "x/a.": "a"}


def test_custom_prefixes_never_fewer_sources(spark, small_root):
    base = commits.change_verdicts(spark, small_root).select("change_id", "n_sources")
    wide = commits.change_verdicts_custom_prefixes(spark, small_root)
    joined = base.join(wide.withColumnRenamed("n_sources", "wide_n"), "change_id")
    assert joined.where("wide_n < n_sources").count() == 0
    assert joined.count() == base.count()


def test_gate_job_writes_tables(spark, tiny_root, tmp_path):
    out = str(tmp_path / "gate")
    verdicts = commits.commit_test_gate_job(spark, tiny_root, out_dir=out)
    summary = spark.read.json(f"{out}/summary.json").first()
    assert summary.n_rejected == verdicts.where("verdict = 'rejected'").count()
    assert spark.read.parquet(f"{out}/classified_files").count() > 0
