"""Commit test gate over a commit history table."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextwatch.operators import commits
from nextwatch.session import new_run_dir
from nextwatch.sources.tables import read_table

log = logging.getLogger(__name__)

# Source folders that also cover the scaffold's pipelines/ and utilities/ folders.
WIDE_SOURCE_PREFIXES = ("src/", "api/", "pipeline/", "pipelines/", "utils/", "utilities/")


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "commit_files")


def classify_changes(spark: SparkSession, root: str) -> DataFrame:
    return commits.classify_changes(_files(spark, root))


def untested_sources(spark: SparkSession, root: str) -> DataFrame:
    return commits.untested_sources(commits.classify_changes(_files(spark, root)))


def change_verdicts(spark: SparkSession, root: str) -> DataFrame:
    return commits.check_commits(_files(spark, root))[2]


def change_verdicts_custom_prefixes(spark: SparkSession, root: str) -> DataFrame:
    return commits.check_commits(_files(spark, root), prefixes=WIDE_SOURCE_PREFIXES)[2]


def untested_rate_by_folder(spark: SparkSession, root: str) -> DataFrame:
    classified, untested, _ = commits.check_commits(_files(spark, root))
    return commits.untested_rate_by_folder(classified, untested)


def rejection_rate_by_month(spark: SparkSession, root: str) -> DataFrame:
    files = _files(spark, root)
    return commits.rejection_rate_by_month(commits.check_commits(files)[2], files)


def most_untested_stems(spark: SparkSession, root: str) -> DataFrame:
    return commits.most_untested_stems(untested_sources(spark, root))


def commit_test_gate_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Check a whole commit history; write files, findings, verdicts and a summary.

    Writes ``classified_files``, ``untested_sources`` and ``verdicts`` tables
    and a ``summary.json`` with the number of commits and of rejected ones
    under ``out_dir``, replacing a previous run there.  Returns the verdicts.
    """
    out_dir = out_dir or new_run_dir(spark, "commit-test-gate")
    files = _files(spark, root)
    classified, _, _ = commits.check_commits(files)
    classified.write.mode("overwrite").parquet(f"{out_dir}/classified_files")
    classified = spark.read.parquet(f"{out_dir}/classified_files")
    untested = commits.untested_sources(classified)
    untested.write.mode("overwrite").parquet(f"{out_dir}/untested_sources")
    untested = spark.read.parquet(f"{out_dir}/untested_sources")
    commits.change_verdicts(files, classified, untested).write.mode("overwrite").parquet(f"{out_dir}/verdicts")
    verdicts = spark.read.parquet(f"{out_dir}/verdicts")
    totals = verdicts.agg(F.count(F.lit(1)).alias("n_commits"),
                          F.count_if(F.col("verdict") == "rejected").alias("n_rejected")).first()
    summary = {"n_commits": int(totals.n_commits), "n_rejected": int(totals.n_rejected)}
    spark.createDataFrame([summary]).coalesce(1).write.mode("overwrite").json(f"{out_dir}/summary.json")
    log.info("commit test gate: %s", json.dumps(summary))
    return verdicts
