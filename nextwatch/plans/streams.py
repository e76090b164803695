"""Streaming jobs run over the tables of a folder, each to the end of its input.

An input table, a single file or a folder of part files, is read as a file
stream (part files that land later are picked up by a restart with the same
checkpoint).  Each
function runs its stream with an available-now trigger, waits for it, and
returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextwatch.session import new_run_dir, table_path
from nextwatch.streaming import jobs


def _run(spark: SparkSession, starter, root: str, table: str, name: str, out_dir: str | None):
    out_dir = out_dir or new_run_dir(spark, name)
    # As a pattern, the path may name a single file or a folder; a plain path must be a folder.
    source = table_path(root, table).removesuffix("parquet") + "{parquet}"
    query = starter(spark, source, out_dir, f"{out_dir}/_checkpoint")
    query.awaitTermination()
    return out_dir


def interactions_stream_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out = _run(spark, jobs.start_interactions_stream, root, "watch_events", "interactions-stream", out_dir)
    return jobs.read_interactions(spark, out)


def trending_titles_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out = _run(spark, jobs.start_trending_stream, root, "watch_events", "trending-stream", out_dir)
    return jobs.read_trending(spark, out)


def log_stream_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out = _run(spark, jobs.start_log_stream, root, "log_lines", "log-stream", out_dir)
    return jobs.read_log_records(spark, out)


def log_error_rate_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out = _run(spark, jobs.start_error_rate_stream, root, "log_lines", "error-rate-stream", out_dir)
    return jobs.read_error_rates(spark, out)


def watchlist_merge_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out = _run(spark, jobs.start_watchlist_stream, root, "list_changes", "watchlist-stream", out_dir)
    return jobs.read_watchlist(spark, out)
