"""Log queries and the log ingest job over the ``log_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextwatch.operators import logs
from nextwatch.session import new_run_dir
from nextwatch.sources.tables import read_table

RECORD_COLUMNS = ["file_path", "line_no", "ts", "level", "message"]


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return logs.parse_logs(read_table(spark, root, "log_lines"))


def parse_logs(spark: SparkSession, root: str) -> DataFrame:
    return _parsed(spark, root)


def filter_level(spark: SparkSession, root: str, min_level: str = "INFO") -> DataFrame:
    return logs.filter_level(_parsed(spark, root), min_level)


def log_level_counts_hourly(spark: SparkSession, root: str) -> DataFrame:
    return logs.level_counts_hourly(_parsed(spark, root))


def log_parse_failures_by_file(spark: SparkSession, root: str) -> DataFrame:
    return logs.parse_failures_by_file(_parsed(spark, root))


def top_error_messages(spark: SparkSession, root: str) -> DataFrame:
    return logs.top_error_messages(_parsed(spark, root))


def log_error_tracebacks(spark: SparkSession, root: str) -> DataFrame:
    return logs.error_tracebacks(_parsed(spark, root))


def log_file_summary(spark: SparkSession, root: str) -> DataFrame:
    return logs.log_file_summary(_parsed(spark, root))


def request_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return logs.request_latency_quantiles(_parsed(spark, root))


def split_records(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed records (non-null ts) and the quarantine of the other lines."""
    records = parsed.where(F.col("ts").isNotNull()).select(*RECORD_COLUMNS)
    quarantine = parsed.where(F.col("ts").isNull()).select("file_path", "line_no", "raw")
    return records, quarantine


def ingest_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse log lines, write ``records`` and ``quarantine`` under ``out_dir`` (replacing them)."""
    spark = lines.sparkSession
    records, quarantine = split_records(logs.parse_logs(lines))
    records.write.mode("overwrite").parquet(f"{out_dir}/records")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/records")


def log_ingest_job(spark: SparkSession, root: str, out_dir: str | None = None,
                   text_folder: str | None = None) -> DataFrame:
    """Batch-ingest log lines: parsed records to ``records``, unparsable lines to ``quarantine``.

    Reads the ``log_lines`` table under ``root``, or, with ``text_folder``,
    plain-text log files numbered line by line (see ``sources.logfiles``).
    """
    out_dir = out_dir or new_run_dir(spark, "log-ingest")
    if text_folder is not None:
        from nextwatch.sources.logfiles import read_log_files
        lines = read_log_files(spark, text_folder)
    else:
        lines = read_table(spark, root, "log_lines")
    return ingest_lines(lines, out_dir)


def reparse_quarantine(spark: SparkSession, ingested: str, out_dir: str, offset_separator: str = ":") -> DataFrame:
    """Parse the quarantine of an ingest run again with another zone offset format.

    Writes ``records`` with the recovered lines added and ``quarantine`` without them to
    ``out_dir``, which must be another folder than ``ingested``; returns the records.
    """
    records, quarantine = (spark.read.parquet(f"{ingested}/{name}") for name in ("records", "quarantine"))
    recovered, rest = split_records(logs.parse_logs(quarantine.withColumnRenamed("raw", "value"), offset_separator))
    records.unionByName(recovered).write.mode("overwrite").parquet(f"{out_dir}/records")
    rest.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/records")


def log_reparse_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Ingest log lines, then recover those of the quarantine whose zone offset has a colon."""
    out_dir = out_dir or new_run_dir(spark, "log-reparse")
    log_ingest_job(spark, root, f"{out_dir}/ingested")
    return reparse_quarantine(spark, f"{out_dir}/ingested", f"{out_dir}/reparsed")
