"""Event ingest, validation and data-quality reports over the input tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nextwatch.operators import catalog, events, quality
from nextwatch.session import new_run_dir
from nextwatch.sources.tables import SCHEMAS, read_table


def _deduped(spark: SparkSession, root: str) -> DataFrame:
    return events.dedupe_watch_events(read_table(spark, root, "watch_events"))


def quarantine_bad_events(spark: SparkSession, root: str) -> DataFrame:
    return events.quarantine_bad_events(_deduped(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    cols = read_table(spark, root, "watch_events").select("event_id", "ts", "received_at")
    return events.late_arrival_report(events.dedupe_watch_events(cols))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    tables = {name: read_table(spark, root, name).select("user_id", "anime_id")
              for name in ("watch_events", "ratings", "list_changes")}
    return events.orphan_references(tables, read_table(spark, root, "viewers"),
                                    read_table(spark, root, "titles"))


def catalog_validation(spark: SparkSession, root: str) -> DataFrame:
    return catalog.catalog_validation(read_table(spark, root, "titles"))


def approx_watch_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    cols = read_table(spark, root, "watch_events").select("event_id", "anime_id", "watched_sec", "received_at")
    return quality.approx_watch_time_quantiles(events.dedupe_watch_events(cols))


def watch_event_ingest_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Deduplicate and validate raw playback events.

    Writes ``quarantine`` (event_id, reason, ts, received_at) and ``clean``
    (all event columns, partitioned by ``event_date``) under ``out_dir``,
    replacing earlier output, and returns the clean events.
    """
    out_dir = out_dir or new_run_dir(spark, "watch-event-ingest")
    checked = events.failed_rule(_deduped(spark, root)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (checked.where(F.col("reason").isNotNull()).select("event_id", "reason", "ts", "received_at")
         .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
        # Range partitioning keeps each task to a few dates (few files per task)
        # while a busy date is still split across tasks by event_id.
        (checked.where(F.col("reason").isNull()).drop("reason")
         .withColumn("event_date", F.to_date("ts"))
         .repartitionByRange("event_date", "event_id")
         .write.mode("overwrite").partitionBy("event_date").parquet(f"{out_dir}/clean"))
    finally:
        checked.unpersist()
    # With its schema given, the table can be read even when no event was good.
    schema = T.StructType([*SCHEMAS["watch_events"], T.StructField("event_date", T.DateType())])
    return spark.read.schema(schema).parquet(f"{out_dir}/clean").select(*schema.fieldNames())
