"""Streaming jobs over files that land in a folder (Parquet line or event records).

Every job keeps its progress, and any aggregation state, in a checkpoint
folder and writes through ``foreachBatch`` into idempotent per-batch
partitions (see ``batch_log``), so a stop and restart with the same
checkpoint neither loses nor repeats input.  No watermark is set: the
results count late rows however late they are, so keyed state lives as
long as the key (use the RocksDB state store for large state).

Repeated deliveries of an event are collapsed by a streaming aggregation on
``event_id`` that keeps the delivery with the least ``received_at``; an event
is new in a micro-batch exactly when its first and last arrival batch
timestamps are equal, so each event is passed on once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nextwatch.operators import interactions as inter
from nextwatch.operators import lists, logs
from nextwatch.plans.logs import split_records
from nextwatch.sources.logfiles import log_file_lines, number_lines
from nextwatch.sources.tables import SCHEMAS
from nextwatch.streaming.batch_log import BATCH_COL, latest_versions, read_batches, write_batch

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _prefer_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def read_stream(spark: SparkSession, source: str, table: str, glob: str | None = None,
                max_files: int | None = None) -> DataFrame:
    """A file stream of Parquet files under ``source`` with the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _start(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, mode: str,
           available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def first_deliveries(events: DataFrame, columns: list[str]) -> DataFrame:
    """Streaming state per event_id: ``columns`` of the least-received_at delivery and arrival marks."""
    stamped = events.withColumn("_arrived", F.current_timestamp())
    return (stamped.groupBy("event_id")
            .agg(F.min_by(F.struct(*columns), "received_at").alias("d"),
                 F.min("_arrived").alias("_first"), F.max("_arrived").alias("_last")))


def _new_events(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("_first") == F.col("_last")).select("event_id", "d.*")


# -- interactions ---------------------------------------------------------------------------

INTERACTION_DELTA_SCHEMA = ("user_id long, anime_id long, n_events long, strength long, "
                            "first_ts timestamp_ntz, last_ts timestamp_ntz")


def start_interactions_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                              glob: str | None = None, max_files: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Fold each micro-batch's new events into per-batch interaction deltas under ``out_dir``."""
    _prefer_rocksdb(spark)
    state = first_deliveries(read_stream(spark, source, "watch_events", glob, max_files),
                             ["user_id", "anime_id", "watched_sec", "ts"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = _new_events(batch).where(F.col("user_id").isNotNull() & F.col("anime_id").isNotNull())
        write_batch(inter.build_interactions(fresh), f"{out_dir}/deltas", batch_id)

    return _start(state, handle, checkpoint, "update", available_now)


def _interaction_deltas(spark: SparkSession, out_dir: str) -> DataFrame:
    from pyspark.sql import types as T
    return read_batches(spark, f"{out_dir}/deltas", T._parse_datatype_string(INTERACTION_DELTA_SCHEMA))


def _merge_interaction_rows(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("user_id", "anime_id")
            .agg(F.sum("n_events").alias("n_events"), F.sum("strength").alias("strength"),
                 F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")))


def _snapshot_covered(spark: SparkSession, snapshot: str) -> int:
    return spark.read.parquet(f"{snapshot}/covered").first()[BATCH_COL]


def read_interactions(spark: SparkSession, out_dir: str, snapshot: str | None = None) -> DataFrame:
    """The interactions table: all deltas merged per (user_id, anime_id).

    With ``snapshot`` (a folder written by ``compact_interactions``), its rows
    stand for every micro-batch up to the one it covers, and only the delta
    partitions after that one are scanned.
    """
    deltas = _interaction_deltas(spark, out_dir)
    if snapshot is None:
        return _merge_interaction_rows(deltas.drop(BATCH_COL))
    later = deltas.where(F.col(BATCH_COL) > _snapshot_covered(spark, snapshot)).drop(BATCH_COL)
    return _merge_interaction_rows(spark.read.parquet(f"{snapshot}/rows").unionByName(later))


def compact_interactions(spark: SparkSession, out_dir: str, dest: str, previous: str | None = None) -> int:
    """Write the merged interactions of the stream at ``out_dir`` to the new folder ``dest``.

    Readers that pass ``dest`` as ``snapshot`` then scan only the micro-batches
    written after it instead of every delta since the stream began.  With
    ``previous`` (an earlier snapshot) only the batches after it are merged in.
    The stream keeps running meanwhile: the last covered batch is fixed first,
    and batches written later stay for the reader.  Nothing is deleted; the
    delta partitions can be expired by whoever owns the folder.  Returns the
    last covered micro-batch id (-1 when none was written yet).
    """
    deltas = _interaction_deltas(spark, out_dir)
    start = _snapshot_covered(spark, previous) if previous else -1
    newest = deltas.where(F.col(BATCH_COL) > start).agg(F.max(BATCH_COL).alias(BATCH_COL)).first()[BATCH_COL]
    covered = start if newest is None else int(newest)
    window = deltas.where((F.col(BATCH_COL) > start) & (F.col(BATCH_COL) <= covered)).drop(BATCH_COL)
    rows = window if previous is None else spark.read.parquet(f"{previous}/rows").unionByName(window)
    _merge_interaction_rows(rows).write.mode("errorifexists").parquet(f"{dest}/rows")
    spark.createDataFrame([(covered,)], f"{BATCH_COL} long").write.mode("errorifexists").parquet(f"{dest}/covered")
    return covered


# -- trending counts -----------------------------------------------------------------------

def start_trending_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                          glob: str | None = None, max_files: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Daily event counts per title from new events, one delta partition per micro-batch."""
    _prefer_rocksdb(spark)
    state = first_deliveries(read_stream(spark, source, "watch_events", glob, max_files), ["anime_id", "ts"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = _new_events(batch).where(F.col("anime_id").isNotNull())
        counts = (fresh.groupBy(F.to_date("ts").alias("event_day"), "anime_id")
                  .agg(F.count(F.lit(1)).alias("n_events")))
        write_batch(counts, f"{out_dir}/deltas", batch_id)

    return _start(state, handle, checkpoint, "update", available_now)


def read_trending(spark: SparkSession, out_dir: str) -> DataFrame:
    from pyspark.sql import types as T
    deltas = read_batches(spark, f"{out_dir}/deltas",
                          T._parse_datatype_string("event_day date, anime_id long, n_events long"))
    return deltas.groupBy("event_day", "anime_id").agg(F.sum("n_events").alias("n_events"))


# -- log ingest ----------------------------------------------------------------------------

def start_log_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                     glob: str | None = None, max_files: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Parse closed log-line files as they land; append records and quarantine per micro-batch."""
    lines = read_stream(spark, source, "log_lines", glob, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        records, quarantine = split_records(logs.parse_logs(batch))
        write_batch(records, f"{out_dir}/records", batch_id)
        write_batch(quarantine, f"{out_dir}/quarantine", batch_id)

    return _start(lines, handle, checkpoint, "append", available_now)


def start_text_log_stream(spark: SparkSession, folder: str, out_dir: str, checkpoint: str, glob: str = "*.log",
                          max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """As :func:`start_log_stream`, over closed plain-text log files under ``folder``.

    A file arrives whole in one micro-batch, so its lines are numbered there.
    """
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        records, quarantine = split_records(logs.parse_logs(number_lines(batch)))
        write_batch(records, f"{out_dir}/records", batch_id)
        write_batch(quarantine, f"{out_dir}/quarantine", batch_id)

    return _start(log_file_lines(reader, folder, glob), handle, checkpoint, "append", available_now)


def read_log_records(spark: SparkSession, out_dir: str, which: str = "records") -> DataFrame:
    from pyspark.sql import types as T
    schema = ("file_path string, line_no long, ts timestamp_ntz, level string, message string"
              if which == "records" else "file_path string, line_no long, raw string")
    return read_batches(spark, f"{out_dir}/{which}", T._parse_datatype_string(schema)).drop("batch_id")


# -- error rate alerts -----------------------------------------------------------------------

def start_error_rate_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                            minutes: int = 5, glob: str | None = None, max_files: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Error records per host and tumbling window; each micro-batch upserts the windows it changed."""
    _prefer_rocksdb(spark)
    parsed = logs.parse_logs(read_stream(spark, source, "log_lines", glob, max_files))
    errors = parsed.where(F.col("level").isin(*logs.ERROR_LEVELS))
    counts = (errors.groupBy(logs.host_of(F.col("file_path")).alias("host"),
                             F.window("ts", f"{minutes} minutes").alias("w"))
              .agg(F.count(F.lit(1)).alias("n")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        updated = batch.select("host", F.col("w.start").alias("window_start"),
                               F.col("w.end").alias("window_end"), "n")
        write_batch(updated, f"{out_dir}/windows", batch_id)

    return _start(counts, handle, checkpoint, "update", available_now)


def read_error_rates(spark: SparkSession, out_dir: str) -> DataFrame:
    from pyspark.sql import types as T
    batches = read_batches(spark, f"{out_dir}/windows", T._parse_datatype_string(
        "host string, window_start timestamp_ntz, window_end timestamp_ntz, n long"))
    return latest_versions(batches, ["host", "window_start"]).select("host", "window_start", "window_end", "n")


# -- watch lists ---------------------------------------------------------------------------

def start_watchlist_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                           glob: str | None = None, max_files: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch of list changes into the list state log (latest change per pair)."""
    changes = read_stream(spark, source, "list_changes", glob, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(lists.latest_list_states(lists.list_states(batch)), f"{out_dir}/states", batch_id)

    return _start(changes, handle, checkpoint, "append", available_now)


def read_watchlist(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current lists: the deciding change per pair across all batches, deletes removed."""
    from pyspark.sql import types as T
    states = read_batches(spark, f"{out_dir}/states", T._parse_datatype_string(
        "user_id long, anime_id long, change_seq long, changed_at timestamp_ntz, deleted boolean, "
        "status string, episodes_seen int")).drop("batch_id")
    return lists.current_list(states)
