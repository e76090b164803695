"""Streaming jobs equal their batch counterparts and survive stop and restart."""

from __future__ import annotations

import glob
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from nextwatch.operators import events, interactions, lists, logs
from nextwatch.plans import lists as list_plans
from nextwatch.plans import logs as log_plans
from nextwatch.plans import streams
from nextwatch.streaming import jobs


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_interactions_stream_equals_batch(spark, odd_root, tmp_path):
    got = streams.interactions_stream_job(spark, odd_root, out_dir=str(tmp_path / "s"))
    raw = spark.read.parquet(f"{odd_root}/watch_events.parquet")
    _same(got, interactions.build_interactions(events.watch_activity(raw)))


def test_trending_stream_equals_batch(spark, odd_root, tmp_path):
    got = streams.trending_titles_stream(spark, odd_root, out_dir=str(tmp_path / "s"))
    dedup = events.dedupe_watch_events(spark.read.parquet(f"{odd_root}/watch_events.parquet"))
    expected = (dedup.where(F.col("anime_id").isNotNull())
                .groupBy(F.to_date("ts").alias("event_day"), "anime_id").agg(F.count("*").alias("n_events")))
    _same(got, expected)


def test_log_stream_equals_ingest(spark, odd_root, tmp_path):
    got = streams.log_stream_job(spark, odd_root, out_dir=str(tmp_path / "s"))
    expected = log_plans.log_ingest_job(spark, odd_root, out_dir=str(tmp_path / "b"))
    _same(got, expected)
    quarantine = jobs.read_log_records(spark, str(tmp_path / "s"), "quarantine")
    _same(quarantine, spark.read.parquet(str(tmp_path / "b" / "quarantine")))


def test_error_rate_stream_equals_batch(spark, odd_root, tmp_path):
    got = streams.log_error_rate_stream(spark, odd_root, out_dir=str(tmp_path / "s"))
    parsed = logs.parse_logs(spark.read.parquet(f"{odd_root}/log_lines.parquet"))
    _same(got, logs.error_counts_by_window(parsed))


def test_watchlist_stream_equals_batch(spark, odd_root, tmp_path):
    got = streams.watchlist_merge_stream(spark, odd_root, out_dir=str(tmp_path / "s"))
    _same(got, list_plans.watchlist_merge_job(spark, odd_root, out_dir=str(tmp_path / "b")))


def _split_in_arrival_order(df, order_col, parts, folder):
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/part{i:02d}.parquet"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_restart_resumes_without_loss_or_repeats(spark, odd_root, tmp_path):
    raw = spark.read.parquet(f"{odd_root}/watch_events.parquet")
    staged = tmp_path / "staged"
    parts = _split_in_arrival_order(raw, "received_at", 4, str(staged))
    landing = tmp_path / "landing"
    landing.mkdir()
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def land(path):
        # Copy one staged Parquet folder's data files into the watched folder.
        for i, f in enumerate(sorted(glob.glob(f"{path}/*.parquet"))):
            shutil.copy(f, landing / f"{path.split('/')[-1]}-{i}.parquet")

    land(parts[0])
    land(parts[1])
    jobs.start_interactions_stream(spark, str(landing), out, ck, max_files=1).awaitTermination()
    first = jobs.read_interactions(spark, out).count()
    land(parts[2])
    land(parts[3])
    jobs.start_interactions_stream(spark, str(landing), out, ck, max_files=1).awaitTermination()
    jobs.start_interactions_stream(spark, str(landing), out, ck, max_files=1).awaitTermination()
    got = jobs.read_interactions(spark, out)
    assert first < got.count()
    _same(got, interactions.build_interactions(events.watch_activity(raw)))


def test_compacted_snapshot_reads_like_all_deltas(spark, odd_root, tmp_path):
    raw = spark.read.parquet(f"{odd_root}/watch_events.parquet")
    parts = _split_in_arrival_order(raw, "received_at", 3, str(tmp_path / "staged"))
    landing = tmp_path / "landing"
    landing.mkdir()
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def land(path):
        for i, f in enumerate(sorted(glob.glob(f"{path}/*.parquet"))):
            shutil.copy(f, landing / f"{path.split('/')[-1]}-{i}.parquet")

    assert jobs.compact_interactions(spark, out, str(tmp_path / "snap0")) == -1
    land(parts[0])
    jobs.start_interactions_stream(spark, str(landing), out, ck, max_files=1).awaitTermination()
    first = jobs.compact_interactions(spark, out, str(tmp_path / "snap1"))
    assert first >= 0
    land(parts[1])
    land(parts[2])
    jobs.start_interactions_stream(spark, str(landing), out, ck, max_files=1).awaitTermination()
    expected = interactions.build_interactions(events.watch_activity(raw))
    _same(jobs.read_interactions(spark, out, snapshot=str(tmp_path / "snap1")), expected)
    second = jobs.compact_interactions(spark, out, str(tmp_path / "snap2"), previous=str(tmp_path / "snap1"))
    assert second > first
    _same(spark.read.parquet(str(tmp_path / "snap2" / "rows")), expected)
    _same(jobs.read_interactions(spark, out, snapshot=str(tmp_path / "snap2")), expected)


def test_watchlist_order_independent(spark, odd_root, tmp_path):
    changes = spark.read.parquet(f"{odd_root}/list_changes.parquet")
    parts = _split_in_arrival_order(changes, F.col("change_seq").desc(), 3, str(tmp_path / "staged"))
    landing = tmp_path / "landing"
    landing.mkdir()
    for j, path in enumerate(parts):
        for i, f in enumerate(sorted(glob.glob(f"{path}/*.parquet"))):
            shutil.copy(f, landing / f"p{j}-{i}.parquet")
    out = str(tmp_path / "out")
    jobs.start_watchlist_stream(spark, str(landing), out, str(tmp_path / "ck"), max_files=1).awaitTermination()
    _same(jobs.read_watchlist(spark, out), lists.current_list(lists.list_states(changes)))


def test_streams_match_reference_sql(spark, odd_root, tmp_path):
    from nextwatch.plans import streams_sql
    from tests.oracle import assert_same
    assert_same(streams.trending_titles_stream(spark, odd_root, out_dir=str(tmp_path / "t")), odd_root,
                streams_sql.TRENDING_TITLES_STREAM_SQL)
    assert_same(streams.log_error_rate_stream(spark, odd_root, out_dir=str(tmp_path / "e")), odd_root,
                streams_sql.LOG_ERROR_RATE_STREAM_SQL)
    assert_same(streams.interactions_stream_job(spark, odd_root, out_dir=str(tmp_path / "i")), odd_root,
                streams_sql.INTERACTIONS_STREAM_JOB_SQL)
    assert_same(streams.log_stream_job(spark, odd_root, out_dir=str(tmp_path / "l")), odd_root,
                streams_sql.LOG_STREAM_JOB_SQL)
    assert_same(streams.watchlist_merge_stream(spark, odd_root, out_dir=str(tmp_path / "w")), odd_root,
                streams_sql.WATCHLIST_MERGE_STREAM_SQL)


def test_streams_read_tables_stored_as_folders(spark, tiny_root, tmp_path):
    tables = {"watch_events": ["interactions_stream_job", "trending_titles_stream"], "list_changes": ["watchlist_merge_stream"],
              "log_lines": ["log_stream_job", "log_error_rate_stream"]}
    for table, names in tables.items():
        spark.read.parquet(f"{tiny_root}/{table}.parquet").repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
        for name in names:
            from_file = getattr(streams, name)(spark, tiny_root, out_dir=str(tmp_path / f"{name}-file"))
            assert from_file.count() > 0
            _same(from_file, getattr(streams, name)(spark, str(tmp_path), out_dir=str(tmp_path / f"{name}-folder")))


def test_text_log_stream_equals_batch_reader_across_restarts(spark, tmp_path):
    # Made-up log files: parsable lines, a traceback line, a blank line, a carriage return, no last newline.
    record = "2024-03-05T12:00:0{}.000000+0000 - INFO - step {}"
    folder, out, ck = tmp_path / "logs", str(tmp_path / "out"), str(tmp_path / "ck")

    def land(host, lines, end="\n"):
        (folder / host).mkdir(parents=True)
        (folder / host / "log_2024-03-05_12-00-00.log").write_bytes(("\n".join(lines) + end).encode())

    land("a", [record.format(i, i) for i in range(9)] + ["  File x", "", record.format(9, "same")])
    land("b", [record.format(1, "same\r")] * 3, end="")
    jobs.start_text_log_stream(spark, str(folder), out, ck, max_files=1).awaitTermination()
    land("c", [record.format(2, "late"), "no record"])
    for _ in range(2):
        jobs.start_text_log_stream(spark, str(folder), out, ck, max_files=1).awaitTermination()
    expected = log_plans.log_ingest_job(spark, "", out_dir=str(tmp_path / "batch"), text_folder=str(folder))
    got = jobs.read_log_records(spark, out)
    assert got.count() == 14
    _same(got, expected)
    _same(jobs.read_log_records(spark, out, "quarantine"), spark.read.parquet(str(tmp_path / "batch" / "quarantine")))
    assert {(r.file_path[0], r.line_no) for r in got.collect()} == {
        *(("a", i) for i in [*range(1, 10), 12]), *(("b", i) for i in (1, 2, 3)), ("c", 1)}
