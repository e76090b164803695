"""Viewing sessions: a viewer's events split wherever the gap between two events exceeds a limit.

A window over each viewer's whole history would put a heavy viewer in one
task.  Here the ordered work happens within (viewer, day) blocks; a small
table with one row per viewer and day carries the session state (last event
time, start of the session still open) across midnight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SESSION_COLUMNS = ["user_id", "session_start", "session_end", "n_events", "n_titles", "watched_sec"]


def viewer_sessions(activity: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per viewer session: start, end, events, distinct titles and positive watch seconds."""
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    ev = activity.select("user_id", "anime_id", "event_id", "ts", "watched_sec").withColumn("_day", F.to_date("ts"))
    in_block = Window.partitionBy("user_id", "_day").orderBy("ts", "event_id")
    ev = ev.withColumn("_prev", F.lag("ts").over(in_block))
    ev = ev.withColumn("_inner_start", F.col("_prev").isNotNull() & (F.col("ts") > F.col("_prev") + gap))
    blocks = ev.groupBy("user_id", "_day").agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last"),
        F.max(F.when(F.col("_inner_start"), F.col("ts"))).alias("_last_inner"))
    by_day = Window.partitionBy("user_id").orderBy("_day")
    blocks = (blocks.withColumn("_prev_last", F.lag("_last").over(by_day))
              .withColumn("_first_starts", F.col("_prev_last").isNull() | (F.col("_first") > F.col("_prev_last") + gap))
              .withColumn("_open_start", F.coalesce("_last_inner", F.when(F.col("_first_starts"), F.col("_first"))))
              .withColumn("_carried", F.last("_open_start", ignorenulls=True).over(
                  by_day.rowsBetween(Window.unboundedPreceding, -1)))
              .select("user_id", "_day", "_first_starts", "_carried"))
    ev = ev.join(blocks, ["user_id", "_day"])
    starts_here = F.col("_inner_start") | (F.col("_prev").isNull() & F.col("_first_starts"))
    running = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ev = ev.withColumn("session_start", F.coalesce(F.max(F.when(starts_here, F.col("ts"))).over(running),
                                                   F.col("_carried")))
    positive = F.when(F.col("watched_sec") > 0, F.col("watched_sec")).otherwise(F.lit(0)).cast("long")
    return (ev.groupBy("user_id", "session_start")
            .agg(F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("n_events"),
                 F.count_distinct("anime_id").alias("n_titles"), F.sum(positive).alias("watched_sec"))
            .select(*SESSION_COLUMNS))
