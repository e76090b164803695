"""Playback events: repeated deliveries, validation, lateness and dangling ids.

``dedupe_watch_events`` is a single aggregation on ``event_id``.  Event ids are
spread evenly, so this shuffle has no hot key even when one viewer or one title
holds a large share of the rows; the hot keys are handled downstream by
partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The playback actions a client may send, exactly as written.
WATCH_ACTIONS = ("start", "progress", "complete", "skip", "add_to_list")
# Longest plausible watch time of a single event: one day, in seconds.
MAX_WATCHED_SEC = 86_400
# Validation rules in the order they are checked; the first broken one is the reason.
RULES = ("null_user", "null_title", "bad_action", "bad_seconds", "future_ts")


def dedupe_watch_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: the delivery with the least ``received_at``.

    Works on any projection that keeps ``event_id`` and ``received_at``; callers
    that need few columns should project first so the shuffle stays narrow.
    """
    others = [c for c in events.columns if c not in ("event_id", "received_at")]
    aggs = [F.min_by(c, "received_at").alias(c) for c in others]
    first = events.groupBy("event_id").agg(F.min("received_at").alias("received_at"), *aggs)
    return first.select(*events.columns)


def watch_activity(events: DataFrame) -> DataFrame:
    """Deduplicated events with both ids present: the activity every model is built from."""
    needed = events.select("event_id", "user_id", "anime_id", "watched_sec", "ts", "received_at")
    return (dedupe_watch_events(needed)
            .where(F.col("user_id").isNotNull() & F.col("anime_id").isNotNull())
            .drop("received_at"))


def failed_rule(events: DataFrame) -> DataFrame:
    """Adds ``reason``: the first validation rule the row breaks, or null for a good row."""
    action_ok = F.col("action").isNotNull() & F.col("action").isin(*WATCH_ACTIONS)
    seconds_ok = F.col("watched_sec").isNotNull() & F.col("watched_sec").between(0, MAX_WATCHED_SEC)
    ahead = F.col("ts") > F.col("received_at") + F.expr("INTERVAL 1 HOUR")
    reason = (F.when(F.col("user_id").isNull(), F.lit("null_user"))
              .when(F.col("anime_id").isNull(), F.lit("null_title"))
              .when(~action_ok, F.lit("bad_action"))
              .when(~seconds_ok, F.lit("bad_seconds"))
              .when(ahead, F.lit("future_ts")))
    return events.withColumn("reason", reason)


def clean_events(deduped: DataFrame) -> DataFrame:
    """Good rows of deduplicated events with ``event_date``, the calendar date of ``ts``."""
    checked = failed_rule(deduped)
    return (checked.where(F.col("reason").isNull()).drop("reason")
            .withColumn("event_date", F.to_date("ts")))


def quarantine_bad_events(deduped: DataFrame) -> DataFrame:
    """Rows of deduplicated events that break a rule: ``event_id, reason, ts, received_at``."""
    checked = failed_rule(deduped)
    return checked.where(F.col("reason").isNotNull()).select("event_id", "reason", "ts", "received_at")


def late_arrival_report(deduped: DataFrame, late_after_sec: int = 3600) -> DataFrame:
    """Per event date: events, late arrivals, device clocks ahead, and the largest delay."""
    micros = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("received_at"))
    delay = (micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)
    with_delay = deduped.select(F.to_date("ts").alias("event_date"), delay.cast("long").alias("delay"))
    return (with_delay.groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count_if(F.col("delay") > late_after_sec).cast("long").alias("n_late"),
                 F.count_if(F.col("delay") < 0).cast("long").alias("n_ahead"),
                 F.max("delay").alias("max_delay_sec")))


def _orphans(table: DataFrame, column: str, reference: DataFrame, ref_column: str,
             table_name: str) -> DataFrame:
    # Pre-aggregate per id (map-side combine collapses hot ids) before the anti join.
    per_id = (table.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("n")))
    known = reference.select(F.col(ref_column).alias(column)).where(F.col(column).isNotNull())
    missing = per_id.join(known, column, "left_anti")
    return missing.agg(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                       F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
                       F.count(F.lit(1)).alias("n_ids"))


def orphan_references(tables: dict[str, DataFrame], viewers: DataFrame, titles: DataFrame) -> DataFrame:
    """Rows and distinct ids per (table, id column) that are missing from viewers or titles."""
    parts = []
    for name, df in tables.items():
        parts.append(_orphans(df, "user_id", viewers, "user_id", name))
        parts.append(_orphans(df, "anime_id", titles, "anime_id", name))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
