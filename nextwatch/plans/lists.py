"""Ratings and watch-list jobs: current tables from revision histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextwatch.operators import interactions as inter
from nextwatch.operators import events, lists
from nextwatch.session import new_run_dir
from nextwatch.sources.tables import read_table

# Arrival time that splits the event table into an existing part and new arrivals.
MERGE_SPLIT = "2024-12-01 00:00:00"


def ratings_upsert_job(spark: SparkSession, root: str, out_dir: str | None = None,
                       previous_state: str | None = None) -> DataFrame:
    """Fold rating revisions into the current ratings table.

    ``previous_state`` is the ``state`` folder of an earlier run (latest
    revision per pair, removals kept as tombstones).  Writes the new ``state``
    and the ``current`` table (removals applied) under ``out_dir``.
    """
    out_dir = out_dir or new_run_dir(spark, "ratings-upsert")
    revisions = lists.rating_revisions(read_table(spark, root, "ratings")).select(
        "user_id", "anime_id", "rating_id", "score", "rated_at")
    if previous_state:
        revisions = revisions.unionByName(spark.read.parquet(previous_state))
    state = lists.latest_per_key(revisions, ["user_id", "anime_id"], ["rated_at", "rating_id"])
    state.write.mode("overwrite").parquet(f"{out_dir}/state")
    state = spark.read.parquet(f"{out_dir}/state")
    current = state.where(F.col("score").isNotNull()).select("user_id", "anime_id", "score", "rated_at")
    current.write.mode("overwrite").parquet(f"{out_dir}/current")
    return spark.read.parquet(f"{out_dir}/current")


def title_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    return lists.title_rating_summary(lists.current_ratings(read_table(spark, root, "ratings")))


def watchlist_merge_job(spark: SparkSession, root: str, out_dir: str | None = None,
                        previous_state: str | None = None) -> DataFrame:
    """Apply watch-list change records: inserts, updates and deletes by latest change.

    ``previous_state`` is the ``state`` folder of an earlier run (deciding
    record per pair, tombstones kept).  Writes ``state`` and the ``current``
    list under ``out_dir``; rerunning on the same input gives the same table.
    """
    out_dir = out_dir or new_run_dir(spark, "watchlist-merge")
    states = lists.list_states(read_table(spark, root, "list_changes"))
    if previous_state:
        states = states.unionByName(spark.read.parquet(previous_state))
    latest = lists.latest_list_states(states)
    latest.write.mode("overwrite").parquet(f"{out_dir}/state")
    current = lists.current_list(spark.read.parquet(f"{out_dir}/state"))
    current.write.mode("overwrite").parquet(f"{out_dir}/current")
    return spark.read.parquet(f"{out_dir}/current")


def watchlist_status_summary(spark: SparkSession, root: str) -> DataFrame:
    current = lists.current_list(lists.list_states(read_table(spark, root, "list_changes")))
    return lists.watchlist_status_summary(current)


def interactions_incremental_merge(spark: SparkSession, root: str, out_dir: str | None = None,
                                   split_at: str = MERGE_SPLIT) -> DataFrame:
    """Build interactions from events received before ``split_at``, then merge the rest in.

    The merged event ids are kept next to the table, so merging the same new
    rows again adds nothing.  Returns the merged table, which equals a full
    rebuild over all events.
    """
    out_dir = out_dir or new_run_dir(spark, "interactions-merge")
    raw = read_table(spark, root, "watch_events")
    cut = inter.as_timestamp(split_at)
    old, new = raw.where(F.col("received_at") < cut), raw.where(F.col("received_at") >= cut)
    inter.build_interactions(events.watch_activity(old)).write.mode("overwrite").parquet(f"{out_dir}/base")
    old.select("event_id").distinct().write.mode("overwrite").parquet(f"{out_dir}/base_ids")
    return merge_new_events(spark, f"{out_dir}/base", f"{out_dir}/base_ids", new, f"{out_dir}/merged")


def merge_new_events(spark: SparkSession, table: str, merged_ids: str, new_events: DataFrame,
                     out_dir: str) -> DataFrame:
    """Merge ``new_events`` into the interactions at ``table``; write ``table`` and ``ids`` to ``out_dir``."""
    merged, ids = inter.merge_interactions(spark.read.parquet(table), events.watch_activity(new_events),
                                           spark.read.parquet(merged_ids))
    merged.write.mode("overwrite").parquet(f"{out_dir}/table")
    ids.write.mode("overwrite").parquet(f"{out_dir}/ids")
    return spark.read.parquet(f"{out_dir}/table")
