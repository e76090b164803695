"""Viewer-title interactions: the one table every recommender stage reads.

``build_interactions`` aggregates on (user_id, anime_id) with partial
aggregation, so a heavy viewer or a hot title is combined map-side before the
shuffle.  Each viewer has at most one row per catalog title, so per-viewer
work downstream is bounded by the catalog size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextwatch.functions.ranking import top_per_group

INTERACTION_COLUMNS = ["user_id", "anime_id", "n_events", "strength", "first_ts", "last_ts"]


def build_interactions(activity: DataFrame) -> DataFrame:
    """One row per (user_id, anime_id) of deduplicated activity.

    ``n_events`` counts events, ``strength`` sums positive ``watched_sec``
    (null and negative count 0), ``first_ts``/``last_ts`` bound ``ts``.
    """
    positive = F.when(F.col("watched_sec") > 0, F.col("watched_sec")).otherwise(F.lit(0))
    return (activity.groupBy("user_id", "anime_id")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.sum(positive.cast("long")).alias("strength"),
                 F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts")))


def as_timestamp(value: str | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, the same in every session and machine time zone."""
    return F.lit(str(value)).cast("timestamp_ntz")


def activity_before(activity: DataFrame, cutoff: str | dt.datetime) -> DataFrame:
    """Activity with ``ts`` strictly before ``cutoff`` (training side of a time split)."""
    return activity.where(F.col("ts") < as_timestamp(cutoff))


def holdout_pairs(interactions: DataFrame, cutoff: str | dt.datetime,
                  until: str | dt.datetime | None = None) -> DataFrame:
    """Pairs first seen at or after ``cutoff`` (and before ``until`` if given)."""
    cond = F.col("first_ts") >= as_timestamp(cutoff)
    if until is not None:
        cond = cond & (F.col("first_ts") < as_timestamp(until))
    return interactions.where(cond).select("user_id", "anime_id", "first_ts")


def split_interactions(activity: DataFrame, cutoff: str | dt.datetime,
                       until: str | dt.datetime | None = None) -> DataFrame:
    """Training interactions and hold-out flags from one aggregation over activity.

    One row per (user_id, anime_id) seen at all, with the interaction columns
    computed over activity before ``cutoff`` only (``n_events`` 0 and null
    times when there is none) and ``is_test``: the pair was first seen at or
    after ``cutoff`` (and before ``until`` if given).  Train rows are those with
    ``n_events > 0``.  Reading activity once serves both sides of the split.
    """
    cut = as_timestamp(cutoff)
    before = F.col("ts") < cut
    positive = F.when(F.col("watched_sec") > 0, F.col("watched_sec")).otherwise(F.lit(0)).cast("long")
    test = F.min("ts") >= cut
    if until is not None:
        test = test & (F.min("ts") < as_timestamp(until))
    return (activity.groupBy("user_id", "anime_id")
            .agg(F.count_if(before).cast("long").alias("n_events"),
                 F.sum(F.when(before, positive).otherwise(F.lit(0).cast("long"))).alias("strength"),
                 F.min(F.when(before, F.col("ts"))).alias("first_ts"),
                 F.max(F.when(before, F.col("ts"))).alias("last_ts"),
                 F.min("ts").alias("first_seen"),
                 test.alias("is_test")))


def train_side(split: DataFrame) -> DataFrame:
    """Training interactions of :func:`split_interactions`."""
    return split.where(F.col("n_events") > 0).select(*INTERACTION_COLUMNS)


def holdout_side(split: DataFrame) -> DataFrame:
    """Hold-out pairs of :func:`split_interactions`: ``user_id, anime_id, first_ts``."""
    return split.where(F.col("is_test")).select("user_id", "anime_id", F.col("first_seen").alias("first_ts"))


def recent_history(interactions: DataFrame, n: int = 200) -> DataFrame:
    """Each viewer's ``n`` most recent titles by ``last_ts`` (ties by anime_id), with ``pos``."""
    ranked = top_per_group(interactions.select("user_id", "anime_id", "last_ts"), ["user_id"],
                           [F.col("last_ts").desc(), F.col("anime_id").asc()], n, rank_col="pos")
    return ranked.select("user_id", "anime_id", "last_ts", F.col("pos").cast("int"))


def merge_interactions(existing: DataFrame, new_activity: DataFrame, merged_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fold newly arrived activity into an interactions table.

    ``merged_ids`` holds the event ids already folded in.  Events among them
    add nothing, so merging the same rows twice changes nothing.  Returns the
    merged interactions and the updated set of merged event ids.
    """
    fresh = new_activity.join(merged_ids.select("event_id"), "event_id", "left_anti")
    merged = add_interactions(existing, build_interactions(fresh))
    ids = merged_ids.select("event_id").unionByName(fresh.select("event_id")).distinct()
    return merged, ids


def add_interactions(existing: DataFrame, more: DataFrame) -> DataFrame:
    """Interactions of both tables, whose events must differ, with one row per viewer and title."""
    both = existing.select(*INTERACTION_COLUMNS).unionByName(more.select(*INTERACTION_COLUMNS))
    return (both.groupBy("user_id", "anime_id")
            .agg(F.sum("n_events").alias("n_events"), F.sum("strength").alias("strength"),
                 F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")))
