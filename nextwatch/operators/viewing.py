"""What viewers watch in order and over time.

Transitions and current titles follow the order in which a viewer started titles;
continue-watching rows follow their latest playback.  Both order rows within a
viewer only, where the catalog bounds their number.  Cohorts and drift reduce
events to counts per month before anything else, so hot titles and heavy viewers
combine map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextwatch.functions.ranking import top_per_group
from nextwatch.operators.lists import latest_per_key

# Seconds of watching that one rating point above or below the neutral score stands for: one episode.
SECONDS_PER_POINT = 24 * 60
NEUTRAL_SCORE = 5
PLAYBACK_ACTIONS = ("start", "progress", "complete")
FINISHED_STATUSES = ("completed", "dropped")


def rating_weighted_interactions(interactions: DataFrame, current_ratings: DataFrame) -> DataFrame:
    """Interactions joined with current ratings, whose points above 5 add to ``strength`` and below take away.

    Pairs that are only rated have ``n_events`` 0 and null times; a negative strength means disliked.
    """
    ratings = current_ratings.select("user_id", "anime_id", "score")
    liking = F.coalesce(SECONDS_PER_POINT * (F.col("score").cast("long") - NEUTRAL_SCORE), F.lit(0))
    none = F.lit(0).cast("long")
    return (interactions.join(ratings, ["user_id", "anime_id"], "full_outer")
            .select("user_id", "anime_id", F.coalesce("n_events", none).alias("n_events"), "score",
                    (F.coalesce("strength", none) + liking).alias("strength"), "first_ts", "last_ts"))


def next_title_transitions(interactions: DataFrame) -> DataFrame:
    """How many viewers started ``next_id`` right after ``anime_id``, and their share of all that went on from it."""
    order = Window.partitionBy("user_id").orderBy("first_ts", "anime_id")
    steps = interactions.select("anime_id", F.lead("anime_id").over(order).alias("next_id")).where(F.col("next_id").isNotNull())
    counts = steps.groupBy("anime_id", "next_id").agg(F.count(F.lit(1)).alias("n_users"))
    return counts.withColumn("share", F.col("n_users") / F.sum("n_users").over(Window.partitionBy("anime_id")))


def transition_candidates(interactions: DataFrame, transitions: DataFrame, viewers: DataFrame, k: int) -> DataFrame:
    """Unseen titles that follow the title each viewer started last, scored by ``n_users``.

    A viewer who has seen m titles finds the best ``k`` unseen ones among the first k + m
    followers, so no more than these are joined.
    """
    seen = interactions.join(viewers.select("user_id").distinct(), "user_id", "left_semi")
    current = seen.groupBy("user_id").agg(F.max(F.struct("first_ts", "anime_id"))["anime_id"].alias("anime_id"),
                                          F.count(F.lit(1)).alias("n_seen"))
    place = F.row_number().over(Window.partitionBy("anime_id").orderBy(F.desc("n_users"), "next_id"))
    followers = transitions.select("anime_id", "next_id", "n_users", place.alias("place"))
    offered = (current.join(followers, "anime_id").where(F.col("place") <= k + F.col("n_seen"))
               .select("user_id", F.col("next_id").alias("anime_id"), F.col("n_users").alias("score")))
    unseen = offered.join(seen.select("user_id", "anime_id"), ["user_id", "anime_id"], "left_anti")
    return top_per_group(unseen, ["user_id"], [F.desc("score"), F.col("anime_id")], k).drop("rank")


def continue_watching(deduped: DataFrame, titles: DataFrame, current_list: DataFrame) -> DataFrame:
    """The titles each viewer is in the middle of and the episode to play next, latest first.

    The latest playback of a pair decides.  Titles of unknown length stay; those watched to
    the end, or marked completed or dropped in the viewer's list, are left out.
    """
    played = deduped.where(F.col("user_id").isNotNull() & F.col("anime_id").isNotNull() & F.col("episode").isNotNull()
                           & F.col("action").isin(*PLAYBACK_ACTIONS))
    latest = latest_per_key(played.select("user_id", "anime_id", "ts", "event_id", "action", "episode"),
                            ["user_id", "anime_id"], ["ts", "event_id"])
    following = latest.select("user_id", "anime_id", F.col("ts").alias("last_ts"),
                              (F.col("episode").cast("long") + (F.col("action") == "complete").cast("int")).alias("next_episode"))
    lengths = titles.where(F.col("episodes") >= 1).select("anime_id", "episodes")
    finished = current_list.where(F.col("status").isin(*FINISHED_STATUSES)).select("user_id", "anime_id")
    open_titles = (following.join(lengths, "anime_id", "left")
                   .where(F.col("episodes").isNull() | (F.col("next_episode") <= F.col("episodes")))
                   .join(finished, ["user_id", "anime_id"], "left_anti"))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("last_ts"), "anime_id"))
    return open_titles.select("user_id", rank.cast("int").alias("rank"), "anime_id", "next_episode", "last_ts")


def month_of(ts: Column | str) -> Column:
    """First day of the month of a time, as a date."""
    return F.trunc(F.to_date(ts), "month")


def retention_cohorts(activity: DataFrame) -> DataFrame:
    """Per starting month and months since: viewers of the cohort that were active, and their share."""
    months = activity.groupBy("user_id").agg(F.collect_set(month_of("ts")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort").cast("int")
    counts = active.groupBy("cohort", since.alias("months_since")).agg(F.count(F.lit(1)).alias("n_active"))
    size = F.max("n_active").over(Window.partitionBy("cohort"))  # all of a cohort are active in its first month
    return counts.select(F.col("cohort").cast("timestamp_ntz").alias("cohort_month"), "months_since",
                         size.alias("cohort_size"), "n_active", (F.col("n_active") / size).alias("retention"))


def share_drift(counts: DataFrame, key: str, name: str) -> DataFrame:
    """``month`` and ``name``: half the sum of changes in each key's share of ``n`` since the month before.

    Months without a counted month before them are left out.
    """
    totals = counts.groupBy("month").agg(F.sum("n").alias("total"))
    shares = counts.join(totals, "month").select("month", key, (F.col("n") / F.col("total")).alias("share"))
    before = shares.select(F.add_months("month", 1).alias("month"), key, -F.col("share"))
    changes = shares.union(before).groupBy("month", key).agg(F.abs(F.sum("share")).alias("change"))
    comparable = totals.join(totals.select(F.add_months("month", 1).alias("month")), "month", "left_semi")
    return (changes.join(comparable, "month", "left_semi")
            .groupBy("month").agg(F.least(F.sum("change") / 2, F.lit(1.0)).alias(name)))


def monthly_title_events(activity: DataFrame) -> DataFrame:
    """Events per month and title: ``month, anime_id, n``."""
    return activity.groupBy(month_of("ts").alias("month"), "anime_id").agg(F.count(F.lit(1)).alias("n"))


def interaction_drift(counts: DataFrame, features: DataFrame) -> DataFrame:
    """Per month of :func:`monthly_title_events`: events, and how far titles and genres moved from the month before."""
    genres = (counts.join(features.select("anime_id", F.explode("features").alias("genre")), "anime_id")
              .groupBy("month", "genre").agg(F.sum("n").alias("n")))
    return (counts.groupBy("month").agg(F.sum("n").alias("n_events"))
            .join(share_drift(counts, "anime_id", "title_drift"), "month", "left")
            .join(share_drift(genres, "genre", "genre_drift"), "month", "left")
            .select(F.col("month").cast("timestamp_ntz").alias("month_start"), "n_events", "title_drift", "genre_drift"))
