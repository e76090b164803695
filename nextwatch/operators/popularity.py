"""Popularity lists: overall, per genre, trending, approximate audience, cold start."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextwatch.functions.ranking import top_overall, top_per_group
from nextwatch.operators.interactions import as_timestamp


def title_audience(interactions: DataFrame) -> DataFrame:
    """Distinct viewers per title (interactions hold one row per viewer and title)."""
    return interactions.groupBy("anime_id").agg(F.count(F.lit(1)).alias("n_users"))


def popular_items(interactions: DataFrame, n: int = 100) -> DataFrame:
    """Top ``n`` titles by distinct audience, ties by anime_id: ``anime_id, n_users, rank``."""
    ranked = top_overall(title_audience(interactions),
                         [F.col("n_users").desc(), F.col("anime_id").asc()], n)
    return ranked.select("anime_id", "n_users", F.col("rank").cast("int"))


def popular_by_genre(interactions: DataFrame, features: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` titles by audience within each normalized genre."""
    tagged = (title_audience(interactions)
              .join(features.select("anime_id", F.explode("features").alias("genre")), "anime_id"))
    ranked = top_per_group(tagged, ["genre"], [F.col("n_users").desc(), F.col("anime_id").asc()], n)
    return ranked.select("genre", F.col("rank").cast("int"), "anime_id", "n_users")


def trending_titles(activity: DataFrame, current_start: str | dt.datetime, current_end: str | dt.datetime,
                    previous_start: str | dt.datetime, n: int = 100) -> DataFrame:
    """Titles ranked by distinct viewers in ``[current_start, current_end)``, with the previous window's."""
    cur_s, cur_e, prev_s = as_timestamp(current_start), as_timestamp(current_end), as_timestamp(previous_start)
    windowed = (activity.where((F.col("ts") >= prev_s) & (F.col("ts") < cur_e))
                .select("anime_id", "user_id", (F.col("ts") >= cur_s).alias("is_current"))
                .distinct())
    counts = (windowed.groupBy("anime_id")
              .agg(F.count_if("is_current").cast("long").alias("n_users"),
                   F.count_if(~F.col("is_current")).cast("long").alias("prev_users")))
    ranked = top_overall(counts.where(F.col("n_users") > 0),
                         [F.col("n_users").desc(), F.col("anime_id").asc()], n)
    return ranked.select(F.col("rank").cast("int"), "anime_id", "n_users", "prev_users")


def approx_title_audience(activity: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct viewers per title (mergeable partial sketches)."""
    return (activity.groupBy("anime_id")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("n_users_approx")))


def cold_start_viewers(viewers: DataFrame, interactions: DataFrame) -> DataFrame:
    """Registered viewers without any interaction."""
    active = interactions.select("user_id").distinct()
    return viewers.join(active, "user_id", "left_anti").select("user_id", "signup_ts", "plan")


def user_genre_profile(interactions: DataFrame, features: DataFrame) -> DataFrame:
    """Per viewer and genre: titles seen with that genre and their share of profiled titles."""
    profiled = (interactions.select("user_id", "anime_id")
                .join(features.where(F.col("n_features") > 0).select("anime_id", "features"), "anime_id"))
    per_user = profiled.groupBy("user_id").agg(F.count(F.lit(1)).alias("m"))
    per_genre = (profiled.select("user_id", F.explode("features").alias("genre"))
                 .groupBy("user_id", "genre").agg(F.count(F.lit(1)).alias("n_titles")))
    return (per_genre.join(per_user, "user_id")
            .select("user_id", "genre", "n_titles", (F.col("n_titles") / F.col("m")).alias("share")))


def completion_rate_by_title(deduped: DataFrame) -> DataFrame:
    """Per title: episodes started by a viewer, how many of them the viewer completed, and the share.

    An episode counts once per (viewer, episode) however many start or
    complete events it has; rows with a null viewer, title or episode are
    left out.  Both aggregations combine map-side, so a hot title is cheap.
    """
    per_episode = (deduped.where(F.col("user_id").isNotNull() & F.col("anime_id").isNotNull()
                                 & F.col("episode").isNotNull())
                   .groupBy("anime_id", "user_id", "episode")
                   .agg(F.max(F.col("action") == "start").alias("started"),
                        F.max(F.col("action") == "complete").alias("completed")))
    counts = (per_episode.groupBy("anime_id")
              .agg(F.count_if(F.col("started")).cast("long").alias("n_started"),
                   F.count_if(F.col("started") & F.col("completed")).cast("long").alias("n_completed")))
    return (counts.where(F.col("n_started") > 0)
            .withColumn("completion_rate", F.col("n_completed") / F.col("n_started")))
