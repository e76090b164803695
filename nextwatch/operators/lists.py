"""Current state tables from revision histories: ratings and watch lists.

Both are last-writer-wins registers per (user_id, anime_id): the latest
revision by time wins, ties going to the larger sequence id.  Merging new
revisions into a current table is the same rule over the union of the table
and the new rows; deletes are kept as tombstones in the merge input so a late
older revision can never bring a deleted pair back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextwatch.functions.text import strip_ws

VALID_SCORES = (1, 10)


def latest_per_key(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """The row with the greatest ``order_cols`` per key (as one map-side combinable aggregate)."""
    others = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*others), F.struct(*order_cols))
    return df.groupBy(*keys).agg(best.alias("_w")).select(*keys, "_w.*")


def rating_revisions(ratings: DataFrame) -> DataFrame:
    """Ratings rows that take part: a null score (removal) or a score in 1..10."""
    lo, hi = VALID_SCORES
    return ratings.where(F.col("score").isNull() | F.col("score").between(lo, hi))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """One current rating per (user_id, anime_id): latest valid revision, removals applied."""
    latest = latest_per_key(rating_revisions(ratings).select("user_id", "anime_id", "rating_id", "score", "rated_at"),
                     ["user_id", "anime_id"], ["rated_at", "rating_id"])
    return latest.where(F.col("score").isNotNull()).select("user_id", "anime_id", "score", "rated_at")


def title_rating_summary(current: DataFrame, high_score: int = 8) -> DataFrame:
    """Per title: current ratings, their mean and how many are at least ``high_score``."""
    return current.groupBy("anime_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("score").alias("mean_score"),
        F.count_if(F.col("score") >= high_score).cast("long").alias("n_high"))


LIST_STATE_COLUMNS = ["user_id", "anime_id", "change_seq", "changed_at", "deleted", "status", "episodes_seen"]


def list_states(changes: DataFrame) -> DataFrame:
    """Change records as register states: normalized status and a ``deleted`` flag."""
    status = F.lower(strip_ws("status"))
    return changes.select("user_id", "anime_id", "change_seq", "changed_at",
                          (F.col("op") == "delete").alias("deleted"), status.alias("status"),
                          "episodes_seen")


def latest_list_states(states: DataFrame) -> DataFrame:
    """Deciding state per pair: latest ``changed_at``, ties to the larger ``change_seq`` (tombstones kept)."""
    return latest_per_key(states.select(*LIST_STATE_COLUMNS), ["user_id", "anime_id"], ["changed_at", "change_seq"])


def current_list(states: DataFrame) -> DataFrame:
    """Each viewer's current watch list from register states: deleted pairs absent."""
    latest = latest_list_states(states)
    return latest.where(~F.col("deleted")).select(
        "user_id", "anime_id", "status", "episodes_seen", F.col("changed_at").alias("updated_at"))


def watchlist_status_summary(current: DataFrame) -> DataFrame:
    """Per title and status (null its own group): entries in current lists."""
    return current.groupBy("anime_id", "status").agg(F.count(F.lit(1)).alias("n"))
