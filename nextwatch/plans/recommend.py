"""Recommender queries over a folder of tables, one function per result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from nextwatch.operators import catalog, events, interactions as inter, neighbors, popularity, scoring, sessions
from nextwatch.plans.hybrid import fit_content, fit_hybrid, hybrid_blend, hybrid_recommend
from nextwatch.session import new_run_dir
from nextwatch.sources.tables import read_table

# The last 28 days of the 2024 data and the 28 days before them.
TRENDING_CURRENT = ("2024-12-04 00:00:00", "2025-01-01 00:00:00")
TRENDING_PREVIOUS_START = "2024-11-06 00:00:00"


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "watch_events")


def _activity(spark: SparkSession, root: str) -> DataFrame:
    return events.watch_activity(_events(spark, root))


def _interactions(spark: SparkSession, root: str) -> DataFrame:
    return inter.build_interactions(_activity(spark, root))


def _features(spark: SparkSession, root: str) -> DataFrame:
    return catalog.title_features(read_table(spark, root, "titles"))


def dedupe_watch_events(spark: SparkSession, root: str) -> DataFrame:
    return events.dedupe_watch_events(_events(spark, root))


def build_interactions(spark: SparkSession, root: str) -> DataFrame:
    return _interactions(spark, root)


def popular_items(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return popularity.popular_items(_interactions(spark, root), n)


def recent_history(spark: SparkSession, root: str, n: int = 200) -> DataFrame:
    return inter.recent_history(_interactions(spark, root), n)


def _staged_interactions(spark: SparkSession, root: str, run: str) -> DataFrame:
    """Interactions written once to the folder of a run, for queries that read them more than once."""
    path = f"{run}/interactions"
    _interactions(spark, root).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def cooccurrence_neighbors(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    history = inter.recent_history(_staged_interactions(spark, root, new_run_dir(spark, "cooccurrence")))
    return neighbors.cooccurrence_neighbors(history, n)


def title_features(spark: SparkSession, root: str) -> DataFrame:
    return _features(spark, root)


def content_neighbors(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return neighbors.content_neighbors(_features(spark, root), n)


def content_neighbors_by_studio(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    titles = read_table(spark, root, "titles")
    return neighbors.content_neighbors_by_block(catalog.title_features(titles), titles, "studio", n)


def _fitted(spark: SparkSession, root: str, name: str):
    titles = read_table(spark, root, "titles")
    return fit_hybrid(_activity(spark, root), titles, work_dir=new_run_dir(spark, name))


def score_from_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "score-cooccurrence")
    seen = _staged_interactions(spark, root, run)
    neighbors.cooccurrence_neighbors(inter.recent_history(seen)).write.parquet(f"{run}/neighbors")
    return scoring.score_from_neighbors(seen, spark.read.parquet(f"{run}/neighbors"))


def score_from_content(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "score-content")
    content = fit_content(read_table(spark, root, "titles"), run)
    return scoring.score_from_neighbors(_staged_interactions(spark, root, run), content)


def blend_scores(spark: SparkSession, root: str) -> DataFrame:
    return hybrid_blend(_fitted(spark, root, "blend"))


def recommend_next(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    fitted = _fitted(spark, root, "recommend")
    return hybrid_recommend(fitted, read_table(spark, root, "viewers"), k)


def popular_by_genre(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return popularity.popular_by_genre(_interactions(spark, root), _features(spark, root), n)


def trending_titles(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return popularity.trending_titles(_activity(spark, root), TRENDING_CURRENT[0], TRENDING_CURRENT[1],
                                      TRENDING_PREVIOUS_START, n)


def user_genre_profile(spark: SparkSession, root: str) -> DataFrame:
    seen = _staged_interactions(spark, root, new_run_dir(spark, "genre-profile"))
    return popularity.user_genre_profile(seen, _features(spark, root))


def cold_start_viewers(spark: SparkSession, root: str) -> DataFrame:
    return popularity.cold_start_viewers(read_table(spark, root, "viewers"), _interactions(spark, root))


def approx_title_audience(spark: SparkSession, root: str) -> DataFrame:
    # Sketches over the activity itself: the (viewer, title) pairs of interactions
    # without building that table; the sketches merge map-side, so a hot title is cheap.
    return popularity.approx_title_audience(_activity(spark, root))


def minhash_content_neighbors(spark: SparkSession, root: str, threshold: int = 600_000) -> DataFrame:
    return neighbors.minhash_similar_pairs(_features(spark, root), threshold)


def completion_rate_by_title(spark: SparkSession, root: str) -> DataFrame:
    cols = _events(spark, root).select("event_id", "user_id", "anime_id", "episode", "action", "received_at")
    return popularity.completion_rate_by_title(events.dedupe_watch_events(cols))


def viewer_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    cols = _events(spark, root).select("event_id", "user_id", "anime_id", "watched_sec", "ts", "received_at")
    activity = events.dedupe_watch_events(cols).where(F.col("user_id").isNotNull() & F.col("anime_id").isNotNull())
    return sessions.viewer_sessions(activity, gap_minutes)
