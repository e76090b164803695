"""Order-aware and monthly viewing queries and jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextwatch.operators import catalog, events, lists, viewing
from nextwatch.operators.interactions import build_interactions
from nextwatch.operators.popularity import popular_items
from nextwatch.operators.scoring import recommend_next
from nextwatch.session import new_run_dir
from nextwatch.sources.tables import read_table


def _activity(spark: SparkSession, root: str) -> DataFrame:
    return events.watch_activity(read_table(spark, root, "watch_events"))


def _replace(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path``, replacing an earlier run's table, and read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def rating_weighted_interactions(spark: SparkSession, root: str) -> DataFrame:
    return viewing.rating_weighted_interactions(build_interactions(_activity(spark, root)),
                                                lists.current_ratings(read_table(spark, root, "ratings")))


def next_title_transitions(spark: SparkSession, root: str) -> DataFrame:
    return viewing.next_title_transitions(build_interactions(_activity(spark, root)))


def viewer_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return viewing.retention_cohorts(_activity(spark, root))


def interaction_drift_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly drift; the small table of monthly counts is written once, as several steps read it."""
    counts = _replace(viewing.monthly_title_events(_activity(spark, root)), f"{new_run_dir(spark, 'drift')}/monthly_events")
    return viewing.interaction_drift(counts, catalog.title_features(read_table(spark, root, "titles")))


def continue_watching_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write each viewer's continue-watching list to ``<out_dir>/continue_watching``, replacing the last run's."""
    out_dir = out_dir or new_run_dir(spark, "continue-watching")
    cols = read_table(spark, root, "watch_events").select("event_id", "user_id", "anime_id", "episode", "action", "ts", "received_at")
    current = lists.current_list(lists.list_states(read_table(spark, root, "list_changes")))
    found = viewing.continue_watching(events.dedupe_watch_events(cols), read_table(spark, root, "titles"), current)
    return _replace(found, f"{out_dir}/continue_watching")


def sequence_lists(seen: DataFrame, viewers: DataFrame, out_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` next titles of ``viewers`` by what others started after the same title, then popular ones.

    Writes ``transitions``, ``popular_titles`` and ``candidates`` under ``out_dir``.
    """
    transitions = _replace(viewing.next_title_transitions(seen), f"{out_dir}/transitions")
    popular = _replace(popular_items(seen), f"{out_dir}/popular_titles")
    scored = _replace(viewing.transition_candidates(seen, transitions, viewers, k), f"{out_dir}/candidates")
    return recommend_next(viewers, scored, seen, popular, k)


def sequence_recommendations_job(spark: SparkSession, root: str, out_dir: str | None = None, k: int = 10) -> DataFrame:
    """Each viewer's ``k`` next titles by what others started after the same title, filled up with popular ones.

    Writes ``interactions``, ``transitions``, ``popular_titles``, ``candidates`` and
    ``recommendations`` under ``out_dir``, replacing an earlier run's tables.
    """
    out_dir = out_dir or new_run_dir(spark, "sequence")
    seen = _replace(build_interactions(_activity(spark, root)), f"{out_dir}/interactions")
    viewers = read_table(spark, root, "viewers").select("user_id")
    return _replace(sequence_lists(seen, viewers, out_dir, k), f"{out_dir}/recommendations")
