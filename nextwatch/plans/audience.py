"""Jobs about groups of viewers: taste segments, audiences of new titles, erased accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextwatch.functions.ranking import top_per_group
from nextwatch.functions.sizing import broadcast_if_small
from nextwatch.operators import events as ev
from nextwatch.operators import segments
from nextwatch.operators.catalog import title_features
from nextwatch.operators.interactions import build_interactions
from nextwatch.operators.neighbors import content_neighbors
from nextwatch.operators.popularity import user_genre_profile
from nextwatch.session import new_run_dir, table_path
from nextwatch.sources.tables import read_table

# Tables whose rows name viewers.
VIEWER_TABLES = ("viewers", "watch_events", "ratings", "list_changes")


def _replace(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _interactions(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    return _replace(build_interactions(ev.watch_activity(read_table(spark, root, "watch_events"))), f"{out_dir}/interactions")


def viewer_taste_segments(spark: SparkSession, root: str, out_dir: str | None = None, k: int = 8) -> DataFrame:
    """Each profiled viewer's taste segment, from 0 to ``k`` - 1, by genre mix.

    Writes ``profiles``, ``segments`` and ``segment_profiles`` (size and mean genre mix of each segment)
    under ``out_dir``.  Viewers with equal profiles share a segment, and reruns agree.
    """
    out_dir = out_dir or new_run_dir(spark, "segments")
    features = title_features(read_table(spark, root, "titles"))
    profile = _replace(user_genre_profile(_interactions(spark, root, out_dir), features), f"{out_dir}/profiles")
    genres = sorted(row.genre for row in profile.select("genre").distinct().collect())  # bounded by the catalog
    vectors = _replace(segments.profile_vectors(profile, genres), f"{out_dir}/vectors")
    points = _replace(vectors.groupBy("vector").agg(F.count(F.lit(1)).alias("n")), f"{out_dir}/distinct_profiles")
    means = segments.fit_segments(points, k)
    found = _replace(vectors.select("user_id", segments.segment_of("vector", means).alias("segment")), f"{out_dir}/segments")
    _replace(segments.segment_profiles(found, profile), f"{out_dir}/segment_profiles")
    return found


def new_title_audience_job(spark: SparkSession, root: str, out_dir: str | None = None, start_year: int = 2024,
                           n: int = 100) -> DataFrame:
    """For each title of ``start_year``, the ``n`` registered viewers most likely to want it.

    A viewer who has not seen the title scores the similarity of those of its content neighbors
    that they have seen.  Writes ``audience`` under ``out_dir``, replacing an earlier run's.  The neighbors of
    new titles are few and meet the interactions where these lie, so a popular neighbor is no hot key.
    """
    out_dir = out_dir or new_run_dir(spark, "new-title-audience")
    titles = read_table(spark, root, "titles")
    new = titles.where(F.col("start_year") == start_year).select("anime_id").distinct()
    near = _replace(content_neighbors(title_features(titles)).join(new, "anime_id", "left_semi"), f"{out_dir}/neighbors")
    seen = _interactions(spark, root, out_dir).select("user_id", "anime_id")
    registered = read_table(spark, root, "viewers").select("user_id").distinct()
    wanted = near.select(F.col("anime_id").alias("new_id"), F.col("neighbor_id").alias("anime_id"), "sim")
    scores = seen.join(broadcast_if_small(wanted), "anime_id").select("new_id", "user_id", "sim")
    # A viewer who has seen the title itself is marked in the same sum.
    known = seen.join(broadcast_if_small(new), "anime_id").select(F.col("anime_id").alias("new_id"), "user_id", F.lit(None).cast("long").alias("sim"))
    summed = (scores.unionByName(known).groupBy("new_id", "user_id")
              .agg(F.sum("sim").alias("score"), F.max(F.col("sim").isNull()).alias("seen")))
    offered = summed.where(~F.col("seen") & (F.col("score") > 0)).join(registered, "user_id", "left_semi")
    ranked = top_per_group(offered, ["new_id"], [F.desc("score"), F.col("user_id")], n)
    return _replace(ranked.select(F.col("new_id").alias("anime_id"), F.col("rank").cast("int").alias("rank"), "user_id", "score"),
                    f"{out_dir}/audience")


def viewer_erasure_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Copies of all tables that name viewers without the rows of deleted accounts, and how many were removed.

    A deleted account is a ``viewers`` row without a handle.  All other rows are kept with every column as
    it is, repeated rows and rows without a viewer included.  The copies are written as
    ``<out_dir>/<table>.parquet``, to be used as a table folder in turn; the source tables stay unchanged.
    """
    out_dir = out_dir or new_run_dir(spark, "erasure")
    deleted = _replace(read_table(spark, root, "viewers").where(F.col("handle").isNull() & F.col("user_id").isNotNull())
                       .select("user_id").distinct(), f"{out_dir}/deleted_accounts")
    report = []
    for name in VIEWER_TABLES:
        table = spark.read.parquet(table_path(root, name))
        table.join(broadcast_if_small(deleted), "user_id", "left_anti").select(table.columns).write.mode("overwrite").parquet(table_path(out_dir, name))
        before, kept = table.count(), spark.read.parquet(table_path(out_dir, name)).count()
        report.append((name, before, before - kept, kept))
    return spark.createDataFrame(report, "table_name string, n_rows long, n_erased long, n_kept long")
