"""Data-quality reports that need more than one input table or an approximation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_watch_time_quantiles(deduped: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per title: events with positive watch time, and approximate p50 and p90 of ``watched_sec``.

    ``percentile_approx`` keeps a mergeable sketch per title, so a hot title is
    combined map-side; its rank error is at most n / ``accuracy``.
    """
    rows = deduped.where(F.col("anime_id").isNotNull() & (F.col("watched_sec") > 0))
    q = F.percentile_approx("watched_sec", [0.5, 0.9], accuracy)
    return (rows.groupBy("anime_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("anime_id", "n", F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p90")))
