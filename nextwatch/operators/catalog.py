"""Catalog features and catalog data checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextwatch.functions.text import WHITE_SPACE, strip_ws


def feature_set(genres: Column) -> Column:
    """Distinct genre tags, stripped of white space and lower-cased, without empties, sorted."""
    cleaned = F.transform(F.coalesce(genres, F.array().cast("array<string>")),
                          lambda g: F.lower(strip_ws(g)))
    kept = F.filter(cleaned, lambda g: g.isNotNull() & (g != ""))
    return F.array_sort(F.array_distinct(kept))


def title_features(titles: DataFrame) -> DataFrame:
    """Per title its normalized genre feature set: ``anime_id, features, n_features``."""
    return (titles.select("anime_id", feature_set(F.col("genres")).alias("features"))
            .withColumn("n_features", F.size("features")))


def catalog_validation(titles: DataFrame) -> DataFrame:
    """One row per (anime_id, issue) for catalog problems that affect features or display."""
    genres = F.col("genres")
    norm = F.transform(genres, lambda g: F.lower(strip_ws(g)))
    padded = F.exists(genres, lambda g: g.isNull() | (g == "") | g.rlike(f"^{WHITE_SPACE}|{WHITE_SPACE}$"))
    repeated = F.size(F.array_distinct(norm)) < F.size(norm)
    checks = [
        ("null_genres", genres.isNull()),
        ("empty_genres", genres.isNotNull() & (F.size(feature_set(genres)) == 0)),
        ("dirty_genres", genres.isNotNull() & (padded | repeated)),
        ("untrimmed_title", F.col("title") != strip_ws("title")),
        ("null_kind", F.col("kind").isNull()),
        ("null_studio", F.col("studio").isNull()),
        ("zero_episodes", F.col("episodes") == 0),
    ]
    issues = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return (titles.select("anime_id", F.explode(F.filter(issues, lambda i: i.isNotNull())).alias("issue")))
