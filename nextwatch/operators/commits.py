"""Commit test gate: which changed source files come without a matching test.

A source file is covered when its stem is a case-sensitive substring of the
stem of a test changed in the same commit.  Rather than pairing every source
with every test of a commit (quadratic in a huge commit), each test stem is
expanded to its substrings of the lengths that source stems of that commit have,
and the sources are matched by an equi anti join on (change_id, stem).  The work
grows with the length of the names, not with the size of a commit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextwatch.functions.ranking import top_overall
from nextwatch.functions.text import file_stem, strip_ws
from nextwatch.functions.timeparse import truncated

# Folders whose Python files are project sources, and source files outside them.
DEFAULT_SOURCE_PREFIXES = ("src/", "api/", "pipeline/", "utils/")
DEFAULT_EXTRA_SOURCES = ("application.py",)
# Git statuses that leave a file in the commit: added, copied, modified, renamed.
KEPT_STATUSES = ("A", "C", "M", "R")
VERDICTS = ("no_changes", "no_sources", "rejected", "passed")


def classify_changes(commit_files: DataFrame, prefixes: Sequence[str] = DEFAULT_SOURCE_PREFIXES,
                     extra_files: Sequence[str] = DEFAULT_EXTRA_SOURCES) -> DataFrame:
    """Label each distinct (change_id, path) ``test``, ``source`` or ``other`` and add its stem."""
    kept = (commit_files.where(F.col("status").isin(*KEPT_STATUSES))
            .select("change_id", strip_ws("path").alias("path"))
            .where(F.col("path").isNotNull() & (F.col("path") != ""))
            .distinct())
    path = F.col("path")
    is_py = path.endswith(".py")
    in_source_folder = F.lit(False)
    for prefix in prefixes:
        in_source_folder = in_source_folder | path.startswith(prefix)
    if extra_files:
        in_source_folder = in_source_folder | path.isin(*extra_files)
    kind = (F.when(path.startswith("tests/") & is_py, F.lit("test"))
            .when(is_py & ~path.endswith("__init__.py") & in_source_folder, F.lit("source"))
            .otherwise(F.lit("other")))
    return kept.select("change_id", "path", kind.alias("kind"), file_stem(path).alias("stem"))


def _substrings(text: F.Column, sizes: F.Column) -> F.Column:
    """All substrings of ``text`` whose length is one of ``sizes``."""
    fitting = F.filter(sizes, lambda size: size <= F.length(text))
    return F.flatten(F.transform(fitting, lambda size: F.transform(
        F.sequence(F.lit(1), F.length(text) - size + 1), lambda i: F.substring(text, i, size))))


def untested_sources(classified: DataFrame) -> DataFrame:
    """Source rows whose stem is not contained in the stem of any test of the same commit."""
    sources = classified.where(F.col("kind") == "source").select("change_id", "path", "stem")
    sizes = sources.groupBy("change_id").agg(F.collect_set(F.length("stem")).alias("sizes"))
    pieces = (classified.where(F.col("kind") == "test").select("change_id", "stem")
              .join(sizes, "change_id")
              .select("change_id", F.explode(_substrings(F.col("stem"), F.col("sizes"))).alias("stem"))
              .distinct())
    return sources.join(pieces, ["change_id", "stem"], "left_anti").select("change_id", "path", "stem")


def change_verdicts(commit_files: DataFrame, classified: DataFrame, untested: DataFrame) -> DataFrame:
    """One verdict per change_id of the unfiltered history, with source and untested counts."""
    ids = commit_files.select("change_id").distinct()
    counts = classified.groupBy("change_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("kind") == "source").cast("long").alias("n_sources"))
    missing = untested.groupBy("change_id").agg(F.count(F.lit(1)).alias("n_untested"))
    joined = ids.join(counts, "change_id", "left").join(missing, "change_id", "left")
    n_sources = F.coalesce(F.col("n_sources"), F.lit(0)).cast("long")
    n_untested = F.coalesce(F.col("n_untested"), F.lit(0)).cast("long")
    verdict = (F.when(F.col("n_rows").isNull(), F.lit("no_changes"))
               .when(n_sources == 0, F.lit("no_sources"))
               .when(n_untested > 0, F.lit("rejected"))
               .otherwise(F.lit("passed")))
    return joined.select("change_id", verdict.alias("verdict"), n_sources.alias("n_sources"),
                         n_untested.alias("n_untested"))


def check_commits(commit_files: DataFrame, prefixes: Sequence[str] = DEFAULT_SOURCE_PREFIXES,
                  extra_files: Sequence[str] = DEFAULT_EXTRA_SOURCES) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Classified files, untested sources and verdicts for a commit history."""
    classified = classify_changes(commit_files, prefixes, extra_files)
    untested = untested_sources(classified)
    return classified, untested, change_verdicts(commit_files, classified, untested)


def source_folder(path: F.Column) -> F.Column:
    """Top-level folder of a source path including its '/', or the path itself for a root file."""
    return F.when(F.instr(path, "/") > 0, F.concat(F.substring_index(path, "/", 1), F.lit("/"))).otherwise(path)


def untested_rate_by_folder(classified: DataFrame, untested: DataFrame) -> DataFrame:
    """Per top-level source folder: source rows, untested ones and their share."""
    flagged = (classified.where(F.col("kind") == "source").select("change_id", "path")
               .join(untested.select("change_id", "path", F.lit(True).alias("untested")),
                     ["change_id", "path"], "left"))
    per_folder = flagged.groupBy(source_folder(F.col("path")).alias("folder")).agg(
        F.count(F.lit(1)).alias("n_sources"),
        F.count_if(F.col("untested").isNotNull()).cast("long").alias("n_untested"))
    return per_folder.withColumn("untested_rate", F.col("n_untested") / F.col("n_sources"))


def rejection_rate_by_month(verdicts: DataFrame, commit_files: DataFrame) -> DataFrame:
    """Per month of commit time: commits and how many got each verdict."""
    months = commit_files.groupBy("change_id").agg(
        truncated(F.min("committed_at"), "month").alias("month_start"))
    joined = verdicts.join(months, "change_id")
    counts = [F.count_if(F.col("verdict") == v).cast("long").alias(f"n_{v}") for v in VERDICTS]
    return (joined.groupBy("month_start").agg(F.count(F.lit(1)).alias("n_changes"), *counts)
            .select("month_start", "n_changes", "n_no_changes", "n_no_sources", "n_passed", "n_rejected"))


def most_untested_stems(untested: DataFrame, n: int = 20) -> DataFrame:
    """Stems most often changed without a matching test, ranked by commits then stem."""
    per_stem = untested.groupBy("stem").agg(F.count_distinct("change_id").alias("n_changes"),
                                            F.count_distinct("path").alias("n_paths"))
    ranked = top_overall(per_stem, [F.col("n_changes").desc(), F.col("stem").asc()], n)
    return ranked.select(F.col("rank").cast("int"), "stem", "n_changes", "n_paths")
