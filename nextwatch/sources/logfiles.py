"""Plain-text log files read as line records ``file_path, line_no, value``.

Spark reads text files in splits, in parallel, and knows each row's file and
split start but not its line number.  Line numbers are restored without
reading any file in one task: rows keep their order inside a split, so the
position within a split comes from a row id, and the lines of earlier splits
of the same file come from a small per-split count table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader


def log_file_lines(reader: DataFrameReader | DataStreamReader, folder: str, glob: str = "*.log") -> DataFrame:
    """Raw lines of the log files under ``folder`` (recursively) with their file and split, batch or stream.

    ``file_path`` is the path relative to ``folder``, e.g. ``host/logs/log_...log``.  Only a
    newline ends a line.
    """
    prefix = F.regexp_replace(F.col("_metadata.file_path"), r"^.*?" + _escape(folder.rstrip("/")) + "/", "")
    options = {"recursiveFileLookup": "true", "pathGlobFilter": glob, "lineSep": "\n"}
    return (reader.options(**options).text(folder)
            .select(prefix.alias("file_path"), F.col("_metadata.file_block_start").alias("_split"), "value"))


def number_lines(lines: DataFrame) -> DataFrame:
    """``file_path, line_no, value`` of whole files from :func:`log_file_lines`, numbered from 1."""
    in_split = Window.partitionBy("file_path", "_split").orderBy("_row")
    numbered = (lines.withColumn("_row", F.monotonically_increasing_id())
                .withColumn("_pos", F.row_number().over(in_split)))
    earlier = Window.partitionBy("file_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (lines.groupBy("file_path", "_split").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
               .select("file_path", "_split", "_before"))
    return (numbered.join(offsets, ["file_path", "_split"])
            .select("file_path", (F.col("_before") + F.col("_pos")).cast("long").alias("line_no"), "value"))


def read_log_files(spark: SparkSession, folder: str, glob: str = "*.log") -> DataFrame:
    """Every line of the log files under ``folder`` with its 1-based line number."""
    return number_lines(log_file_lines(spark.read, folder, glob))


def _escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)
