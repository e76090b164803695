"""Service log records: parsing, severity filter and log health reports.

Lines look like ``<time> - <LEVEL> - <message>``.  Parsing is a few regular
expressions and a strict time parse, all JVM-side.  Reports that need the
line order of a file (continuation lines after an error) work on fixed-size
blocks of line numbers, so one very long file never lands in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextwatch.functions.ranking import top_overall
from nextwatch.functions.text import WHITE_SPACE, mask_digits, strip_ws
from nextwatch.functions.timeparse import parse_log_time, truncated

# Severity levels from lowest to highest.
LEVELS = ("TRACE", "DEBUG", "INFO", "SUCCESS", "WARNING", "ERROR", "CRITICAL")
ERROR_LEVELS = ("ERROR", "CRITICAL")
# Request log message: path with a numeric id, HTTP status, latency in milliseconds.
REQUEST_PATTERN = r"^request GET /recommend/[0-9]+ - ([0-9]{3}) - ([0-9]+(?:\.[0-9]+)?)ms\z"
FILE_NAME_PATTERN = r"log_(\d{4})-(\d{2})-(\d{2})_(\d{2})-(\d{2})-(\d{2})(?:_\d+)?\.log$"
PARSED_COLUMNS = ["file_path", "line_no", "ts", "level", "message", "raw"]


def parse_logs(lines: DataFrame, offset_separator: str = "") -> DataFrame:
    """``file_path, line_no, ts, level, message, raw`` for every line; nulls where it does not parse.

    The line is split once on its first two ``' - '`` separators; the time
    token (no white space) and the level (capital letters) are then checked
    on their own short strings, and the message is the untouched rest.
    ``offset_separator`` is what the log's time format writes inside the zone offset.
    """
    value = F.col("value")
    parts = F.split(value, " - ", 3)
    token, level, message = parts[0], parts[1], parts[2]
    shaped = (F.size(parts) == 3) & ~token.rlike(r"\s") & (token != "") & level.rlike(r"^[A-Z]+\z")
    ts = parse_log_time(token, offset_separator)
    ok = shaped & ts.isNotNull()
    return lines.select(
        "file_path", "line_no",
        F.when(ok, ts).alias("ts"),
        F.when(ok, level).alias("level"),
        F.when(ok, message).alias("message"),
        value.alias("raw"))


def filter_level(parsed: DataFrame, min_level: str = "INFO", levels: Sequence[str] = LEVELS) -> DataFrame:
    """Records at or above ``min_level`` in the severity order ``levels`` (case-sensitive)."""
    kept = list(levels)[list(levels).index(min_level):]
    return parsed.where(F.col("level").isin(*kept))


def level_counts_hourly(parsed: DataFrame) -> DataFrame:
    """Records per UTC hour and level as written."""
    return (parsed.where(F.col("ts").isNotNull())
            .groupBy(truncated("ts", "hour").alias("hour_start"), "level")
            .agg(F.count(F.lit(1)).alias("n")))


def parse_failures_by_file(parsed: DataFrame) -> DataFrame:
    """Per file: lines, unparsed lines, blank lines and the first unparsed line number."""
    unparsed = F.col("ts").isNull()
    return parsed.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(unparsed).cast("long").alias("n_unparsed"),
        F.count_if(F.col("raw").rlike(f"^{WHITE_SPACE}*$")).cast("long").alias("n_blank"),
        F.min(F.when(unparsed, F.col("line_no"))).alias("first_unparsed_line"))


def top_error_messages(parsed: DataFrame, n: int = 20) -> DataFrame:
    """Most frequent error message patterns (digit runs masked as '#')."""
    errors = parsed.where(F.col("level").isin(*ERROR_LEVELS))
    patterns = errors.select(strip_ws(mask_digits(F.col("message"))).alias("pattern"), "file_path")
    counted = patterns.groupBy("pattern").agg(F.count(F.lit(1)).alias("n"),
                                              F.count_distinct("file_path").alias("n_files"))
    ranked = top_overall(counted, [F.col("n").desc(), F.col("pattern").asc()], n)
    return ranked.select(F.col("rank").try_cast("int"), "pattern", "n", "n_files")


def record_anchor(parsed: DataFrame, block_lines: int = 4096) -> DataFrame:
    """Adds ``anchor``: the line number of the last parsed record at or before each line.

    The running maximum is taken within blocks of ``block_lines`` line numbers,
    and the value carried in from earlier blocks comes from a small per-block
    table, so no window ever spans a whole file.
    """
    rec = F.when(F.col("ts").isNotNull(), F.col("line_no"))
    blocked = parsed.withColumn("_blk", F.floor(F.col("line_no") / F.lit(block_lines))).withColumn("_rec", rec)
    running = Window.partitionBy("file_path", "_blk").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    blocked = blocked.withColumn("_in_block", F.max("_rec").over(running))
    earlier = Window.partitionBy("file_path").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = (blocked.groupBy("file_path", "_blk").agg(F.max("_rec").alias("_blk_max"))
             .withColumn("_carry", F.max("_blk_max").over(earlier))
             .select("file_path", "_blk", "_carry"))
    return (blocked.join(carry, ["file_path", "_blk"])
            .withColumn("anchor", F.coalesce(F.col("_in_block"), F.col("_carry")))
            .drop("_blk", "_rec", "_in_block", "_carry"))


def error_tracebacks(parsed: DataFrame, block_lines: int = 4096) -> DataFrame:
    """Each error record with the continuation lines that follow it up to the next record."""
    anchored = record_anchor(parsed, block_lines)
    continuation = (anchored.where(F.col("ts").isNull() & F.col("anchor").isNotNull())
                    .groupBy("file_path", F.col("anchor").alias("line_no"))
                    .agg(F.count(F.lit(1)).alias("n_continuation"),
                         F.array_sort(F.collect_list(F.struct("line_no", "raw"))).alias("_lines")))
    errors = parsed.where(F.col("level").isin(*ERROR_LEVELS)).select("file_path", "line_no", "ts", "message")
    joined = errors.join(continuation, ["file_path", "line_no"], "left")
    return joined.select(
        "file_path", "line_no", "ts", "message",
        F.coalesce(F.col("n_continuation"), F.lit(0)).alias("n_continuation"),
        F.when(F.col("_lines").isNotNull(),
               F.array_join(F.transform("_lines", lambda x: x["raw"]), "\n")).alias("traceback"))


def host_of(path: F.Column) -> F.Column:
    """The text of a log file path before its first '/'."""
    return F.substring_index(path, "/", 1)


def file_start_time(path: F.Column) -> F.Column:
    """Local start time encoded in a log file name ``log_YYYY-MM-DD_HH-MM-SS[_NNNN].log``."""
    def part(i: int) -> F.Column:
        return F.regexp_extract(path, FILE_NAME_PATTERN, i).try_cast("int")
    return F.when(path.rlike(FILE_NAME_PATTERN),
                  F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5),
                                           part(6).try_cast("decimal(16,6)")))


def log_file_summary(parsed: DataFrame) -> DataFrame:
    """One row per log file: host, start time from its name, counts and parsed time range."""
    per_file = parsed.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("ts").isNotNull()).cast("long").alias("n_records"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count_if(F.col("level").isin(*ERROR_LEVELS)).cast("long").alias("n_errors"))
    return per_file.select("file_path", host_of(F.col("file_path")).alias("host"),
                           file_start_time(F.col("file_path")).alias("started"),
                           "n_lines", "n_records", "first_ts", "last_ts", "n_errors")


def request_latency_quantiles(parsed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 request latency per HTTP status from request log messages."""
    requests = (parsed.where(F.col("message").rlike(REQUEST_PATTERN))
                .select(F.regexp_extract("message", REQUEST_PATTERN, 1).try_cast("int").alias("status"),
                        F.regexp_extract("message", REQUEST_PATTERN, 2).try_cast("double").alias("ms")))
    q = F.percentile_approx("ms", [0.5, 0.95, 0.99], accuracy)
    return (requests.groupBy("status").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("status", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99")))


def error_counts_by_window(parsed: DataFrame, minutes: int = 5) -> DataFrame:
    """Error records per host and tumbling window of log time (batch form of the alert stream)."""
    errors = parsed.where(F.col("level").isin(*ERROR_LEVELS))
    window = F.window("ts", f"{minutes} minutes")
    return (errors.groupBy(host_of(F.col("file_path")).alias("host"), window.alias("w"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select("host", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n"))
