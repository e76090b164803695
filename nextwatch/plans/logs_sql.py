"""Reference SQL for the log queries (DuckDB, view ``log_lines``)."""

_WS = r"[ \t\n\r\f\x0B]"

# Strict parse: 'time - LEVEL - message'; time with six fraction digits and a +HHMM offset.
_PARSED = r"""
m AS (
  SELECT file_path, line_no, value,
         regexp_matches(value, '(?s)^(\S+) - ([A-Z]+) - (.*)$') AS ok,
         regexp_extract(value, '(?s)^(\S+) - ([A-Z]+) - (.*)$', 1) AS tok,
         regexp_extract(value, '(?s)^(\S+) - ([A-Z]+) - (.*)$', 2) AS lvl,
         regexp_extract(value, '(?s)^(\S+) - ([A-Z]+) - (.*)$', 3) AS msg
  FROM log_lines),
t AS (
  SELECT *, CASE WHEN ok AND regexp_matches(tok, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}[+-]\d{4}$')
                      AND CAST(substr(tok, 28, 2) AS INTEGER) <= 18 AND CAST(substr(tok, 30, 2) AS INTEGER) <= 59
                 THEN try_strptime(substr(tok, 1, 26), '%Y-%m-%dT%H:%M:%S.%f')
                      - (CASE WHEN substr(tok, 27, 1) = '-' THEN -1 ELSE 1 END)
                        * to_minutes(CAST(substr(tok, 28, 2) AS INTEGER) * 60 + CAST(substr(tok, 30, 2) AS INTEGER))
            END AS uts
  FROM m),
parsed AS (
  SELECT file_path, line_no, CAST(uts AS TIMESTAMP) AS ts,
         CASE WHEN uts IS NOT NULL THEN lvl END AS level,
         CASE WHEN uts IS NOT NULL THEN msg END AS message,
         value AS raw
  FROM t)"""

PARSE_LOGS_SQL = f"WITH {_PARSED} SELECT * FROM parsed"

FILTER_LEVEL_SQL = f"""WITH {_PARSED}
SELECT * FROM parsed WHERE level IN ('INFO', 'SUCCESS', 'WARNING', 'ERROR', 'CRITICAL')"""

LOG_LEVEL_COUNTS_HOURLY_SQL = f"""WITH {_PARSED}
SELECT date_trunc('hour', ts) AS hour_start, level, count(*) AS n FROM parsed WHERE ts IS NOT NULL GROUP BY ALL"""

LOG_PARSE_FAILURES_BY_FILE_SQL = f"""WITH {_PARSED}
SELECT file_path, count(*) AS n_lines, count(*) FILTER (WHERE ts IS NULL) AS n_unparsed,
       count(*) FILTER (WHERE regexp_matches(raw, '^{_WS}*$')) AS n_blank,
       min(line_no) FILTER (WHERE ts IS NULL) AS first_unparsed_line
FROM parsed GROUP BY file_path"""

TOP_ERROR_MESSAGES_SQL = f"""WITH {_PARSED},
pat AS (SELECT regexp_replace(regexp_replace(message, '[0-9]+', '#', 'g'), '^{_WS}+|{_WS}+$', '', 'g') AS pattern,
               file_path FROM parsed WHERE level IN ('ERROR', 'CRITICAL'))
SELECT CAST(r AS INTEGER) AS rank, pattern, n, n_files FROM (
  SELECT pattern, count(*) AS n, count(DISTINCT file_path) AS n_files,
         row_number() OVER (ORDER BY count(*) DESC, pattern) AS r
  FROM pat GROUP BY pattern)
WHERE r <= 20"""

LOG_ERROR_TRACEBACKS_SQL = f"""WITH {_PARSED},
anchored AS (
  SELECT *, max(CASE WHEN ts IS NOT NULL THEN line_no END)
              OVER (PARTITION BY file_path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS anchor
  FROM parsed),
cont AS (
  SELECT file_path, anchor AS line_no, count(*) AS n, string_agg(raw, chr(10) ORDER BY line_no) AS tb
  FROM anchored WHERE ts IS NULL AND anchor IS NOT NULL GROUP BY ALL)
SELECT e.file_path, e.line_no, e.ts, e.message, coalesce(c.n, 0) AS n_continuation, c.tb AS traceback
FROM parsed e LEFT JOIN cont c USING (file_path, line_no)
WHERE e.level IN ('ERROR', 'CRITICAL')"""

LOG_FILE_SUMMARY_SQL = rf"""WITH {_PARSED}
SELECT file_path, split_part(file_path, '/', 1) AS host,
       try_strptime(regexp_extract(file_path, 'log_(\d{{4}}-\d{{2}}-\d{{2}}_\d{{2}}-\d{{2}}-\d{{2}})(_\d+)?\.log$', 1),
                    '%Y-%m-%d_%H-%M-%S') AS started,
       count(*) AS n_lines, count(ts) AS n_records, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (WHERE level IN ('ERROR', 'CRITICAL')) AS n_errors
FROM parsed GROUP BY file_path"""

LOG_INGEST_JOB_SQL = f"""WITH {_PARSED}
SELECT file_path, line_no, ts, level, message FROM parsed WHERE ts IS NOT NULL"""

# The same parse with a colon inside the zone offset, as well as without.
LOG_REPARSE_JOB_SQL = f"""WITH {_PARSED.replace("[+-]\\d{4}$", "[+-]\\d{2}:?\\d{2}$").replace("substr(tok, 30, 2)", "right(tok, 2)")}
SELECT file_path, line_no, ts, level, message FROM parsed WHERE ts IS NOT NULL"""
