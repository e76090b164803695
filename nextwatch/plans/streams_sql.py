"""Reference SQL for the streaming jobs' final tables (DuckDB)."""

from nextwatch.plans.logs_sql import _PARSED
from nextwatch.plans.recommend_sql import BUILD_INTERACTIONS_SQL
from nextwatch.plans.logs_sql import LOG_INGEST_JOB_SQL
from nextwatch.plans.quality_sql import WATCHLIST_MERGE_JOB_SQL

INTERACTIONS_STREAM_JOB_SQL = BUILD_INTERACTIONS_SQL

LOG_STREAM_JOB_SQL = LOG_INGEST_JOB_SQL

WATCHLIST_MERGE_STREAM_SQL = WATCHLIST_MERGE_JOB_SQL

TRENDING_TITLES_STREAM_SQL = """
WITH dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM watch_events)
  WHERE rn = 1)
SELECT CAST(ts AS DATE) AS event_day, anime_id, count(*) AS n_events
FROM dedup WHERE anime_id IS NOT NULL GROUP BY ALL"""

LOG_ERROR_RATE_STREAM_SQL = f"""WITH {_PARSED}
SELECT split_part(file_path, '/', 1) AS host, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, ts) + INTERVAL 5 MINUTE AS window_end, count(*) AS n
FROM parsed WHERE level IN ('ERROR', 'CRITICAL') GROUP BY ALL"""
