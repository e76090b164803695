"""Reference SQL for the ingest, data-quality, ratings and watch-list queries (DuckDB)."""

_WS = r"[ \t\n\r\f\x0B]"

_DEDUP = """
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM watch_events)
  WHERE rn = 1),
checked AS (
  SELECT *, CASE WHEN user_id IS NULL THEN 'null_user'
                 WHEN anime_id IS NULL THEN 'null_title'
                 WHEN action IS NULL OR action NOT IN ('start', 'progress', 'complete', 'skip', 'add_to_list')
                   THEN 'bad_action'
                 WHEN watched_sec IS NULL OR watched_sec < 0 OR watched_sec > 86400 THEN 'bad_seconds'
                 WHEN ts > received_at + INTERVAL 1 HOUR THEN 'future_ts' END AS reason
  FROM dedup)"""

QUARANTINE_BAD_EVENTS_SQL = f"""WITH {_DEDUP}
SELECT event_id, reason, ts, received_at FROM checked WHERE reason IS NOT NULL"""

WATCH_EVENT_INGEST_JOB_SQL = f"""WITH {_DEDUP}
SELECT * EXCLUDE (reason), CAST(ts AS DATE) AS event_date FROM checked WHERE reason IS NULL"""

LATE_ARRIVAL_REPORT_SQL = f"""WITH {_DEDUP},
d AS (SELECT CAST(ts AS DATE) AS event_date,
             CAST(floor(date_diff('microsecond', ts, received_at) / 1000000.0) AS BIGINT) AS delay FROM dedup)
SELECT event_date, count(*) AS n_events, count(*) FILTER (WHERE delay > 3600) AS n_late,
       count(*) FILTER (WHERE delay < 0) AS n_ahead, max(delay) AS max_delay_sec
FROM d GROUP BY event_date"""

ORPHAN_REFERENCES_SQL = """
WITH src AS (
  SELECT 'watch_events' AS table_name, user_id, anime_id FROM watch_events
  UNION ALL SELECT 'ratings', user_id, anime_id FROM ratings
  UNION ALL SELECT 'list_changes', user_id, anime_id FROM list_changes),
cols AS (SELECT * FROM (VALUES ('watch_events'), ('ratings'), ('list_changes')) t(table_name)
         CROSS JOIN (VALUES ('user_id'), ('anime_id')) c(column_name)),
orphans AS (
  SELECT table_name, 'user_id' AS column_name, user_id AS id FROM src
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM viewers WHERE user_id IS NOT NULL)
  UNION ALL
  SELECT table_name, 'anime_id', anime_id FROM src
  WHERE anime_id IS NOT NULL AND anime_id NOT IN (SELECT anime_id FROM titles WHERE anime_id IS NOT NULL))
SELECT c.table_name, c.column_name, count(o.id) AS n_rows, count(DISTINCT o.id) AS n_ids
FROM cols c LEFT JOIN orphans o USING (table_name, column_name) GROUP BY ALL"""

CATALOG_VALIDATION_SQL = rf"""
WITH f AS (
  SELECT *, list_filter(list_distinct(list_transform(coalesce(genres, []::VARCHAR[]),
              lambda g: lower(regexp_replace(g, '^{_WS}+|{_WS}+$', '', 'g')))), lambda g: g IS NOT NULL AND g <> '')
            AS feats FROM titles),
issues AS (
  SELECT anime_id, 'null_genres' AS issue FROM f WHERE genres IS NULL
  UNION ALL SELECT anime_id, 'empty_genres' FROM f WHERE genres IS NOT NULL AND len(feats) = 0
  UNION ALL SELECT anime_id, 'dirty_genres' FROM f WHERE genres IS NOT NULL AND (
      len(list_filter(genres, lambda g: g IS NULL OR g = '' OR regexp_matches(g, '^{_WS}|{_WS}$'))) > 0
      OR len(list_distinct(list_transform(genres, lambda g: lower(regexp_replace(g, '^{_WS}+|{_WS}+$', '', 'g')))))
         < len(list_filter(genres, lambda g: g IS NOT NULL)))
  UNION ALL SELECT anime_id, 'untrimmed_title' FROM f WHERE title <> regexp_replace(title, '^{_WS}+|{_WS}+$', '', 'g')
  UNION ALL SELECT anime_id, 'null_kind' FROM f WHERE kind IS NULL
  UNION ALL SELECT anime_id, 'null_studio' FROM f WHERE studio IS NULL
  UNION ALL SELECT anime_id, 'zero_episodes' FROM f WHERE episodes = 0)
SELECT * FROM issues"""

_CURRENT_RATINGS = """
cur AS (
  SELECT user_id, anime_id, score, rated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, anime_id ORDER BY rated_at DESC, rating_id DESC) AS rn
    FROM ratings WHERE score IS NULL OR score BETWEEN 1 AND 10)
  WHERE rn = 1 AND score IS NOT NULL)"""

RATINGS_UPSERT_JOB_SQL = f"WITH {_CURRENT_RATINGS} SELECT * FROM cur"

TITLE_RATING_SUMMARY_SQL = f"""WITH {_CURRENT_RATINGS}
SELECT anime_id, count(*) AS n_ratings, avg(score) AS mean_score, count(*) FILTER (WHERE score >= 8) AS n_high
FROM cur GROUP BY anime_id"""

_CURRENT_LIST = rf"""
cur AS (
  SELECT user_id, anime_id, lower(regexp_replace(status, '^{_WS}+|{_WS}+$', '', 'g')) AS status,
         episodes_seen, changed_at AS updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, anime_id ORDER BY changed_at DESC, change_seq DESC) AS rn
    FROM list_changes)
  WHERE rn = 1 AND op <> 'delete')"""

WATCHLIST_MERGE_JOB_SQL = f"WITH {_CURRENT_LIST} SELECT * FROM cur"

WATCHLIST_STATUS_SUMMARY_SQL = f"WITH {_CURRENT_LIST} SELECT anime_id, status, count(*) AS n FROM cur GROUP BY ALL"
