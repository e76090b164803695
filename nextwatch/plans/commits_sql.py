"""Reference SQL for the commit test gate queries (DuckDB, views named after the tables)."""

_WS = r"[ \t\n\r\f\x0B]"


def _classified(prefixes: tuple[str, ...]) -> str:
    in_folder = " OR ".join(f"starts_with(path, '{p}')" for p in prefixes)
    return rf"""
kept AS (
  SELECT DISTINCT change_id, regexp_replace(path, '^{_WS}+|{_WS}+$', '', 'g') AS path
  FROM commit_files WHERE status IN ('A', 'C', 'M', 'R')),
named AS (
  SELECT change_id, path, regexp_extract(path, '[^/]*$') AS base FROM kept
  WHERE path IS NOT NULL AND path <> ''),
classified AS (
  SELECT change_id, path,
         CASE WHEN starts_with(path, 'tests/') AND ends_with(path, '.py') THEN 'test'
              WHEN ends_with(path, '.py') AND NOT ends_with(path, '__init__.py')
                   AND ({in_folder} OR path = 'application.py') THEN 'source'
              ELSE 'other' END AS kind,
         CASE WHEN regexp_extract(base, '(?s)^(.+)\.[^.]*$', 1) <> ''
              THEN regexp_extract(base, '(?s)^(.+)\.[^.]*$', 1) ELSE base END AS stem
  FROM named),
untested AS (
  SELECT s.change_id, s.path, s.stem FROM classified s
  WHERE s.kind = 'source' AND NOT EXISTS (
    SELECT 1 FROM classified t
    WHERE t.kind = 'test' AND t.change_id = s.change_id AND contains(t.stem, s.stem))),
verdicts AS (
  SELECT i.change_id,
         CASE WHEN c.n_rows IS NULL THEN 'no_changes'
              WHEN coalesce(c.n_sources, 0) = 0 THEN 'no_sources'
              WHEN coalesce(u.n, 0) > 0 THEN 'rejected' ELSE 'passed' END AS verdict,
         CAST(coalesce(c.n_sources, 0) AS BIGINT) AS n_sources,
         CAST(coalesce(u.n, 0) AS BIGINT) AS n_untested
  FROM (SELECT DISTINCT change_id FROM commit_files) i
  LEFT JOIN (SELECT change_id, count(*) AS n_rows, count(*) FILTER (WHERE kind = 'source') AS n_sources
             FROM classified GROUP BY change_id) c USING (change_id)
  LEFT JOIN (SELECT change_id, count(*) AS n FROM untested GROUP BY change_id) u USING (change_id))"""


_DEFAULT = _classified(("src/", "api/", "pipeline/", "utils/"))

CLASSIFY_CHANGES_SQL = f"WITH {_DEFAULT} SELECT * FROM classified"

UNTESTED_SOURCES_SQL = f"WITH {_DEFAULT} SELECT * FROM untested"

CHANGE_VERDICTS_SQL = f"WITH {_DEFAULT} SELECT * FROM verdicts"

CHANGE_VERDICTS_CUSTOM_PREFIXES_SQL = (
    f"WITH {_classified(('src/', 'api/', 'pipeline/', 'pipelines/', 'utils/', 'utilities/'))} "
    "SELECT * FROM verdicts")

UNTESTED_RATE_BY_FOLDER_SQL = f"""WITH {_DEFAULT}
SELECT folder, count(*) AS n_sources, count(u.path) AS n_untested, count(u.path) / count(*) AS untested_rate
FROM (SELECT s.*, CASE WHEN strpos(s.path, '/') > 0 THEN split_part(s.path, '/', 1) || '/' ELSE s.path END AS folder
      FROM classified s WHERE s.kind = 'source') s
LEFT JOIN untested u USING (change_id, path)
GROUP BY folder"""

REJECTION_RATE_BY_MONTH_SQL = f"""WITH {_DEFAULT},
months AS (SELECT change_id, date_trunc('month', min(committed_at)) AS month_start
           FROM commit_files GROUP BY change_id)
SELECT CAST(month_start AS TIMESTAMP) AS month_start, count(*) AS n_changes,
       count(*) FILTER (WHERE verdict = 'no_changes') AS n_no_changes,
       count(*) FILTER (WHERE verdict = 'no_sources') AS n_no_sources,
       count(*) FILTER (WHERE verdict = 'passed') AS n_passed,
       count(*) FILTER (WHERE verdict = 'rejected') AS n_rejected
FROM verdicts JOIN months USING (change_id) GROUP BY month_start"""

MOST_UNTESTED_STEMS_SQL = f"""WITH {_DEFAULT}
SELECT CAST(r AS INTEGER) AS rank, stem, n_changes, n_paths FROM (
  SELECT stem, count(DISTINCT change_id) AS n_changes, count(DISTINCT path) AS n_paths,
         row_number() OVER (ORDER BY count(DISTINCT change_id) DESC, stem) AS r
  FROM untested GROUP BY stem)
WHERE r <= 20"""

COMMIT_TEST_GATE_JOB_SQL = CHANGE_VERDICTS_SQL
