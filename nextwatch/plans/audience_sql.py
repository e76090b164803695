"""Reference SQL for audiences of new titles and erased accounts (DuckDB)."""

from nextwatch.plans.recommend_sql import _BASE, _FEATURES, _jaccard

NEW_TITLE_AUDIENCE_JOB_SQL = f"""WITH {_BASE}, {_FEATURES}, {_jaccard('ct', False)},
wanted AS (
  SELECT n.anime_id, i.user_id, CAST(sum(n.sim) AS BIGINT) AS score
  FROM ct n JOIN titles t ON t.anime_id = n.anime_id AND t.start_year = 2024 JOIN inter i ON i.anime_id = n.neighbor_id
  WHERE i.user_id IN (SELECT user_id FROM viewers)
    AND NOT EXISTS (SELECT 1 FROM inter s WHERE s.user_id = i.user_id AND s.anime_id = n.anime_id)
  GROUP BY ALL HAVING sum(n.sim) > 0)
SELECT anime_id, CAST(r AS INTEGER) AS rank, user_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY anime_id ORDER BY score DESC, user_id) AS r FROM wanted)
WHERE r <= 100"""

VIEWER_ERASURE_JOB_SQL = "\nUNION ALL\n".join(f"""
SELECT '{name}' AS table_name, count(*) AS n_rows, count(*) FILTER (d.user_id IS NOT NULL) AS n_erased,
       count(*) FILTER (d.user_id IS NULL) AS n_kept
FROM {name} t LEFT JOIN (SELECT DISTINCT user_id FROM viewers WHERE handle IS NULL) d ON d.user_id = t.user_id"""
                                              for name in ("viewers", "watch_events", "ratings", "list_changes"))
