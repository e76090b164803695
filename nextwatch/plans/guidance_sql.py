"""Reference SQL for the reasons of recommendations and the order of planned titles (DuckDB)."""

from nextwatch.plans.quality_sql import WATCHLIST_MERGE_JOB_SQL
from nextwatch.plans.recommend_sql import _BASE, _COOC, _FEATURES, _HISTORY, all_scores, recommend_for

RECOMMENDATION_REASONS_JOB_SQL = f"""WITH {all_scores()}, {recommend_for('viewers')},
contributions AS (
  SELECT r.user_id, r.rank, i.anime_id AS reason_id,
         CAST(70 * coalesce(a.sim * 1000000 // am.m, 0) + 30 * coalesce(b.sim * 1000000 // bm.m, 0) AS BIGINT) AS contribution
  FROM recs r JOIN inter i USING (user_id)
  LEFT JOIN co a ON a.anime_id = i.anime_id AND a.neighbor_id = r.anime_id
  LEFT JOIN ct b ON b.anime_id = i.anime_id AND b.neighbor_id = r.anime_id
  LEFT JOIN co_max am ON am.user_id = r.user_id LEFT JOIN ct_max bm ON bm.user_id = r.user_id
  WHERE r.origin = 'model' AND (a.sim IS NOT NULL OR b.sim IS NOT NULL)),
best AS (
  SELECT * FROM contributions QUALIFY row_number() OVER (PARTITION BY user_id, rank ORDER BY contribution DESC, reason_id) = 1)
SELECT r.user_id, r.rank, r.anime_id, b.reason_id, b.contribution FROM recs r LEFT JOIN best b USING (user_id, rank)"""

PLANNED_TITLES_JOB_SQL = f"""WITH {_BASE}, {_FEATURES}, {_HISTORY}, {_COOC},
planned AS (SELECT user_id, anime_id FROM ({WATCHLIST_MERGE_JOB_SQL}) WHERE status = 'plan_to_watch'),
sums AS (
  SELECT p.user_id, p.anime_id, CAST(coalesce(sum(c.sim), 0) AS BIGINT) AS cooccurrence,
         CAST(coalesce(sum(len(list_intersect(f.features, g.features)) * 1000000
           // greatest(1, len(f.features) + len(g.features) - len(list_intersect(f.features, g.features)))), 0) AS BIGINT) AS content
  FROM planned p LEFT JOIN inter i ON i.user_id = p.user_id AND i.anime_id <> p.anime_id
  LEFT JOIN co_sim c ON c.anime_id = p.anime_id AND c.neighbor_id = i.anime_id
  LEFT JOIN feat f ON f.anime_id = p.anime_id LEFT JOIN feat g ON g.anime_id = i.anime_id
  GROUP BY ALL),
scored AS (
  SELECT *, CAST((70 * coalesce(cooccurrence * 1000000 // nullif(max(cooccurrence) OVER (PARTITION BY user_id), 0), 0)
                + 30 * coalesce(content * 1000000 // nullif(max(content) OVER (PARTITION BY user_id), 0), 0)) // 100 AS BIGINT) AS score
  FROM sums),
audience AS (SELECT anime_id, count(*) AS n_users FROM inter GROUP BY anime_id)
SELECT s.user_id, CAST(row_number() OVER (PARTITION BY s.user_id ORDER BY s.score DESC, coalesce(a.n_users, 0) DESC, s.anime_id)
                       AS INTEGER) AS rank, s.anime_id, s.cooccurrence, s.content, s.score
FROM scored s LEFT JOIN audience a USING (anime_id)"""
