"""Reference SQL for the order-aware and monthly viewing queries (DuckDB)."""

from nextwatch.plans.quality_sql import _CURRENT_LIST, _CURRENT_RATINGS
from nextwatch.plans.recommend_sql import _BASE, _FEATURES, _POPULAR

_TRANSITIONS = """
steps AS (
  SELECT anime_id, lead(anime_id) OVER (PARTITION BY user_id ORDER BY first_ts, anime_id) AS next_id FROM inter),
trans AS (
  SELECT anime_id, next_id, count(*) AS n_users FROM steps WHERE next_id IS NOT NULL GROUP BY ALL)"""

RATING_WEIGHTED_INTERACTIONS_SQL = f"""WITH {_BASE}, {_CURRENT_RATINGS}
SELECT coalesce(i.user_id, c.user_id) AS user_id, coalesce(i.anime_id, c.anime_id) AS anime_id,
       coalesce(i.n_events, 0) AS n_events, c.score,
       CAST(coalesce(i.strength, 0) + coalesce(1440 * (c.score - 5), 0) AS BIGINT) AS strength, i.first_ts, i.last_ts
FROM inter i FULL JOIN cur c ON i.user_id = c.user_id AND i.anime_id = c.anime_id"""

NEXT_TITLE_TRANSITIONS_SQL = f"""WITH {_BASE}, {_TRANSITIONS}
SELECT t.anime_id, t.next_id, t.n_users, t.n_users / (SELECT sum(n_users) FROM trans a WHERE a.anime_id = t.anime_id) AS share
FROM trans t"""

VIEWER_RETENTION_COHORTS_SQL = f"""WITH {_BASE},
m AS (SELECT DISTINCT user_id, CAST(date_trunc('month', ts) AS TIMESTAMP) AS month FROM act),
c AS (SELECT user_id, min(month) AS cohort_month FROM m GROUP BY user_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
       count(*) AS n_active, count(*) / cohort_size AS retention
FROM m JOIN c USING (user_id) JOIN s USING (cohort_month) GROUP BY cohort_month, month, cohort_size"""


def _drift(name: str, counts: str) -> str:
    """CTE ``name`` (month, drift) over a CTE of counts (month, k, n)."""
    return f"""
{name}_share AS (SELECT month, k, n / sum(n) OVER (PARTITION BY month) AS share FROM {counts}),
{name}_pair AS (
  SELECT b.month AS month, b.month - INTERVAL 1 MONTH AS earlier FROM (SELECT DISTINCT month FROM {counts}) b
  WHERE b.month - INTERVAL 1 MONTH IN (SELECT month FROM {counts})),
{name} AS (
  SELECT p.month, sum(abs(coalesce(x.share, 0) - coalesce(y.share, 0))) / 2 AS drift
  FROM {name}_pair p CROSS JOIN (SELECT DISTINCT k FROM {counts}) keys
  LEFT JOIN {name}_share x ON x.month = p.month AND x.k = keys.k
  LEFT JOIN {name}_share y ON y.month = p.earlier AND y.k = keys.k
  GROUP BY p.month)"""


INTERACTION_DRIFT_BY_MONTH_SQL = f"""WITH {_BASE}, {_FEATURES},
tc AS (SELECT CAST(date_trunc('month', ts) AS TIMESTAMP) AS month, anime_id AS k, count(*) AS n FROM act GROUP BY ALL),
gc AS (SELECT month, k, sum(n) AS n FROM (
         SELECT tc.month, unnest(f.features) AS k, tc.n FROM tc JOIN feat f ON f.anime_id = tc.k) GROUP BY ALL),
{_drift('td', 'tc')}, {_drift('gd', 'gc')}
SELECT e.month AS month_start, CAST(e.n AS BIGINT) AS n_events, td.drift AS title_drift, gd.drift AS genre_drift
FROM (SELECT month, sum(n) AS n FROM tc GROUP BY month) e LEFT JOIN td USING (month) LEFT JOIN gd USING (month)"""

CONTINUE_WATCHING_JOB_SQL = f"""WITH {_BASE}, {_CURRENT_LIST},
latest AS (
  SELECT user_id, anime_id, ts AS last_ts, CAST(episode + (action = 'complete')::INT AS BIGINT) AS next_episode FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, anime_id ORDER BY ts DESC, event_id DESC) AS rn FROM act_all
    WHERE episode IS NOT NULL AND action IN ('start', 'progress', 'complete'))
  WHERE rn = 1)
SELECT l.user_id, CAST(row_number() OVER (PARTITION BY l.user_id ORDER BY last_ts DESC, l.anime_id) AS INTEGER) AS rank,
       l.anime_id, next_episode, last_ts
FROM latest l LEFT JOIN titles t ON t.anime_id = l.anime_id
WHERE NOT coalesce(t.episodes >= 1 AND next_episode > t.episodes, false)
  AND NOT EXISTS (SELECT 1 FROM cur c WHERE c.user_id = l.user_id AND c.anime_id = l.anime_id
                  AND c.status IN ('completed', 'dropped'))"""

def sequence_for(users: str) -> str:
    """CTEs ending in ``recs``: ten titles by what follows the latest one, then popular ones, for the user ids in ``users``."""
    return f"""{_TRANSITIONS},
who AS (SELECT DISTINCT user_id FROM {users}),
now AS (SELECT user_id, anime_id FROM (
          SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY first_ts DESC, anime_id DESC) AS rn FROM inter)
        WHERE rn = 1),
followers AS (
  SELECT v.user_id, t.next_id AS anime_id, t.n_users AS score
  FROM who v JOIN now USING (user_id) JOIN trans t USING (anime_id)
  WHERE NOT EXISTS (SELECT 1 FROM inter i WHERE i.user_id = v.user_id AND i.anime_id = t.next_id)),
offers AS (
  SELECT user_id, anime_id, score, 'model' AS origin, 0 AS part, -score AS place FROM followers
  UNION ALL
  SELECT v.user_id, p.anime_id, 0, 'popular', 1, p.rank FROM who v CROSS JOIN popular p
  WHERE NOT EXISTS (SELECT 1 FROM inter i WHERE i.user_id = v.user_id AND i.anime_id = p.anime_id)
    AND NOT EXISTS (SELECT 1 FROM followers m WHERE m.user_id = v.user_id AND m.anime_id = p.anime_id)),
recs AS (
  SELECT user_id, CAST(r AS INTEGER) AS rank, anime_id, score, origin FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY part, place, anime_id) AS r FROM offers)
  WHERE r <= 10)"""


SEQUENCE_RECOMMENDATIONS_JOB_SQL = f"WITH {_BASE}, {_POPULAR}, {sequence_for('viewers')} SELECT * FROM recs"
