"""Reference SQL for the recommender queries, as DuckDB runs it over the input tables.

Each constant states, in plain brute-force SQL over views named after the
input tables, what the query of the same name returns.  Tests run them in
DuckDB and compare with the Spark results.
"""

# Shared steps: first delivery per event, activity with both ids, interactions.
def _base(train_before: str | None = None) -> str:
    """CTEs ``dedup``, ``act_all``, ``act`` (ts before ``train_before`` if given) and ``inter``."""
    cut = f" WHERE ts < TIMESTAMP '{train_before}'" if train_before else ""
    return f"""
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM watch_events)
  WHERE rn = 1),
act_all AS (SELECT * FROM dedup WHERE user_id IS NOT NULL AND anime_id IS NOT NULL),
act AS (SELECT * FROM act_all{cut}),
inter AS (
  SELECT user_id, anime_id, count(*) AS n_events,
         CAST(sum(CASE WHEN watched_sec > 0 THEN watched_sec ELSE 0 END) AS BIGINT) AS strength,
         min(ts) AS first_ts, max(ts) AS last_ts
  FROM act GROUP BY user_id, anime_id)"""


_BASE = _base()

_FEATURES = r"""
feat AS (
  SELECT anime_id, features, CAST(len(features) AS INTEGER) AS n_features FROM (
    SELECT anime_id, list_sort(list_distinct(list_filter(
             list_transform(coalesce(genres, []::VARCHAR[]),
                            lambda g: lower(regexp_replace(g, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'))),
             lambda g: g IS NOT NULL AND g <> ''))) AS features
    FROM titles))"""

_HISTORY = """
hist AS (
  SELECT user_id, anime_id, last_ts, CAST(pos AS INTEGER) AS pos FROM (
    SELECT user_id, anime_id, last_ts,
           row_number() OVER (PARTITION BY user_id ORDER BY last_ts DESC, anime_id) AS pos FROM inter)
  WHERE pos <= 200)"""

_COOC = """
aud AS (SELECT anime_id, count(*) AS a FROM hist GROUP BY anime_id),
co_pairs AS (
  SELECT x.anime_id, y.anime_id AS neighbor_id, count(*) AS c
  FROM hist x JOIN hist y ON x.user_id = y.user_id AND x.anime_id <> y.anime_id
  GROUP BY x.anime_id, y.anime_id),
co_sim AS (
  SELECT p.anime_id, p.neighbor_id,
         CAST(floor(p.c / sqrt(CAST(a1.a AS DOUBLE) * a2.a) * 1000000 + 0.5) AS BIGINT) AS sim
  FROM co_pairs p JOIN aud a1 ON p.anime_id = a1.anime_id JOIN aud a2 ON p.neighbor_id = a2.anime_id),
co AS (
  SELECT anime_id, neighbor_id, sim FROM (
    SELECT *, row_number() OVER (PARTITION BY anime_id ORDER BY sim DESC, neighbor_id) AS r FROM co_sim)
  WHERE r <= 20)"""


def _jaccard(name: str, blocked: bool) -> str:
    block_join = "JOIN titles tt ON tt.anime_id = f.anime_id AND tt.studio IS NOT NULL" if blocked else ""
    block_col = ", tt.studio AS blk" if blocked else ", 1 AS blk"
    return f"""
{name}_tags AS (
  SELECT f.anime_id, f.n_features{block_col}, unnest(f.features) AS feature
  FROM feat f {block_join} WHERE f.n_features > 0),
{name}_pairs AS (
  SELECT x.anime_id, y.anime_id AS neighbor_id, x.n_features AS na, y.n_features AS nb, count(*) AS c
  FROM {name}_tags x JOIN {name}_tags y
    ON x.feature = y.feature AND x.blk = y.blk AND x.anime_id <> y.anime_id
  GROUP BY ALL),
{name} AS (
  SELECT anime_id, neighbor_id, sim FROM (
    SELECT anime_id, neighbor_id, CAST(c * 1000000 // (na + nb - c) AS BIGINT) AS sim,
           row_number() OVER (PARTITION BY anime_id
                              ORDER BY c * 1000000 // (na + nb - c) DESC, neighbor_id) AS r
    FROM {name}_pairs)
  WHERE r <= 20)"""


def _scores(name: str, neighbors: str) -> str:
    return f"""
{name}_raw AS (
  SELECT i.user_id, n.neighbor_id AS anime_id, sum(n.sim) AS score
  FROM inter i JOIN {neighbors} n ON i.anime_id = n.anime_id GROUP BY ALL),
{name} AS (
  SELECT s.user_id, s.anime_id, CAST(s.score AS BIGINT) AS score FROM {name}_raw s
  LEFT JOIN inter i ON i.user_id = s.user_id AND i.anime_id = s.anime_id
  WHERE i.user_id IS NULL AND s.score > 0)"""


def _blend(cooccurrence: int, content: int) -> str:
    return f"""
co_max AS (SELECT user_id, max(score) AS m FROM sco GROUP BY user_id),
ct_max AS (SELECT user_id, max(score) AS m FROM sct GROUP BY user_id),
co_norm AS (SELECT s.user_id, s.anime_id, s.score * 1000000 // m.m AS norm FROM sco s JOIN co_max m USING (user_id)),
ct_norm AS (SELECT s.user_id, s.anime_id, s.score * 1000000 // m.m AS norm FROM sct s JOIN ct_max m USING (user_id)),
blend AS (
  SELECT user_id, anime_id,
         CAST(({cooccurrence} * coalesce(a.norm, 0) + {content} * coalesce(b.norm, 0)) // 100 AS BIGINT) AS score
  FROM co_norm a FULL OUTER JOIN ct_norm b USING (user_id, anime_id)
  WHERE ({cooccurrence} > 0 AND a.norm IS NOT NULL) OR ({content} > 0 AND b.norm IS NOT NULL))"""


_POPULAR = """
popular AS (
  SELECT anime_id, n_users, CAST(rank AS INTEGER) AS rank FROM (
    SELECT anime_id, n_users, row_number() OVER (ORDER BY n_users DESC, anime_id) AS rank
    FROM (SELECT anime_id, count(*) AS n_users FROM inter GROUP BY anime_id))
  WHERE rank <= 100)"""


def all_scores(train_before: str | None = None, cooccurrence_weight: int = 70) -> str:
    """CTEs of the whole hybrid up to ``blend`` and ``popular``, fitted on activity before a cutoff."""
    return ",".join([_base(train_before), _FEATURES, _HISTORY, _COOC, _jaccard("ct", True),
                     _scores("sco", "co"), _scores("sct", "ct"), _blend(cooccurrence_weight, 100 - cooccurrence_weight), _POPULAR])


def recommend_for(users: str, k: int = 10) -> str:
    """CTEs ending in ``recs``: top ``k`` of blended then popular titles for the user ids in CTE ``users``."""
    return f"""
model AS (
  SELECT user_id, anime_id, score, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, anime_id) AS r
  FROM blend WHERE user_id IN (SELECT user_id FROM {users})),
top_model AS (SELECT * FROM model WHERE r <= {k}),
n_model AS (
  SELECT v.user_id, coalesce(max(m.r), 0) AS n FROM (SELECT DISTINCT user_id FROM {users}) v
  LEFT JOIN top_model m USING (user_id) GROUP BY v.user_id),
fill_candidates AS (
  SELECT v.user_id, p.anime_id, p.rank FROM (SELECT DISTINCT user_id FROM {users}) v CROSS JOIN popular p
  WHERE NOT EXISTS (SELECT 1 FROM inter i WHERE i.user_id = v.user_id AND i.anime_id = p.anime_id)
    AND NOT EXISTS (SELECT 1 FROM blend b WHERE b.user_id = v.user_id AND b.anime_id = p.anime_id)),
fill AS (
  SELECT user_id, anime_id, row_number() OVER (PARTITION BY user_id ORDER BY rank) AS fr FROM fill_candidates),
recs AS (
  SELECT user_id, CAST(r AS INTEGER) AS rank, anime_id, score, 'model' AS origin FROM top_model
  UNION ALL
  SELECT f.user_id, CAST(n.n + f.fr AS INTEGER), f.anime_id, CAST(0 AS BIGINT), 'popular'
  FROM fill f JOIN n_model n USING (user_id) WHERE n.n + f.fr <= {k})"""


_ALL_SCORES = all_scores()

DEDUPE_WATCH_EVENTS_SQL = f"WITH {_BASE} SELECT * FROM dedup"

BUILD_INTERACTIONS_SQL = f"WITH {_BASE} SELECT * FROM inter"

POPULAR_ITEMS_SQL = f"WITH {_BASE}, {_POPULAR} SELECT * FROM popular"

RECENT_HISTORY_SQL = f"WITH {_BASE}, {_HISTORY} SELECT * FROM hist"

COOCCURRENCE_NEIGHBORS_SQL = f"WITH {_BASE}, {_HISTORY}, {_COOC} SELECT * FROM co"

TITLE_FEATURES_SQL = f"WITH {_FEATURES} SELECT * FROM feat"

CONTENT_NEIGHBORS_SQL = f"WITH {_FEATURES}, {_jaccard('ct', False)} SELECT * FROM ct"

CONTENT_NEIGHBORS_BY_STUDIO_SQL = f"WITH {_FEATURES}, {_jaccard('ct', True)} SELECT * FROM ct"

SCORE_FROM_COOCCURRENCE_SQL = f"WITH {_ALL_SCORES} SELECT * FROM sco"

SCORE_FROM_CONTENT_SQL = f"WITH {_ALL_SCORES} SELECT * FROM sct"

BLEND_SCORES_SQL = f"WITH {_ALL_SCORES} SELECT * FROM blend"

RECOMMEND_NEXT_SQL = f"WITH {_ALL_SCORES}, {recommend_for('viewers')} SELECT * FROM recs"

POPULAR_BY_GENRE_SQL = f"""WITH {_BASE}, {_FEATURES},
aud AS (SELECT anime_id, count(*) AS n_users FROM inter GROUP BY anime_id),
tagged AS (SELECT unnest(f.features) AS genre, a.anime_id, a.n_users FROM aud a JOIN feat f USING (anime_id))
SELECT genre, CAST(r AS INTEGER) AS rank, anime_id, n_users FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY n_users DESC, anime_id) AS r FROM tagged)
WHERE r <= 10"""

TRENDING_TITLES_SQL = f"""WITH {_BASE},
cur AS (SELECT anime_id, count(DISTINCT user_id) AS n FROM act
        WHERE ts >= TIMESTAMP '2024-12-04 00:00:00' AND ts < TIMESTAMP '2025-01-01 00:00:00' GROUP BY anime_id),
prev AS (SELECT anime_id, count(DISTINCT user_id) AS n FROM act
         WHERE ts >= TIMESTAMP '2024-11-06 00:00:00' AND ts < TIMESTAMP '2024-12-04 00:00:00' GROUP BY anime_id)
SELECT CAST(r AS INTEGER) AS rank, anime_id, n_users, prev_users FROM (
  SELECT c.anime_id, c.n AS n_users, coalesce(p.n, 0) AS prev_users,
         row_number() OVER (ORDER BY c.n DESC, c.anime_id) AS r
  FROM cur c LEFT JOIN prev p USING (anime_id))
WHERE r <= 100"""

USER_GENRE_PROFILE_SQL = f"""WITH {_BASE}, {_FEATURES},
prof AS (SELECT i.user_id, f.anime_id, f.features FROM inter i JOIN feat f USING (anime_id) WHERE f.n_features > 0),
m AS (SELECT user_id, count(*) AS m FROM prof GROUP BY user_id),
g AS (SELECT user_id, genre, count(*) AS n_titles FROM (SELECT user_id, unnest(features) AS genre FROM prof) GROUP BY ALL)
SELECT g.user_id, g.genre, g.n_titles, g.n_titles / m.m AS share FROM g JOIN m USING (user_id)"""

COLD_START_VIEWERS_SQL = f"""WITH {_BASE}
SELECT user_id, signup_ts, plan FROM viewers WHERE user_id NOT IN (SELECT user_id FROM inter)"""

COMPLETION_RATE_BY_TITLE_SQL = f"""WITH {_BASE},
ep AS (
  SELECT anime_id, user_id, episode, bool_or(action = 'start') AS started,
         bool_or(action = 'complete') AS completed
  FROM dedup WHERE user_id IS NOT NULL AND anime_id IS NOT NULL AND episode IS NOT NULL
  GROUP BY ALL)
SELECT anime_id, count(*) FILTER (WHERE started) AS n_started,
       count(*) FILTER (WHERE started AND completed) AS n_completed,
       count(*) FILTER (WHERE started AND completed) / count(*) FILTER (WHERE started) AS completion_rate
FROM ep GROUP BY anime_id HAVING count(*) FILTER (WHERE started) > 0"""

VIEWER_SESSIONS_SQL = f"""WITH {_BASE},
gaps AS (
  SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) IS NULL
                   OR ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) + INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS is_start
  FROM act_all),
numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS sid
  FROM gaps)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_events,
       count(DISTINCT anime_id) AS n_titles,
       CAST(sum(CASE WHEN watched_sec > 0 THEN watched_sec ELSE 0 END) AS BIGINT) AS watched_sec
FROM numbered GROUP BY user_id, sid"""
