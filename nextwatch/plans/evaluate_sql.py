"""Reference SQL for the batch hybrid job, its exports and offline evaluation (DuckDB)."""

from nextwatch.plans.recommend_sql import RECOMMEND_NEXT_SQL, BLEND_SCORES_SQL, all_scores, recommend_for

CUTOFF = "2024-11-01 00:00:00"

_METRICS = """
test_users AS (SELECT DISTINCT user_id FROM test),
n_test AS (SELECT user_id, count(*) AS n_test FROM test GROUP BY user_id),
hit AS (
  SELECT r.user_id, count(*) AS hits, sum(1.0 / log2(r.rank + 1)) AS dcg
  FROM recs r JOIN test t USING (user_id, anime_id) WHERE r.rank <= 10 GROUP BY r.user_id),
per_user AS (
  SELECT n.user_id, n.n_test, CAST(coalesce(h.hits, 0) AS BIGINT) AS hits,
         coalesce(h.hits, 0) / 10.0 AS precision, coalesce(h.hits, 0) / n.n_test AS recall,
         coalesce(h.dcg, 0) / (SELECT sum(1.0 / log2(i + 1)) FROM range(1, least(n.n_test, 10) + 1) t(i)) AS ndcg
  FROM n_test n LEFT JOIN hit h USING (user_id)),
mean AS (
  SELECT count(*) AS n_users, coalesce(avg(precision), 0) AS precision, coalesce(avg(recall), 0) AS recall,
         coalesce(avg(ndcg), 0) AS ndcg FROM per_user)"""


def _test_pairs(cutoff: str, until: str | None = None) -> str:
    upper = f" AND first_ts < TIMESTAMP '{until}'" if until else ""
    return f"""
test AS (
  SELECT user_id, anime_id, min(ts) AS first_ts FROM act_all GROUP BY user_id, anime_id
  HAVING min(ts) >= TIMESTAMP '{cutoff}'{upper.replace('first_ts', 'min(ts)')})"""


def _evaluation(cutoff: str, until: str | None = None, cooccurrence_weight: int = 70) -> str:
    return f"{all_scores(cutoff, cooccurrence_weight)}, {_test_pairs(cutoff, until)}, {recommend_for('test')}, {_METRICS}"


HYBRID_RECOMMENDATIONS_JOB_SQL = RECOMMEND_NEXT_SQL

NEIGHBOR_TABLES_ROUNDTRIP_SQL = BLEND_SCORES_SQL

RECOMMENDATION_EXPORT_SQL = f"""WITH {all_scores()}, {recommend_for('viewers')}
SELECT user_id, list(anime_id ORDER BY rank) AS anime_ids, list(score ORDER BY rank) AS scores,
       CAST(count(*) FILTER (WHERE origin = 'popular') AS INTEGER) AS n_popular
FROM recs GROUP BY user_id"""

RECOMMENDATION_COVERAGE_SQL = f"""WITH {all_scores()}, {recommend_for('viewers')}
SELECT count(DISTINCT user_id) AS n_users, count(*) AS n_rows, count(DISTINCT anime_id) AS n_titles,
       (SELECT count(DISTINCT anime_id) FROM recs WHERE anime_id IN (SELECT anime_id FROM titles))
         / (SELECT count(DISTINCT anime_id) FROM titles) AS catalog_coverage,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE origin = 'popular') / count(*) ELSE 0 END AS popular_share
FROM recs"""

HOLDOUT_PAIRS_SQL = f"WITH {all_scores()}, {_test_pairs(CUTOFF)} SELECT * FROM test"

TRAIN_INTERACTIONS_SQL = f"WITH {all_scores(CUTOFF)} SELECT * FROM inter"

RANKING_METRICS_PER_USER_SQL = f"WITH {_evaluation(CUTOFF)} SELECT * FROM per_user"

OFFLINE_EVALUATION_JOB_SQL = f"WITH {_evaluation(CUTOFF)} SELECT * FROM mean"

POPULARITY_BASELINE_METRICS_SQL = f"""WITH {all_scores(CUTOFF)}, {_test_pairs(CUTOFF)},
fill AS (
  SELECT u.user_id, p.anime_id, row_number() OVER (PARTITION BY u.user_id ORDER BY p.rank) AS rank
  FROM (SELECT DISTINCT user_id FROM test) u CROSS JOIN popular p
  WHERE NOT EXISTS (SELECT 1 FROM inter i WHERE i.user_id = u.user_id AND i.anime_id = p.anime_id)),
recs AS (SELECT user_id, CAST(rank AS INTEGER) AS rank, anime_id FROM fill WHERE rank <= 10),
{_METRICS}
SELECT * FROM mean"""

RANDOM_BASELINE_PRECISION_SQL = f"""WITH {all_scores(CUTOFF)}, {_test_pairs(CUTOFF)},
u AS (SELECT DISTINCT anime_id FROM inter),
per_user AS (
  SELECT t.user_id,
         (SELECT count(*) FROM u) - (SELECT count(*) FROM inter i WHERE i.user_id = t.user_id) AS m,
         (SELECT count(*) FROM test x WHERE x.user_id = t.user_id AND x.anime_id IN (SELECT anime_id FROM u)) AS h
  FROM (SELECT DISTINCT user_id FROM test) t)
SELECT count(*) AS n_users,
       coalesce(avg(CASE WHEN m > 0 THEN least(10, m) * h / m / 10 ELSE 0 END), 0) AS expected_precision
FROM per_user"""


def _month_after(day: str) -> str:
    year, month = int(day[:4]), int(day[5:7])
    year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    return f"{year:04d}-{month:02d}-01 00:00:00"


ROLLING_CUTOFF_EVALUATION_SQL = "\nUNION ALL\n".join(
    f"(WITH {_evaluation(c, _month_after(c))} SELECT TIMESTAMP '{c}' AS cutoff, * FROM mean)"
    for c in [f"2024-{m:02d}-01 00:00:00" for m in range(7, 13)])

BLEND_WEIGHT_SEARCH_JOB_SQL = f"""WITH searched AS ({" UNION ALL ".join(
    f"(WITH {_evaluation('2024-10-01 00:00:00', CUTOFF, w)} SELECT CAST({w} AS INTEGER) AS cooccurrence_weight, * FROM mean)"
    for w in range(0, 101, 10))})
SELECT *, row_number() OVER (ORDER BY ndcg DESC, cooccurrence_weight) = 1 AS best FROM searched"""
