"""Reference SQL for the comparison of recommenders on one hold-out (DuckDB)."""

from nextwatch.plans.evaluate_sql import _METRICS, CUTOFF, OFFLINE_EVALUATION_JOB_SQL, POPULARITY_BASELINE_METRICS_SQL, _test_pairs
from nextwatch.plans.recommend_sql import _POPULAR, _base
from nextwatch.plans.viewing_sql import sequence_for

_SEQUENCE_METRICS = f"WITH {_base(CUTOFF)}, {_POPULAR}, {_test_pairs(CUTOFF)}, {sequence_for('test')}, {_METRICS} SELECT * FROM mean"

MODEL_RELEASE_JOB_SQL = f"""WITH compared AS (
  SELECT 1 AS place, 'hybrid' AS model, * FROM ({OFFLINE_EVALUATION_JOB_SQL})
  UNION ALL SELECT 2, 'sequence', * FROM ({_SEQUENCE_METRICS})
  UNION ALL SELECT 3, 'popularity', * FROM ({POPULARITY_BASELINE_METRICS_SQL}))
SELECT * EXCLUDE (place), place = first_value(place) OVER (ORDER BY round(ndcg, 12) DESC, place) AS released FROM compared"""
