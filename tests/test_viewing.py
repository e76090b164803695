"""Order-aware and monthly viewing queries agree with brute-force reference SQL and keep their laws."""

from __future__ import annotations

import pytest

from nextwatch.plans import recommend, viewing, viewing_sql
from tests.oracle import assert_same

NAMES = ["rating_weighted_interactions", "next_title_transitions", "viewer_retention_cohorts",
         "interaction_drift_by_month", "continue_watching_job", "sequence_recommendations_job"]


@pytest.mark.parametrize("which", ["tiny_root", "odd_root"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    assert assert_same(getattr(viewing, name)(spark, root), root, getattr(viewing_sql, f"{name.upper()}_SQL")) > 0


def test_transitions_count_every_step(spark, odd_root):
    steps = viewing.next_title_transitions(spark, odd_root).selectExpr("sum(n_users) AS n").first().n
    rows = recommend.build_interactions(spark, odd_root).selectExpr("count(*) - count(DISTINCT user_id) AS n").first().n
    assert steps == rows
