"""Bounds on offline metrics from resampled viewers."""

from __future__ import annotations

import numpy as np
import pytest

from nextwatch.operators.resampling import bounds, resampled_means
from nextwatch.plans import evaluate
from tests.oracle import rows_of_spark


def _shares(values: np.ndarray, lower: float, upper: float) -> tuple[float, ...]:
    """Shares of plainly drawn resamples at or below, and below, the lower bound, and so for the upper one."""
    rng, n = np.random.default_rng(99), len(values)
    means = np.concatenate([values[rng.integers(0, n, (500, n))].mean(1) for _ in range(40)])
    tiny = 1e-9
    return ((means <= lower + tiny).mean(), (means < lower - tiny).mean(), (means >= upper - tiny).mean(), (means > upper + tiny).mean())


@pytest.mark.parametrize("block_size", [4096, 40])
def test_bounds_hold_against_plain_resamples(spark, block_size):
    """Made-up values, many of them equal, drawn in one block and in several."""
    rng = np.random.default_rng(3)
    values = np.where(rng.random(400) < 0.5, 0.1, rng.random(400))
    df = spark.createDataFrame([(float(v), float(-v)) for v in values], "v double, w double")
    found = bounds(resampled_means(df, ["v", "w"], block_size=block_size), ["v", "w"])
    row = found.first()
    at_lower, below, at_upper, above = _shares(values, row.v_lower, row.v_upper)
    assert at_lower >= 0.005 and below <= 0.045 and at_upper >= 0.005 and above <= 0.045
    assert row.v_lower == pytest.approx(-row.w_upper) and row.v_lower < values.mean() < row.v_upper
    again = bounds(resampled_means(df.repartition(7), ["v", "w"], block_size=block_size), ["v", "w"])
    assert again.first() == row


def test_bounds_of_few_or_no_rows(spark):
    df = spark.createDataFrame([(0.25,)], "v double")
    assert tuple(bounds(resampled_means(df, ["v"]), ["v"]).first()) == (0.25, 0.25)
    assert tuple(bounds(resampled_means(df.limit(0), ["v"]), ["v"]).first()) == (0.0, 0.0)


def test_evaluation_bounds(spark, tiny_root, tmp_path):
    found = evaluate.evaluation_bounds_job(spark, tiny_root, str(tmp_path))
    rows = {r.metric: r for r in found.collect()}
    hybrid = evaluate.offline_evaluation_job(spark, tiny_root).first()
    popular = evaluate.popularity_baseline_metrics(spark, tiny_root).first()
    per_user = spark.read.parquet(f"{tmp_path}/per_user").toPandas()
    assert list(rows) == ["precision", "recall", "ndcg"]
    for metric, r in rows.items():
        assert r.n_users == hybrid.n_users and r.hybrid == pytest.approx(hybrid[metric]) and r.popularity == pytest.approx(popular[metric])
        for values, lower, upper in ((per_user[metric], r.hybrid_lower, r.hybrid_upper), (per_user[f"gain_{metric}"], r.gain_lower, r.gain_upper)):
            at_lower, below, at_upper, above = _shares(values.to_numpy(), lower, upper)
            assert at_lower >= 0.005 and below <= 0.045 and at_upper >= 0.005 and above <= 0.045
    assert rows_of_spark(evaluate.evaluation_bounds_job(spark, tiny_root)) == rows_of_spark(found)
