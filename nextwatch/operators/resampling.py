"""Bounds on means over viewers, from resamples drawn with replacement.

Viewers with equal values are counted together first, so the work follows the number of distinct values, not of
viewers.  A resample is then one multinomial draw, split exactly in two steps: how many of its viewers fall into each
block of values, and, inside a block's task, how often each value is drawn.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resampled_means(values: DataFrame, columns: Sequence[str], resamples: int = 2000, seed: int = 7,
                    block_size: int = 4096) -> DataFrame:
    """Means of ``columns`` in each of ``resamples`` draws of as many rows as ``values`` has; repeatable by ``seed``.

    One row per resample, none for an empty table.  Values are compared at twelve decimals.  ``block_size`` is the
    number of distinct values that a task holds on average, so its memory is about ``block_size * resamples`` counts.
    """
    columns = list(columns)
    distinct = values.select(*[F.round(c, 12).alias(c) for c in columns]).groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    n_blocks = -(-distinct.count() // block_size) or 1
    distinct = distinct.withColumn("block", F.pmod(F.xxhash64(*columns), F.lit(n_blocks)))
    sizes = {r.block: r.n for r in distinct.groupBy("block").agg(F.sum("n").alias("n")).collect()}  # one row per block
    blocks, total = sorted(sizes), sum(sizes.values())
    shares = [sizes[b] / total for b in blocks]

    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(columns)
        block = int(rows["block"].iloc[0])
        # Every task repeats the same first step and takes its own block's column.
        drawn = np.random.default_rng(seed).multinomial(total, shares, size=resamples)[:, blocks.index(block)]
        times = np.random.default_rng([seed, block]).multinomial(drawn, rows["n"] / rows["n"].sum())
        sums = pd.DataFrame(times @ rows[columns].to_numpy(), columns=columns)
        return sums.assign(resample=np.arange(resamples))

    schema = ", ".join(f"{c} double" for c in columns) + ", resample long"
    return (distinct.groupBy("block").applyInPandas(draw, schema)
            .groupBy("resample").agg(*[(F.sum(c) / total).alias(c) for c in columns]))


def bounds(means: DataFrame, columns: Sequence[str], level: float = 0.95) -> DataFrame:
    """One row with ``<column>_lower`` and ``<column>_upper``, the middle ``level`` of the resampled means (0 without any)."""
    tail = (1 - level) / 2
    points = [F.round(F.coalesce(F.percentile(c, F.lit(p)), F.lit(0.0)), 12).alias(f"{c}_{side}")
              for c in columns for side, p in (("lower", tail), ("upper", 1 - tail))]
    return means.agg(*points)
