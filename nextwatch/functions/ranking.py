"""Top-k helpers written so that Catalyst can cut rows early.

``top_per_group`` filters ``row_number() <= k``; Spark's InferWindowGroupLimit
rule then inserts a partial group limit before the shuffle, so at most k rows
per group and map partition travel, even for a hot group.  ``top_overall``
uses ``orderBy().limit()``, planned as a per-partition top-k plus a final merge.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], k: int,
                  rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order_cols`` (which must be a total order)."""
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= k)


def top_overall(df: DataFrame, order_cols: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows by ``order_cols`` with ranks 1..k (the window runs on at most k rows)."""
    head = df.orderBy(*order_cols).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_cols)))


def stable_order(keys: np.ndarray) -> np.ndarray:
    """The stable order of keys from 0 up.  Places ride along in the low bits, as sorting numbers is much faster than argsort."""
    bits = len(keys).bit_length()
    if len(keys) and int(keys.max()).bit_length() + bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort((keys << bits) | np.arange(len(keys))) & ((1 << bits) - 1)
