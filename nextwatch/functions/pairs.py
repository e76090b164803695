"""Pairs of rows that share a group key, with hot groups split across tasks.

A self join on a group key emits |group|^2 rows for each group, all in the task
that owns the key.  When one group holds a large share of the rows (a popular
genre, a big studio) that task does most of the work.  Here the left side is
split into ``spread`` slices by a hash of its id and the right side is copied
once per slice, so each (group, slice) task emits about |group|^2 / spread rows.
The copy factor applies to the right side only and is a fixed parameter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pairs_within_groups(df: DataFrame, group_cols: Sequence[str], id_col: str,
                        carry_cols: Sequence[str] = (), spread: int = 1,
                        ordered: bool = True, others: DataFrame | None = None) -> DataFrame:
    """Pairs (left, right) of rows sharing ``group_cols``, with ``left_<id> < right_<id>``.

    Output columns: ``left_<c>`` and ``right_<c>`` for ``id_col`` and each of
    ``carry_cols``.  With ``ordered=False`` every pair of distinct ids appears in
    both orders.  ``others`` gives the right rows when they are not those of ``df``.
    """
    cols = [id_col, *carry_cols]
    left = df.select(*group_cols, *[F.col(c).alias(f"left_{c}") for c in cols])
    right = (df if others is None else others).select(*group_cols, *[F.col(c).alias(f"right_{c}") for c in cols])
    keys = list(group_cols)
    if spread > 1:
        left = left.withColumn("_slice", F.pmod(F.xxhash64(f"left_{id_col}"), F.lit(spread)))
        right = right.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
        keys.append("_slice")
    cond = (F.col(f"left_{id_col}") < F.col(f"right_{id_col}")) if ordered else \
        (F.col(f"left_{id_col}") != F.col(f"right_{id_col}"))
    joined = left.join(right, keys, "inner").where(cond)
    return joined.select(*[F.col(f"left_{c}") for c in cols], *[F.col(f"right_{c}") for c in cols])
