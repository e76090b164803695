"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """Fold number of a row: CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % F.lit(folds)


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, rows_per_class: int,
                    folds: int = 5, held_out: int = 0) -> DataFrame:
    """At most ``rows_per_class`` documents of each label 0 and 1, as ``docs`` columns plus ``label``.

    ``docs`` may have a ``label`` of its own, which gives way.  Documents of the ``held_out`` fold and rows without a label never enter.  The
    sample takes the smallest hashes of ``doc_id``, so reruns agree, and its ids
    are few enough to broadcast whatever the size of ``docs``.
    """
    usable = (labels.where(F.col("doc_id").isNotNull() & (fold("doc_id", folds) != held_out))
              .select(F.col("doc_id").alias("_id"), F.col(target).cast("int").alias("label")))
    classes = [usable.where(F.col("label") == value).orderBy(F.xxhash64("_id"), "_id").limit(rows_per_class)
               for value in (0, 1)]
    chosen = reduce(DataFrame.unionByName, classes).dropDuplicates(["_id"])
    return docs.drop("label").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).drop("_id").where(F.col("text").isNotNull())
