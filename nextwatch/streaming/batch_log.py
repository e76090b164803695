"""Idempotent per-micro-batch output for ``foreachBatch`` sinks.

Each micro-batch writes its rows into its own ``batch_id=<n>`` partition with
dynamic partition overwrite.  Spark may run a micro-batch again after a
failure; the rerun replaces that partition with the same rows, so nothing is
lost or written twice.  Readers merge the partitions: appended records are
simply unioned, upserted keys keep their latest version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as the partition of micro-batch ``batch_id`` under ``path``, replacing it if present."""
    (df.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COL).parquet(path))


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batch partitions under ``path`` (with ``batch_id``), or an empty frame if none was written."""
    try:
        return spark.read.schema(schema.add(BATCH_COL, T.LongType())).parquet(path)
    except Exception as err:  # no batch written yet: the folder does not exist
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def latest_versions(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row written by the latest micro-batch (an upsert log read as a table)."""
    others = [c for c in batches.columns if c not in keys and c != BATCH_COL]
    latest = batches.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(BATCH_COL)).alias("_v"))
    return latest.select(*keys, "_v.*")
