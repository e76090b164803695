"""Intermediate tables, written to the session's shared folder and read back.

A written table cuts the lineage: if executors are lost, later steps read it again
instead of repeating the work before it.  It also has a known size, which lets Spark
broadcast small tables by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextwatch.session import new_run_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table in a new folder and read back with its own schema."""
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> tuple[DataFrame, str]:
    """``df``, written once, with a number for each row, and the name of that column.

    Numbers tell rows apart whose ids are null or repeated.
    """
    name = "row_no"
    while name in df.columns:
        name += "_"
    return staged(df.withColumn(name, F.monotonically_increasing_id()), "numbered-rows"), name
