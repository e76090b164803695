"""Schemas of the service's input tables and a schema-checked reader.

Every job reads its inputs through :func:`read_table`, which fails fast when a
column is missing or has another type, and projects the table to the declared
columns so that Parquet column pruning applies from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from nextwatch.session import table_path

_L, _I, _S, _TS = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "titles": _schema(("anime_id", _L), ("title", _S), ("alt_title", _S), ("kind", _S),
                      ("genres", T.ArrayType(_S)), ("studio", _S), ("episodes", _I),
                      ("start_year", _I), ("age_rating", _S)),
    "viewers": _schema(("user_id", _L), ("handle", _S), ("country", _S), ("signup_ts", _TS),
                       ("birth_year", _I), ("plan", _S)),
    "watch_events": _schema(("event_id", _L), ("user_id", _L), ("anime_id", _L), ("episode", _I),
                            ("action", _S), ("watched_sec", _I), ("ts", _TS), ("received_at", _TS),
                            ("client", _S), ("props", _S)),
    "ratings": _schema(("rating_id", _L), ("user_id", _L), ("anime_id", _L), ("score", _I),
                       ("rated_at", _TS)),
    "list_changes": _schema(("change_seq", _L), ("user_id", _L), ("anime_id", _L), ("op", _S),
                            ("status", _S), ("episodes_seen", _I), ("changed_at", _TS)),
    "log_lines": _schema(("file_path", _S), ("line_no", _L), ("value", _S)),
    "commit_files": _schema(("change_id", _L), ("commit_sha", _S), ("committed_at", _TS),
                            ("status", _S), ("path", _S)),
}


class SchemaMismatch(ValueError):
    """An input table lacks a declared column or stores it with another type."""


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Fail on a missing or mistyped column; return ``df`` projected to the declared columns."""
    expected = SCHEMAS[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(f"column {field.name} is {actual[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    return df.select(*expected.fieldNames())


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` and check it against its declared schema."""
    return check_schema(spark.read.parquet(table_path(root, name)), name)
