"""String column expressions, all built from JVM-side Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, newline, carriage return, form feed, vertical tab.
WHITE_SPACE = "[ \\t\\n\\r\\f\\x0B]"


def strip_ws(col: Column | str) -> Column:
    """Remove surrounding white space (not only blanks)."""
    return F.regexp_replace(col, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def base_name(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def file_stem(path: Column | str) -> Column:
    """Base name without its last '.' and what follows; a leading dot starts no suffix."""
    name = base_name(path)
    before_last_dot = F.regexp_extract(name, r"(?s)^(.+)\.[^.]*$", 1)
    return F.when(before_last_dot != "", before_last_dot).otherwise(name)


def mask_digits(col: Column | str) -> Column:
    """Replace every maximal run of ASCII digits with a single '#'."""
    return F.regexp_replace(col, "[0-9]+", "#")
