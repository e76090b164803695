"""Property checks against brute-force Python versions on generated inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from nextwatch.functions.pairs import pairs_within_groups
from nextwatch.functions.timeparse import parse_log_time
from nextwatch.operators.commits import untested_sources

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.sets(st.tuples(st.integers(0, 3), st.integers(0, 30)), min_size=1, max_size=40), st.integers(1, 5))
def test_sliced_pairs_equal_plain_pairs(spark, rows, spread):
    df = spark.createDataFrame(sorted(rows), "g int, id int")
    expected = sorted((a, b) for ga, a in rows for gb, b in rows if ga == gb and a < b)
    got = sorted((r.left_id, r.right_id) for r in pairs_within_groups(df, ["g"], "id", spread=spread).collect())
    assert got == expected


_STEM = st.text(alphabet="ab_c.%Ü", min_size=1, max_size=6)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 2), st.sampled_from(["source", "test", "other"]), _STEM),
                min_size=1, max_size=25))
def test_substring_match_equals_brute_force(spark, rows):
    data = [(cid, f"{kind}/{i}", kind, stem) for i, (cid, kind, stem) in enumerate(rows)]
    df = spark.createDataFrame(data, "change_id long, path string, kind string, stem string")
    got = sorted((r.change_id, r.path) for r in untested_sources(df).collect())
    expected = sorted((c, p) for c, p, k, s in data if k == "source"
                      and not any(c2 == c and k2 == "test" and s in s2 for c2, _, k2, s2 in data))
    assert got == expected


_OFFSETS = st.sampled_from(["+0000", "+0900", "+0530", "-0800", "+09:00", "+1900", "Z"])


@SETTINGS
@given(st.integers(2023, 2025), st.integers(1, 13), st.integers(1, 31), st.integers(0, 24),
       st.integers(0, 59), st.integers(0, 60), st.integers(0, 999_999), _OFFSETS)
def test_log_time_equals_python_parse(spark, y, mo, d, h, mi, s, us, off):
    token = f"{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}.{us:06d}{off}"
    got = spark.createDataFrame([(token,)], "t string").select(parse_log_time("t").alias("ts")).first().ts
    try:
        parsed = dt.datetime.strptime(token, "%Y-%m-%dT%H:%M:%S.%f%z") if len(off) == 5 and off[3] != ":" else None
    except ValueError:
        parsed = None
    if parsed is not None and int(off[1:3]) > 18:
        parsed = None
    expected = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None) if parsed else None
    assert got == expected
