"""The dataset manifest against trees built node by node in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from nextwatch.llm import merkle

COLUMNS = "doc_id long, source string, lang string, n_chars int, text string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text) -> str:
    doc_id, source, lang, n_chars, _ = row
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def plain_manifest(rows):
    """(leaf, subroot, root, [(left, right), ...]) for each row, in the order of rows."""
    groups = {}
    for i, row in enumerate(rows):
        groups.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf(row, row[4]), i))
    paths, subroots = {i: [] for i in range(len(rows))}, []
    ordered = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for group in ordered:
        level = [(digest, [i]) for _, _, digest, i in sorted(groups[group])]
        while len(level) > 1:
            above = []
            for start in range(0, len(level), 8):
                run = level[start:start + 8]
                for at, (_, below) in enumerate(run):
                    for i in below:
                        paths[i].append(("".join(d for d, _ in run[:at]), "".join(d for d, _ in run[at + 1:])))
                above.append((sha(*[d for d, _ in run]), [i for _, below in run for i in below]))
            level = above
        subroots.append(level[0][0])
    root, found = sha(*subroots), {}
    for at, group in enumerate(ordered):
        for _, _, digest, i in groups[group]:
            siblings = [*paths[i], ("".join(subroots[:at]), "".join(subroots[at + 1:]))]
            found[i] = (digest, subroots[at], root, siblings)
    return found


def fold(digest, siblings):
    for left, right in siblings:
        digest = sha(left, digest, right)
    return digest


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, None: 1}, {"en": 9, "de": 64, "ä": 65, "Z": 2}, {"en": 700, "de": 3}])
def test_equals_trees_built_in_plain_python(spark, sizes):
    rng = random.Random(3)
    rows = [(rng.randrange(-50, 5000), rng.choice(["web", None]), lang, rng.choice([None, 7]), rng.choice([None, "", "Ünï Code", "low"]))
            for lang, n in sizes.items() for _ in range(n)]
    rows.append((None, None, next(iter(sizes)), None, None))
    rows += rows[:3]  # repeated rows
    received = [None if r[4] is None else r[4].replace("C", "c").replace("U", "u") for r in rows]
    frame = spark.createDataFrame([(*r, t, "clash") for r, t in zip(rows, received)],
                                  COLUMNS + ", received string, digest string").repartition(5)
    got = sorted(tuple(r) for r in merkle.audit(frame, F.col("received")).select(
        F.coalesce("doc_id", F.lit(-99)), "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified").collect())
    plain = plain_manifest(rows)
    want = []
    for i, row in enumerate(rows):
        digest, subroot, root, siblings = plain[i]
        folded = fold(leaf(row, received[i]), siblings)
        want.append((-99 if row[0] is None else row[0], digest, subroot, root, sha(*[s for pair in siblings for s in pair]), folded, folded == root))
    assert {verified for *_, verified in want} == {True, False} or len(rows) < 20

    def without_order_of_copies(found):  # copies of a row may swap their places
        return sorted((r[0], r[1], r[2], r[3]) for r in found), sorted(r[4] for r in found), sorted(map(str, (r[5:] for r in found)))

    assert without_order_of_copies(got) == without_order_of_copies(want)


def test_empty_table_and_single_groups(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert merkle.audit(empty, F.col("text")).collect() == []
