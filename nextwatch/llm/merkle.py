"""A Merkle manifest of a dataset: one root digest that covers every row, and a proof for each row.

Rows are the leaves.  Every group of rows has a tree of its own: leaves ascend by id, and
every ``FANOUT`` consecutive nodes are hashed into the node above, until one is left, the
group's subroot.  The subroots, in order of their groups, are hashed into the root.

Nodes are labelled with the interval of leaf ranks that they cover.  A node's parent is the
one node of the next level whose interval contains its own, found by a join on the aligned
bucket that starts the parent's interval; the siblings of a node are what remains of the parent's
interval without its own, to its left and to its right.  So every step is a join or an
aggregation over at most ``FANOUT`` rows a group, ranks come from a range partitioning rather
than from a window over a group, and a group may hold any share of the rows.

Defined cases: a null field counts as ``-``; a null group is a group, and comes first; null ids come
first in their group; rows with equal ids are ordered by their digest, and each
gets its own proof; an empty table gives an empty result.  The subroots of all groups
belong to every proof, so groups should be few (sources, languages, days), not ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextwatch.llm.staging import staged

FANOUT = 8
SIBLINGS = "array<struct<left:string,right:string>>"


def record_digest(fields: Sequence[Column | str]) -> Column:
    """SHA-256 of the fields of a row, each as its UTF-8 length, a colon and its value, or ``-`` if null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def ranked_leaves(leaves: DataFrame) -> DataFrame:
    """Add ``tree`` (the number of the group), ``lo`` (rank in the group, from 0), ``hi`` and ``size`` of the group.

    ``leaves`` has ``group, id, digest``.  Rows are sorted over all partitions at once; a row's
    rank is its place in its partition behind all earlier partitions, less the rows of earlier groups.
    """
    parts = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["group", "id", "digest", "row"]  # the row number spreads equal rows over partitions
    placed = staged(leaves.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                    .withColumn("part", F.spark_partition_id())
                    .withColumn("place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)).drop("row"), "merkle-leaves")
    sizes = placed.groupBy("part", "group").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    earlier = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Few rows: one for each partition and one more for each group that begins inside one.
    starts = (sizes.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first"))
              .withColumn("size", F.sum("n").over(Window.partitionBy("group")))
              .select(F.col("part").alias("in"), F.col("group").alias("of"), "offset", "size",
                      F.dense_rank().over(Window.orderBy("group")).alias("tree")))
    ranked = placed.join(starts, (F.col("part") == F.col("in")) & F.col("group").eqNullSafe(F.col("of")))
    rank = F.col("place") + F.col("offset")
    return ranked.select("tree", "size", rank.alias("lo"), (rank + 1).alias("hi"),
                         *[c for c in placed.columns if c not in ("group", "part", "place")])


def families(nodes: DataFrame, width: int) -> DataFrame:
    """The nodes below each node of the next level: ``tree, size, lo, hi, members``; ``width`` leaves lie below that node."""
    members = F.array_sort(F.collect_list(F.struct("lo", "hi", "digest", *[c for c in nodes.columns if c not in
                                                                           ("tree", "size", "lo", "hi", "digest")])))
    return (nodes.groupBy("tree", "size", F.expr(f"lo DIV {width}").alias("bucket"))
            .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), members.alias("members")).drop("bucket"))


def joined(members: Column, keep=lambda member: F.lit(True)) -> Column:
    """The digests of the members that ``keep`` accepts, one after the other."""
    return F.array_join(F.transform(F.filter(members, keep), lambda m: m["digest"]), "")


def parents(family: DataFrame, width: int) -> DataFrame:
    """The nodes above each family; a tree that was already down to one node keeps it."""
    digest = F.when(F.col("size") * FANOUT <= width, F.col("members")[0]["digest"]).otherwise(F.sha2(joined(F.col("members")), 256))
    return family.select("tree", "size", "lo", "hi", digest.alias("digest"))


def descend(family: DataFrame, above: DataFrame, width: int) -> DataFrame:
    """Hand the ``siblings`` of the nodes above down to the members that their intervals contain, with the members' own."""
    above = above.select(F.col("tree").alias("_tree"), F.col("lo").alias("_lo"), F.col("hi").alias("_hi"),
                         *[c for c in above.columns if c not in ("tree", "size", "lo", "hi", "digest")])
    inside = ((F.col("tree") == F.col("_tree")) & (F.expr(f"lo DIV {width}") == F.expr(f"_lo DIV {width}"))
              & (F.col("_lo") <= F.col("lo")) & (F.col("hi") <= F.col("_hi")))
    spread = family.join(above, inside).drop("_tree", "_lo", "_hi", "lo", "hi").withColumn("m", F.explode("members"))
    own = F.struct(joined(F.col("members"), lambda o: o["hi"] <= F.col("m.lo")).alias("left"),
                   joined(F.col("members"), lambda o: o["lo"] >= F.col("m.hi")).alias("right"))
    siblings = F.when(F.col("size") * FANOUT <= width, F.col("siblings")).otherwise(F.concat(F.array(own), F.col("siblings")))
    return spread.withColumn("siblings", siblings).select("*", "m.*").drop("m", "members")


def prove(leaves: DataFrame, group_col: str, id_col: str, digest_col: str) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``siblings``, level by level from the leaf up to the root.

    Each element of ``siblings`` holds the digests to the ``left`` and to the ``right`` of the
    path, one after the other.  Columns of ``leaves`` other than the group come along.
    """
    carried = [c for c in leaves.columns if c not in (group_col, digest_col)]
    named = leaves.select(F.col(group_col).alias("group"), F.col(id_col).alias("id"), F.col(digest_col).alias("digest"),
                          F.struct(*carried).alias("entry"), F.monotonically_increasing_id().alias("row"))
    nodes = ranked_leaves(staged(named, "merkle-rows")).drop("id")
    largest = nodes.agg(F.max("size")).first()[0] or 1
    levels, width = [], FANOUT
    while not levels or width < largest * FANOUT:
        family = staged(families(nodes, width), "merkle-level")
        levels.append((family, width))
        nodes, width = parents(family, width), width * FANOUT
    in_order = Window.orderBy("tree")
    before, after = in_order.rowsBetween(Window.unboundedPreceding, -1), in_order.rowsBetween(1, Window.unboundedFollowing)
    tops = nodes.select("tree", "size", "lo", "hi", F.col("digest").alias("subroot"),  # one row for each group
                        F.array_join(F.collect_list("digest").over(before), "").alias("left"),
                        F.array_join(F.collect_list("digest").over(after), "").alias("right"))
    nodes = tops.select("tree", "size", "lo", "hi", "subroot", F.sha2(F.concat("left", "subroot", "right"), 256).alias("root"),
                        F.array(F.struct("left", "right")).cast(SIBLINGS).alias("siblings"))
    for family, width in reversed(levels):
        nodes = descend(family, nodes, width)
    return nodes.select("entry.*", F.col("digest").alias(digest_col), "subroot", "root", "siblings")


def fold(leaf: Column | str, siblings: Column | str) -> Column:
    """The root that follows from a leaf digest and its siblings."""
    return F.aggregate(siblings, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda digest, level: F.sha2(F.concat(level["left"], digest, level["right"]), 256))


def proof_digest(siblings: Column | str) -> Column:
    """SHA-256 of all siblings of a proof, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def audit(docs: DataFrame, received: Column | str) -> DataFrame:
    """Prove each document, then check the text that was ``received`` for it against the manifest.

    Documents are grouped by ``lang`` and covered with ``doc_id, source, lang, n_chars`` and
    ``text``.  Returns ``doc_id, leaf, subroot, root, proof_sha256``, all from ``docs`` itself,
    ``folded_root``, the root that the received text leads to, and ``verified``, whether that is the root.
    """
    known = ["doc_id", "source", "lang", "n_chars"]
    leaves = docs.select("doc_id", "lang", record_digest([*known, "text"]).alias("leaf"),
                         record_digest([*known, received]).alias("received"))
    folded = prove(leaves, "lang", "doc_id", "leaf").withColumn("folded_root", fold("received", "siblings"))
    return folded.select("doc_id", "leaf", "subroot", "root", proof_digest("siblings").alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
