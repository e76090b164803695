"""Mixing sources of documents to target weights.

Sizes are counted in words.  The mix holds ``volume`` times all words; sources share
it by weight, but none gives more than ``most`` times its own words, and what it
cannot give goes to the others by weight.

Sampling works on blocks of equally many words.  Every source is split by a seeded
hash into shards of bounded size, and a shard's documents lie end to end in seeded
order as a ring of words.  Blocks go to the sources, and a source's blocks to its
shards, by the Sainte-Lague method: the next block always goes to the highest quotient
target / (2 * blocks so far + 1).  A shard then gives as many blocks as its quota, from
the start of its ring on and around again if need be.  So documents stay whole but for
the last of a shard, and only counts per shard are ever compared with each other.

Null texts and texts without words have size 0 and are never taken.  Everything is
expressed in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextwatch.llm.staging import staged

BLOCK_WORDS = 16
SHARD_WORDS = 1_000_000
SPACES = " \t\n\x0b\x0c\r"


def word_count(text: Column | str) -> Column:
    """Number of words: runs of characters other than the ASCII white space."""
    words = F.regexp_replace(F.translate(text, SPACES[1:], " " * 5), "[^ ]+", "x")
    return F.coalesce(F.length(F.translate(words, " ", "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int], volume: float, most: float) -> DataFrame:
    """Add ``party`` (the source's number) and ``target``, the words it should give, to ``source, source_size``.

    Weights repeat over the sources in code-point order, null last.  Sources that cannot
    give their share are those with the least room per weight: in that order, a source is
    filled up as long as its share of what is left exceeds its room.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source"))).cast("long")
    by_room = Window.orderBy(F.col("room") / F.col("weight"), "party")
    earlier, everything = by_room.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = volume * F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    levels = (sizes.withColumn("party", number)
              .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), ((F.col("party") - 1) % len(weights) + 1).cast("int")))
              .withColumn("room", F.col("source_size") * F.lit(float(most)))
              .withColumn("level", F.when(left * F.col("weight") <= F.col("room") * weight_left, left / weight_left)))
    # The first source that is not filled sets the words per weight for all after it, whose own level is lower.
    level = F.coalesce(F.max("level").over(everything) * F.col("weight"), F.col("room"))
    return levels.select("source", "source_size", "party", F.least("room", level).alias("target"))


def apportion(parties: DataFrame, group: Sequence[str], weight: str, seats: Column, seats_name: str) -> DataFrame:
    """Add ``seats_name``: the group's ``seats`` divided by the Sainte-Lague method.

    With n parties, the highest quotients that matter lie within n seats of exact
    proportion.  Each party is given the seats that are surely its own; the few open
    ones, at most 2 n of them, are ranked by quotient.  ``parties`` needs a unique ``party``.
    """
    whole = Window.partitionBy(*group)
    exact = F.col("_seats") * F.col(weight) / F.col("_total")
    spread = F.col("_parties") / 2 * F.col(weight) / F.col("_total")
    ranked = Window.partitionBy(*group).orderBy(F.desc("_quotient"), F.col("party"))
    bounded = (parties.withColumn("_seats", seats).withColumn("_total", F.sum(weight).over(whole))
               .withColumn("_parties", F.count(F.lit(1)).over(whole)).where(F.col(weight) > 0)
               .withColumn("_sure", F.greatest(F.floor(exact - spread + 0.5) - 1, F.lit(0)).cast("long"))
               .withColumn("_open", F.greatest(F.ceil(exact + spread + 0.5) + 1, F.col("_sure") + 1).cast("long")))
    offers = (bounded.select(*group, "party", weight, "_seats", "_sure",
                             F.sum("_sure").over(whole).alias("_given"), "_open")
              .select("*", F.explode(F.sequence("_sure", "_open")).alias("_seat"))
              .withColumn("_quotient", F.col(weight) / (2 * F.col("_seat") + 1))
              .withColumn("_won", F.row_number().over(ranked) <= F.col("_seats") - F.col("_given")))
    return (offers.groupBy(*group, "party")
            .agg((F.first("_sure") + F.count_if("_won")).alias(seats_name)))


def mix(docs: DataFrame, weights: Sequence[int], volume: float = 1.5, most: float = 2.0, seed: int = 17,
        row_col: str | None = None) -> DataFrame:
    """How much of each document the mix takes.

    Returns ``doc_id, source, size, source_size, target, taken``; ``taken`` counts words,
    repeats included.  Where ids may be null or repeated, ``row_col`` names a unique number of each row,
    which is returned too, as ``row``.
    """
    row = F.col(row_col) if row_col else F.lit(0)
    sized = staged(docs.select("doc_id", "source", word_count("text").alias("size"), row.cast("long").alias("row")), "mix-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = staged(source_targets(sizes, weights, volume, most), "mix-targets")
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / BLOCK_WORDS).cast("long")
    source_quotas = apportion(targets, [], "target", blocks, "source_blocks").withColumnRenamed("party", "source_no")

    named = targets.select(F.col("source").alias("named"), F.col("party").alias("source_no"), "source_size", "target",
                           F.greatest(F.ceil(F.col("source_size") / SHARD_WORDS), F.lit(1)).alias("shards"))
    placed = (sized.join(named, F.col("source").eqNullSafe(F.col("named")))
              .withColumn("party", F.pmod(F.xxhash64(F.coalesce("doc_id", "row"), F.lit(seed)), F.col("shards"))).drop("named", "shards"))
    shards = placed.groupBy("source_no", "party").agg(F.sum("size").alias("ring"))
    quotas = apportion(shards.join(source_quotas, "source_no"), ["source_no"], "ring", F.col("source_blocks"), "blocks")

    shard = Window.partitionBy("source_no", "party")
    order = shard.orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), F.col("doc_id"), F.col("row")).rowsBetween(Window.unboundedPreceding, 0)
    laid = placed.withColumn("end", F.sum("size").over(order)).withColumn("ring", F.greatest(F.sum("size").over(shard), F.lit(1)))
    words = F.least(F.coalesce("blocks", F.lit(0)) * BLOCK_WORDS, (F.col("ring") * F.lit(float(most))).cast("long"))
    last_round = words % F.col("ring") - F.col("end") + F.col("size")
    taken = F.col("size") * F.floor(words / F.col("ring")) + F.greatest(F.least(F.col("size"), last_round), F.lit(0))
    return (laid.join(quotas, ["source_no", "party"], "left")
            .select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"), *["row"] * bool(row_col)))


def apply_mix(docs: DataFrame, mixed: DataFrame, row_col: str | None = None) -> DataFrame:
    """The documents as the mix repeats them: ``docs`` rows once per full or partial round.

    Rows meet their share by ``doc_id``, or by ``row_col`` where :func:`mix` was given one.

    A document taken in part keeps its first ``taken`` words and what lies between them, and
    a null ``n_chars`` or the new length.  Documents that the mix does not take are left out.
    """
    rounds = F.sequence(F.lit(0), F.ceil(F.col("_taken") / F.col("_size")).cast("int") - 1)
    chosen = (mixed.where(F.col("taken") > 0)
              .select(F.col("row" if row_col else "doc_id").alias("_id"), F.col("taken").alias("_taken"), F.col("size").alias("_size")))
    repeated = (docs.join(chosen, F.col(row_col or "doc_id") == F.col("_id"))
                .withColumn("_round", F.explode(rounds))
                .withColumn("_words", F.least("_size", F.col("_taken") - F.col("_round") * F.col("_size"))))
    pieces = F.split("text", r"(?<=[ \t\n\x0B\f\r])(?=[^ \t\n\x0B\f\r])")
    # White space before the first word is a piece of its own.
    first = F.col("text").rlike(r"^[ \t\n\x0B\f\r]").cast("int")
    part = F.array_join(F.slice(pieces, F.lit(1), (F.col("_words") + first).cast("int")), "")
    cut = F.col("_words") < F.col("_size")
    changed = {"text": F.when(cut, part).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(cut, F.length(part)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return repeated.withColumns(changed).select(docs.columns)
