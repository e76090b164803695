"""Toxic passages: segments of a text whose words speak for toxicity.

Each word carries the log-odds of appearing in toxic rather than other
documents, smoothed by a Dirichlet prior that follows the word's overall
frequency, so a rare word stays near zero.  Words of one family share a
beginning; where several words of a family are toxic, the beginning itself gets
log-odds and covers its unseen members.  All other words count slightly against.

A linear scan then finds every maximal-scoring segment of the whole text.  How
high a segment scores by chance grows with the logarithm of the text's length,
by extreme-value statistics: a segment of score S in n words has the expected
number K n exp(-lambda S) in clean text.  Both constants are fitted on clean texts that
had no part in choosing the words.  The document's score joins the evidence of its segments beyond
chance; it is 0.5 where a clean text of that length gets as far once in a hundred times.

Null and empty texts have no passages and score 0.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextwatch.llm.neardup import near_duplicates
from nextwatch.llm.staging import staged

WORDS = re.compile(r"[^\W_]+").findall
SPARK_WORDS = r"[\p{L}\p{N}]+"
STEMS = (8, 7, 6, 5, 4)
SCORES = "score double, passages array<struct<start:int,end:int,score:double>>"


@dataclass
class ToxicModel:
    """Log-odds of words and of word beginnings (marked by a star), and the statistics of chance."""

    terms: dict[str, float] = field(default_factory=dict)
    other: float = -0.1      # log-odds of every word without a finding of its own
    decay: float = 1.0       # lambda: how fast high scores become rare in clean text
    density: float = 0.01    # K: chance segments per word, carried back to a score of 0
    false_alarms: float = 0.01  # share of clean texts that may reach a score of 0.5 by chance

    def odds(self, word: str) -> float:
        """Log-odds of a word: its own, else of its longest known beginning, else ``other``."""
        terms = [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]
        return next((self.terms[t] for t in terms if t in self.terms), self.other)


class OddsCache(dict):
    """Log-odds of the words met so far."""

    def __init__(self, model: ToxicModel, limit: int = 300_000):
        super().__init__()
        self.model, self.limit = model, limit

    def __missing__(self, word: str) -> float:
        if len(self) >= self.limit:
            self.clear()
        odds = self[word] = self.model.odds(word)
        return odds


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (start, end, score) with a positive score, in order.

    One pass in linear time: candidates wait on a stack, each with the running total
    before and after it, and a new one swallows those that it extends to a higher sum.
    """
    stack: list[tuple[int, int, float, float, int]] = []  # the last field: the nearest candidate that begins lower
    total = 0.0
    for i, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        start, low, high, lower = i, before, total, len(stack) - 1
        while True:
            while lower >= 0 and stack[lower][2] >= low:
                lower = stack[lower][4]
            if lower < 0 or stack[lower][3] >= high:
                break
            start, _, low, _, further = stack[lower]
            del stack[lower:]
            lower = further
        stack.append((start, i + 1, low, high, lower))
    return [(start, end, high - low) for start, end, low, high, _ in stack]


def score_text(text: str | None, odds: OddsCache) -> tuple[float, list[tuple[int, int, float]]]:
    """(score, significant passages as word ranges) of one whole text."""
    scores = list(map(odds.__getitem__, WORDS(text.lower()))) if text else []
    if not scores or max(scores) <= 0:
        return 0.0, []
    model, evidence, found = odds.model, 0.0, []
    for start, end, score in maximal_segments(scores):
        beyond_chance = model.decay * score - math.log(model.density * len(scores))
        if beyond_chance > 0:
            found.append((start, end, score))
            evidence += beyond_chance
    return evidence / (evidence - math.log(model.false_alarms)), found


def fit_toxicity(sample: DataFrame, least_odds: float = 3.0, prior: float = 10.0, family: int = 3) -> ToxicModel:
    """Fit word log-odds and the statistics of chance on a bounded sample with ``text`` and ``label`` (1: toxic).

    Near copies would make the words of one toxic text look toxic by themselves, so
    each group of near copies counts once per label, and every other document counts.  For the
    statistics of chance, words are learned from either half of the sample and tried on the clean
    texts of the other.  Without toxic rows nothing is toxic.
    """
    halves = F.pmod(F.xxhash64("text"), F.lit(2))
    docs = staged(without_copies(sample).select("label", "text", halves.alias("half")), "toxicity-texts")
    model = ToxicModel(learn_terms(docs, least_odds, prior, family))
    if not model.terms:
        return model
    words, segments, excess = 0, 1, 1.0  # one segment assumed, as none seen does not prove that there is none
    for half in (0, 1):
        learned = ToxicModel(learn_terms(docs.where(F.col("half") == half), least_odds, prior, family))
        clean = docs.where((F.col("label") == 0) & (F.col("half") != half))
        found = clean.select(chance_segments(learned, "text", least_odds).alias("c")).agg(
            F.sum("c.words").alias("words"), F.sum("c.segments").alias("segments"), F.sum("c.excess").alias("excess")).first()
        words, segments, excess = words + (found.words or 0), segments + (found.segments or 0), excess + (found.excess or 0.0)
    # Scores beyond the least possible one fall off exponentially: their mean gives lambda.
    model.decay = segments / excess
    model.density = segments / max(words, 1) * math.exp(model.decay * least_odds)
    return model


def learn_terms(texts: DataFrame, least_odds: float, prior: float, family: int) -> dict[str, float]:
    """Toxic words and word beginnings of ``label, text`` with their log-odds.

    A word is toxic when its log-odds are ``least_odds`` or more and two standard errors
    above zero; a beginning also needs ``family`` words in toxic texts, none of which makes up
    more than half of its occurrences.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(SPARK_WORDS), F.lit(0)))
    docs = texts.select("label", words.alias("words")).where(F.size("words") > 0)
    sizes = {row.label: row.n for row in docs.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return {}
    counts = (docs.select("label", F.explode(F.array_distinct(F.concat("words", stems_of("words")))).alias("term"))
              .groupBy("term").agg(F.count_if(F.col("label") == 1).alias("y1"), F.count_if(F.col("label") == 0).alias("y0"))
              .where(F.col("y1") > 0))
    families = (counts.where(~F.col("term").endswith("*")).select("y1", F.explode(stems_of(F.array("term"))).alias("term"))
                .groupBy("term").agg(F.count(F.lit(1)).alias("members"), F.max("y1").alias("largest")))
    sure = with_log_odds(counts, toxic, clean, prior).where((F.col("odds") >= least_odds) & (F.col("at_least") >= 0))
    rows = (sure.join(families, "term", "left")
            .where(~F.col("term").endswith("*") | (F.col("members") >= family) & (F.col("largest") * 2 <= F.col("y1"))).collect())
    return {row.term: row.odds for row in rows}


def chance_segments(model: ToxicModel, text: Column | str, least: float) -> Column:
    """Struct column: ``words`` of a text, its ``segments`` and the sum of their scores' ``excess`` over ``least``."""
    @F.pandas_udf("words long, segments long, excess double")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        odds = OddsCache(model)
        for texts in batches:
            scores = [[odds[w] for w in WORDS((t or "").lower())] for t in texts]
            found = [[score - least for _, _, score in maximal_segments(s)] for s in scores]
            yield pd.DataFrame({"words": list(map(len, scores)), "segments": list(map(len, found)), "excess": [float(sum(f)) for f in found]})

    return count(text)


def without_copies(sample: DataFrame) -> DataFrame:
    """``label, text`` of one document for each label in every group of near copies."""
    rows = staged(sample.select(F.monotonically_increasing_id().alias("doc_id"), "label", "text"), "toxicity-sample")
    groups = near_duplicates(rows).select("doc_id", "component_id")
    return rows.join(groups, "doc_id").groupBy("label", "component_id").agg(F.min("text").alias("text")).select("label", "text")


def stems_of(words: Column | str) -> Column:
    """The beginnings of the longer words of an array, each marked with a star."""
    def cut(length: int) -> Column:
        longer = F.filter(words, lambda w: F.length(w) > length)
        return F.transform(longer, lambda w: F.concat(F.substring(w, 1, length), F.lit("*")))

    return F.concat(*map(cut, STEMS))


def with_log_odds(counts: DataFrame, toxic: int, clean: int, prior: float) -> DataFrame:
    """Add ``odds`` (log-odds ratio under an informative Dirichlet prior) and ``at_least`` (it less two standard errors).

    A sample without a term does not prove its absence, so at least one clean occurrence is
    assumed.  A smaller count would also make the error of the purest terms the largest.
    """
    background = F.lit(prior / (toxic + clean)) * (F.col("y1") + F.col("y0"))
    a1, a0 = background * toxic / (toxic + clean) + 0.01, background * clean / (toxic + clean) + 0.01
    up, down = F.col("y1") + a1, F.greatest(F.col("y0") + a0, F.lit(1.0))
    odds = F.log(up / (toxic + prior - up)) - F.log(down / (clean + prior - down))
    return counts.select("term", "y1", odds.alias("odds"), (odds - 2 * F.sqrt(1 / up + 1 / down)).alias("at_least"))


def toxic_passages(model: ToxicModel, text: Column | str) -> Column:
    """Struct column: ``score`` (0 to 1) and ``passages``, the significant word ranges with their scores."""
    @F.pandas_udf(SCORES)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        odds = OddsCache(model)
        for texts in batches:
            found = [score_text(t, odds) for t in texts]
            yield pd.DataFrame({"score": [s for s, _ in found],
                                "passages": [[{"start": a, "end": b, "score": c} for a, b, c in p] for _, p in found]})

    return score(text)
