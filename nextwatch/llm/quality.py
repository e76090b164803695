"""Quality classifier: a factorisation machine over words, structure and metadata.

A document becomes a sparse vector of three kinds of features: its distinct
words (hashed), structure statistics of the whole text cut into steps (share of
upper case, of symbols, of repeated words, ...), and metadata columns that the
caller names.  The machine scores it as

    bias + sum(w_i x_i) + sum over pairs of <v_i, v_j> x_i x_j

where the pair term costs linear time, as half of (sum of v_i x_i)^2 less the
sum of (v_i x_i)^2 in each of the few dimensions of v.

It is fitted on a bounded sample of labelled rows, half of each class, so a score
is calibrated to even odds.  Null and empty texts have structure features only
and get a score like any other; null metadata adds no feature.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
STEPS = 12
CACHED_WORDS = 300_000

# Classes of UTF-8 bytes: upper case, lower case (every letter beyond ASCII
# counts here), digit, white space other than a line end, line end, symbol.
UPPER, LOWER, DIGIT, BLANK, LINE, SYMBOL = range(6)
BYTE_CLASS = np.array([UPPER if 65 <= b <= 90 else LOWER if 97 <= b <= 122 or b >= 128 else DIGIT if 48 <= b <= 57
                       else LINE if b == 10 else BLANK if b in (32, 9, 11, 12, 13) else SYMBOL for b in range(256)])


class Features(dict):
    """Feature extraction; as a dict it maps each word met so far to its bucket."""

    def __missing__(self, word) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        bucket = self[word] = xxhash.xxh32_intdigest(word) % BUCKETS
        return bucket

    @staticmethod
    def structure(raw: bytes, words: list[bytes], distinct: int) -> list[float]:
        """Shares between 0 and 1 that describe the form of a text."""
        size, n = max(len(raw), 1), max(len(words), 1)
        counts = np.bincount(BYTE_CLASS[np.frombuffer(raw, np.uint8)], minlength=6)
        letters = max(counts[UPPER] + counts[LOWER], 1)
        lines = [x for x in raw.split(b"\n") if x.strip()]
        repeated_lines = 1 - len(set(lines)) / len(lines) if lines else 0
        pairs = len(set(zip(words, words[1:]))) / max(len(words) - 1, 1)
        return [counts[UPPER] / letters, counts[DIGIT] / size, counts[SYMBOL] / size, counts[LINE] / n,
                distinct / n, pairs, repeated_lines, min(len(raw) / n / 20, 1.0), min(np.log2(size) / 20, 1.0),
                raw.count(b"!") / n, raw.count(b"|") / n]

    def of(self, text: str | None, metadata: Sequence = ()) -> tuple[np.ndarray, np.ndarray]:
        """(indexes, values) of one document."""
        raw = (text or "").encode("utf-8", "surrogatepass")
        words = raw.split()
        distinct = set(words)
        named = [f"structure {i} {int(min(max(x, 0), 1) * STEPS)}" for i, x in enumerate(self.structure(raw, words, len(distinct)))]
        for i, value in enumerate(metadata):
            if isinstance(value, str) or value is not None and value == value:
                step = value if isinstance(value, str) else int(np.sign(value) * np.log2(1 + abs(float(value))))
                named.append(f"metadata {i} {step}")
        index = np.fromiter(map(self.__getitem__, [*named, *distinct]), np.int32, len(named) + len(distinct))
        values = np.full(len(index), 1 / np.sqrt(max(len(distinct), 1)), np.float32)
        values[:len(named)] = 1 / np.sqrt(len(named))
        return index, values


class FactorisationMachine:
    """Bias, weights ``w`` and factors ``v``, one row per bucket."""

    def __init__(self, factors: int = 6, seed: int = 7):
        self.bias = 0.0
        self.table = np.zeros((BUCKETS, factors + 1), np.float32)
        self.table[:, 1:] = np.random.default_rng(seed).normal(0, 0.05, (BUCKETS, factors))

    def margins(self, index: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Raw scores of documents that lie end to end (each starts at ``starts``), and sums of v x."""
        rows = self.table[index] * values[:, None]
        sums = np.add.reduceat(rows, starts)
        squares = np.add.reduceat(rows[:, 1:] ** 2, starts)
        return self.bias + sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - squares).sum(1), sums[:, 1:]

    def scores(self, features: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Probability of label 1 for each (indexes, values)."""
        if not features:
            return np.empty(0)
        sizes = [len(i) for i, _ in features]
        raw, _ = self.margins(np.concatenate([i for i, _ in features]), np.concatenate([v for _, v in features]),
                              np.cumsum([0, *sizes[:-1]]))
        return 1 / (1 + np.exp(-np.clip(raw.astype(float), -30, 30)))

    def fit(self, features: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 12,
            batch: int = 64, rate: float = 0.15, decay: float = 1e-5, seed: int = 7) -> FactorisationMachine:
        """Minimise the class-balanced log loss by AdaGrad over small batches."""
        rng, seen = np.random.default_rng(seed), np.full_like(self.table, 1e-6)
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for chosen in (order[i:i + batch] for i in range(0, len(order), batch)):
                sizes = np.array([len(features[k][0]) for k in chosen])
                index = np.concatenate([features[k][0] for k in chosen])
                values = np.concatenate([features[k][1] for k in chosen])[:, None]
                raw, sums = self.margins(index, values[:, 0], np.cumsum([0, *sizes[:-1]]))
                error = weight[chosen] * (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[chosen]) / len(chosen)
                factors = self.table[index, 1:]
                slope = np.concatenate([values, values * (np.repeat(sums, sizes, 0) - factors * values)], 1)
                slope = slope * np.repeat(error, sizes)[:, None]
                unique, where = np.unique(index, return_inverse=True)
                total = np.zeros((len(unique), slope.shape[1]), np.float32)
                np.add.at(total, where, slope)
                total += decay * self.table[unique]
                seen[unique] += total ** 2
                self.table[unique] -= rate * total / np.sqrt(seen[unique])
                self.bias -= rate * float(error.sum())
        return self


def rows_of(batch: pd.Series | tuple[pd.Series, ...]) -> Iterator[tuple[str | None, tuple]]:
    """(text, metadata) of each row; Spark hands over a bare series when text is the only column."""
    texts, *metadata = batch if isinstance(batch, tuple) else (batch,)
    return zip(texts, zip(*metadata) if metadata else [()] * len(texts))


def fit_quality(sample: DataFrame, metadata: Sequence[str] = ()) -> FactorisationMachine:
    """Fit the machine on a bounded sample with ``doc_id``, ``text``, ``label`` and metadata columns.

    Executors turn the texts into features; only those reach the driver.  A sample
    without rows gives a machine that scores every document near one half.
    """
    @F.pandas_udf("index array<int>, weight array<float>")
    def extract(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        features = Features()
        for batch in batches:
            yield pd.DataFrame([features.of(t, m) for t, m in rows_of(batch)], columns=["index", "weight"])

    rows = sample.select("doc_id", "label", extract("text", *metadata).alias("f")).select("doc_id", "label", "f.*").toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    machine = FactorisationMachine()
    if len(rows):
        machine.fit([(np.asarray(i, np.int32), np.asarray(v, np.float32)) for i, v in zip(rows["index"], rows["weight"])],
                    rows["label"].to_numpy(float))
    return machine


def quality_score(machine: FactorisationMachine, text: Column | str, metadata: Sequence[str] = ()) -> Column:
    """Column with the probability (``double``) that a document has label 1."""
    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        features = Features()
        for batch in batches:
            found = [features.of(t, m) for t, m in rows_of(batch)]
            # Some hundred documents at a time bound the matrix of their features.
            yield pd.Series(np.concatenate([machine.scores(found[i:i + 256]) for i in range(0, len(found), 256)] or [[]]))

    return score(text, *metadata)
