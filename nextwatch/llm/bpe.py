"""Byte-pair encoding and decoding with a word-end vocabulary.

The vocabulary file is the JSON of the ``tokenizers`` library for a lower-casing
BPE whose last piece of each word carries a suffix such as ``</w>``.  Encoding
reproduces that library's ids without calling it:

1. control tokens written in the text are cut out and keep their own id;
2. the rest is composed (NFC), lower-cased and split into words by the file's pattern;
3. a word's bytes are merged pair by pair, lowest rank first, leftmost on ties.

For short words the merge step keeps the part boundaries and the rank of every
adjacent pair in two flat lists: it scans for the lowest rank, deletes that
boundary and refreshes the two neighbouring ranks.  Words over ``LONG_WORD``
parts take the same merges from a heap, so one endless word costs n log n.

Null texts encode as empty texts: no ids, decoded to an empty string.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LONG_WORD = 64
CACHED_WORDS = 150_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    shifted = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(shifted)) for b in range(256)]


class WordBpe(dict):
    """A loaded vocabulary; as a dict it maps each word met so far to its ids (packed int32)."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = model["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split).findall
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.letters = byte_letters()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        packed = self[word] = np.array([self.ids[p] for p in self.merge(word)], np.int32).tobytes()
        return packed

    def merge(self, word: str) -> list[str]:
        """The pieces of one word."""
        parts = [self.letters[b] for b in word.encode("utf-8")]
        parts[-1] += self.suffix
        return self._merge_long(parts) if len(parts) > LONG_WORD else self._merge_short(parts)

    def _merge_short(self, parts: list[str]) -> list[str]:
        rank_of, none = self.ranks.get, len(self.ranks)
        ranks = [rank_of(pair, none) for pair in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) < none:
            i = ranks.index(lowest)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of((parts[i - 1], parts[i]), none)
            if i < len(ranks):
                ranks[i] = rank_of((parts[i], parts[i + 1]), none)
        return parts

    def _merge_long(self, parts: list[str | None]) -> list[str]:
        count, rank_of = len(parts), self.ranks.get
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        heap = [(rank, i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                if (rank := rank_of((a, b))) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= count or parts[j] != right:
                continue  # one of the two has been merged since
            parts[i], parts[j] = left + right, None
            after[i] = k = after[j]
            if k < count:
                before[k] = i
            for a, b in ((before[i], i), (i, k)):
                if a >= 0 and b < count and (rank := rank_of((parts[a], parts[b]))) is not None:
                    heapq.heappush(heap, (rank, a, parts[a], parts[b]))
        return [p for p in parts if p is not None]

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text."""
        if not text:
            return np.empty(0, np.int32)
        packed = []
        for piece in self.cut(text):
            if piece in self.special:
                packed.append(np.int32(self.special[piece]).tobytes())
            elif piece:
                # Lower-casing goes letter by letter: a capital sigma never becomes a final one.
                plain = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
                packed.extend(map(self.__getitem__, self.words(plain)))
        return np.frombuffer(b"".join(packed), np.int32)

    def decode(self, ids) -> str:
        """The tokens of ``ids`` as text, separated by blanks, control tokens and word ends included."""
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def vocabulary(path: str) -> WordBpe:
    """The vocabulary at ``path``, loaded once in each Python process."""
    return WordBpe(path)


def encode_texts(docs: DataFrame, path: str, keep: Sequence[str], text_col: str = "text", rows: int = 128) -> DataFrame:
    """The ``keep`` columns of ``docs`` and ``token_ids`` (``array<int>``), the ids of each text.

    ``path`` names the vocabulary file; every executor must be able to read it.  Ids take
    more room than text, so they leave Python ``rows`` documents at a time.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(path)
        for batch in batches:
            for part in (batch.slice(start, rows) for start in range(0, batch.num_rows, rows)):
                ids = [words.encode(text) for text in part.column(part.num_columns - 1).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], lists], names=[*keep, "token_ids"])

    schema = T.StructType([*(docs.schema[c] for c in keep), T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    return docs.select(*keep, F.col(text_col).alias("_text")).mapInArrow(encode, schema)


def decode_ids(ids: Column | str, path: str) -> Column:
    """Column of the text that a column of token ids decodes to (null ids: empty)."""
    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        return pd.Series([vocabulary(path).decode(() if r is None else r.tolist()) for r in rows], dtype=object)

    return decode(ids)
