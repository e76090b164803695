"""Language identification by compression.

Text compresses best with a dictionary of its own language.  For every language
in the training rows a dictionary of raw text is gathered; a document is cut
into blocks, each block is compressed with each language's dictionary, and the
language with the smallest total wins.  Blocks keep the dictionary relevant in
long texts, which would otherwise compress by their own beginning.

The win must be clear: where the runner-up needs less than ``min_margin`` more
bytes, ``accepted`` is false.  Texts that are null or hold no letter get ``und``
with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextwatch.functions.ranking import top_per_group

UNDETERMINED = "und"
PREDICTION = "lang_pred string, score double, margin double, accepted boolean"


def language_dictionaries(docs: DataFrame, rows_per_language: int = 64, chars_per_row: int = 1500) -> dict[str, bytes]:
    """Raw dictionary content for each non-null ``lang`` of ``docs``.

    Each dictionary joins excerpts of at most ``chars_per_row`` characters from at
    most ``rows_per_language`` documents (those with the smallest hash of
    ``doc_id``), so the model stays small however many documents there are.  An excerpt
    starts anywhere in its text, again by hash, so that what texts begin with does not fill the dictionary.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    start = (1 + F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - chars_per_row, F.lit(0)) + 1)).cast("int")
    excerpts = usable.select("lang", "doc_id", F.lower(F.substring("text", start, F.lit(chars_per_row))).alias("excerpt"))
    chosen = top_per_group(excerpts, ["lang"], [F.xxhash64("doc_id"), F.col("doc_id"), F.col("excerpt")],
                           rows_per_language)
    parts: dict[str, list[str]] = {}
    for row in chosen.select("lang", "rank", "excerpt").orderBy("lang", "rank").toLocalIterator():
        parts.setdefault(row.lang, []).append(row.excerpt)
    return {lang: "\n".join(texts).encode() for lang, texts in parts.items()}


class CompressionClassifier:
    """Compressors for each language, built once in each task."""

    def __init__(self, dictionaries: dict[str, bytes], min_margin: float, block: int, level: int):
        self.languages = sorted(dictionaries)
        self.min_margin, self.block = min_margin, block
        self.sizes = []
        for lang in self.languages:
            content = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=level)
            self.sizes.append(zstandard.ZstdCompressor(level=level, dict_data=content, write_content_size=False).compress)

    def predict(self, text: str | None) -> tuple[str, float, float, bool]:
        """(language, score, margin, accepted) of one text."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0, False
        raw = text.lower().encode("utf-8")
        blocks = [raw[i:i + self.block] for i in range(0, len(raw), self.block)]
        totals = np.array([sum(len(size(b)) for b in blocks) for size in self.sizes], float)
        best = int(totals.argmin())  # ties: the first language by name
        relative = totals / totals[best] - 1
        margin = float(np.delete(relative, best).min()) if len(totals) > 1 else 1.0
        score = float(1 / np.exp(-50 * relative).sum())
        return self.languages[best], score, margin, margin >= self.min_margin


def predict_language(text: Column | str, dictionaries: dict[str, bytes], min_margin: float = 0.01,
                     block: int = 2048, level: int = 3) -> Column:
    """Struct column (``lang_pred``, ``score``, ``margin``, ``accepted``) for a text column."""
    build = partial(CompressionClassifier, dictionaries, min_margin, block, level)

    @F.pandas_udf(PREDICTION)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = build()
        for texts in batches:
            yield pd.DataFrame([classifier.predict(t) for t in texts],
                               columns=["lang_pred", "score", "margin", "accepted"])

    return predict(text)
