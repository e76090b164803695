"""Token counts under a unigram vocabulary, without producing the tokens.

The best segmentation of a word is found by dynamic programming from left to
right, and the score at a position depends only on the letters before it.  So
distinct words form a trie whose nodes have the forward score and the
token count of their prefix: words that begin alike share that work.  Words in sorted
order visit this trie depth first, which needs only the nodes of the open path;
what stays is the count of each word.

A letter that no piece covers counts one token per UTF-8 byte, scored below
every piece.  Equal scores take the fewer tokens.  Null and blank texts have no
tokens.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_START = "▁"
KEPT_LETTERS = 8_000_000   # letters of words whose counts are remembered
TEXTS_AT_ONCE = 512
NO_PIECE = object()


def ranked_pieces(path: str) -> dict[str, float]:
    """Pieces of a sentencepiece vocabulary with log-probabilities by Zipf's law.

    The file orders its pieces from frequent to rare but holds no probabilities, so
    the r-th piece gets probability 1 / (r * H), H being the harmonic sum.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / r for r in range(1, len(pieces) + 1)))
    return {piece: -math.log(r) - total for r, piece in enumerate(pieces, 1)}


class TokenCounter:
    """Counts tokens of words and remembers the counts."""

    def __init__(self, pieces: dict[str, float]):
        self.unknown = min(pieces.values(), default=0.0) - 10
        # Every ending of a piece, so that a search from a letter backwards knows where no piece can begin.
        self.endings: dict[str, float | None] = {piece[i:]: None for piece in pieces for i in range(1, len(piece))}
        self.endings.update(pieces)
        self.counts: dict[str, int] = {}
        self.letters = 0

    def count_texts(self, texts: Sequence[str | None]) -> list[int]:
        """Tokens of each text, split into words at white space."""
        split = [text.split() if text else [] for text in texts]
        if self.letters > KEPT_LETTERS:
            self.counts, self.letters = {}, 0
        self.add(set().union(*split).difference(self.counts))
        return [sum(map(self.counts.__getitem__, words)) for words in split]

    def add(self, words: Iterable[str]) -> None:
        """Count the tokens of new words."""
        known, unknown, before = self.endings.get, self.unknown, ""
        scores, tokens = array("d", [0.0]), array("q", [0])  # of each prefix of the word before
        for word in sorted(words):
            marked, shared = WORD_START + word, 0
            for letter, other in zip(marked, before):
                if letter != other:
                    break
                shared += 1
            del scores[shared + 1:], tokens[shared + 1:]
            for end in range(shared + 1, len(marked) + 1):
                letter = marked[end - 1]
                size = 1 if letter < "\x80" else len(letter.encode("utf-8", "surrogatepass"))
                best, fewest = scores[end - 1] + unknown * size, tokens[end - 1] + size
                for start in range(end - 1, -1, -1):
                    score = known(marked[start:end], NO_PIECE)
                    if score is NO_PIECE:
                        break
                    if score is not None:
                        score += scores[start]
                        if score > best or score == best and tokens[start] + 1 < fewest:
                            best, fewest = score, tokens[start] + 1
                scores.append(best)
                tokens.append(fewest)
            self.counts[word], before = tokens[-1], marked
            self.letters += len(word)


def count_tokens(text: Column | str, pieces: dict[str, float]) -> Column:
    """Column of token counts (``long``) of a text column, split into words at white space."""
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(pieces)
        for texts in batches:
            found = []
            for start in range(0, len(texts), TEXTS_AT_ONCE):
                found += counter.count_texts(texts.iloc[start:start + TEXTS_AT_ONCE].tolist())
            yield pd.Series(found, dtype="int64")

    return count(text)
