"""Conversations as training text, in windows of a token budget.

The template writes system turns as ``<<SYS>>text<</SYS>>``, user turns as
``[INST]text[/INST]``, assistant turns as ``<s>text</s>`` and any other role as
``[ROLE]role[TEXT]text[/ROLE]``.  Such control strings inside a text get a backslash
after their bracket (one more, if they have some), so a text can neither end its own
turn nor start another, and reading back removes exactly that backslash.

A conversation beyond the budget becomes several windows.  Running totals of its turns'
tokens choose spans that end with a turn.  Every window keeps a leading system turn of up to
half the budget and repeats the latest turns before its span within ``history`` tokens; a longer
system turn stands in its own place only.  The loss mask covers
the assistant texts of the span only, so each is learned once.  A single turn larger than
the budget gets a window of its own and is never cut.

Turns are ordered by ``turn`` (null first), then role and text.  Null texts and roles
count as empty.  A conversation is streamed through its task and never held whole.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FORMS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
ROLE, TEXT, ROLE_END = "[ROLE]", "[TEXT]", "[/ROLE]"
CONTROL = re.compile(r"(\[|<<?)(\\*)(/?(?:INST|SYS|ROLE|TEXT|s)(?:\]|>>?))")
TOKENS = re.compile(r"\w+|[^\w\s]")
WINDOWS = ("conv_id long, window long, formatted string, loss array<struct<start:int,end:int>>, "
           "n_repeated int, n_tokens long")
Turn = tuple[str, str, int]


def escape(text: str) -> str:
    """``text`` with a backslash inside every control string."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return CONTROL.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def count_tokens(text: str) -> int:
    """Words and single symbols, a tokenizer-free measure of length."""
    return sum(1 for _ in TOKENS.finditer(text))


def render(turns: list[Turn], learned_from: int) -> tuple[str, list[dict[str, int]]]:
    """The formatted turns, and the places of assistant texts from turn ``learned_from`` on."""
    parts, spans, at = [], [], 0
    for i, (role, text, _) in enumerate(turns):
        opening, closing = FORMS.get(role, (ROLE + escape(role) + TEXT, ROLE_END))
        body = escape(text)
        if role == "assistant" and i >= learned_from:
            spans.append({"start": at + len(opening), "end": at + len(opening) + len(body)})
        parts += [opening, body, closing]
        at += len(opening) + len(body) + len(closing)
    return "".join(parts), spans


def parse(formatted: str) -> Iterator[tuple[str, str]]:
    """(role, text) of every turn in a formatted window."""
    at = 0
    while at < len(formatted):
        role = next((r for r, (opening, _) in FORMS.items() if formatted.startswith(opening, at)), None)
        if role is None:
            start = formatted.index(TEXT, at)
            role, closing = unescape(formatted[at + len(ROLE):start]), ROLE_END
            start += len(TEXT)
        else:
            opening, closing = FORMS[role]
            start = at + len(opening)
        end = formatted.index(closing, start)
        yield role, unescape(formatted[start:end])
        at = end + len(closing)


class Windows:
    """Collects the turns of one conversation and cuts them into windows."""

    def __init__(self, conv_id: int, budget: int, history: int):
        self.conv_id, self.budget, self.history = conv_id, budget, history
        self.system: list[Turn] = []
        self.past: deque[Turn] = deque()
        self.repeated: list[Turn] = []
        self.span: list[Turn] = []
        self.total = self.past_total = self.number = self.turns = 0

    def add(self, role: str, text: str) -> Iterator[tuple]:
        """Take one turn; yields a window when the turn no longer fits."""
        turn = (role, text, count_tokens(text) + 2)
        if self.span and self.total + turn[2] > self.budget:
            yield self.close()
            self.repeated = self.system + list(self.past)
            # Repeated turns make room for a large new one.
            while len(self.repeated) > len(self.system) and self._repeated_total() + turn[2] > self.budget:
                del self.repeated[len(self.system)]
            self.total = self._repeated_total()
        self.span.append(turn)
        self.total += turn[2]
        if role == "system" and not self.turns and turn[2] * 2 <= self.budget:
            self.system = [turn]
        else:
            self.past.append(turn)
            self.past_total += turn[2]
            while self.past_total > self.history:
                self.past_total -= self.past.popleft()[2]
        self.turns += 1

    def _repeated_total(self) -> int:
        return sum(t[2] for t in self.repeated)

    def close(self) -> tuple:
        """The current window as an output row."""
        formatted, spans = render(self.repeated + self.span, len(self.repeated))
        row = (self.conv_id, self.number, formatted, spans, len(self.repeated), self.total)
        self.number, self.span = self.number + 1, []
        return row


def format_conversations(conversations: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """One row per window: its text, the loss spans in it and how many leading turns repeat earlier ones.

    ``conversations`` has ``conv_id, turn, role, text``; rows without ``conv_id`` are dropped.
    """
    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current: Windows | None = None
        columns = ["conv_id", "window", "formatted", "loss", "n_repeated", "n_tokens"]
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
                if current is None or current.conv_id != conv_id:
                    rows += [current.close()] if current else []
                    current = Windows(conv_id, budget, history)
                rows += current.add(role, text)
            yield pd.DataFrame(rows, columns=columns)
        if current:
            yield pd.DataFrame([current.close()], columns=columns)

    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInPandas(windows, WINDOWS))


def digest_windows(formatted: DataFrame) -> DataFrame:
    """Read windows back and digest each conversation, to compare it with its source.

    ``turns_sha256`` covers role, line end, text, line end of every turn once;
    ``loss_chars`` and ``loss_sha256`` cover the text under the loss mask, unescaped.
    """
    import hashlib

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None

        def row() -> tuple:
            return (current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4], state[5])

        for batch in batches:
            rows = []
            for conv_id, text, loss, repeated in zip(batch["conv_id"], batch["formatted"], batch["loss"], batch["n_repeated"]):
                if conv_id != current or state is None:
                    rows += [row()] if state else []
                    current, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                for i, (role, body) in enumerate(parse(text)):
                    if i >= repeated:
                        state[0] += 1
                        state[1].update(f"{role}\n{body}\n".encode("utf-8", "surrogatepass"))
                for span in loss:
                    learned = unescape(text[span["start"]:span["end"]])
                    state[2] += len(learned)
                    state[3].update(learned.encode("utf-8", "surrogatepass"))
                state[4] += len(text)
                state[5] += 1
            yield pd.DataFrame(rows, columns=columns)
        if state:
            yield pd.DataFrame([row()], columns=columns)

    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_windows"]
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "window")
            .select("conv_id", "formatted", "loss", "n_repeated")
            .mapInPandas(digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                  "formatted_chars long, n_windows long"))
