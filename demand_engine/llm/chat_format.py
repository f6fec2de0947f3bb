"""Format conversations as training text in windows of a token budget.

A window holds whole turns. Running sums of turn tokens choose how many fit; the leading
system turn opens every window, and a limited stretch of the turns before is repeated as
history. Only assistant texts that appear for the first time are under the loss mask.

A turn is written as ``### role: text</turn>`` and a line end. Backslashes escape whatever
in a text or role could be read as such marks, so the exact turns can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demand_engine.llm.textarrays import portions, words
from demand_engine.llm.wordtokens import encoder

WINDOW_TOKENS = 2048
HISTORY_TOKENS = 512
END = "</turn>\n"
_HEADER = re.compile(r"### ((?:[^\\:]|\\.)*): ", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)

WINDOWS = "conv_id long, window long, text string, new_from long, loss array<struct<start: long, stop: long>>, tokens long"


def escape(text: str) -> str:
    """Text without any ``###`` or ``</turn>``; ``unescape`` gives the original back."""
    return text.replace("\\", "\\\\").replace("##", "#\\#").replace("</", "<\\/")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


@dataclass
class Turn:
    role: str
    text: str
    #: Tokens of the turn as written, marks and escapes included.
    tokens: int = 0

    def written(self) -> tuple[str, str, str]:
        return f"### {escape(self.role).replace(':', chr(92) + ':')}: ", escape(self.text), END


@dataclass
class Windows:
    """The open window of one conversation; only its own turns and the history are held."""

    budget: int
    history: int
    system: Turn | None = None
    number: int = 0
    fresh: list[Turn] = field(default_factory=list)
    before: deque[Turn] = field(default_factory=deque)
    used: int = 0
    begun: bool = False

    def add(self, turn: Turn) -> Iterator[tuple]:
        if not self.begun and turn.role == "system":
            self.system = turn
        self.begun = True
        if self.fresh and self.used + turn.tokens > self.budget:
            yield self.close()
        if not self.fresh and self.number:
            room = min(self.history, self.budget - turn.tokens - (self.system.tokens if self.system else 0))
            held = np.cumsum([0, *(t.tokens for t in reversed(self.before))])
            for _ in range(len(self.before) - (int(np.searchsorted(held, max(room, 0), "right")) - 1)):
                self.before.popleft()
            self.used = sum(t.tokens for t in self.before) + (self.system.tokens if self.system else 0)
        self.fresh.append(turn)
        self.used += turn.tokens

    def close(self) -> tuple:
        repeated = [self.system] if self.system and self.number else []
        pieces, loss, at = [], [], 0
        for t in [*repeated, *self.before]:
            pieces += t.written()
        new_from = at = sum(map(len, pieces))
        for t in self.fresh:
            head, text, end = t.written()
            if t.role == "assistant":
                loss.append({"start": at + len(head), "stop": at + len(head) + len(text)})
            at += len(head) + len(text) + len(end)
            pieces += (head, text, end)
        row = (self.number, "".join(pieces), new_from, loss, self.used)
        self.before.extend(t for t in self.fresh if t is not self.system)
        total = sum(t.tokens for t in self.before)
        while self.before and total > self.history:
            total -= self.before.popleft().tokens
        self.fresh, self.used, self.number = [], 0, self.number + 1
        return row


def in_turn_order(rows: DataFrame, *order: str) -> DataFrame:
    """Each conversation in one partition, sorted, so that tasks can stream through it."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def format_conversations(
    conversations: DataFrame, tokenizer_path: str, budget: int = WINDOW_TOKENS, history: int = HISTORY_TOKENS
) -> DataFrame:
    """Windows of every conversation in ``conversations`` (conv_id, turn, role, text), in order.

    Columns: conv_id, window (from 0), text, new_from (where turns begin that no earlier
    window holds), loss (spans of text to learn from) and tokens. Rows are taken by turn,
    nulls first, equal turns by role and text; repeated rows are turns of their own. Null
    roles and texts count as empty. A turn above the budget gets a window without history,
    which then exceeds the budget, as turns are never cut.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of = encoder(tokenizer_path)
        current, open_window, rows = None, None, []
        for batch in batches:
            turns = [Turn(role or "", text or "") for role, text in zip(*(c.to_pylist() for c in batch.columns[1:]))]
            for row, end, data, offsets in portions(pa.array(["".join(t.written()) for t in turns], pa.large_string())):
                w = words(data, offsets)
                sums = np.concatenate([[0], np.cumsum(words_of.counts(data, w))])[w.first]
                for conv, turn, turn.tokens in zip(batch.column(0).slice(row, end - row).to_pylist(), turns[row:end], np.diff(sums).tolist()):
                    if open_window is None or conv != current:
                        if open_window is not None:
                            rows.append((current, *open_window.close()))
                        current, open_window = conv, Windows(budget, history)
                    rows += ((conv, *r) for r in open_window.add(turn))
                if rows:
                    yield as_batch(rows)
                    rows = []
        if open_window is not None:
            yield as_batch([(current, *open_window.close())])

    turns = in_turn_order(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text"), "turn", "role", "text")
    return turns.select("conv_id", "role", "text").mapInArrow(write, WINDOWS)


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.list_(span), pa.int64()]
    names = ["conv_id", "window", "text", "new_from", "loss", "tokens"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def read_turns(text: str) -> Iterable[tuple[str, str]]:
    """Roles and texts of the turns written in ``text``."""
    for turn in text.split(END)[:-1]:
        head = _HEADER.match(turn)
        yield unescape(head[1]), unescape(turn[head.end() :])


def digest_windows(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation hold, read back from their text.

    Returns conv_id, n_turns, turns_sha256 (of role, line end, text, line end per turn),
    loss_chars and loss_sha256 (of all text under the mask) and formatted_chars.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        current, state, done = None, None, []

        def finish() -> tuple:
            return current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]

        for batch in batches:
            for conv, text, new_from, loss in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or conv != current:
                    if state is not None:
                        done.append(finish())
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in read_turns(text[new_from:]):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
                for span in loss:
                    learnt = unescape(text[span["start"] : span["stop"]])
                    state[2] += len(learnt)
                    state[3].update(learnt.encode("utf-8", "surrogatepass"))
                state[4] += len(text)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
                done = []
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) if isinstance(x, int) or x is None else pa.array([x]) for x in finish()], names)

    return in_turn_order(windows, "window").select("conv_id", "text", "new_from", "loss").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
