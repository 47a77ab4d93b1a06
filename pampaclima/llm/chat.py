"""Format conversations as training texts of bounded length.

Running sums of turn tokens cut a conversation into windows that begin and end
with a turn.  Every window after the first repeats the system turn and a
limited history, as far as there is room; only assistant turns that a window shows for the first time
are targets.  A conversation streams through its task turn by turn, so its
length does not matter.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_TOKENS = 2048
HISTORY_TOKENS = 512

WINDOW_SCHEMA = "conv_id long, window int, context int, text string, loss array<struct<start: int, end: int>>"
_WINDOW = pa.schema([
    ("conv_id", pa.int64()), ("window", pa.int32()), ("context", pa.int32()), ("text", pa.string()),
    ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
])
READ_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)

# Also grows with text that has no spaces, such as Chinese or encoded data.
_TOKEN = re.compile(r"[A-Za-z]{1,4}|[0-9]{1,3}|\s{2,8}|\S")
_TURN = re.compile(r"<turn ([^<>]*)>([^<>]*)</turn>\n")
_TURN_END = "</turn>\n"
_ESCAPES = {"\\": "\\\\", "<": "\\(", ">": "\\)"}
_UNESCAPES = {v: k for k, v in _ESCAPES.items()}
_CONTROL = re.compile(r"[\\<>]")
_ESCAPED = re.compile(r"\\[\\()]")


def escape(text: str) -> str:
    """``text`` without angle brackets, so that it holds no turn marks."""
    return _CONTROL.sub(lambda m: _ESCAPES[m[0]], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: _UNESCAPES[m[0]], text)


def count_tokens(text: str) -> int:
    """Tokens of ``text``, estimated: four letters or three digits at most for
    each, and one for every other character that is no space."""
    return len(_TOKEN.findall(text))


def _format_turn(role: str, text: str) -> tuple[str, str]:
    return f"<turn {escape(role)}>", f"{escape(text)}{_TURN_END}"


class _Conversation:
    """The turns that the current window or its history may still need."""

    def __init__(self, conv_id: int | None, window_tokens: int, history_tokens: int):
        self.conv_id, self.room, self.history = conv_id, window_tokens, history_tokens
        self.system: list[tuple[str, str]] = []
        self.system_tokens = 0
        self.turns: list[tuple[str, str]] = []
        self.sums = [0]
        self.new = 0  # turns before this one are history
        self.windows = 0

    def add(self, role: str, text: str) -> dict | None:
        """Take the next turn; gives the window that it no longer fits into."""
        tokens = count_tokens("".join(_format_turn(role, text)))
        begun = self.new < len(self.turns) or (self.system and not self.windows)
        full = begun and self.sums[-1] + tokens - self.sums[0] > self.room - self.system_tokens
        window = self.cut() if full else None
        if role == "system" and not (self.windows or self.system or self.turns):
            self.system, self.system_tokens = [(role, text)], tokens
            self.turns, self.sums, self.new = [], [0], 0
            return window
        if self.new == len(self.turns):  # history makes room for the window's first turn
            self.forget(self.room - self.system_tokens - tokens)
        self.turns.append((role, text))
        self.sums.append(self.sums[-1] + tokens)
        return window

    def forget(self, room: int) -> None:
        """Drop the oldest turns until the others have ``room`` tokens at most."""
        gone = min(bisect_left(self.sums, self.sums[-1] - room), len(self.turns))
        self.turns, self.sums = self.turns[gone:], self.sums[gone:]
        self.new = len(self.turns)

    def cut(self) -> dict:
        """The current window; its last turns stay as the next one's history."""
        fits = self.system_tokens + self.sums[-1] - self.sums[0] <= self.room
        system = self.system if fits or not self.windows else []
        context = self.new + (len(system) if self.windows else 0)
        parts, loss, length = [], [], 0
        for i, (role, text) in enumerate([*system, *self.turns]):
            head, rest = _format_turn(role, text)
            if role == "assistant" and i >= context:
                loss.append({"start": length + len(head), "end": length + len(head) + len(rest) - len(_TURN_END)})
            parts.append(head + rest)
            length += len(parts[-1])
        window = {"conv_id": self.conv_id, "window": self.windows, "context": context, "text": "".join(parts), "loss": loss}
        self.forget(self.history)
        if self.system_tokens > self.room:
            self.system, self.system_tokens = [], 0
        self.windows += 1
        return window

    def end(self) -> list[dict]:
        return [self.cut()] if self.new < len(self.turns) or not self.windows else []


def format_conversations(
    turns: DataFrame, window_tokens: int = WINDOW_TOKENS, history_tokens: int = HISTORY_TOKENS
) -> DataFrame:
    """Windows of all conversations: (conv_id, window, context, text, loss).

    ``turns`` has one row per turn (conv_id, turn, role, text); null roles and
    texts are empty, a null conv_id is a conversation of its own, and turns
    with one number follow by role, then text.  ``context`` counts the turns
    repeated from earlier windows, ``loss`` holds the character spans of the
    targets.  A turn is never cut: one longer than ``window_tokens``, as
    ``count_tokens`` counts it with its marks, has a longer window to itself.
    All other windows keep the limit.  Only a system turn in first place is
    repeated, in every window that has room for it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            out = []
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if state is None or state.conv_id != conv_id:
                    out += state.end() if state else []
                    state = _Conversation(conv_id, window_tokens, history_tokens)
                window = state.add(role, text)
                out += [window] if window else []
            yield pa.RecordBatch.from_pylist(out, _WINDOW)
        if state:
            yield pa.RecordBatch.from_pylist(state.end(), _WINDOW)

    return (
        turns.select(
            F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
        .mapInArrow(run, WINDOW_SCHEMA)
    )


def read_conversations(windows: DataFrame) -> DataFrame:
    """One row per conversation, read back from its formatted windows.

    Gives the number of turns, a digest of ``role``, newline, ``text``,
    newline of every turn, length and digest of all text under the loss mask,
    and the length of the formatted text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in READ_SCHEMA.split(", ")]
        current: list = []

        def close() -> list[tuple]:
            return [(c, n, t.hexdigest(), chars, l.hexdigest(), size) for c, n, t, chars, l, size in current]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if not current or current[0][0] != row["conv_id"]:
                    done += close()
                    current = [[row["conv_id"], 0, sha256(), 0, sha256(), 0]]
                state = current[0]
                for role, text in _TURN.findall(row["text"])[row["context"] :]:
                    state[1] += 1
                    state[2].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                for span in row["loss"]:
                    target = unescape(row["text"][span["start"] : span["end"]])
                    state[3] += len(target)
                    state[4].update(target.encode())
                state[5] += len(row["text"])
            yield batch_of(done)
        yield batch_of(close())

    return windows.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(run, READ_SCHEMA)
