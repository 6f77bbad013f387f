"""Chat conversations as training windows of a bounded number of tokens.

A window holds whole turns: the conversation's system turn, some of the turns
before it as context, and new turns up to the budget.  Each assistant turn is
a target in exactly one window; where it is repeated as context it is masked.

A turn is written as ``<s>role``, a line break, its text and ``</s>``.  These
marks and the instruction marks of other templates may occur in texts.  There
a backslash is put behind their first character, or one more where backslashes
stand, so every text can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from voxtally.llm.token_ids import encoder

OPEN, CLOSE = "<s>", "</s>"
CONTROL = (OPEN, CLOSE, "[INST]", "[/INST]")
_ESCAPE = re.compile("|".join(rf"(?<={re.escape(c[0])})(?=\\*{re.escape(c[1:])})" for c in CONTROL))
_ESCAPED = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in CONTROL))
_TURN = re.compile(f"{OPEN}(.*?)\n(.*?){CLOSE}", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without control strings; ``unescape`` gives it back."""
    return _ESCAPE.sub(r"\\", text) if any(c[1:] in text for c in CONTROL) else text


def unescape(text: str) -> str:
    return _ESCAPED.sub("", text) if any(c[1:] in text for c in CONTROL) else text


def written_turn(role: str | None, text: str | None) -> str:
    """One turn as it stands in a window; null counts as empty."""
    role = (role or "").replace("\\", "\\\\").replace("\n", "\\n")
    return f"{OPEN}{escape(role)}\n{escape(text or '')}{CLOSE}"


def read_turns(window: str) -> list[tuple[str, str]]:
    """``(role, text)`` of each turn of a window."""
    def role(written: str) -> str:
        return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(written), flags=re.DOTALL)
    return [(role(r), unescape(t)) for r, t in _TURN.findall(window)]


class WindowCutter:
    """Cuts one conversation into windows while its turns arrive in order.

    Turns leave memory as soon as they are neither new nor context, so it
    holds about one window of text however long the conversation is.
    """

    def __init__(self, budget: int, history: int, target: str):
        self.budget, self.history = budget, history
        self.target = f"{OPEN}{escape(target)}\n"
        self.system: tuple[str, int] | None = None
        self.turns: list[str] = []
        self.sizes: list[int] = []
        self.started = False
        self.new = 0       # the first turn that no window has as new yet
        self.windows = 0

    def add(self, turns: list[str], sizes: list[int]) -> Iterator[dict]:
        """Take further turns; give the windows that they complete."""
        if turns and not self.started:
            self.started = True
            if turns[0].startswith(f"{OPEN}system\n"):
                self.system = turns[0], sizes[0]
                turns, sizes = turns[1:], sizes[1:]
        self.turns += turns
        self.sizes += sizes
        yield from self._cut(last=False)

    def finish(self) -> Iterator[dict]:
        """The windows of the turns that are left."""
        yield from self._cut(last=True)
        if self.system and not self.windows:
            yield self._window(0, 0)

    def _cut(self, last: bool) -> Iterator[dict]:
        """Prefix sums of the turns' tokens tell where the context begins and
        where the window is full."""
        sums = np.cumsum([0, *self.sizes])
        room = self.budget - (self.system[1] if self.system else 0)

        def full(begin: int) -> int:
            return int(np.searchsorted(sums, sums[begin] + room, side="right")) - 1

        while self.new < len(self.turns):
            begin = int(np.searchsorted(sums, sums[self.new] - self.history))
            if full(begin) <= self.new:  # no new turn fits behind the context
                begin = self.new
            end = max(full(begin), self.new + 1)
            if end >= len(self.turns) and not last:
                break
            yield self._window(begin, end)
            self.new = end
        gone = int(np.searchsorted(sums, sums[self.new] - self.history))
        del self.turns[:gone], self.sizes[:gone]
        self.new -= gone

    def _window(self, begin: int, end: int) -> dict:
        """The system turn and the turns from ``begin`` to ``end``."""
        turns, repeated = self.turns[begin:end], self.new - begin
        tokens = sum(self.sizes[begin:end])
        if self.system:
            turns, tokens = [self.system[0], *turns], tokens + self.system[1]
            repeated += self.windows > 0
        # Where a system turn is new, all turns are, since context needs an earlier window.
        place, loss = 0, []
        for i, turn in enumerate(turns):
            if i >= repeated and turn.startswith(self.target):
                start = place + len(self.target)
                loss.append({"start": start, "length": len(turn) - len(self.target) - len(CLOSE)})
            place += len(turn)
        self.windows += 1
        return {"window": self.windows - 1, "text": "".join(turns), "n_turns": len(turns),
                "repeated": repeated, "n_tokens": tokens, "loss": loss}


_WINDOW = pa.schema([
    ("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("n_turns", pa.int32()),
    ("repeated", pa.int32()), ("n_tokens", pa.int64()),
    ("loss", pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())])))])
#: Windows leave a task in batches of about this many characters.
_CHARACTERS = 4_000_000


def _runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[int | None, pa.RecordBatch]]:
    """Stretches of rows with one key; a key's stretches follow one another."""
    for batch in batches:
        start = 0
        for value, same in groupby(batch[key].to_pylist()):
            n = sum(1 for _ in same)
            yield value, batch.slice(start, n)
            start += n


def format_conversations(turns: DataFrame, tokenizer: str, budget: int = 2048, history: int = 512,
                         target: str = "assistant") -> DataFrame:
    """Write conversations as windows of at most ``budget`` tokens.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``tokenizer``
    is a tokenizer's JSON definition.  Result: ``conv_id``, ``window`` (from
    0), ``text``, ``n_turns``, ``repeated`` (how many turns at the window's
    start an earlier window had already), ``n_tokens``, and ``loss``, the
    places of the texts of new ``target`` turns in ``text``, in characters.
    A conversation's windows follow one another in one partition.

    Turns go by ``turn`` (null first), then role and text, so repeated rows
    stay and ties have one order.  Null roles and texts count as empty, and
    rows without ``conv_id`` are one conversation.  After the first window,
    the system turn that opens a conversation and up to ``history`` tokens of
    earlier turns come first.  A turn that does not fit into a window of its
    own makes that window longer than the budget; no text is cut.

    Texts are shuffled once.  A conversation streams through one task in
    order, which holds no more of it than one batch and one window.
    """
    @F.arrow_udf("turn string, n_tokens long")
    def write(roles: pa.Array, texts: pa.Array) -> pa.Array:
        out = pa.array([written_turn(r, t) for r, t in zip(roles.to_pylist(), texts.to_pylist())], pa.string())
        # The encoder adds an end id to each text.
        sizes = [len(ids) // 4 - 1 for ids in encoder(tokenizer, 0).encode(out)]
        return pa.StructArray.from_arrays([out, pa.array(sizes, pa.int64())], ["turn", "n_tokens"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, cutter, rows, size = None, None, [], 0
        for conv, part in _runs(batches, "conv_id"):
            if cutter is None or conv != current:
                if cutter:
                    rows += [{"conv_id": current, **w} for w in cutter.finish()]
                current, cutter = conv, WindowCutter(budget, history, target)
            for window in cutter.add(part["written"].to_pylist(), part["n_tokens"].to_pylist()):
                rows.append({"conv_id": conv, **window})
                size += len(window["text"])
                if size > _CHARACTERS:
                    yield pa.RecordBatch.from_pylist(rows, _WINDOW)
                    rows, size = [], 0
            if len(rows) >= 1000:
                yield pa.RecordBatch.from_pylist(rows, _WINDOW)
                rows, size = [], 0
        if cutter:
            rows += [{"conv_id": current, **w} for w in cutter.finish()]
        yield pa.RecordBatch.from_pylist(rows, _WINDOW)

    return (turns.select("conv_id", "turn", write("role", "text").alias("w"))
            .select(F.col("conv_id").cast(LongType()).alias("conv_id"), "turn",
                    F.col("w.turn").alias("written"), F.col("w.n_tokens").alias("n_tokens"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "written")
            .select("conv_id", "written", "n_tokens")
            .mapInArrow(cut, "conv_id long, window long, text string, n_turns int, repeated int, n_tokens long, "
                             "loss array<struct<start:int,length:int>>"))


def digest_conversations(windows: DataFrame) -> DataFrame:
    """Read conversations back from their windows, which follow one another
    as ``format_conversations`` leaves them.

    Per conversation: the number of its turns, a digest of its roles and
    texts, the characters and digest of all text under the loss mask, and the
    characters of all its windows.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[dict] = []
        turns = loss = None
        for conv, part in _runs(batches, "conv_id"):
            for row in part.to_pylist():
                if row["window"] == 0:
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                    found.append({"conv_id": conv, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0})
                last = found[-1]
                for role, text in read_turns(row["text"])[row["repeated"]:]:
                    turns.update(f"{role}\n{text}\n".encode())
                    last["n_turns"] += 1
                for span in row["loss"]:
                    text = unescape(row["text"][span["start"]:span["start"] + span["length"]])
                    loss.update(text.encode())
                    last["loss_chars"] += len(text)
                last["formatted_chars"] += len(row["text"])
                last["turns_sha256"], last["loss_sha256"] = turns.hexdigest(), loss.hexdigest()
            if len(found) > 1000:
                yield pa.RecordBatch.from_pylist(found[:-1], _DIGEST)
                found = found[-1:]
        yield pa.RecordBatch.from_pylist(found, _DIGEST)

    return windows.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                    "loss_sha256 string, formatted_chars long")


_DIGEST = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
    ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
