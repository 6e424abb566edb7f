"""Format conversations as training windows with a loss mask, and read them back.

Each turn stands between the marks of its role.  A mark inside a text, like
any backslash, gets a backslash before it, so texts come back unchanged.

A window holds whole turns within a budget of tokens, chosen by the running
total of the tokens of the formatted turns, marks and escapes included.  Later windows start with the conversation's system
turn and repeat the last turns before them within a smaller budget.  Only the
assistant turns that are new in a window carry loss.  A turn that exceeds the
budget alone gets a longer window: no text is cut.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.encoder import Encoder

MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"),
         "assistant": ("<s>", "</s>")}
# Any other role is named between these two, before its text.
OTHER, NAMED, ENDED = "[ROLE]", "[/ROLE]", "[END]"
_ALL = [OTHER, NAMED, ENDED, *(m for pair in MARKS.values() for m in pair)]
_MARK = re.compile("|".join(map(re.escape, _ALL)))
_ESCAPE = re.compile("|".join(map(re.escape, ["\\", *_ALL])))
_TOKEN = re.compile(r"\\[\s\S]|" + _MARK.pattern)
_ROLE_OF = {opening: role for role, (opening, _) in MARKS.items()}
_WINDOWS = ("conv_id BIGINT, window BIGINT, text STRING, repeated INT, "
            "loss ARRAY<STRUCT<start: INT, end: INT>>")
_DIGEST = ("conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, "
           "loss_sha256 STRING, formatted_chars BIGINT, n_windows BIGINT")


def escape(text: str) -> str:
    return _ESCAPE.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return re.sub(r"\\([\s\S])", r"\1", text)


def _turn(role: str, text: str) -> tuple[str, int, int]:
    """The formatted turn, and where its escaped text starts and ends."""
    opening, closing = MARKS.get(role) or (f"{OTHER}{escape(role)}{NAMED}", ENDED)
    body = escape(text)
    return f"{opening}{body}{closing}", len(opening), len(opening) + len(body)


def parse(window: str) -> Iterator[tuple[str, str, int, int]]:
    """Role, text, and place of the escaped text of each turn of a window."""
    role, start = "", 0
    for mark in _TOKEN.finditer(window):
        token = mark[0]
        if token[0] == "\\":
            continue
        if token in _ROLE_OF or token == OTHER:
            role, start = _ROLE_OF.get(token, ""), mark.end()
        elif token == NAMED:
            role, start = unescape(window[start:mark.start()]), mark.end()
        else:
            yield role, unescape(window[start:mark.start()]), start, mark.start()


class _Windows:
    """Turns one conversation into windows as its turns arrive; keeps one window at most."""

    def __init__(self, budget: int, history: int):
        self.budget, self.history = budget, history
        self.number, self.total, self.base = 0, 0, 0
        self.system: tuple[str, str, int] | None = None
        self.turns: deque[tuple[str, str, int]] = deque()
        self.repeated = 0

    def add(self, role: str, text: str, tokens: int) -> Iterator[tuple]:
        if len(self.turns) > self.repeated and self.total + tokens - self.base > self.budget:
            yield self.finish()
            self._start(tokens)
        if not self.total and role == "system":
            self.system = (role, text, tokens)
        self.turns.append((role, text, tokens))
        self.total += tokens

    def _start(self, tokens: int) -> None:
        """Keep the system turn and the latest turns that fit beside the next one."""
        fixed = self.system[2] if self.system else 0
        room = min(self.history, self.budget - fixed - tokens)
        kept: deque[tuple[str, str, int]] = deque()
        while self.turns and self.turns[-1] is not self.system and self.turns[-1][2] <= room:
            room -= self.turns[-1][2]
            kept.appendleft(self.turns.pop())
        if self.system:
            kept.appendleft(self.system)
        self.turns, self.repeated = kept, len(kept)
        self.base = self.total - sum(t[2] for t in kept)

    def finish(self) -> tuple:
        parts, loss, at = [], [], 0
        for i, (role, text, _) in enumerate(self.turns):
            part, start, end = _turn(role, text)
            if role == "assistant" and i >= self.repeated:
                loss.append({"start": at + start, "end": at + end})
            parts.append(part)
            at += len(part)
        self.number += 1
        return self.number - 1, "".join(parts), self.repeated, loss


def format_conversations(turns: DataFrame, tokenizer: str, budget: int = 1024,
                         history: int = 256) -> DataFrame:
    """Windows of every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``window``, ``text``, ``repeated`` (leading turns that an
    earlier window had) and ``loss`` (places in ``text``, ends exclusive).  Null
    texts and roles count as empty.  Turns are ordered by number, nulls first,
    then by role and text; repeated rows are turns of their own.  Rows without
    a ``conv_id`` form one conversation.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        width = encoder.dtype.itemsize
        for batch in batches:
            tokens = [len(encoder.encode(_turn(role, text)[0])) // width for role, text in
                      zip(batch["role"].to_pylist(), batch["text"].to_pylist())]
            yield batch.append_column("tokens", pa.array(tokens, pa.int64()))

    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, current, rows = None, None, []
        for batch in batches:
            for conv_id, role, text, tokens in zip(*(batch[c].to_pylist() for c in
                                                     ("conv_id", "role", "text", "tokens"))):
                if windows is None or conv_id != current:
                    if windows:
                        rows.append((current, *windows.finish()))
                    windows, current = _Windows(budget, history), conv_id
                rows += [(current, *w) for w in windows.add(role, text, tokens)]
            yield _table(rows)
            rows = []
        if windows:
            yield _table([(current, *windows.finish())])

    empty = F.lit("")
    ordered = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("turn"),
        F.coalesce(F.col("role").cast("string"), empty).alias("role"),
        F.coalesce(F.col("text").cast("string"), empty).alias("text"))
    # Counted where the turns lie, so that a long conversation is not encoded by one task.
    turn = ordered.schema["turn"].dataType.simpleString()
    counted = ordered.mapInArrow(
        count, f"conv_id BIGINT, turn {turn}, role STRING, text STRING, tokens BIGINT")
    return (counted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(form, _WINDOWS))


def _table(rows: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()),
                        ("repeated", pa.int32()),
                        ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, digests of the turns and the loss text that its windows hold.

    Everything is parsed from the formatted text.  ``turns_sha256`` covers role,
    line break, text and line break of each turn; ``loss_sha256`` the text under
    the loss mask.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def result() -> dict:
            turns, loss, n, chars, formatted, count = state
            return {"conv_id": current, "n_turns": n, "turns_sha256": turns.hexdigest(),
                    "loss_chars": chars, "loss_sha256": loss.hexdigest(),
                    "formatted_chars": formatted, "n_windows": count}

        schema = pa.schema([(f.split()[0], pa.string() if "STRING" in f else pa.int64())
                            for f in _DIGEST.split(", ")])
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if state is None or row["conv_id"] != current:
                    if state:
                        done.append(result())
                    current, state = row["conv_id"], [hashlib.sha256(), hashlib.sha256(), 0, 0, 0, 0]
                for role, text, _, _ in list(parse(row["text"]))[row["repeated"]:]:
                    state[0].update(f"{role}\n{text}\n".encode("utf-8", "replace"))
                    state[2] += 1
                for span in row["loss"]:
                    text = unescape(row["text"][span["start"]:span["end"]])
                    state[1].update(text.encode("utf-8", "replace"))
                    state[3] += len(text)
                state[4] += len(row["text"])
                state[5] += 1
            yield pa.RecordBatch.from_pylist(done, schema)
        if state:
            yield pa.RecordBatch.from_pylist([result()], schema)

    return (windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
            .mapInArrow(digest, _DIGEST))
