"""Repair the structure of conversations with the fewest edits.

A well-formed conversation is empty, or an optional system turn followed by
exchanges of a user and an assistant turn.  Rows may be kept, given another
role or deleted, and empty turns inserted, each at a price.  What has been read
so far matters only through the last role, so the cheapest costs are vectors of
four states.

The edits come from Hirschberg's method: costs from the front and from the back
meet in the middle of a conversation, the cheapest state there is fixed, and
both halves are solved alone, which never holds a table of all costs.  A long
conversation is cut into segments that are summed up where they lie; the same
method first fixes the states between segments, then those inside each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT_CHARS = 1 << 24
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
BLANKS = " \t\n\v\f\r"

# States: nothing yet, and after a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
_NEXT = (USER, USER, ASSISTANT, USER)
_TAIL = ("", "II", "I", "")  # what completes an exchange at the end
_END = tuple(INSERT * len(t) for t in _TAIL)
_NEVER = float("inf")

_EDITS = ("conv_id BIGINT, segment BIGINT, place INT, turn BIGINT, role STRING, text STRING, copies BIGINT, "
          "fault STRING, edits STRING, roles ARRAY<STRING>")
_ROWS = _EDITS + ", kind INT, ways ARRAY<BIGINT>"


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"BIGINT": pa.int64(), "INT": pa.int32(), "STRING": pa.string(),
             "ARRAY<STRING>": pa.list_(pa.string()), "ARRAY<BIGINT>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in ddl.split(", "))])


def _kind(role: str, fault: str | None) -> int:
    """What matters of a row: the initial of its role, and its fault."""
    return "sua".find(role[:1] or "?") + 1 + 4 * (fault == "truncated") + 8 * (fault in ("blank", "duplicate"))


def _row_ways(kind: int) -> tuple:
    """For each state, where a row of this kind can lead, at which cost and by which edits."""
    initial, truncated, doomed = kind & 3, kind & 4, kind & 8
    ways = []
    for state in range(4):
        best: dict[int, tuple[int, str]] = {}

        def offer(to: int, cost: int, edits: str) -> None:
            best[to] = min(best.get(to, (1 << 30, "")), (cost, edits))

        at = state
        for inserted in range(3):
            cost, edits = INSERT * inserted, "I" * inserted
            offer(at, cost + DELETE, edits + "D")
            if not doomed:
                extra = TRUNCATED if truncated else 0
                offer(_NEXT[at], cost + REROLE + extra, edits + "R")
                if initial == _NEXT[at] or initial == SYSTEM and at == START:
                    offer(initial, cost + KEEP + extra, edits + "K")
            at = _NEXT[at]
        ways.append(tuple((to, *best[to]) for to in sorted(best)))
    return tuple(ways)


_WAYS = [_row_ways(kind) for kind in range(16)]


def _ways(item: int | tuple) -> tuple:
    return _WAYS[item] if isinstance(item, int) else item


@lru_cache(maxsize=1 << 16)
def _forward(reached: tuple, item: int | tuple) -> tuple[tuple, int]:
    """States after one more item, as (state, cost, rank), and the cost taken off all of them.

    ``rank`` orders the ASCII-least cheapest edits that lead to each state.  Edits
    that end with the same row are never a prefix of each other, so the order of
    what came first decides, then that of the new edits.
    """
    best: dict[int, tuple] = {}
    for state, cost, rank in reached:
        for to, more, edits in _ways(item)[state]:
            way = (cost + more, rank, edits)
            if to not in best or way < best[to]:
                best[to] = way
    least = min(way[0] for way in best.values())
    order = sorted(best, key=lambda to: best[to][1:])
    return tuple((to, best[to][0] - least, order.index(to)) for to in sorted(best)), least


@lru_cache(maxsize=1 << 16)
def _backward(costs: tuple, item: int | tuple) -> tuple:
    """The least cost from each state to the end, with one more item in front."""
    ahead = [min((more + costs[to] for to, more, _ in ways), default=_NEVER) for ways in _ways(item)]
    least = min(ahead)
    return tuple(c - least for c in ahead)


def crossings(items: list, first: int = START, end: tuple = _END) -> list[int]:
    """The state after each item on the cheapest way from ``first`` to the end.

    An item is the kind of a row, or the ways through a whole segment.  ``end``
    has the cost of stopping in each state.  Of several cheapest ways, the one
    whose edits come first in ASCII order is taken.
    """
    states = [START] * len(items)
    todo = [(0, len(items), first, end)] if items else []
    while todo:
        low, high, first, end = todo.pop()
        middle = (low + high + 1) // 2
        front: tuple = ((first, 0, 0),)
        for i in range(low, middle):
            front, _ = _forward(front, items[i])
        back = end
        for i in range(high - 1, middle - 1, -1):
            back = _backward(back, items[i])
        state = min((cost + back[to], rank, to) for to, cost, rank in front)[2]
        states[middle - 1] = state
        if middle - low > 1:
            todo.append((low, middle, first, _only(state)))
        if high > middle:
            todo.append((middle, high, state, end))
    return states


def _only(state: int) -> tuple:
    return tuple(0 if s == state else _NEVER for s in range(4))


def _through(kinds: list[int]) -> list[int]:
    """The ways through a segment: from, to, cost and rank of each, in one list."""
    ways = []
    for state in range(4):
        front, total = ((state, 0, 0),), 0
        for kind in kinds:
            front, least = _forward(front, kind)
            total += least
        for to, cost, rank in front:
            ways += [state, to, cost + total, rank]
    return ways


def _unpacked(ways: list[int]) -> tuple:
    return tuple(tuple(tuple(ways[i + 1:i + 4]) for i in range(0, len(ways), 4) if ways[i] == state)
                 for state in range(4))


def _edit(rows: list[dict], first: int, end: tuple, last: bool) -> None:
    """Set ``edits`` and ``roles`` of the rows of one segment."""
    state = first
    for i, (row, to) in enumerate(zip(rows, crossings([r["kind"] for r in rows], first, end))):
        edits = next(e for t, _, e in _WAYS[row["kind"]][state] if t == to)
        # Further copies of a row are duplicates and go.
        edits += "D" * (row["copies"] - 1) + (_TAIL[to] if last and i == len(rows) - 1 else "")
        roles = []
        for letter in edits:
            if letter == "K":
                state = row["kind"] & 3
                roles.append(row["role"])
            elif letter != "D":
                state = _NEXT[state]
                roles.append(ROLES[state])
        row["edits"], row["roles"] = edits, roles


def _cut(segment_rows: int):
    """Cut sorted rows into segments and repair the conversations that lie whole in one.

    A task can't see whether its first and last conversation go on elsewhere, so
    their rows stay without edits; the first row of each such segment has the
    ways through it.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        schema = _arrow(_ROWS)
        held: list[dict] = []
        chars, opened = 0, True  # the first conversation may have begun in an earlier task

        def close(whole: bool) -> pa.RecordBatch:
            if whole:
                _edit(held, START, _END, last=True)
            else:
                held[0]["ways"] = _through([r["kind"] for r in held])
            return pa.RecordBatch.from_pylist(held, schema)

        for batch in batches:
            for row in batch.to_pylist():
                ended = held and row["conv_id"] != held[0]["conv_id"]
                if ended or len(held) >= segment_rows or chars >= SEGMENT_CHARS:
                    yield close(whole=bool(ended) and not opened)
                    opened = not ended
                    segment, held, chars = segment + 1, [], 0
                shown = row["text"].rstrip(BLANKS)
                row["fault"] = ("blank" if not shown else "duplicate" if not row.pop("new")
                                else None if shown[-1] in ".!?" else "truncated")
                row |= {"segment": segment, "place": len(held), "kind": _kind(row["role"], row["fault"])}
                chars += len(row["text"])
                held.append(row)
        if held:
            yield close(whole=False)

    return cut


def _join_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The states before and after each segment of a conversation that has several."""
    schema = _arrow("segment BIGINT, first INT, after INT")
    current, names, items = None, [], []

    def solved() -> pa.RecordBatch:
        states = crossings(items)
        return pa.RecordBatch.from_pydict({
            "segment": names, "first": [START, *states[:-1]],
            "after": [*states[:-1], -1]}, schema)  # -1: the conversation ends here

    for batch in batches:
        for row in batch.to_pylist():
            if names and row["conv_id"] != current:
                yield solved()
                names, items = [], []
            current = row["conv_id"]
            names.append(row["segment"])
            items.append(_unpacked(row["ways"]))
    if names:
        yield solved()


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair segments whose outer states are known."""
    schema = _arrow(_EDITS)
    held: list[dict] = []

    def close() -> pa.RecordBatch:
        after = held[0]["after"]
        _edit(held, held[0]["first"], _END if after < 0 else _only(after), last=after < 0)
        return pa.RecordBatch.from_pylist(held, schema)

    for batch in batches:
        for row in batch.to_pylist():
            if held and row["segment"] != held[0]["segment"]:
                yield close()
                held = []
            held.append(row)
    if held:
        yield close()


def repair_conversations(turns: DataFrame, folder: str, segment_rows: int = 4096) -> DataFrame:
    """The cheapest edits that make every conversation of ``turns`` well-formed.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Returns a row per different row of ``turns``, with its number of
    ``copies``, its ``fault`` (``blank``, ``duplicate``, ``truncated`` or null),
    its ``edits`` (K keep, R change the role, D delete, I insert) and the
    ``roles`` of the turns that it becomes, inserted empty ones included.
    ``segment`` and ``place`` give the order.

    Rows are taken by turn, nulls first, then by role and text.  Null roles and
    texts count as empty, and rows without a ``conv_id`` form one conversation.
    Blank rows and repetitions of an earlier role and text must go.  Intermediate
    rows are written below ``folder``, which the executors must share.
    """
    spark, empty = turns.sparkSession, F.lit("")
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), empty).alias("role"),
        F.coalesce(F.col("text").cast("string"), empty).alias("text"))
    rows.groupBy(*rows.columns).agg(F.count("*").alias("copies")).withColumn(
        "digest", F.md5("text")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    # The first turn with a text is new; both sides have each key once, so no key is hot.
    said = ["conv_id", "role", "digest"]
    first = rows.groupBy(*said).agg(F.min(F.struct(F.col("turn").isNotNull(), "turn")).alias("first")).select(
        *(F.col(c).alias(f"first_{c}") for c in said), F.col("first.turn").alias("first_turn"))
    same = [F.col(c).eqNullSafe(F.col(f"first_{c}")) for c in (*said, "turn")]
    marked = rows.join(first, same, "left").select(
        "conv_id", "turn", "role", "text", "copies", F.col("first_digest").isNotNull().alias("new"))
    order = ["conv_id", "turn", "role"]
    (marked.repartitionByRange(*order, F.substring("text", 1, 64))
     .sortWithinPartitions(*order, "text").mapInArrow(_cut(segment_rows), _ROWS).write.parquet(f"{folder}/segments"))
    cut = spark.read.parquet(f"{folder}/segments")
    outer = (cut.where("ways IS NOT NULL").select("conv_id", "segment", "ways")
             .repartition("conv_id").sortWithinPartitions("conv_id", "segment")
             .mapInArrow(_join_segments, "segment BIGINT, first INT, after INT"))
    opened = (cut.where("edits IS NULL").drop("ways").join(outer, "segment")
              .repartition("segment").sortWithinPartitions("segment", "place").mapInArrow(_finish, _EDITS))
    return cut.where("edits IS NOT NULL").drop("kind", "ways").unionByName(opened)


def repaired_turns(edited: DataFrame) -> DataFrame:
    """The turns of the repaired conversations; ``segment``, ``place`` and ``number`` give their order."""
    texts = F.filter(F.split(F.col("edits"), ""), lambda e: e.isin("K", "R", "I"))
    turns = F.posexplode(F.arrays_zip("roles", texts.alias("edit")))
    return edited.where("size(roles) > 0").select("conv_id", "segment", "place", "text", turns).select(
        "conv_id", "segment", "place", F.col("pos").alias("number"), F.col("col.roles").alias("role"),
        F.when(F.col("col.edit") == "I", "").otherwise(F.col("text")).alias("text"))


_REPORT = ("conv_id BIGINT, gaps BIGINT, blank BIGINT, duplicate BIGINT, truncated BIGINT, illegal BIGINT, "
           "cost BIGINT, audit STRING, repaired_sha256 STRING")


class _Report:
    """What was wrong with one conversation, and its repaired form, from its rows in order."""

    def __init__(self, conv_id: int | None):
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.conv_id, self.digest, self.audit = conv_id, hashlib.sha256(), []
        self.illegal = self.numbers = self.cost = self.said = 0
        self.initial = self.least = self.most = None

    def add(self, row: dict) -> None:
        turn, copies, initial = row["turn"], row["copies"], row["role"][:1]
        if turn is not None and turn != self.most:
            self.least = turn if self.least is None else self.least
            self.most, self.numbers = turn, self.numbers + 1
        if row["fault"]:
            self.counts[row["fault"]] += 1
        self.counts["blank" if row["fault"] == "blank" else "duplicate"] += copies - 1
        if self.initial is not None:
            self.illegal += self.initial + initial not in ("su", "ua", "au")
        self.illegal += copies - 1
        self.initial = initial
        kept = [e for e in row["edits"] if e != "D"]
        for role, edit in zip(row["roles"], kept):
            text = "" if edit == "I" else row["text"]
            self.digest.update(f"{chr(10) if self.said else ''}{role}:{text}".encode("utf-8", "replace"))
            self.said = 1
        prices = {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}
        self.cost += sum(prices[e] * row["edits"].count(e) for e in prices)
        self.cost += TRUNCATED * (row["fault"] == "truncated" and ("K" in kept or "R" in kept))
        self.audit.append(row["edits"])

    def row(self) -> dict:
        gaps = 0 if self.most is None else self.most - self.least + 1 - self.numbers
        return {"conv_id": self.conv_id, "gaps": gaps, **self.counts, "illegal": self.illegal,
                "cost": self.cost, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def repair_report(edited: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: its faults, cost, edits and a digest.

    ``gaps`` counts missing turn numbers, ``illegal`` the neighbours whose roles
    can't follow each other.  ``repaired_sha256`` covers the repaired turns as
    ``role:text`` lines.  The digest runs through a conversation in order, so
    each is read by one task, which holds one row at a time and the edits.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, current = _arrow(_REPORT), None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current is None or row["conv_id"] != current.conv_id:
                    if current:
                        done.append(current.row())
                    current = _Report(row["conv_id"])
                current.add(row)
            yield pa.RecordBatch.from_pylist(done, schema)
        if current:
            yield pa.RecordBatch.from_pylist([current.row()], schema)

    return (edited.repartition("conv_id").sortWithinPartitions("conv_id", "segment", "place")
            .mapInArrow(report, _REPORT))
