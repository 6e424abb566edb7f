"""Remove lines that nearly repeat an earlier line anywhere in the corpus.

An exact set-similarity join on the words of lines.  Words are ordered by how
rare they are in all documents.  Two sets with a Jaccard similarity of at least
0.8 share a word among the first fifth or so of either, so lines meet only in
the groups of those words.  There the lengths, the places of the shared word
and bitmaps of the words' parities rule out most pairs.  The lines that the
rest connect are read again and compared in full, in the order of the corpus.
A large group reports no more pairs than it takes to connect it.

Lines of few different words are needless only as exact copies, and short
ones, such as headings, never.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.blocks import runs, share_groups, starts
from tallyflow.llm.components import connected_components
from tallyflow.llm.linesets import LONG, SLOTS, line_sets, rarity_classes, words_of
from tallyflow.session import fresh_dir

FEWEST_WORDS = 5
SHORTEST = 13  # characters of a line of fewer words, from which its copies are needless
BITMAP = 1 << 25
SHORT_GROUP = 512
ROWS_AT_ONCE = 64
WIDE = 16  # 64-bit words of the second bitmap, for lines that are compared in full
_KEY = "doc_id BIGINT, text_mark BIGINT, line INT, mark BIGINT, parity BIGINT"
_MARKS = ["mark", "parity"]


def _enough(shared: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Whether a Jaccard similarity of 0.8 follows from the shared and summed sizes."""
    return 9 * shared >= 4 * total


def _prefixes(sizes: np.ndarray) -> np.ndarray:
    """How many of a set's rarest words must include one of any similar set."""
    return sizes - -(-4 * sizes // 5) + 1


def word_rarity(rows: DataFrame) -> np.ndarray:
    """The rarity class of each of ``SLOTS`` hash slots, from all words of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for words in words_of(batch["text"]):
                slots = words.hashes() & np.uint64(SLOTS - 1)
                counts += np.bincount(slots.astype(np.int64), minlength=SLOTS)
        slot = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"slot": slot, "words": counts[slot]})

    # At most SLOTS rows reach the driver.
    found = (rows.select("text").mapInArrow(count, "slot BIGINT, words BIGINT")
             .groupBy("slot").agg(F.sum("words").alias("words")).toArrow())
    counts = np.zeros(SLOTS)
    counts[found["slot"].to_numpy()] = found["words"].to_numpy()
    return rarity_classes(counts)


def _lines(rows: DataFrame, classes: np.ndarray, wanted: np.ndarray | None = None) -> DataFrame:
    """A row per line with its marks and the numbers of its rarest words (``prefix``).

    ``wanted`` is a bitmap of marks: only its lines are returned, with 32-bit
    hashes of all their ``words`` instead.
    """
    shared = rows.sparkSession.sparkContext.broadcast((classes, wanted))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, wanted = shared.value
        for batch in batches:
            ids, text_marks = batch["doc_id"].to_numpy(), batch["text_mark"].to_numpy()
            # Exact copies need no comparison in full.
            shortest = SHORTEST if wanted is None else None
            for sets in line_sets(batch["text"], classes, FEWEST_WORDS, shortest):
                mark, parity = sets.marks()
                sizes = sets.sizes
                kept = slice(None)
                if wanted is None:
                    taken = np.where(sets.few, 0, _prefixes(sizes))
                    place = np.arange(len(sets.words)) - np.repeat(sets.edges[:-1], sizes)
                    offsets = np.concatenate(([0], np.cumsum(taken))).astype(np.int32)
                    words = pa.ListArray.from_arrays(
                        offsets, sets.words[place < np.repeat(taken, sizes)].view(np.int64))
                else:
                    slot = mark & (BITMAP - 1)
                    kept = wanted[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 == 1
                    short = sets.words.astype("<u4")
                    words = pa.array([short[a:b].tobytes() for a, b in
                                      zip(sets.edges[:-1][kept], sets.edges[1:][kept])], pa.binary())
                text = sets.text[kept]
                last = {"words": words} if wanted is not None else {
                    "wide": sets.wide_parities(), "prefix": words}
                yield pa.RecordBatch.from_pydict({
                    "doc_id": ids[text], "text_mark": text_marks[text],
                    "line": sets.number[kept].astype(np.int32), "mark": mark[kept],
                    "parity": parity[kept], "size": sizes[kept].astype(np.int32), **last})

    last = "wide BINARY, prefix ARRAY<BIGINT>" if wanted is None else "words BINARY"
    return rows.mapInArrow(read, f"{_KEY}, size INT, {last}")


def _possible(sizes, parity, a, b, places=None, wide=None) -> np.ndarray:
    """Whether rows ``a`` and ``b`` may be similar, by bitmaps, length and place of a shared word."""
    total = sizes[a] + sizes[b]
    # Similar sets differ in at most a ninth of their summed sizes.
    near = 9 * np.bitwise_count(parity[a] ^ parity[b]).astype(np.int32) <= total
    left = np.flatnonzero(near)
    a, b, total = a[left] if np.ndim(a) else a, b[left], total[left]
    most = np.minimum(sizes[a], sizes[b])
    if places is not None:
        # A pair need only be found at its first shared word, with no others before it.
        most = np.minimum(sizes[a] - places[a], sizes[b] - places[b])
    enough = _enough(most, total)
    if wide is not None:
        both = np.flatnonzero(enough & (np.minimum(sizes[a], sizes[b]) >= LONG))
        apart = np.bitwise_count(wide[a[both]] ^ wide[b[both]]).sum(axis=1, dtype=np.int64)
        enough[both] = apart <= total[both] // 9
    near[left] = enough
    return near


def _roots(part: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The root of each row, where ``part`` names a smaller row of the same part or the row itself."""
    found = part[rows]
    while (found != (above := part[found])).any():
        found = above
    part[rows] = found
    return found


def _maybe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect the lines of each word's group that may be similar."""
    for table in runs(batches, "group"):
        edges = starts(table, "group")
        length = np.diff(edges)
        # By size within each group, so that each row's possible partners follow it closely.
        group = np.repeat(np.arange(len(length)), length) << 32
        order = np.argsort(group + table["size"].to_numpy(), kind="stable")
        mark, sizes, places = (table[c].to_numpy()[order] for c in ("mark", "size", "place"))
        parity = table["parity"].to_numpy().view(np.uint64)[order]
        wide = np.zeros((len(table), 4), np.uint64)
        long = table["size"].to_numpy() >= LONG
        wide[long] = np.frombuffer(b"".join(table["wide"].to_pylist()), np.uint64).reshape(-1, 4)
        wide = wide[order]
        # The largest partner that can still share enough from the common word on.
        largest = np.maximum(9 * (sizes - places) // 4 - sizes, 0)
        reach = np.searchsorted(group + sizes, group + largest, "right") - np.arange(len(table)) - 1
        reach[np.repeat(length > SHORT_GROUP, length)] = 0
        part = np.arange(len(table))
        # Short groups are compared all at once: each row with the next, then the one after.
        rows, lag = np.flatnonzero(reach > 0), 1
        while len(rows):
            a = rows[_possible(sizes, parity, rows, rows + lag, places, wide)]
            b = a + lag
            while len(a):
                roots = _roots(part, a), _roots(part, b)
                apart = roots[0] != roots[1]
                part[np.maximum(*roots)[apart]] = np.minimum(*roots)[apart]
                a, b = a[apart], b[apart]
            lag += 1
            rows = rows[reach[rows] >= lag]
        # One link to its root for each row: stars are connected in the fewest rounds.
        links = [(mark[_roots(part, np.arange(len(table)))], mark)]
        for k in np.flatnonzero(length > SHORT_GROUP):
            own = slice(edges[k], edges[k + 1])
            pairs = list(_spanning(sizes[own], parity[own], places[own], wide[own]))
            if pairs:
                links.append(tuple(mark[own][np.array(side)] for side in zip(*pairs)))
        a, b = (np.concatenate(side) for side in zip(*links))
        pairs = np.unique(np.stack([a, b], 1)[a != b], axis=0)
        yield pa.RecordBatch.from_pydict({"a": pairs[:, 0], "b": pairs[:, 1]})


def _spanning(sizes, parity, places, wide) -> Iterator[tuple[int, int]]:
    """Few pairs that connect all rows, sorted by size, which possible pairs connect."""
    part = np.arange(len(sizes))
    ends = np.searchsorted(sizes, sizes * 5 // 4, "right")
    for at in range(0, len(sizes), ROWS_AT_ONCE):
        own = np.arange(at, min(at + ROWS_AT_ONCE, len(sizes)))
        later = np.arange(at, ends[own[-1]])
        i, j = np.nonzero((np.bitwise_count(parity[own, None] ^ parity[later])
                           <= (sizes[own] // 4)[:, None]) & (part[own, None] != part[later]))
        near = _possible(sizes, parity, own[i], later[j], places, wide)
        i, j = own[i[near]], later[j[near]]
        if not len(i):
            continue
        # A row hangs below its first partner, and so do its other partners.
        below, first, which = np.unique(j, return_index=True, return_inverse=True)
        heads, others = np.divmod(np.unique(i[first][which] * len(part) + i), len(part))
        for a, b in zip(np.append(i[first], heads).tolist(), np.append(below, others).tolist()):
            roots = []
            for row in (a, b):
                while part[row] != row:
                    row = part[row]
                roots.append(row)
            if roots[0] != roots[1]:
                part[max(roots)] = min(roots)
                yield a, b
        while (part != part[part]).any():
            part = part[part]


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of each group that are similar to an earlier line there."""
    for table in runs(batches, "component", "block"):
        sizes, lines, ids, texts = (
            table[c].to_numpy() for c in ("size", "line", "doc_id", "text_mark"))
        parity = table["parity"].to_numpy().view(np.uint64)
        words = table["words"].to_pylist()
        hashes = np.frombuffer(b"".join(words), "<u4")
        wide = np.zeros((len(table), WIDE), np.uint64)
        np.bitwise_xor.at(wide, (np.repeat(np.arange(len(table)), sizes), hashes // 64 % WIDE),
                          np.uint64(1) << (hashes % 64).astype(np.uint64))
        edges = starts(table, "component", "block")
        found = np.zeros(len(table), bool)
        for k in np.flatnonzero(np.diff(edges) > 1):
            order = np.arange(edges[k], edges[k + 1])
            order = order[np.lexsort((lines[order], texts[order], ids[order]))]
            sets: dict[int, set[int]] = {}
            for i, row in enumerate(order[:-1].tolist()):
                left = order[i + 1:][~found[order[i + 1:]]]
                if not len(left):
                    break
                near = left[_possible(sizes, parity, row, left)]
                apart = np.bitwise_count(wide[near] ^ wide[row]).sum(axis=1, dtype=np.int64)
                for other in near[apart <= (sizes[near] + sizes[row]) // 9].tolist():
                    for r in (row, other):
                        if r not in sets:
                            sets[r] = set(np.frombuffer(words[r], "<u4").tolist())
                    found[other] = _enough(len(sets[row] & sets[other]),
                                           len(sets[row]) + len(sets[other]))
        yield pa.RecordBatch.from_pydict({m: table[m].to_numpy()[found] for m in _MARKS})


def repeated_lines(docs: DataFrame, at_once: int = 20_000) -> DataFrame:
    """Lines (``doc_id``, ``text_mark``, ``line`` from 0) that an earlier line makes needless.

    Lines are ordered by document id, then by place.  ``text_mark`` is
    ``xxhash64(text)``: rows that repeat an id with another text are documents
    of their own, and rows that repeat both are one.  Documents without an id
    take no part.  A line of fewer than ``FEWEST_WORDS`` different words must
    have the same words in the same order as an earlier one; with fewer than
    ``SHORTEST`` letters, digits and characters beyond ASCII it always stays, as
    headings, list marks and rules do.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "lines")
    rows = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
        F.xxhash64(F.col("text").cast("string")).alias("text_mark"))
    classes = word_rarity(rows)
    _lines(rows, classes).write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")
    # A word's class is above 40 bits of hash and never below that of its own count.
    common = int(rarity_classes(np.array([at_once]))[0]) << 40

    # All copies of a line are one row from here on, however many there are.
    place = F.struct("doc_id", "text_mark", "line")
    (lines.groupBy(*_MARKS)
     .agg(F.min(place).alias("at"), F.count("*").alias("lines"),
          *(F.first(c).alias(c) for c in ("size", "wide", "prefix")))
     .write.parquet(f"{folder}/distinct"))
    distinct = spark.read.parquet(f"{folder}/distinct")

    words = distinct.select(*_MARKS, "size", "wide", F.posexplode("prefix").alias("place", "word"))
    groups = connected_components(
        share_groups(words, "word", "mark", at_once, F.col("word") >= common, "group")
        .mapInArrow(_maybe, "a BIGINT, b BIGINT"))
    # A bitmap of fixed size tells the next pass which lines to compare in full.
    slot = F.col("mark").bitwiseAND(F.lit(BITMAP - 1))
    bit = F.call_function("shiftleft", F.lit(1), slot.bitwiseAND(F.lit(7)).cast("int"))
    marks = groups.select(F.col("node").alias("mark"), "component")
    linked = marks.select("mark").union(marks.select("component"))
    bits = (linked.groupBy(F.shiftright(slot, 3).alias("byte"))
            .agg(F.bit_or(bit).alias("bits")).toArrow())
    wanted = np.zeros(BITMAP // 8, np.uint8)
    wanted[bits["byte"].to_numpy()] = bits["bits"].to_numpy()
    _lines(rows, classes, wanted).write.parquet(f"{folder}/compared")
    marks = marks.union(marks.select("component", "component")).distinct()
    compared = (spark.read.parquet(f"{folder}/compared").groupBy(*_MARKS)
                .agg(F.min(F.struct("doc_id", "text_mark", "line", "size", "words")).alias("at"))
                .join(marks, "mark").select("component", *_MARKS, "at.*"))
    similar = (share_groups(compared, "component", "mark", at_once)
               .mapInArrow(_similar, "mark BIGINT, parity BIGINT")
               .distinct().withColumn("similar", F.lit(True)))
    # Written, so that Spark can split the copies of one line over tasks in the last join.
    (distinct.select(*_MARKS, "at", "lines").join(similar, _MARKS, "left")
     .where("similar OR lines > 1").write.parquet(f"{folder}/needless"))
    needless = spark.read.parquet(f"{folder}/needless")
    return (lines.select("doc_id", "text_mark", "line", *_MARKS).join(needless, _MARKS)
            .where(F.col("similar") | (place != F.col("at")))
            .select("doc_id", "text_mark", "line"))


def deduplicate_lines(docs: DataFrame, **how) -> DataFrame:
    """``docs`` with the ``repeated_lines`` taken out of ``text``.

    Adds ``removed_lines``, their number, in place of any column of that name.
    All rows stay, also those whose text is now empty; a null text stays null.
    """
    taken = (repeated_lines(docs, **how).distinct().groupBy("doc_id", "text_mark")
             .agg(F.collect_set("line").alias("__lines"))
             .withColumnsRenamed({"doc_id": "__id", "text_mark": "__mark"}))
    text = F.col("text").cast("string")
    kept = F.filter(F.split(text, "\n", -1),
                    lambda _, i: ~F.array_contains("__lines", i))
    columns = [F.when(F.col("__lines").isNull(), text).otherwise(F.array_join(kept, "\n"))
               .alias(c) if c == "text" else F.col(f"`{c}`")
               for c in docs.columns if c != "removed_lines"]
    joined = docs.join(taken, (F.col("doc_id") == F.col("__id"))
                       & (F.xxhash64(text) == F.col("__mark")), "left")
    return joined.select(*columns, F.coalesce(F.size("__lines"), F.lit(0)).alias("removed_lines"))
