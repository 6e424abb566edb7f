"""Find passages of benchmark items inside training documents.

Each task indexes its share of the documents in shards and searches every
shard for all phrases of the benchmark.  A phrase is a window of consecutive
words of an item.  Only stretches of words that the benchmark uses, long
enough for its shortest phrase, enter an index: nothing else can match.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.fmindex import PhraseIndex
from tallyflow.session import fresh_dir

WINDOW = 13
SHARD_WORDS = 1 << 20
PART_BYTES = 8 << 20
ITEM_WORDS = 1 << 16
_FOUND = ("n_words long, n_hit long, items array<string>, "
          "spans array<struct<first: long, last: long>>")
# Lower-cases A-Z and turns every other ASCII character that is no letter or digit to a space.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32
                    for b in bytes(range(256)).lower())


def split_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all non-ASCII characters, A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


class Phrases:
    """All windows of benchmark items as rows of word numbers."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.words: dict[bytes, int] = {}
        self.items = sorted({name for name, _ in items})
        number = {name: i for i, name in enumerate(self.items)}
        found = [np.zeros((0, window + 1), np.int64)]
        for name, text in items:
            ids = [self.words.setdefault(w, len(self.words) + 1) for w in split_words(text)]
            if ids:
                # A short item is one phrase, with zeros before it.
                padded = np.array([0] * (window - len(ids)) + ids, np.int64)
                rows = np.lib.stride_tricks.sliding_window_view(padded, window)
                found.append(np.column_stack([np.full(len(rows), number[name]), rows]))
        rows = np.unique(np.concatenate(found), axis=0)
        self.item, self.rows = rows[:, 0], np.ascontiguousarray(rows[:, 1:])
        self.length = (self.rows > 0).sum(axis=1)
        self.shortest = int(self.length.min(initial=window))


def _stretches(words: np.ndarray, shortest: int) -> list[tuple[int, int]]:
    """Where at least ``shortest`` known words (not 0) follow each other."""
    edges = np.flatnonzero(np.diff(words > 0, prepend=False, append=False)).reshape(-1, 2)
    return edges[edges[:, 1] - edges[:, 0] >= shortest].tolist()


class _Shard:
    """Stretches of several documents, gathered until there is enough for an index."""

    def __init__(self, phrases: Phrases):
        self.phrases = phrases
        self.parts: list[np.ndarray] = []
        self.places: list[tuple[int, int, int]] = []  # text position, document, first word
        self.size = 0

    def add(self, document: int, words: np.ndarray) -> None:
        for a, b in _stretches(words, self.phrases.shortest):
            self.places.append((self.size, document, a))
            self.parts.append(np.append(words[a:b], 0))
            self.size += b - a + 1

    def search(self) -> Iterator[tuple[int, int, int, int]]:
        """Document, first word, word after the last, and item of every occurrence."""
        if not self.size:
            return
        index = PhraseIndex(np.concatenate(self.parts), len(self.phrases.words))
        phrase, position = index.occurrences(self.phrases.rows)
        start, document, first = np.array(self.places).T
        part = np.searchsorted(start, position, "right") - 1
        at = first[part] + position - start[part]
        yield from zip(document[part].tolist(), at.tolist(),
                       (at + self.phrases.length[phrase]).tolist(),
                       self.phrases.item[phrase].tolist())


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged


def _pieces(window: int):
    """Cut long items into pieces that overlap, so that each window lies whole in one."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch["item"].to_pylist(), batch["text"].to_pylist()):
                words = split_words(text)
                step = max(ITEM_WORDS - window + 1, 1)
                texts = [b" ".join(words[at:at + step + window - 1])
                         for at in range(0, max(len(words) - window + 1, 1), step)]
                yield pa.RecordBatch.from_pydict({
                    "item": [item] * len(texts), "text": pa.array(texts, pa.binary()).cast(pa.string())})

    return cut


def benchmark_parts(benchmark: DataFrame, window: int, part_bytes: int) -> Iterator[Phrases]:
    """The phrases of a benchmark table (``item_id``, ``text``), about ``part_bytes`` of text at a time.

    The driver and each task hold one part.  Items without an id share the id ''.
    """
    spark, path = benchmark.sparkSession, f"{fresh_dir(benchmark.sparkSession, 'benchmark')}/pieces"
    (benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                      F.col("text").cast("string").alias("text"))
     .mapInArrow(_pieces(window), "item STRING, text STRING").write.parquet(path))
    pieces = spark.read.schema("item STRING, text STRING").parquet(path)
    size = pieces.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // part_bytes))
    part = F.pmod(F.xxhash64("item", "text"), F.lit(parts))
    for number in range(parts):
        yield Phrases([tuple(r) for r in pieces.where(part == number).collect()], window)


def found_in(text: Column, phrases: Phrases, spark) -> Column:
    """What a text shares with the benchmark, as a struct.

    ``n_words`` of the text, ``n_hit`` of them inside a phrase, the ``items``
    with a phrase in it (sorted) and the merged ``spans`` of words to remove.
    """
    shared = spark.sparkContext.broadcast(phrases)

    @F.pandas_udf(_FOUND)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        phrases = shared.value
        known = phrases.words.get
        for texts in batches:
            counts, found = [], {}
            shard = _Shard(phrases)
            for i, text in enumerate(texts):
                words = split_words(text)
                counts.append(len(words))
                shard.add(i, np.fromiter(map(known, words, repeat(0)), np.int64, len(words)))
                if shard.size >= SHARD_WORDS or i == len(texts) - 1:
                    for document, a, b, item in shard.search():
                        spans, items = found.setdefault(document, (set(), set()))
                        spans.add((a, b))
                        items.add(item)
                    shard = _Shard(phrases)
            spans = {i: _merged(list(s)) for i, (s, _) in found.items()}
            yield pd.DataFrame({
                "n_words": counts,
                "n_hit": [sum(b - a for a, b in spans.get(i, ())) for i in range(len(texts))],
                "items": [[phrases.items[k] for k in sorted(found[i][1])] if i in found else []
                          for i in range(len(texts))],
                "spans": [[{"first": a, "last": b - 1} for a, b in spans.get(i, ())]
                          for i in range(len(texts))]})

    return search(text)


def _merge_parts(found: DataFrame) -> DataFrame:
    """One row per document from what each part of the benchmark found in it."""

    @F.pandas_udf("n_hit long, spans array<struct<first: long, last: long>>")
    def merge(spans: pd.Series) -> pd.DataFrame:
        merged = [_merged([(s["first"], s["last"] + 1) for s in row]) for row in spans]
        return pd.DataFrame({"n_hit": [sum(b - a for a, b in m) for m in merged],
                             "spans": [[{"first": a, "last": b - 1} for a, b in m] for m in merged]})

    together = found.groupBy("__id", "__text").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("found.items")))).alias("items"),
        F.flatten(F.collect_list("found.spans")).alias("spans"))
    return together.withColumn("merged", merge("spans")).select(
        "__id", "__text", F.col("merged.n_hit").alias("n_hit"), "items", F.col("merged.spans").alias("spans"))


def search_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                     share: int = 20, part_bytes: int = PART_BYTES) -> DataFrame:
    """Add what each row of ``docs`` shares with ``benchmark``.

    The new columns are those of ``found_in`` and ``contaminated``: at least
    one word in ``share`` lies inside a phrase.  A null or empty text has no
    words and is clean.  Columns of those names in ``docs`` are replaced.  A
    benchmark of more than ``part_bytes`` of text is searched for in parts, and
    the parts' findings are merged per document.
    """
    text, names = F.col("text").cast("string"), ["n_words", "n_hit", "items", "spans"]
    parts = benchmark_parts(benchmark, window, part_bytes)
    first, second = next(parts), next(parts, None)
    found = docs.withColumn("__found", found_in(text, first, docs.sparkSession))
    if second is None:
        found = found.withColumns({n: F.col("__found")[n] for n in names}).drop("__found")
    else:
        folder, spark = fresh_dir(docs.sparkSession, "overlap"), docs.sparkSession
        # Rows with the same text have the same hits, so a digest of it is key enough.
        rows = docs.select(F.col("doc_id").alias("__id"), F.md5(text).alias("__text"), text.alias("text"))
        for phrases in chain([first, second], parts):
            (rows.select("__id", "__text", found_in(F.col("text"), phrases, spark).alias("found"))
             .where("found.n_hit > 0").dropDuplicates(["__id", "__text"])
             .write.mode("append").parquet(f"{folder}/hits"))
        _merge_parts(spark.read.parquet(f"{folder}/hits")).write.parquet(f"{folder}/merged")
        hits = spark.read.parquet(f"{folder}/merged").select(
            "__id", "__text", F.struct("n_hit", "items", "spans").alias("__hits"))
        none = {"n_hit": F.lit(0).cast("long"), "items": F.array().cast("array<string>"),
                "spans": F.array().cast("array<struct<first: long, last: long>>")}
        keyed = found.withColumns({"n_words": F.col("__found.n_words"), "__digest": F.md5(text)})
        found = keyed.join(hits, F.col("doc_id").eqNullSafe(F.col("__id"))
                           & (F.col("__digest") == F.col("__text")), "left").withColumns(
            {n: F.coalesce(F.col("__hits")[n], none[n]) for n in names[1:]}).drop(
            "__found", "__digest", "__id", "__text", "__hits")
    return found.withColumn("contaminated", (F.col("n_hit") > 0)
                            & (F.col("n_hit") * share >= F.col("n_words")))
