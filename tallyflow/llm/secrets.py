"""Find secrets such as keys and passwords in texts, and weed out false findings.

Every long run of key-like characters is a candidate, and so is any value of at
least six characters that a word like password names.  A random forest that
learned from labelled findings decides which are secrets, from the candidate's
length, how its characters follow each other, how much of it dictionary words
explain, the path of the document and the neighbouring words.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 16
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{%d,}" % SHORTEST)
SHORTEST_NAMED = 6
_NAMED = re.compile(
    r"(?:pass(?:word|wd|phrase|wort)|pwd|secret|token|api[_-]?key|credential)[\w-]{0,20}[\"']?"
    r"\s{0,3}[:=]>?\s{0,3}(?:\"([^\"\n]+)\"|'([^'\n]+)'|((?:(?!&\w+=)[^\s\"'])+))", re.IGNORECASE)
_BEFORE = re.compile(r"([^\W\d_]*)(\W{0,4})\Z")
_AFTER = re.compile(r"\W{0,4}([^\W\d_]*)")
_CLASS = str.maketrans({c: k for k, cs in {
    "a": "abcdefghijklmnopqrstuvwxyz", "A": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0": "0123456789",
    "-": "+/_-"}.items() for c in cs})
_OTHER = re.compile("[^aA0-]")
_PAIRS = [a + b for a in "aA0-" for b in "aA0-"]
_WORD_SLOTS = 16
_PATH_SLOTS = 8
_ROWS = ("doc_id BIGINT, start INT, end INT, candidate STRING, before STRING, "
         "features ARRAY<DOUBLE>")


def frequent_words(docs: DataFrame, size: int = 2000) -> list[str]:
    """The ``size`` most frequent words of at least three letters in all texts, lower-cased."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: Counter[str] = Counter()
            for text in batch["text"]:
                words.update((text.as_py() or "").lower().split())
            kept = [(w, n) for w, n in words.items() if len(w) > 2 and w.isalpha()]
            yield pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in kept], pa.string()),
                                              "n": pa.array([n for _, n in kept], pa.int64())})

    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(
        count, "word STRING, n BIGINT")
    top = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)
    return [row.word for row in top.collect()]


def _features(found: str, before: tuple[str, str], after: str, path: str,
              known: set[str]) -> list[float]:
    kinds = _OTHER.sub("-", found.translate(_CLASS))
    pairs = Counter(map("".join, zip(kinds, kinds[1:])))
    lower = found.lower()
    parts = [lower[i:i + 3] in known for i in range(len(lower) - 2)]
    words = [0.0] * (2 * _WORD_SLOTS + _PATH_SLOTS)
    words[crc32(before[0].lower().encode()) % _WORD_SLOTS] = 1.0
    words[_WORD_SLOTS + crc32(after.lower().encode()) % _WORD_SLOTS] = 1.0
    words[2 * _WORD_SLOTS + crc32(path.encode()) % _PATH_SLOTS] = 1.0
    return [float(len(found)), len(set(found)) / len(found), sum(parts) / len(parts),
            float("=" in before[1] or ":" in before[1]),
            *(pairs[p] / (len(found) - 1) for p in _PAIRS), *words]


def _places(text: str) -> list[tuple[int, int]]:
    """Start and end of each candidate; named values win over runs that they overlap."""
    named = []
    for m in _NAMED.finditer(text):
        start = m.start(m.lastindex)
        value = m[m.lastindex] if m.lastindex < 3 else m[3].rstrip(".,;)]}")
        if len(value) >= SHORTEST_NAMED:
            named.append((start, start + len(value)))
    found = list(named)
    for m in _CANDIDATE.finditer(text):
        before = bisect_left(named, (m.end(),)) - 1
        if ((m[0].isupper() or any("0" <= c <= "9" for c in m[0]))
                and (before < 0 or named[before][1] <= m.start())):
            found.append(m.span())
    return sorted(found)


def candidates(docs: DataFrame, dictionary: list[str], path: str = "source") -> DataFrame:
    """Possible secrets of ``docs`` with their place, the text before them and features.

    A candidate that no word names has a digit or only capitals; ``dictionary``
    holds ordinary words.  ``path`` names the column that says where a document comes from.
    Null texts have no candidates.
    """
    known = {w[i:i + 3] for w in dictionary for i in range(len(w) - 2)}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, place in zip(*(batch[c] for c in ("doc_id", "text", "path"))):
                text, place = text.as_py() or "", place.as_py() or ""
                for start, end in _places(text):
                    near = text[max(0, start - 40):start]
                    after = _AFTER.match(text, end, end + 40)[1]
                    features = _features(text[start:end], _BEFORE.search(near).groups(), after, place, known)
                    rows.append((doc_id.as_py(), start, end, text[start:end], near, features))
            columns = zip(*rows) if rows else [[]] * 6
            types = [pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.string(),
                     pa.list_(pa.float64())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                ["doc_id", "start", "end", "candidate", "before", "features"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text"),
                       F.col(path).cast("string").alias("path")).mapInArrow(find, _ROWS)


def train_filter(findings: DataFrame, trees: int = 40, depth: int = 8) -> RandomForestClassificationModel:
    """Fit the forest to ``features`` and ``secret`` (1 for a secret, 0 for a false finding).

    Rows whose ``secret`` is null are left out; repeated rows weigh more.  There
    must be at least one labelled row.
    """
    forest = RandomForestClassifier(featuresCol="vector", labelCol="label", numTrees=trees,
                                    maxDepth=depth, seed=3)
    # A copy has no training summary, which holds the session and can't go to tasks.
    return forest.fit(findings.where("secret IS NOT NULL").select(
        array_to_vector("features").alias("vector"),
        F.col("secret").cast("double").alias("label"))).copy()


def find_secrets(found: DataFrame, forest: RandomForestClassificationModel,
                 threshold: float = 0.5) -> DataFrame:
    """The candidates that the forest takes for secrets, with their probability.

    Repeated rows are findings of their own; an empty table has none.
    """
    scored = forest.transform(found.withColumn("vector", array_to_vector("features")))
    return (scored.withColumn("probability", vector_to_array("probability")[1])
            .where(F.col("probability") >= threshold)
            .select("doc_id", "start", "end", "candidate", "probability"))
