"""Tell a document's language by the order of its most frequent letter groups.

Each language has a profile: its most frequent runs of one to three letters,
most frequent first.  A document gets the same list, and each of its entries
counts how far out of place it is in the profile.  The language with the
smallest sum wins.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
PIECE = 1 << 20          # characters of a text that are counted at once
HELD_GROUPS = 1 << 20    # different groups that a task holds before it passes them on
_BITS = 21               # of a code point


@cache
def _letters() -> np.ndarray:
    """For every code point: 2 for letters, 1 for marks that belong to one, else 0."""
    kinds = (unicodedata.category(chr(c))[0] for c in range(0x110000))
    return np.fromiter(({"L": 2, "M": 1}.get(k, 0) for k in kinds), np.uint8, 0x110000)


def _merge(groups: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, where = np.unique(np.concatenate(groups), return_inverse=True)
    return found, np.bincount(where, np.concatenate(counts), len(found)).astype(np.int64)


def letter_groups(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Every run of one to three characters of the words of ``text``, as numbers, with counts.

    Words are runs of letters in lower case, with a space on both sides.  A text
    without letters has none.
    """
    groups, counts, lettered = [], [], False
    last = np.array([32], np.int64)  # the characters before the piece that its first runs need
    for at in range(0, len(text or ""), PIECE):
        points = np.frombuffer(text[at:at + PIECE].lower().encode("utf-32-le", "replace"),
                               np.uint32).astype(np.int64)
        kinds = _letters()[points]
        lettered |= bool((kinds == 2).any())
        points[kinds == 0] = 32
        if at + PIECE >= len(text):
            points = np.append(points, 32)
        # Of several characters between words, one space stays.
        points = points[(points != 32) | (np.append(last[-1], points[:-1]) != 32)]
        new, points = len(last), np.concatenate([last, points])
        pairs = points[:-1] << _BITS | points[1:]
        runs = [points[new:], pairs[new - 1:], pairs[:-1] << _BITS | points[2:]]
        found, number = np.unique(np.concatenate(runs), return_counts=True)
        groups.append(found[found != 32])
        counts.append(number[found != 32])
        last = points[-2:]
    if not lettered:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return _merge(groups, counts) if len(groups) > 1 else (groups[0], counts[0])


def most_frequent(groups: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent groups, most frequent first; of equals, the smaller number first."""
    return groups[np.lexsort((groups, -counts))[:size]]


@dataclass
class Profiles:
    """The languages' ranked groups, as the rank of every known group in each language."""

    languages: list[str]
    groups: np.ndarray
    ranks: np.ndarray
    size: int

    @classmethod
    def of(cls, ranked: dict[str, list[int]], size: int) -> Profiles:
        languages = sorted(ranked)
        groups = np.unique(np.array([g for name in languages for g in ranked[name]], np.int64))
        ranks = np.full((len(groups) + 1, len(languages)), size, np.int64)  # the last row: unknown groups
        for i, name in enumerate(languages):
            ranks[np.searchsorted(groups, ranked[name]), i] = np.arange(len(ranked[name]))
        return cls(languages, groups, ranks, size)

    def language(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how near it is, from 0 (nothing in common) to 1 (the same order)."""
        own = most_frequent(*letter_groups(text), self.size)
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.groups, own)
        known = self.groups[np.minimum(at, len(self.groups) - 1)] == own
        ranks = self.ranks[np.where(known, at, len(self.groups))]
        # A group that a profile lacks is out of place by the profile's whole length.
        apart = np.where(ranks == self.size, self.size, np.abs(ranks - np.arange(len(own))[:, None])).sum(0)
        best = int(apart.argmin())
        return self.languages[best], 1 - float(apart[best]) / (self.size * len(own))


def learn_profiles(docs: DataFrame, size: int = 300) -> Profiles:
    """Profiles from all rows of ``docs`` (``text``, ``lang``) that have a language.

    Groups are counted over whole texts, first in each task.  Only the ``size``
    groups of each language reach the driver.
    """
    schema = pa.schema([("lang", pa.string()), ("group", pa.int64()), ("count", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}

        def passed_on() -> Iterator[pa.RecordBatch]:
            for lang, parts in held.items():
                groups, counts = _merge(*zip(*parts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang], pa.string()).take(pa.array(np.zeros(len(groups), np.int32))),
                     pa.array(groups), pa.array(counts)], schema=schema)
            held.clear()

        waiting = 0
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"].to_pylist()):
                groups, counts = letter_groups(text.as_py())
                held.setdefault(lang, []).append((groups, counts))
                waiting += len(groups)
                if waiting >= HELD_GROUPS:
                    held = {name: [_merge(*zip(*parts))] for name, parts in held.items()}
                    waiting = sum(len(parts[0][0]) for parts in held.values())
                    if waiting >= HELD_GROUPS // 2:
                        yield from passed_on()
                        waiting = 0
        yield from passed_on()

    counted = (docs.where("lang IS NOT NULL AND text IS NOT NULL")
               .select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
               .mapInArrow(count, "lang STRING, `group` BIGINT, `count` BIGINT")
               .groupBy("lang", "group").agg(F.sum("count").alias("count")))
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "group")
    ranked: dict[str, list[int]] = {}
    for lang, group, _ in (counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
                           .select("lang", "group", "rank").orderBy("lang", "rank").collect()):
        ranked.setdefault(lang, []).append(group)
    return Profiles.of(ranked, size)


def predict_language(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row of ``docs``, from its whole ``text``.

    A null text or one without letters gets ``und`` and 0, as does every text if
    no language was learned.  Columns of those names in ``docs`` are replaced.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.language(t) for t in texts], columns=["lang_pred", "score"])

    return (docs.withColumn("__language", predict(F.col("text").cast("string")))
            .withColumns({c: F.col("__language")[c] for c in ("lang_pred", "score")}).drop("__language"))
