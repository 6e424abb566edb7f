"""Near-duplicate documents by SimHash fingerprints and anchor points.

Fingerprints of 64 bits that differ in few bits are found through a covering
code.  Each half of a fingerprint is 31 bits of a Hamming code, whose words
lie within one bit of every string, and one bit more.  Of two fingerprints
that differ in at most five bits, one half differs in at most two, so a string
halfway between them differs from each in one bit at most, and its anchor in
one more.  Every fingerprint is therefore sent to all anchors within two bits
of either half (the covering radius plus its side of the threshold), and
fingerprints are compared only where they share an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.blocks import runs, share_groups, starts
from tallyflow.llm.components import connected_components
from tallyflow.session import fresh_dir

SEED = 42
CHUNK = 1 << 16
SHORT_RUN = 32


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of the text's word shingles, as a signed 64-bit number.

    Words are split at ASCII white space and A-Z is lower-cased.  A text of
    fewer words is one shingle; one without words has fingerprint zero.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda at, n: at + n + 1))
    first = [0, *(e + 1 for e in ends)]
    ends = ends[shingle - 1:] or ends[-1:]
    ones, total = np.zeros(64, np.int64), len(ends)
    for at in range(0, total, CHUNK):
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in
                           zip(first[at:at + CHUNK], ends[at:at + CHUNK])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long) of every row."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       of(F.col("text").cast("string")).alias("fingerprint"))


def anchors(half: Column) -> Column:
    """Every anchor within two bits of a 32-bit string, whose lowest bit stands alone.

    The other 31 bits are numbered from 1.  The numbers of the set bits, xored,
    give ``off``: 0 for a code word, else the one bit to flip to reach one.
    Flipping any two bits whose numbers xor to ``off`` reaches one as well.
    """
    off = F.lit(0)
    for j in range(5):
        checked = sum(1 << i for i in range(1, 32) if i >> j & 1)
        off = off.bitwiseOR(F.shiftleft(F.bit_count(half.bitwiseAND(F.lit(checked)))
                                        .bitwiseAND(F.lit(1)), j))

    def flip(number: Column) -> Column:
        """The bit of that number; none for 0."""
        return F.call_function("shiftleft", F.lit(1).cast("long"), number).bitwiseAND(F.lit(-2))

    pairs = F.filter(F.sequence(F.lit(0), F.lit(31)), lambda i: i < i.bitwiseXOR(off))
    same_bit = F.when(off == 0, F.array(half)).otherwise(F.transform(
        pairs, lambda i: half.bitwiseXOR(flip(i)).bitwiseXOR(flip(i.bitwiseXOR(off)))))
    return F.concat(same_bit, F.array(half.bitwiseXOR(flip(off)).bitwiseXOR(F.lit(1))))


def _spanning(prints: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect what is connected in one large group.

    A fingerprint that has been reached is never compared again from the other
    side, so a dense group costs little more than its size.
    """
    left = np.arange(len(prints))
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= distance
            if near.any():
                yield at, left[near]
                reached.extend(left[near].tolist())
                left = left[~near]


def _link(distance: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, "anchor", "block"):
            ids = table["id"].to_numpy()
            prints = table["fingerprint"].to_numpy().view(np.uint64)
            edges = starts(table, "anchor", "block")
            sizes = np.diff(edges)
            until = np.repeat(edges[1:], sizes)
            until[np.repeat(sizes > SHORT_RUN, sizes)] = 0
            pairs = []
            rows = np.arange(len(ids))
            for lag in range(1, SHORT_RUN):
                rows = rows[rows + lag < until[rows]]
                if not len(rows):
                    break
                near = np.bitwise_count(prints[rows] ^ prints[rows + lag]) <= distance
                pairs.append((ids[rows[near]], ids[rows[near] + lag]))
            for k in np.flatnonzero(sizes > SHORT_RUN):
                own = slice(edges[k], edges[k + 1])
                for at, found in _spanning(prints[own], distance):
                    pairs.append((np.full(len(found), ids[own][at]), ids[own][found]))
            if pairs:
                a, b = (np.concatenate(side) for side in zip(*pairs))
                yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    return link


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4,
                    at_once: int = 50_000) -> DataFrame:
    """Group documents whose fingerprints are chained by at most ``distance`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``
    (the smallest id reachable, the document's own included) for every row.
    Equal fingerprints are compared as one.  Rows without an id keep a null
    ``component_id`` and link nothing.  An anchor with more than ``at_once``
    fingerprints is compared in blocks.
    """
    if not 0 <= distance <= 5:
        raise ValueError("the anchors cover distances of 0 to 5 bits")
    spark = docs.sparkSession
    path = f"{fresh_dir(spark, 'simhash')}/fingerprints"
    fingerprints(docs, shingle).write.parquet(path)
    prints = spark.read.schema("doc_id BIGINT, fingerprint BIGINT").parquet(path)
    classes = (prints.where("doc_id IS NOT NULL").groupBy("fingerprint")
               .agg(F.min("doc_id").alias("id")))
    low = F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("fingerprint", 32)
    # The second half's anchors are told apart by a bit above the 32.
    sent = F.concat(anchors(low), F.transform(anchors(high),
                                              lambda a: a.bitwiseOR(F.lit(1 << 32))))
    cells = classes.select(F.explode(sent).alias("anchor"), "fingerprint", "id")
    links = (share_groups(cells, "anchor", "fingerprint", at_once)
             .mapInArrow(_link(distance), "a BIGINT, b BIGINT"))
    groups = connected_components(links)
    named = (classes.join(groups, classes.id == groups.node, "left")
             .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return prints.join(named, "fingerprint", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
