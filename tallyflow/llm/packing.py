"""Pack documents into training sequences of a fixed number of tokens.

Pieces are dealt over partitions and each partition packs its own by best-fit
decreasing.  A lower bound from dual-feasible functions says how few sequences
the same pieces could possibly need.  Partitions that reach their bound are
done; the others keep their full sequences, exchange the documents of the
rest and pack those again.  Only the lengths are needed for that, so token ids
wait in storage and join their pieces at the end.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.encoder import Encoder
from tallyflow.session import fresh_dir

END_OF_TEXT = 0
BATCH_BYTES = 1 << 22  # of token ids that a task holds before it passes them on
_PIECES = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT"
_PACKED = f"{_PIECES}, sequence_id BIGINT, offset BIGINT, settled BOOLEAN"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int,
                 end_id: int = END_OF_TEXT, keep_ids: bool = False) -> DataFrame:
    """The pieces of every document, each of at most ``capacity`` tokens.

    A document is its ids and ``end_id``; a null text counts as empty.  Only a
    longer document is cut, with the shorter piece first.  ``keep_ids`` adds the
    token ids of each piece, as little-endian unsigned 32-bit numbers.
    """
    schema = _PIECES + ", ids BINARY" * keep_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        end = np.array(end_id, encoder.dtype).tobytes()
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = np.frombuffer(encoder.encode(text.as_py()) + end, encoder.dtype)
                edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                if edges[-1] != len(ids):
                    edges.append(len(ids))
                ids = ids.astype("<u4")
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    row = (doc_id.as_py(), piece, a, b - a, zlib.crc32(ids[a:b]))
                    rows.append((*row, ids[a:b].tobytes()) if keep_ids else row)
                    held += 4 * (b - a) * keep_ids
                    if held >= BATCH_BYTES:
                        yield _batch(rows, schema)
                        rows, held = [], 0
            yield _batch(rows, schema)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(cut, schema)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"BIGINT": pa.int64(), "INT": pa.int32(), "BOOLEAN": pa.bool_(),
             "BINARY": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, types[t]) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins of ``capacity`` that hold pieces of these lengths.

    For each threshold ``t`` the dual-feasible function counts a piece longer
    than ``capacity - t`` as a whole bin, one shorter than ``t`` as nothing,
    and any other as its share.  A second family rounds shares down to
    multiples of ``1 / k``.  Every such sum is a bound; the largest is returned.
    """
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1)
    tokens = np.concatenate(([0], np.cumsum(counts * np.arange(capacity + 1))))
    pieces = np.concatenate(([0], np.cumsum(counts)))
    t = np.arange(capacity // 2 + 1)
    whole = pieces[-1] - pieces[capacity - t + 1]
    middle = tokens[capacity - t + 1] - tokens[t]
    best = int((whole + -(-middle // capacity)).max())
    sizes = np.arange(capacity + 1)
    for k in range(1, 101):
        scaled = sizes * (k + 1)
        value = np.where(scaled % capacity == 0, sizes * k, scaled // capacity * capacity)
        best = max(best, -(-int((counts * value).sum()) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each piece: longest first, each into the fullest bin that has room."""
    bins = np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has r tokens left
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, target = capacity, opened
            opened += 1
        bins[i] = target
        left = room - length
        if left:
            by_room[left].append(target)
            rooms |= 1 << left
    return bins


def _pack(capacity: int, round_no: int):
    """Pack one partition; sequences of a partition above its bound stay open.

    Only sequences with unused room can be improved on, so full ones settle
    either way.  Sequence ids hold the round, the partition and the bin.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        held = [batch for batch in batches if len(batch)]
        if not held:
            return
        table = pa.Table.from_batches(held)
        lengths = table["length"].to_numpy()
        bins = best_fit_decreasing(lengths, capacity)
        order = np.argsort(bins, kind="stable")
        filled = np.bincount(bins, lengths).astype(np.int64)
        settled = filled == capacity
        if len(filled) <= fewest_bins(lengths, capacity):
            settled[:] = True
        in_order, sorted_bins = lengths[order], bins[order]
        before = np.cumsum(in_order) - in_order
        offsets = before - (np.cumsum(filled) - filled)[sorted_bins]
        base = (round_no << 56) + (TaskContext.get().partitionId() << 32)
        table = table.take(pa.array(order))
        for name, column in (("sequence_id", base + sorted_bins), ("offset", offsets),
                             ("settled", settled[sorted_bins])):
            table = table.append_column(name, pa.array(column))
        yield from table.to_batches()

    return pack


def pack_pieces(pieces: DataFrame, capacity: int, per_partition: int = 200_000,
                rounds: int = 3) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` has the columns of ``token_pieces``, which all stay.  A partition packs about
    ``per_partition`` pieces, whatever their number, so memory is bounded.  In
    each of the ``rounds`` after the first, the open sequences' pieces move
    together into fewer partitions; what is still open after the last stays
    packed as it is.  An empty input gives an empty result.
    """
    spark = pieces.sparkSession
    folder = fresh_dir(spark, "packing")
    light = [field.split()[0] for field in _PIECES.split(", ")]
    heavy = [c for c in pieces.columns if c not in light]
    columns = _PACKED
    if heavy:
        pieces = pieces.withColumn("row", F.monotonically_increasing_id())
        columns = _PACKED.replace(_PIECES, f"{_PIECES}, row BIGINT")
        light.append("row")
    pieces.write.parquet(f"{folder}/pieces")
    stored = spark.read.parquet(f"{folder}/pieces")
    left = stored.select(light)
    settled = []
    for round_no in range(rounds + 1):
        partitions = max(1, -(-left.count() // per_partition))
        # Each partition gets pieces from all others, so all hold the same mix.
        (left.repartition(partitions).mapInArrow(_pack(capacity, round_no), columns)
         .write.parquet(f"{folder}/round={round_no}"))
        done = spark.read.schema(columns).parquet(f"{folder}/round={round_no}")
        still_open = done.where(~F.col("settled")).drop("sequence_id", "offset", "settled")
        last = round_no == rounds or partitions == 1 or still_open.isEmpty()
        settled.append(done if last else done.where("settled"))
        if last:
            break
        left = still_open
    packed = settled[0]
    for more in settled[1:]:
        packed = packed.unionByName(more)
    if heavy:
        packed = packed.join(stored.select("row", *heavy), "row").select(
            *light[:-1], *heavy, "sequence_id", "offset", "settled")
    return packed.drop("settled")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Pack every document of ``docs`` (``doc_id``, ``text``) into sequences.

    One row per piece: ``doc_id``, ``piece``, ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32`` (CRC-32 of the ids as little-endian
    unsigned 32-bit numbers), ``sequence_id`` and ``offset``.  Rows without an
    id or with a repeated one are packed like any other.  With ``keep_ids``,
    ``ids`` has each piece's tokens: in the order of ``offset``, they are the sequence.
    """
    return pack_pieces(token_pieces(docs, tokenizer, capacity, keep_ids=keep_ids), capacity)
