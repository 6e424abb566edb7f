"""Token ids in files of length-delimited binary records, with an offset index.

A record is framed as

    length of the body   unsigned 64-bit
    masked CRC-32C of those eight bytes
    body
    masked CRC-32C of the body

with little-endian numbers, the framing that common training readers accept.
The body holds a byte that is 1 if the document has an id, the id as a signed
64-bit number, and the token ids in the width given by the file's listing.

Beside each ``.rec`` file stands an ``.idx`` file with, per record, the offset
and the length of its frame, so that a reader can fetch records in any order.
A Parquet table ``shards`` lists the files in order of document id with the
number of tokens before each.  Only files in that list belong to the data: a
task that was lost midway may leave a file that nothing refers to.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.checksums import masked_crc32c
from tallyflow.llm.encoder import Encoder

END_OF_TEXT = 0
FLUSH_BYTES = 4 << 20
_HEAD = np.dtype([("known", "u1"), ("doc_id", "<i8")])
_SHARDS = "path STRING, first_id BIGINT, documents BIGINT, tokens BIGINT, width INT"
_READ = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"


def _frames(bodies: list[bytes]) -> list[bytes]:
    lengths = [len(b).to_bytes(8, "little") for b in bodies]
    checks = masked_crc32c(lengths).astype("<u4"), masked_crc32c(bodies).astype("<u4")
    return [b"".join((n, a.tobytes(), body, b.tobytes()))
            for n, a, body, b in zip(lengths, checks[0], bodies, checks[1])]


def _open(folder: str):
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(folder)


def write_records(docs: DataFrame, folder: str, tokenizer: str,
                  end_id: int = END_OF_TEXT) -> None:
    """Encode ``text`` of every row and write the ids in ascending ``doc_id`` order.

    ``folder`` must be a new folder on storage that all executors share.  Each
    document ends with ``end_id``.  A null text counts as empty; rows without
    an id come first; rows that share an id are all written, ordered by text.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        end = np.array(end_id, encoder.dtype).tobytes()
        store, root = _open(folder)
        store.create_dir(root, recursive=True)
        name = f"{root}/{uuid.uuid4().hex}"
        first, documents, tokens, offset = None, 0, 0, 0
        with store.open_output_stream(f"{name}.rec") as out, \
                store.open_output_stream(f"{name}.idx") as index:

            def flush(bodies: list[bytes]) -> None:
                nonlocal offset
                frames = _frames(bodies)
                out.write(b"".join(frames))
                sizes = np.fromiter(map(len, frames), "<u8", len(frames))
                ends = offset + np.cumsum(sizes)
                index.write(np.stack([ends - sizes, sizes], 1).astype("<u8").tobytes())
                offset = int(ends[-1])

            bodies, held = [], 0
            for batch in batches:
                for doc_id, text in zip(batch.column(0), batch.column(1)):
                    doc_id = doc_id.as_py()
                    ids = encoder.encode(text.as_py()) + end
                    head = np.array((doc_id is not None, doc_id or 0), _HEAD).tobytes()
                    if not documents:
                        first = doc_id
                    documents += 1
                    tokens += len(ids) // len(end)
                    bodies.append(head + ids)
                    held += len(ids)
                    if held >= FLUSH_BYTES:
                        flush(bodies)
                        bodies, held = [], 0
            if bodies:
                flush(bodies)
        if documents:
            yield pa.RecordBatch.from_pydict({
                "path": [name.rsplit("/", 1)[1]], "first_id": pa.array([first], pa.int64()),
                "documents": [documents], "tokens": [tokens],
                "width": pa.array([len(end)], pa.int32())})

    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text"))
    shards = (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
              .mapInArrow(write, _SHARDS))
    # One row per file, as small as a listing of the folder.
    listed = sorted(shards.collect(), key=lambda s: (s.first_id is not None, s.first_id or 0))
    start, table = 0, []
    for shard in listed:
        table.append((*shard, start))
        start += shard.tokens
    spark.createDataFrame(table, f"{_SHARDS}, start BIGINT").coalesce(1).write.parquet(
        f"{folder}/shards")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of ``folder`` with both checksums verified.

    Returns ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit token ids).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            start = shard["start"]
            with store.open_input_stream(f"{root}/{shard['path']}.idx") as index:
                frames = np.frombuffer(index.read(), "<u8").reshape(-1, 2)
            # Neighbouring records are fetched together up to the flush size.
            part = (frames[:, 0] // FLUSH_BYTES).astype(np.int64)
            cuts = np.flatnonzero(np.diff(part, prepend=-1))
            with store.open_input_file(f"{root}/{shard['path']}.rec") as data:
                for a, b in zip(cuts, [*cuts[1:], len(frames)]):
                    doc_ids, starts, counts, ids = [], [], [], []
                    for doc_id, values in _parse(data, frames[a:b], shard["width"]):
                        doc_ids.append(doc_id)
                        starts.append(start)
                        counts.append(len(values))
                        ids.append(values.astype("<u4").tobytes())
                        start += len(values)
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(doc_ids, pa.int64()), "start": starts,
                        "n_tokens": counts, "ids": pa.array(ids, pa.binary())})

    shards = spark.read.parquet(f"{folder}/shards")
    # A file per task: the listing is one small file, the records are the work.
    return shards.repartition(max(1, shards.count())).mapInArrow(read, _READ)


def _parse(data, frames: np.ndarray, width: int) -> Iterator[tuple[int | None, np.ndarray]]:
    """Document ids and token ids of neighbouring frames, after checking them."""
    first = int(frames[0, 0])
    raw = data.read_at(int(frames[-1].sum()) - first, first)
    cut = [raw[int(o) - first:int(o + n) - first] for o, n in frames]
    bodies = [f[12:-4] for f in cut]
    lengths = [f[:8] for f in cut]
    for part, checks in ((lengths, [f[8:12] for f in cut]), (bodies, [f[-4:] for f in cut])):
        if (masked_crc32c(part).astype("<u4").tobytes() != b"".join(checks)
                or any(int.from_bytes(n, "little") != len(b) for n, b in zip(lengths, bodies))):
            raise ValueError("a record does not match its checksum")
    for body in bodies:
        head = np.frombuffer(body, _HEAD, 1)[0]
        yield (int(head["doc_id"]) if head["known"] else None,
               np.frombuffer(body, f"<u{width}", offset=_HEAD.itemsize))


def record_digests(records: DataFrame) -> DataFrame:
    """Per record of ``read_records``: its place, length and the CRC-32 of its ids."""
    return records.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
