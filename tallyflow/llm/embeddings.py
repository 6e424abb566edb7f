"""Near-duplicate embeddings by random hyperplanes.

The sides of ``bits`` random hyperplanes on which a vector lies are its bucket
in one table; there are enough tables that a pair at the threshold shares a
bucket in one of them with the wanted probability.  Vectors that share a bucket
are compared by their exact cosine in double precision.  A pair counts only in
the first table that brings it together, so links can be summed over buckets
without listing pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.blocks import runs, share_groups, starts
from tallyflow.llm.components import connected_components
from tallyflow.session import fresh_dir

SEED = 11


def tables_for(cosine: float, bits: int, recall: float) -> int:
    """Tables in which a pair with this cosine meets at least once with this probability."""
    same_side = 1 - math.acos(cosine) / math.pi
    return math.ceil(math.log(1 - recall) / math.log(1 - same_side ** bits))


def _buckets(bits: int, tables: int):
    """A row per vector and table, with the vector and its codes in all tables."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        powers = 1 << np.arange(bits)
        for batch in batches:
            by_size: dict[int, list[int]] = {}
            vectors = [np.array(v.values.to_numpy(zero_copy_only=False), "<f8")
                       for v in batch["vector"]]
            for i, v in enumerate(vectors):
                by_size.setdefault(len(v), []).append(i)
            for size, rows in by_size.items():
                if size not in planes:
                    planes[size] = np.random.default_rng([SEED, size]).normal(
                        size=(size, tables * bits))
                side = np.stack([vectors[i] for i in rows]) @ planes[size] > 0
                codes = (side.reshape(-1, tables, bits) @ powers).astype("<u4")
                ids, copies = batch["id"].take(rows), batch["copies"].take(rows)
                raw = pa.array([vectors[i].tobytes() for i in rows], pa.binary())
                own = pa.array([c.tobytes() for c in codes], pa.binary())
                for t in range(tables):
                    # Vectors of different lengths have buckets of their own.
                    bucket = (codes[:, t].astype(np.int64) * tables + t) * (1 << 16) + size % (1 << 16)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(bucket), ids, copies, raw, own],
                        ["bucket", "id", "copies", "vector", "codes"])

    return place


def _compare(cosine: float, tables: int):
    """Per vector of a bucket: links first found there, and the root of what it links to."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, "bucket", "block"):
            edges = starts(table, "bucket", "block")
            for first, end in zip(edges[:-1], edges[1:]):
                if end - first < 2:
                    continue
                part = table.slice(first, end - first)
                ids, copies, cut = (part[c].to_numpy() for c in ("id", "copies", "slice"))
                vectors = np.stack([np.frombuffer(v, "<f8") for v in part["vector"].to_pylist()])
                codes = np.stack([np.frombuffer(c, "<u4") for c in part["codes"].to_pylist()])
                vectors = vectors / np.linalg.norm(vectors, axis=1)[:, None]
                here = int(part["bucket"][0].as_py()) // (1 << 16) % tables
                near = vectors @ vectors.T >= cosine
                np.fill_diagonal(near, False)
                if cut.min() != cut.max():  # two slices: pairs within one meet elsewhere
                    near &= cut[:, None] != cut
                links = np.zeros(len(ids), np.int64)
                a, b = np.nonzero(np.triu(near))
                for at in range(0, len(a), 1 << 18):
                    i, j = a[at:at + (1 << 18)], b[at:at + (1 << 18)]
                    new = ~(codes[i, :here] == codes[j, :here]).any(axis=1)
                    np.add.at(links, i[new], copies[j[new]])
                    np.add.at(links, j[new], copies[i[new]])
                linked = near.any(axis=1)
                yield pa.RecordBatch.from_pydict({
                    "id": ids[linked], "links": links[linked], "root": ids[_roots(near)[linked]]})

    return compare


def _roots(near: np.ndarray) -> np.ndarray:
    """For each row of an adjacency matrix, one fixed row of its component."""
    root = np.full(len(near), -1)
    for i in range(len(near)):
        if root[i] < 0:
            new = np.zeros(len(near), bool)
            new[i] = True
            while new.any():
                root[new] = i
                new = near[new].any(axis=0) & (root < 0)
    return root


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9, bits: int = 12,
                           recall: float = 0.98, at_once: int = 2000) -> DataFrame:
    """Link vectors (``vec_id``, ``embedding``) with a cosine of at least ``cosine``.

    Returns per row ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable, its own included) and ``kept``
    (whether that is its own).  Vectors that are null, zero or empty or hold a
    null or non-finite number link with nothing, nor do rows without an id,
    whose ``component_id`` is null.  Equal vectors are compared as one.  Add
    about one bit each time the number of vectors doubles to keep buckets small.
    """
    spark = vectors.sparkSession
    folder = fresh_dir(spark, "vectors")
    tables = tables_for(cosine, bits, recall)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("embedding").cast("array<double>").alias("vector"))
    usable = (F.col("vec_id").isNotNull()
              & F.coalesce(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x)
                                    & (F.abs(x) < float("inf"))), F.lit(False))
              & F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False)))
    # Adding 0.0 makes -0.0 and 0.0 the same key.
    key = F.when(usable, F.transform("vector", lambda x: x + F.lit(0.0)))
    keyed = rows.select("vec_id", key.alias("vector"))
    classes = (keyed.where("vector IS NOT NULL").groupBy("vector")
               .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    placed = classes.mapInArrow(_buckets(bits, tables), "bucket BIGINT, id BIGINT, copies BIGINT, "
                                "vector BINARY, codes BINARY")
    (share_groups(placed, "bucket", "id", at_once)
     .mapInArrow(_compare(cosine, tables), "id BIGINT, links BIGINT, root BIGINT")
     .write.parquet(f"{folder}/found"))
    found = spark.read.parquet(f"{folder}/found")
    groups = connected_components(found.select("id", "root"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = (classes.join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return keyed.join(named, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))
