"""Groups whose members are compared with each other, shared out over tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.session import fresh_dir


def share_groups(rows: DataFrame, key: str, member: str, limit: int,
                 maybe_large: Column | None = None, hashed: str | None = None) -> DataFrame:
    """Bring the rows of each ``key`` together, at most about ``2 * limit`` at a time.

    A group of more than ``limit`` rows is sliced by a hash of ``member``, and
    each pair of slices forms a block of its own, so every two rows still meet
    in one block.  Adds ``slice`` (a row's own slice) and ``block``; the result
    is partitioned and sorted by ``key`` and ``block``.  ``maybe_large`` may
    name the only rows whose groups can be that large, which saves counting.

    ``hashed`` names one column that takes the place of ``key``, ``slice`` and
    ``block``: a hash of key and block, which Spark moves and sorts much faster.
    Rows of two blocks can then, very rarely, come together.
    """
    counted = rows if maybe_large is None else rows.where(maybe_large)
    path = f"{fresh_dir(rows.sparkSession, 'large-groups')}/sizes"
    # Written first, so that Spark knows the size of this list when it plans the join.
    (counted.groupBy(key).count().where(F.col("count") > limit)
     .select(key, F.ceil(F.col("count") / limit).cast("int").alias("slices")).write.parquet(path))
    large = rows.sparkSession.read.schema(
        f"{key} {rows.schema[key].dataType.simpleString()}, slices INT").parquet(path)
    sliced = rows.join(large, key, "left").withColumn(
        "slice", F.when(F.col("slices").isNull(), 0)
        .otherwise(F.pmod(F.xxhash64(member), F.col("slices"))).cast("int"))
    other = F.explode(F.when(F.col("slices").isNull(), F.array(F.lit(0)))
                      .otherwise(F.sequence(F.lit(0), F.col("slices") - 1)))
    blocks = sliced.withColumn("other", other).withColumn(
        "block", F.least("slice", "other").cast("long") * F.coalesce("slices", F.lit(1))
        + F.greatest("slice", "other"))
    if hashed:
        return (blocks.withColumn(hashed, F.xxhash64(key, "block"))
                .drop(key, "slice", "block", "slices", "other")
                .repartition(hashed).sortWithinPartitions(hashed))
    return (blocks.drop("slices", "other").repartition(key, "block")
            .sortWithinPartitions(key, "block"))


def runs(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """Tables of whole groups from sorted batches; no group is cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        same = np.ones(len(batch), bool)
        for key in keys:
            column = batch[key].to_numpy(zero_copy_only=False)
            same &= column == column[-1]
        if not same.all():
            last = len(batch) - int(same[::-1].argmin())
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = [batch.slice(last)]
        elif held and any(held[-1][k][-1] != batch[k][0] for k in keys):
            yield pa.Table.from_batches(held)
            held = [batch]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def starts(table: pa.Table, *keys: str) -> np.ndarray:
    """The first row of each group of ``table``, and its length at the end."""
    new = np.zeros(len(table) + 1, bool)
    new[[0, -1]] = True
    for key in keys:
        column = table[key].to_numpy()
        new[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(new)
