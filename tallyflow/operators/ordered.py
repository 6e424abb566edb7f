"""Ordered scans that stay parallel when one partition key holds most rows.

A plain ``Window.partitionBy(key).orderBy(pos)`` sends every row of a key to
one task; a Kafka partition or a hot user can hold a large share of a topic.
These helpers cut each key into segments of the ordering column (offset
ranges, days), run the window per (key, segment), and patch the first row of
each segment from a per-segment summary that is tiny next to the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _stage(df: DataFrame, keys: Sequence[str], order: Sequence[str], segment: Column,
           seg: str) -> DataFrame:
    """Rows with their segment; keys and order are required to be non-null.

    Stating that as a filter up front makes the data branch and the summary
    branch identical below their exchange, so Spark reuses one shuffle.
    """
    cond = F.lit(True)
    for c in [*keys, *order]:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond).withColumn(seg, segment).where(F.col(seg).isNotNull())


def _segment(order: Column, segment_size: int) -> Column:
    return F.floor(order / F.lit(segment_size)).cast("bigint")


def _attach(main: DataFrame, summary: DataFrame, keys: Sequence[str], seg: str,
            carried: str) -> DataFrame:
    """Left-join one summary column onto ``main`` by keys and segment.

    Plain equality on exactly the window's partitioning columns: ``main`` is
    already hash-partitioned by them, so only the small summary moves.
    """
    renamed = summary.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)],
                             F.col(seg).alias("__kseg"), F.col(carried))
    cond = [main[k] == renamed[f"__k{i}"] for i, k in enumerate(keys)]
    cond.append(main[seg] == renamed["__kseg"])
    joined = main.join(renamed, cond, "left")
    return joined.drop(*[f"__k{i}" for i in range(len(keys))], "__kseg")


def previous_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                      carry: Sequence[str], segment: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` for each ``order`` and ``carry`` column: the values of
    the preceding row within the same ``keys`` in ``order``.

    ``keys`` must be non-null, ``order`` unique within ``keys`` and non-null;
    ``segment`` must be a non-decreasing function of ``order`` (an offset
    range, a day).  Rows without a predecessor get nulls.
    """
    cols = [*order, *carry]
    seg = "__seg"
    staged = _stage(df, keys, order, segment, seg)
    w = Window.partitionBy(*keys, seg).orderBy(*order)
    lagged = staged
    for c in cols:
        lagged = lagged.withColumn(prefix + c, F.lag(c).over(w))
    lagged = lagged.withColumn("__is_last", F.lead(order[0]).over(w).isNull())

    # Last row of each non-empty segment, then the one before each segment.
    # The summary is a filter over the windowed rows, so both branches share
    # one scan and one shuffle.
    last = (lagged.where("__is_last")
            .select(*keys, seg, F.struct(*[F.col(c) for c in cols]).alias("__last")))
    ws = Window.partitionBy(*keys).orderBy(seg)
    before = (last.withColumn("__before", F.lag("__last").over(ws))
              .where(F.col("__before").isNotNull())
              .select(*keys, seg, "__before"))
    joined = _attach(lagged, before, keys, seg, "__before")
    out = joined.withColumn("__first", F.col(prefix + order[0]).isNull())
    for c in cols:
        out = out.withColumn(prefix + c, F.when(F.col("__first"), F.col("__before")[c])
                             .otherwise(F.col(prefix + c)))
    return out.drop(seg, "__before", "__first", "__is_last")


def previous_row(df: DataFrame, keys: Sequence[str], order: str, carry: Sequence[str],
                 segment_size: int = 1 << 20, prefix: str = "prev_") -> DataFrame:
    """``previous_in_order`` for one integral ordering column, segmented into
    ranges of ``segment_size`` values."""
    return previous_in_order(df, keys, [order], carry,
                             _segment(F.col(order), segment_size), prefix)


def prior_max(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str,
              segment_size: int = 1 << 20) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same (non-null)
    ``keys`` with a lower ``order`` (null for the first row)."""
    seg = "__seg"
    staged = _stage(df, keys, [order], _segment(F.col(order), segment_size), seg)
    w = (Window.partitionBy(*keys, seg).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, -1))
    upto = (Window.partitionBy(*keys, seg).orderBy(order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = (staged.withColumn("__within", F.max(value).over(w))
              .withColumn("__upto", F.max(value).over(upto))
              .withColumn("__is_last", F.lead(order).over(Window.partitionBy(*keys, seg)
                                                          .orderBy(order)).isNull()))
    seg_max = within.where("__is_last").select(*keys, seg, F.col("__upto").alias("__segmax"))
    ws = Window.partitionBy(*keys).orderBy(seg).rowsBetween(Window.unboundedPreceding, -1)
    before = (seg_max.withColumn("__before", F.max("__segmax").over(ws))
              .where(F.col("__before").isNotNull()).select(*keys, seg, "__before"))
    joined = _attach(within, before, keys, seg, "__before")
    return (joined.withColumn(out, F.greatest(F.col("__within"), F.col("__before")))
            .drop(seg, "__within", "__before", "__upto", "__is_last"))


def running_sum(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str,
                segment: Column) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same ``keys`` with
    ``order`` at or before this row's (``order`` unique within ``keys``).

    ``segment`` is a coarse, monotone function of ``order`` (for example the
    day of a timestamp) that splits each key into independent sort tasks.
    """
    seg = "__seg"
    staged = _stage(df, keys, [order], segment, seg)
    w = (Window.partitionBy(*keys, seg).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = (staged.withColumn("__within", F.sum(value).over(w))
              .withColumn("__is_last", F.lead(order).over(Window.partitionBy(*keys, seg)
                                                          .orderBy(order)).isNull()))
    seg_sum = within.where("__is_last").select(*keys, seg, F.col("__within").alias("__segsum"))
    ws = Window.partitionBy(*keys).orderBy(seg).rowsBetween(Window.unboundedPreceding, -1)
    before = (seg_sum.withColumn("__before", F.sum("__segsum").over(ws))
              .where(F.col("__before").isNotNull()).select(*keys, seg, "__before"))
    joined = _attach(within, before, keys, seg, "__before")
    return (joined.withColumn(out, F.col("__within") + F.coalesce(F.col("__before"), F.lit(0)))
            .drop(seg, "__within", "__before", "__is_last"))
