"""Segmented ordered scans agree with a plain single-task scan."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyflow.operators.ordered import previous_row, prior_max, running_sum


def _rows(seed=7, n=400):
    rnd = random.Random(seed)
    out = []
    for part in range(3):
        offsets = sorted(rnd.sample(range(0, 5000), n // 3))
        for o in offsets:
            out.append(("t", part, o, rnd.randint(0, 1000), rnd.choice([None, 1, 2])))
    return out


def test_previous_row_and_prior_max_match_plain_windows(spark):
    df = spark.createDataFrame(_rows(), "topic string, part int, off bigint, ts int, v int")
    w = Window.partitionBy("topic", "part").orderBy("off")
    want = {(r.part, r.off): (r.p_off, r.p_v, r.hi) for r in df.select(
        "part", "off", F.lag("off").over(w).alias("p_off"), F.lag("v").over(w).alias("p_v"),
        F.max("ts").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("hi")).collect()}
    for seg in (1, 7, 64, 1 << 20):
        prev = previous_row(df, ["topic", "part"], "off", ["v"], segment_size=seg)
        hi = prior_max(df, ["topic", "part"], "off", "ts", "hi", segment_size=seg)
        got_prev = {(r.part, r.off): (r.prev_off, r.prev_v) for r in prev.collect()}
        got_hi = {(r.part, r.off): r.hi for r in hi.collect()}
        assert len(got_prev) == len(want)
        for k, (p_off, p_v, h) in want.items():
            assert got_prev[k] == (p_off, p_v), (seg, k)
            assert got_hi[k] == h, (seg, k)


def test_running_sum_matches_plain_window(spark):
    df = spark.createDataFrame(_rows(3), "topic string, part int, off bigint, ts int, v int")
    w = Window.partitionBy("part").orderBy("off").rowsBetween(Window.unboundedPreceding, 0)
    want = {(r.part, r.off): r.s for r in df.select("part", "off", F.sum("ts").over(w).alias("s")).collect()}
    got = running_sum(df, ["part"], "off", "ts", "s", segment=F.floor(F.col("off") / 500))
    assert {(r.part, r.off): r.s for r in got.collect()} == want
