"""The line router: routing rule, renderings, counters and the written folders."""

import os

import pytest
from pyspark.sql import functions as F

from tallyflow.operators import reconcile, routing
from tallyflow.plans import route_job as rjob
from tallyflow.plans import queries
from tallyflow.sources.tables import read_table

# Made-up router input: plain lines, a bad one, look-alikes of it and a null.
ROWS = [("r1", 0, "crate 17"), ("r1", 1, "crate 18"), ("r1", 2, "INVALID"), ("r1", 3, "pallet é"),
        ("r2", 0, "invalid"), ("r2", 1, "INVALID "), ("r2", 2, ""), ("r2", 3, None),
        ("r2", 4, "ＩＮＶＡＬＩＤ"), ("r2", 5, "two\nlines")]


def _lines(spark):
    import datetime as dt
    ts = dt.datetime(2024, 3, 5, 13, 20, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(r, s, ts, v) for r, s, v in ROWS],
                                 "run_id string, seq int, emitted_ts timestamp, value string")


def test_route_and_lines(spark):
    out = {(r.run_id, r.seq): r for r in routing.routed(_lines(spark)).collect()}
    assert out[("r1", 2)].route == "errors" and out[("r1", 2)].line == "Invalid Row: INVALID"
    assert out[("r1", 0)].line == "Processed: crate 17"
    assert out[("r2", 3)].route == "errors" and out[("r2", 3)].line == "Invalid Row: null"
    for seq in (0, 1, 2, 4, 5):
        assert out[("r2", seq)].route == "data"
    assert {r.bucket for r in out.values()} == {"2024-03-05--13"}


def test_counters_and_audit(spark):
    c = {r.run_id: (r.success_counter, r.error_counter)
         for r in routing.outcome_counters(_lines(spark)).collect()}
    assert c == {"r1": (3, 1), "r2": (5, 1)}
    audit = {(r.run_id, r.seq): (r.level, r.message) for r in routing.row_audit(_lines(spark)).collect()}
    assert audit[("r1", 2)] == ("ERROR", "Processing Row 'INVALID' failed")
    assert audit[("r1", 0)] == ("INFO", "Row 'crate 17' processed successfully")


def test_recovered_runs_miss_nothing(spark, odd_dir):
    tables = [read_table(spark, odd_dir, n) for n in ("route_lines", "run_objects", "job_status")]
    missing = reconcile.missing_lines(*tables)
    files = missing.select(F.concat_ws("/", "route", "bucket", F.lit("part-new")).alias("object_key"), "run_id",
                           F.repeat(F.concat("line", F.lit("\n")), F.col("missing").cast("int")).alias("content"))
    complete = tables[1].unionByName(files, allowMissingColumns=True)
    assert not missing.isEmpty() and reconcile.missing_lines(tables[0], complete, tables[2]).isEmpty()


def test_last_counter_samples_equal_outcome_counters(spark, odd_dir):
    from pyspark.sql import functions as F
    samples = routing.counter_samples(queries._lines(spark, odd_dir))
    last = {(r.run_id, r.counter): r.value for r in
            samples.groupBy("run_id", "counter").agg(F.max_by("value", "sample_ts").alias("value"))
            .collect()}
    for r in queries.outcome_counters(spark, odd_dir).collect():
        assert last[(r.run_id, "success_counter")] == r.success_counter
        assert last[(r.run_id, "error_counter")] == r.error_counter


def test_job_appends_counter_samples(spark, scratch):
    from tallyflow.operators import metrics
    run = rjob.run_route_job(_lines(spark), f"{scratch}/out", metrics_table=f"{scratch}/metrics")
    assert run.state == "FINISHED"
    samples = spark.read.parquet(f"{scratch}/metrics")
    finals = {(r.job_id, r.counter): r.final_value for r in metrics.counter_finals(samples).collect()}
    assert finals == {("r1", "success_counter"): 3.0, ("r1", "error_counter"): 1.0,
                      ("r2", "success_counter"): 5.0, ("r2", "error_counter"): 1.0}
