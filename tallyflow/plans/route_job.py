"""The line-router batch job: route every line once and write both outputs from that.

The input is read once, into a record of the routed rows.  All else comes from
the record: the text lines below ``data/<hour>/`` and ``errors/<hour>/``, the
counters per run and the samples for the dashboard.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators.routing import (append_metric_samples, counter_samples, hour_bucket,
                                         outcome_line, route_of)
from tallyflow.sources.folders import write_folders

ROUTED = "run_id STRING, seq INT, emitted_ts TIMESTAMP, route STRING, bucket STRING, line STRING"
_STATES = "job STRING, ended_ts TIMESTAMP, state STRING, success_counter BIGINT, error_counter BIGINT, error STRING"


@dataclass
class RouteRun:
    """What one run of the router reports."""

    output_root: str
    record: str
    success_counter: int
    error_counter: int
    state: str
    error: str | None = None


def run_route_job(lines: DataFrame, output_root: str, counters_path: str | None = None,
                  cluster_files: bool = False, metrics_table: str | None = None) -> RouteRun:
    """Route ``lines`` (run_id, seq, emitted_ts, value) and write both folders below ``output_root``.

    ``counters_path``, when given, receives one row per run with its
    success_counter and error_counter (Parquet, appended); ``metrics_table`` the
    counters as time-series samples, which the dashboard queries read.  The job's
    final state is kept in ``output_root/_states``, also if it fails.

    By default the job is map-only: each input task writes the folders its
    lines fall in, which suits input stored in time order.  ``cluster_files``
    adds one shuffle that brings the lines of a folder together, so that input in
    any order still gives few files per folder.
    """
    spark, job = lines.sparkSession, uuid.uuid4().hex
    record = f"{output_root}/_routed/{job}"
    run = RouteRun(output_root, record, 0, 0, "FINISHED")
    try:
        value = F.col("value")
        (lines.select("run_id", "seq", "emitted_ts", route_of(value).alias("route"),
                      hour_bucket(F.col("emitted_ts")).alias("bucket"), outcome_line(value).alias("line"))
         .write.parquet(record))
        rows = spark.read.schema(ROUTED).parquet(record)
        write_folders(rows.hint("rebalance", "route", "bucket") if cluster_files else rows, output_root, job)
        ok = F.col("route") == "data"
        counts = [F.count_if(ok).alias("success_counter"), F.count_if(~ok).alias("error_counter")]
        if counters_path:
            rows.groupBy("run_id").agg(*counts).write.mode("append").parquet(counters_path)
        if metrics_table:
            append_metric_samples(counter_samples(rows, ok=ok), metrics_table)
        run.success_counter, run.error_counter = rows.agg(*counts).first()
    except Exception as problem:  # reported as the run's outcome
        run.state, run.error = "FAILED", str(problem)[:2000]
    (spark.range(1).select(F.lit(job), F.current_timestamp(), F.lit(run.state), F.lit(run.success_counter),
                           F.lit(run.error_counter), F.lit(run.error).cast("string"))
     .toDF(*(f.split()[0] for f in _STATES.split(", "))).write.mode("append").parquet(f"{output_root}/_states"))
    return run


def read_states(spark: SparkSession, output_root: str) -> DataFrame:
    """The final state of every job that wrote to ``output_root``."""
    return spark.read.parquet(f"{output_root}/_states")


def read_routed(spark: SparkSession, run: RouteRun) -> DataFrame:
    """The rows that a run routed, as it recorded them."""
    return spark.read.schema(ROUTED).parquet(run.record).drop("emitted_ts")
