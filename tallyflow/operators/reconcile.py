"""Cross-checks between what the router read, published and wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.text import ERROR_PREFIX, SUCCESS_PREFIX, hour_bucket
from tallyflow.operators import metrics, outputs, routing


def counter_reconciliation(lines: DataFrame, samples: DataFrame,
                           replica: str = "prom-a") -> DataFrame:
    """Per run: lines routed from its input against the counters it published.

    Columns: run_id, success_lines, error_lines, published_success,
    published_error, matches (both published values equal the line counts).
    Runs on either side only are kept, with nulls for the missing side.
    """
    counted = routing.outcome_counters(lines).select(
        "run_id", F.col("success_counter").alias("success_lines"),
        F.col("error_counter").alias("error_lines"))
    finals = metrics.counter_finals(samples, replica)
    published = (finals.groupBy(F.col("job_id").alias("run_id"))
                 .agg(F.sum(F.when(F.col("counter") == "success_counter", F.col("final_value")))
                      .alias("published_success"),
                      F.sum(F.when(F.col("counter") == "error_counter", F.col("final_value")))
                      .alias("published_error")))
    joined = counted.join(published, "run_id", "full_outer")
    matches = (F.col("published_success") == F.col("success_lines")) & \
              (F.col("published_error") == F.col("error_lines"))
    return joined.select("run_id", "success_lines", "error_lines", "published_success",
                         "published_error", F.coalesce(matches, F.lit(False)).alias("matches"))


def output_landing_check(lines: DataFrame, bucket_objects: DataFrame) -> DataFrame:
    """Per route and hour folder: text lines the router should have written
    against lines found in committed objects.

    A value with line breaks is expected as several text lines, one per
    piece between breaks.  Columns: route, bucket, expected_lines,
    committed_lines, missing_lines (expected minus committed).
    """
    pieces = F.size(F.split(F.coalesce(F.col("value"), F.lit("")), r"\r\n|\r|\n", -1))
    expected = (lines.groupBy(routing.route_of(F.col("value")).alias("route"),
                              hour_bucket(F.col("emitted_ts")).alias("bucket"))
                .agg(F.sum(pieces).cast("bigint").alias("expected_lines")))
    found = (outputs.file_stats(bucket_objects)
             .select("route", "bucket", F.col("lines").alias("committed_lines")))
    joined = expected.join(found, ["route", "bucket"], "full_outer")
    return joined.select(
        "route", "bucket",
        F.coalesce("expected_lines", F.lit(0)).cast("bigint").alias("expected_lines"),
        F.coalesce("committed_lines", F.lit(0)).cast("bigint").alias("committed_lines"),
        (F.coalesce("expected_lines", F.lit(0)) - F.coalesce("committed_lines", F.lit(0)))
        .cast("bigint").alias("missing_lines"))


def final_states(status: DataFrame) -> DataFrame:
    """The last reported state of each job."""
    return (status.where("job_id IS NOT NULL").groupBy("job_id")
            .agg(F.max_by("state", F.struct("observed_ts", "resource_name")).alias("final_state")))


def run_report(counters: DataFrame, run_objects: DataFrame, status: DataFrame) -> DataFrame:
    """Per router run: its published counters, the lines that landed and its final state.

    A subtask's last attempt counts, with what it reported last.  A run is listed
    if any of the three tables knows it.
    """
    last = (counters.groupBy("run_id", "subtask_index")
            .agg(F.max_by(F.struct("success_counter", "error_counter"),
                          F.struct("task_attempt", "reported_ts")).alias("last"))
            .select("run_id", "last.*"))
    key, starts = F.col("object_key"), lambda prefix: lambda line: line.startswith(prefix)
    lines = outputs.lines_array(F.col("content"))
    landed = run_objects.where(outputs.committed_flag(key)).select(
        "run_id",
        F.when(key.startswith("data/"), F.size(F.filter(lines, starts(SUCCESS_PREFIX)))).alias("data_lines"),
        F.when(key.startswith("errors/"), F.size(F.filter(lines, starts(ERROR_PREFIX)))).alias("error_lines"))
    routers = status.where(F.col("resource_name").startswith("line-router-") & F.col("job_id").isNotNull())
    known = run_objects.select("run_id").union(routers.select("job_id"))
    names = ["success_counter", "error_counter", "data_lines", "error_lines"]
    every = last.unionByName(landed, allowMissingColumns=True).unionByName(known, allowMissingColumns=True)
    summed = every.groupBy("run_id").agg(*(F.sum(n).alias(n) for n in names))
    return (summed.join(final_states(status), F.col("run_id") == F.col("job_id"), "left")
            .select("run_id", *names[:2], *(F.coalesce(n, F.lit(0)).alias(n) for n in names[2:]), "final_state"))


def missing_lines(lines: DataFrame, run_objects: DataFrame, status: DataFrame) -> DataFrame:
    """Lines of ended runs that stand in the runs' committed objects less often than they should.

    Expected and written lines are counted in one aggregate, so nothing is joined line by line.
    """
    ended = final_states(status).where(F.col("final_state").isin("FINISHED", "FAILED", "CANCELED"))
    expected = routing.routed(lines).select("run_id", "route", "bucket", F.explode(
        outputs.lines_array(F.concat("line", F.lit("\n")))).alias("line"), F.lit(1).alias("count"))
    folder = F.split("object_key", "/")
    written = run_objects.where(outputs.committed_flag(F.col("object_key"))).select(
        "run_id", F.try_element_at(folder, F.lit(1)).alias("route"),
        F.try_element_at(folder, F.lit(2)).alias("bucket"),
        F.explode(outputs.lines_array(F.col("content"))).alias("line"), F.lit(-1).alias("count"))
    return (expected.unionByName(written).groupBy("run_id", "route", "bucket", "line")
            .agg(F.sum("count").alias("missing")).where("missing > 0")
            .join(ended, F.col("run_id") == F.col("job_id"), "left_semi"))
