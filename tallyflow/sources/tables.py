"""Explicit schemas and readers for the workload's raw tables.

Every reader passes an explicit schema so nothing is inferred, and returns a
lazy DataFrame: column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TOPIC_RECORDS = (
    "topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY, "
    "timestamp TIMESTAMP, timestampType INT"
)
BRIDGE_POSTS = (
    "post_id BIGINT, received_ts TIMESTAMP, topic STRING, content_type STRING, body STRING"
)
ROUTE_LINES = "run_id STRING, seq INT, emitted_ts TIMESTAMP, value STRING"
BUCKET_OBJECTS = (
    "object_key STRING, bucket STRING, size BIGINT, last_modified TIMESTAMP, content STRING"
)
METRIC_SAMPLES = (
    "sample_ts TIMESTAMP, metric STRING, job_id STRING, task_name STRING, "
    "subtask_index INT, task_attempt INT, instance STRING, replica STRING, value DOUBLE"
)
JOB_STATUS = (
    "resource_name STRING, observed_ts TIMESTAMP, created_ts TIMESTAMP, job_id STRING, "
    "job_name STRING, state STRING, start_time STRING, update_time STRING, error STRING"
)
TRIGGER_LOG = "trigger_ts TIMESTAMP, topic STRING, partition BIGINT, from_offset BIGINT, until_offset BIGINT"
RUN_OBJECTS = "object_key STRING, run_id STRING, last_modified TIMESTAMP, size BIGINT, content STRING"
RUN_COUNTERS = (
    "run_id STRING, subtask_index BIGINT, task_attempt BIGINT, reported_ts TIMESTAMP, "
    "success_counter BIGINT, error_counter BIGINT"
)

SCHEMAS = {
    "topic_records": TOPIC_RECORDS,
    "bridge_posts": BRIDGE_POSTS,
    "route_lines": ROUTE_LINES,
    "bucket_objects": BUCKET_OBJECTS,
    "metric_samples": METRIC_SAMPLES,
    "job_status": JOB_STATUS,
    "trigger_log": TRIGGER_LOG,
    "run_objects": RUN_OBJECTS,
    "run_counters": RUN_COUNTERS,
}

# The six labels that identify one time series of metric_samples.
SERIES_LABELS = ["metric", "job_id", "task_name", "subtask_index", "task_attempt", "instance"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, folder: str, name: str,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Read one table of ``folder`` as a file stream with the table's schema.

    The table may be one Parquet file or a folder of part files; files that
    are appended to the folder later are picked up by the stream.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # As a pattern, the path may name a single file, which a stream otherwise refuses.
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")
