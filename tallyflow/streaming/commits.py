"""Batch outputs that a replay replaces and a new checkpoint leaves alone.

Every micro-batch writes under the identity of its stream and its batch id.
The identity lives in the checkpoint: a restart on the same checkpoint replaces
a batch that failed midway, while a stream with a new checkpoint, whose batch
ids begin at zero again, adds to what earlier streams have written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = ("stream", "batch_id")
BATCH_SCHEMA = "stream STRING, batch_id BIGINT"


def stream_identity(spark: SparkSession) -> str:
    """The identity of the stream whose batch is being processed; ``batch`` outside of a stream."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"


def write_batch(rows: DataFrame, path: str, batch_id: int, *partitions: str,
                stream: str | None = None, text: bool = False) -> None:
    """Write one micro-batch below ``path``, in place of an earlier attempt at the same batch."""
    keyed = rows.withColumns({"stream": F.lit(stream or stream_identity(rows.sparkSession)),
                              "batch_id": F.lit(batch_id).cast("bigint")})
    writer = (keyed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy(*partitions, *BATCH))
    writer.text(path) if text else writer.parquet(path)
