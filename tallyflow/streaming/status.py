"""A current-status table kept up to date by upserting status snapshots.

Each micro-batch is folded into the previous version of the table: per
resource the snapshot with the greatest observed_ts wins, so late, repeated
or reordered snapshots never overwrite newer ones.  Folding a batch in twice
changes nothing, and neither does a new checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyflow.operators.runs import latest_snapshots
from tallyflow.sources.tables import JOB_STATUS
from tallyflow.sources.versions import current_version, publish_version


def upsert(current: DataFrame | None, snapshots: DataFrame) -> DataFrame:
    """Merge snapshots into a current-status table (same columns as job_status)."""
    merged = snapshots if current is None else current.unionByName(snapshots)
    return latest_snapshots(merged).select(*snapshots.columns)


def start_status_upserts(snapshots: DataFrame, table: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = current_version(spark, table)
        current = spark.read.schema(JOB_STATUS).parquet(folder) if folder else None
        publish_version(spark, table, lambda path: upsert(current, batch).write.parquet(path))

    writer = snapshots.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_current(spark: SparkSession, table: str) -> DataFrame:
    folder = current_version(spark, table)
    return spark.read.schema(JOB_STATUS).parquet(folder) if folder else spark.createDataFrame([], JOB_STATUS)
