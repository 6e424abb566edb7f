"""Keep the router dashboard current while samples arrive."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyflow.functions.text import utc_day
from tallyflow.operators import metrics
from tallyflow.streaming.commits import write_batch


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def start_dashboard(spark: SparkSession, metrics_table: str, output: str, checkpoint: str,
                    clock: Callable[[], dt.datetime] = _now, trigger: dict | None = None) -> StreamingQuery:
    """Refresh the panels every 5 seconds over the last 5 minutes of ``metrics_table``.

    The table is the one to which the router appends its counters, partitioned by
    ``day``; a refresh reads the days that it needs.  Below ``output``, ``series``
    has each series' value at every step of a refresh, and ``steps`` the totals and
    the number of failing series.  ``read_panels`` returns the newest refresh.
    """

    def refresh(_: DataFrame, batch_id: int) -> None:
        start, end = metrics.live_range(clock())
        first = start - dt.timedelta(minutes=5)  # samples before the range still hold in it
        samples = spark.read.parquet(metrics_table).where(
            F.col("day").between(utc_day(F.lit(first)), utc_day(F.lit(end))))
        write_batch(metrics.series_values(samples, start=start, end=end), f"{output}/series", batch_id)
        series = read_series(spark, output, batch_id)
        write_batch(metrics.dashboard_steps(series), f"{output}/steps", batch_id)

    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    writer = ticks.writeStream.option("checkpointLocation", checkpoint).foreachBatch(refresh)
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def read_series(spark: SparkSession, output: str, batch_id: int) -> DataFrame:
    return spark.read.parquet(f"{output}/series").where(F.col("batch_id") == batch_id)
