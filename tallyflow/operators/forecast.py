"""Traffic profiles: hourly volume forecasts and error-share anomalies.

Both learn a profile by hour of day from past hours with grouped aggregates
(one row per series and hour of day), so the model is a small table and the
scoring is a join against it; nothing is fitted on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.text import utc_day, utc_hour, utc_hour_of_day
from tallyflow.operators.metrics import last_counts
from tallyflow.operators.routing import is_ok

_HOUR_US = 3_600_000_000


def hourly_volume(records: DataFrame) -> DataFrame:
    """Messages per topic, partition and UTC hour, with empty hours filled as 0.

    The dense grid spans each partition's first to last hour, so its size is
    set by the time range, not by the message count.
    """
    counts = (records.groupBy("topic", "partition", utc_hour(F.col("timestamp")).alias("hour"))
              .agg(F.count(F.lit(1)).alias("messages")))
    spans = counts.groupBy("topic", "partition").agg(F.min("hour").alias("lo"),
                                                     F.max("hour").alias("hi"))
    hour_us = F.lit(_HOUR_US)
    grid = (spans.select("topic", "partition",
                         F.explode(F.sequence(F.unix_micros("lo"), F.unix_micros("hi"), hour_us))
                         .alias("hour_us"))
            .select("topic", "partition", F.timestamp_micros("hour_us").alias("hour")))
    return (grid.join(counts, ["topic", "partition", "hour"], "left")
            .select("topic", "partition", "hour",
                    F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages")))


def volume_forecast(records: DataFrame, horizon_hours: int = 24) -> DataFrame:
    """Forecast messages per partition for the hours after the last observed one.

    Seasonal profile by hour of day: the forecast is the mean of past hours
    with the same hour of day, scaled by the ratio of the last day's volume to
    the mean daily volume (a level adjustment), with a band of two standard
    deviations of the same-hour history.
    """
    vol = hourly_volume(records).withColumn("hod", utc_hour_of_day(F.col("hour")))
    profile = (vol.groupBy("topic", "partition", "hod")
               .agg(F.avg("messages").alias("mean"), F.stddev_pop("messages").alias("sd")))
    last = vol.groupBy("topic", "partition").agg(F.max("hour").alias("last_hour"))
    recent = (vol.join(last, ["topic", "partition"])
              .where(F.unix_micros("hour") > F.unix_micros("last_hour") - F.lit(24 * _HOUR_US))
              .groupBy("topic", "partition").agg(F.sum("messages").alias("recent_day")))
    typical = (vol.groupBy("topic", "partition")
               .agg((F.avg("messages") * 24).alias("typical_day")))
    level = (recent.join(typical, ["topic", "partition"])
             .select("topic", "partition",
                     F.when(F.col("typical_day") > 0, F.col("recent_day") / F.col("typical_day"))
                     .otherwise(F.lit(1.0)).alias("level")))
    ahead = last.select("topic", "partition", F.explode(
        F.sequence(F.lit(1), F.lit(horizon_hours))).alias("h"), "last_hour") \
        .withColumn("hour", F.timestamp_micros(F.unix_micros("last_hour")
                                               + F.col("h") * F.lit(_HOUR_US))) \
        .withColumn("hod", utc_hour_of_day(F.col("hour")))
    fc = (ahead.join(profile, ["topic", "partition", "hod"], "left")
          .join(level, ["topic", "partition"], "left"))
    point = F.coalesce(F.col("mean"), F.lit(0.0)) * F.coalesce(F.col("level"), F.lit(1.0))
    band = 2 * F.coalesce(F.col("sd"), F.lit(0.0))
    return fc.select("topic", "partition", "hour", F.col("h").alias("hours_ahead"),
                     point.alias("forecast_messages"),
                     F.greatest(point - band, F.lit(0.0)).alias("low"),
                     (point + band).alias("high"))


def error_share_anomalies(lines: DataFrame, samples: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Hours whose error share departs from the usual one of their weekday and hour of day.

    Two sources are judged apart: the routed ``lines``, and the ``counters`` that
    finished runs published, in the hour of their last sample.  What is usual
    comes from the source's other hours of the same weekday and hour of day, or,
    if there are fewer than two, of the same hour of day; the judged hour never
    counts.  An hour is flagged beyond ``z_threshold`` binomial standard
    deviations, or at any difference where those can't be told.
    """
    ok = is_ok(F.col("value"))
    counted = (lines.groupBy(utc_hour(F.col("emitted_ts")).alias("hour"))
               .agg(F.count(F.lit(1)).cast("double").alias("lines"), F.count_if(~ok).cast("double").alias("errors")))
    per_run = last_counts(samples).groupBy("job_id").agg(
        F.max("last_ts").alias("ended"), F.sum("last_value").alias("lines"),
        F.sum(F.when(F.col("counter") == "error_counter", F.col("last_value")).otherwise(0.0)).alias("errors"))
    published = (per_run.groupBy(utc_hour(F.col("ended")).alias("hour"))
                 .agg(F.sum("lines").alias("lines"), F.sum("errors").alias("errors")))
    hourly = (counted.withColumn("source", F.lit("lines"))
              .unionByName(published.withColumn("source", F.lit("counters"))).where("lines > 0")
              .withColumn("weekday", F.dayofweek(utc_day(F.col("hour"))))
              .withColumn("hod", utc_hour_of_day(F.col("hour"))))

    def others(*keys: str) -> tuple[Column, Column]:
        """Number and error share of the other hours with the same keys; there is a row per hour."""
        same = Window.partitionBy("source", *keys)
        rest = [F.sum(c).over(same) - F.col(c) for c in ("errors", "lines")]
        count = F.count(F.lit(1)).over(same) - 1
        return count, F.when(count > 0, F.try_divide(*rest))

    (days, of_weekday), (_, of_hour) = others("weekday", "hod"), others("hod")
    expected, share = F.col("expected_share"), F.col("error_share")
    z_score = (share - expected) / F.sqrt(expected * (1 - expected) / F.col("lines"))
    return (hourly.withColumns({"error_share": F.col("errors") / F.col("lines"),
                                "expected_share": F.when(days >= 2, of_weekday).otherwise(of_hour)})
            .withColumn("z_score", F.when((expected > 0) & (expected < 1), z_score))
            .select("source", "hour", "lines", "errors", "error_share", "expected_share", "z_score",
                    F.coalesce(F.abs("z_score") > z_threshold, share != expected, F.lit(False)).alias("anomaly")))
