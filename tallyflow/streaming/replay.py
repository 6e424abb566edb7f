"""Give dead letters a second chance after a producer has added fields to its messages."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.text import hour_bucket
from tallyflow.operators.events import KEY, with_unknown_fields
from tallyflow.operators.windows import window_sum
from tallyflow.sources.topic import DEFAULT_TOPIC
from tallyflow.streaming.commits import write_batch

_DONE = "topic STRING, partition INT, until_offset BIGINT, replay BIGINT"
STREAM = "dead-letter-replay"


def replay_dead_letters(records: DataFrame, totals: str, dead_letters: str, ledger: str,
                        topic: str = DEFAULT_TOPIC, length_seconds: int = 5) -> int:
    """Add the totals of messages rejected for unknown fields to the merged window ``totals``.

    Messages that fail again go to ``dead_letters`` with their new reason.  The
    ``ledger`` notes per partition how far replays have come, after all else is
    written: a repeated replay takes only newer messages, and one that failed
    midway is replaced by the next.  Returns the number of the replay.
    """
    spark, number = records.sparkSession, 0
    letters = with_unknown_fields(records, topic)
    try:
        done = spark.read.schema(_DONE).parquet(ledger)
    except AnalysisException:
        pass
    else:
        number = (done.agg(F.max("replay")).first()[0] or 0) + 1
        # One row per topic partition.
        reached = done.groupBy("topic", "partition").agg(F.max("until_offset").alias("reached"))
        letters = (letters.join(reached, ["topic", "partition"], "left")
                   .where("reached IS NULL OR offset >= reached").drop("reached"))
    staged = f"{ledger}-letters/{number}"
    letters.write.mode("overwrite").parquet(staged)
    letters = spark.read.parquet(staged)
    recovered = window_sum(letters.where("reject_reason IS NULL"), length_seconds)
    write_batch(recovered.drop("window_end"), totals, number, stream=STREAM)
    failed = letters.where("reject_reason IS NOT NULL")
    write_batch(failed.select(*KEY, hour_bucket(F.col("arrival_ts")).alias("bucket"), "raw", "reject_reason"),
                dead_letters, number, "bucket", stream=STREAM)
    (letters.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("until_offset"))
     .withColumn("replay", F.lit(number).cast("bigint")).write.mode("append").parquet(ledger))
    return number
