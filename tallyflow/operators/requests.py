"""Producer request checks: client retries that repeat a request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.text import utc_hour
from tallyflow.operators.ordered import previous_in_order


def duplicate_posts(posts: DataFrame, max_gap_seconds: float = 60.0) -> DataFrame:
    """Posts that repeat the previous identical request to the same topic.

    Posts are ordered by (received_ts, post_id); the previous identical post
    is the latest earlier one with the same topic and byte-identical body.
    Identical bodies can be very common (an empty record list), so each
    (topic, body) group is sorted per hour and stitched across hours.  A digest
    stands for the body, so that no body is shuffled or sorted.
    """
    rows = posts.where(F.col("body").isNotNull()).select(
        "post_id", "received_ts", "topic", F.unhex(F.sha2("body", 256)).alias("digest"))
    prev = previous_in_order(rows, ["topic", "digest"], ["received_ts", "post_id"], [],
                             utc_hour(F.col("received_ts")))
    gap = (F.unix_micros("received_ts") - F.unix_micros("prev_received_ts")) / F.lit(1e6)
    return (prev.where(F.col("prev_post_id").isNotNull())
            .withColumn("gap_seconds", gap)
            .where(F.col("gap_seconds") <= F.lit(float(max_gap_seconds)))
            .select("post_id", F.col("prev_post_id").alias("previous_post_id"), "gap_seconds"))
