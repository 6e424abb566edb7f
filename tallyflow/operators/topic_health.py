"""Health checks on the raw topic: retries, offset holes, lateness, sizes, bytes.

Orderings within a Kafka partition use the segmented scans of
``tallyflow.operators.ordered``: one partition may hold a large share of the
topic, so no scan ever sorts a whole partition in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.decode import utf8_text
from tallyflow.functions.text import utc_hour
from tallyflow.operators.ordered import previous_row, prior_max

PARTITION = ["topic", "partition"]
KEY = ["topic", "partition", "offset"]
DEFAULT_SEGMENT = 1 << 20


def flag_retries(records: DataFrame, segment_size: int = DEFAULT_SEGMENT) -> DataFrame:
    """Add ``previous_offset`` and ``is_retry``: the row repeats its predecessor
    (greatest lower offset in the partition) byte for byte, keys included."""
    with_prev = previous_row(records, PARTITION, "offset", ["key", "value"], segment_size)
    retry = (F.col("value").isNotNull()
             & (F.col("value") == F.col("prev_value"))
             & F.col("key").eqNullSafe(F.col("prev_key")))
    return (with_prev.withColumn("previous_offset", F.col("prev_offset"))
            .withColumn("is_retry", F.coalesce(retry, F.lit(False)))
            .drop("prev_offset", "prev_key", "prev_value"))


def duplicate_messages(records: DataFrame, segment_size: int = DEFAULT_SEGMENT) -> DataFrame:
    """Producer retries: rows equal to the message stored right before them.

    Digests stand for keys and values, so that no message is shuffled or sorted.
    """
    digests = (F.unhex(F.sha2(c, 256)).alias(c) for c in ("key", "value"))
    return (flag_retries(records.select(*KEY, *digests), segment_size)
            .where("is_retry")
            .select(*KEY, "previous_offset"))


def offset_gaps(records: DataFrame, segment_size: int = DEFAULT_SEGMENT) -> DataFrame:
    """Holes in each partition's offset sequence."""
    with_prev = previous_row(records.select(*KEY), PARTITION, "offset", [], segment_size)
    return (with_prev.where(F.col("offset") - F.col("prev_offset") > 1)
            .select("topic", "partition",
                    F.col("prev_offset").alias("after_offset"),
                    F.col("offset").alias("next_offset"),
                    (F.col("offset") - F.col("prev_offset") - 1).alias("missing")))


def late_records(records: DataFrame, max_lag_seconds: float = 60.0,
                 segment_size: int = DEFAULT_SEGMENT) -> DataFrame:
    """Rows whose producer time is far behind an earlier-stored row of the partition."""
    scanned = prior_max(records.select(*KEY, "timestamp"), PARTITION, "offset",
                        "timestamp", "high_ts", segment_size)
    lag = (F.unix_micros("high_ts") - F.unix_micros("timestamp")) / F.lit(1e6)
    return (scanned.withColumn("lateness_seconds", lag)
            .where(F.col("lateness_seconds") > F.lit(float(max_lag_seconds)))
            .select(*KEY, "timestamp", "high_ts", "lateness_seconds"))


def partition_throughput(records: DataFrame) -> DataFrame:
    """Messages, value bytes and keyed messages per partition and UTC hour."""
    return (records.groupBy("topic", "partition",
                            utc_hour(F.col("timestamp")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint").alias("bytes"),
                 F.count("key").alias("keyed")))


def oversized_messages(records: DataFrame, limit_bytes: int = 1024) -> DataFrame:
    """Messages whose value is longer than ``limit_bytes``."""
    size = F.octet_length("value")
    return (records.where(size > F.lit(limit_bytes))
            .select(*KEY, size.cast("int").alias("byte_length")))


def invalid_utf8(records: DataFrame) -> DataFrame:
    """Messages whose bytes are not valid UTF-8, with the repaired text."""
    return (records
            .where(F.col("value").isNotNull() & ~F.is_valid_utf8(F.col("value").cast("string")))
            .select(*KEY, F.octet_length("value").cast("int").alias("byte_length"),
                    utf8_text(F.col("value")).alias("raw")))


def key_partition_spread(records: DataFrame) -> DataFrame:
    """Message keys stored in more than one partition of a topic.

    A keyed producer sends every message of a key to one partition, which
    keeps that key's messages in order; a key found in several partitions
    points at a producer or partition-count change.  Counted per
    (topic, key, partition) first, so a hot key is pre-aggregated in every task.
    Columns: topic, key_text, partitions (sorted), messages.
    """
    per_part = (records.where(F.col("key").isNotNull())
                .groupBy("topic", "key", "partition").agg(F.count(F.lit(1)).alias("n")))
    return (per_part.groupBy("topic", "key")
            .agg(F.sort_array(F.collect_list("partition")).alias("partitions"),
                 F.sum("n").alias("messages"))
            .where(F.size("partitions") > 1)
            .select("topic", utf8_text(F.col("key")).alias("key_text"), "partitions", "messages"))
