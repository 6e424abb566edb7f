"""The message topic: Kafka connection settings and the record projection.

Live jobs read the topic with Spark's Kafka source; replays and tests read
the same rows from a table in the Kafka source's schema.  Either way the
value bytes become text with invalid UTF-8 replaced by U+FFFD.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.decode import utf8_text

DEFAULT_TOPIC = "user-counter-events"

# Environment variable -> Kafka source option, as the deployed job reads them.
# TRUST_STRORE_PASSWORD keeps the deployment's spelling.
ENV_OPTIONS = {
    "KAFKA_BOOTSTRAP": "kafka.bootstrap.servers",
    "TOPIC": "subscribe",
    "GROUP_ID": "kafka.group.id",
    "SECURITY_PROTOCOL": "kafka.security.protocol",
    "TRUST_STORE_LOCATION": "kafka.ssl.truststore.location",
    "TRUST_STRORE_PASSWORD": "kafka.ssl.truststore.password",
    "KEY_STORE_LOCATION": "kafka.ssl.keystore.location",
    "KEY_STORE_PASSWORD": "kafka.ssl.keystore.password",
}
# STORE_TYPE applies to both stores.
STORE_TYPE_OPTIONS = ("kafka.ssl.truststore.type", "kafka.ssl.keystore.type")


def kafka_options(env: Mapping[str, str] | None = None, streaming: bool = True) -> dict[str, str]:
    """Kafka source options from environment settings.

    A stream without a checkpoint starts at the latest offset, as a fresh
    deployment does; a batch read starts at the earliest.
    """
    env = os.environ if env is None else env
    opts = {opt: env[var] for var, opt in ENV_OPTIONS.items() if env.get(var)}
    if env.get("STORE_TYPE"):
        for opt in STORE_TYPE_OPTIONS:
            opts[opt] = env["STORE_TYPE"]
    opts["startingOffsets"] = "latest" if streaming else "earliest"
    if not streaming:
        opts["endingOffsets"] = "latest"
    opts.setdefault("subscribe", DEFAULT_TOPIC)
    # A lost broker partition or aged-out offset is reported, never skipped silently.
    opts["failOnDataLoss"] = "true"
    return opts


def starting_offsets_json(topic: str, start_offsets: Mapping[int, int]) -> str:
    """Kafka ``startingOffsets`` for a fresh start at given partition offsets
    (-1 means latest, -2 earliest), e.g. to resume from a recorded position."""
    import json
    return json.dumps({topic: {str(p): int(o) for p, o in sorted(start_offsets.items())}})


def read_topic_stream(spark: SparkSession, env: Mapping[str, str] | None = None) -> DataFrame:
    """The live topic as a stream, in the Kafka source's fixed schema."""
    return spark.readStream.format("kafka").options(**kafka_options(env, True)).load()


def read_topic_batch(spark: SparkSession, env: Mapping[str, str] | None = None) -> DataFrame:
    """The whole retained topic as a bounded DataFrame."""
    return spark.read.format("kafka").options(**kafka_options(env, False)).load()


def messages(records: DataFrame, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """Project Kafka-shaped rows to messages of one topic (all topics when None).

    Columns: topic, partition, offset, arrival_ts, raw, key_text.
    """
    if topic is not None:
        records = records.where(F.col("topic") == F.lit(topic))
    return records.select(
        "topic", "partition", "offset",
        F.col("timestamp").alias("arrival_ts"),
        utf8_text(F.col("value")).alias("raw"),
        utf8_text(F.col("key")).alias("key_text"),
    )


def start_offsets_filter(records: DataFrame, start_offsets: Mapping[int, int]) -> DataFrame:
    """Keep rows at or after each partition's start offset.

    Partitions missing from ``start_offsets`` are read from their first row.
    The map is a small literal (one entry per topic partition), so it is
    applied as an expression rather than a join.
    """
    if not start_offsets:
        return records
    lookup = F.create_map(*[x for p, o in sorted(start_offsets.items())
                            for x in (F.lit(int(p)), F.lit(int(o)).cast("bigint"))])
    first = F.try_element_at(lookup, F.col("partition"))
    return records.where(first.isNull() | (F.col("offset") >= first))
