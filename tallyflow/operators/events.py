"""Decoded views of the message topic: outcomes, accepted events, renderings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.decode import decode
from tallyflow.functions.text import event_display as display_text, utc_hour
from tallyflow.sources.topic import DEFAULT_TOPIC, messages

KEY = ["topic", "partition", "offset"]


def decoded(records: DataFrame, topic: str | None = None, forms: bool = False) -> DataFrame:
    """Every message of ``topic`` (all topics when None) with its decode outcome.

    Columns: topic, partition, offset, arrival_ts, raw, key_text, user,
    counter, reject_reason (plus counter_form and user_form with ``forms``).
    """
    return decode(messages(records, topic), "raw", forms=forms)


def accepted_events(records: DataFrame, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """Messages that decode, as typed events: topic, partition, offset,
    arrival_ts, user, counter."""
    return (decoded(records, topic)
            .where(F.col("reject_reason").isNull())
            .select(*KEY, "arrival_ts", "user", "counter"))


def safe_json_decode(records: DataFrame, topic: str | None = None) -> DataFrame:
    """One row per message: the decoded user and counter, or the reject reason."""
    return decoded(records, topic).select(*KEY, "user", "counter", "reject_reason")


def drop_invalid(records: DataFrame, topic: str | None = None) -> DataFrame:
    """Only the messages that decode, with their arrival time."""
    return accepted_events(records, topic)


def decode_rejects(records: DataFrame, topic: str | None = None) -> DataFrame:
    """Every message that fails to decode, with its text and the reason."""
    return (decoded(records, topic)
            .where(F.col("reject_reason").isNotNull())
            .select(*KEY, "raw", "reject_reason"))


def project_total(records: DataFrame, topic: str | None = None) -> DataFrame:
    """Each accepted event in the output record shape: user and total."""
    return accepted_events(records, topic).select(*KEY, "user", F.col("counter").alias("total"))


def event_display(records: DataFrame, topic: str | None = None) -> DataFrame:
    """Each accepted event rendered as ``User: <user> / counter: <n>``."""
    return accepted_events(records, topic).select(
        *KEY, display_text(F.col("user"), F.col("counter")).alias("display"))


def reject_reason_counts(records: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Messages per UTC hour and decode outcome (a reject reason or accepted)."""
    return (decoded(records, topic)
            .groupBy(utc_hour(F.col("arrival_ts")).alias("hour"),
                     F.coalesce("reject_reason", F.lit("accepted")).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("messages")))


def reject_rate_by_partition(records: DataFrame, topic: str | None = None) -> DataFrame:
    """Per topic partition: messages, rejected messages and the rejected share."""
    return (decoded(records, topic)
            .groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"))
            .withColumn("reject_share", F.col("rejected") / F.col("messages")))


def decode_coercion_report(records: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Accepted messages counted by how the counter and the user were written."""
    return (decoded(records, topic, forms=True)
            .where(F.col("reject_reason").isNull())
            .groupBy("counter_form", "user_form")
            .agg(F.count(F.lit(1)).alias("messages")))


def with_unknown_fields(records: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Messages rejected for their unknown fields, decoded again without regard to those.

    ``reject_reason`` is null for messages that now decode, or what else is wrong.
    """
    return (decode(messages(records, topic), "raw", unknown=True).where("has_unknown")
            .select(*KEY, "arrival_ts", "raw", "user", "counter", "reject_reason"))
