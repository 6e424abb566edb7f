"""HTTP producer requests: unpack batch envelopes into topic messages.

A request body is ``{"records": [{"value": {...}, "key": "...", "partition": n}, ...]}``.
Each object element of ``records`` becomes one message, the way the topic
bridge appends them.  Bodies are parsed once into variant values; nested
objects keep the last of any repeated field.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
}
_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _parse(posts: DataFrame) -> DataFrame:
    # Variant values must tolerate repeated keys (last wins), as the
    # message decoder does; otherwise one repeated field voids a whole body.
    posts.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Parsed after the body in one array: anything between the two voids the body.
    # No sender can know the mark, so no body can hold it.
    end = uuid.uuid4().hex
    parsed = F.from_json(F.concat(F.lit("["), "body", F.lit(f', "{end}"]')), "array<variant>",
                         _JSON_OPTIONS)
    parts = posts.withColumn("__parts", F.explode(F.array(parsed)))  # one-row generator: parse once
    body = F.try_element_at("__parts", F.lit(1))
    whole = F.coalesce((F.size("__parts") == 2) & _kind(body).startswith("OBJECT")
                       & (F.try_variant_get(F.try_element_at("__parts", F.lit(2)), "$", "string")
                          == end), F.lit(False))
    return parts.withColumn("__env", F.struct(
        F.when(whole, F.try_variant_get(body, "$.records", "variant")).alias("records"),
        whole.alias("whole"))).drop("__parts")


def _reason(posts_parsed: DataFrame) -> Column:
    env = F.col("__env")
    records = env["records"]
    elements = F.try_variant_get(records, "$", "array<variant>")
    has_object = F.exists(elements, lambda e: F.schema_of_variant(e).startswith("OBJECT"))
    return (F.when(F.col("body").isNull() | F.col("body").rlike(r"^\s*\z"), F.lit("no_body"))
            .when(~env["whole"], F.lit("malformed"))
            .when(records.isNull() | ~_kind(records).startswith("ARRAY"), F.lit("no_records"))
            .when(~has_object, F.lit("empty")))


def unpack(posts: DataFrame) -> DataFrame:
    """One row per object element of each usable body.

    Columns: post_id, topic, received_ts, record_index, key, partition, value
    (the element's value as JSON text; null when missing or JSON null).
    """
    parsed = _parse(posts.select("post_id", "topic", "received_ts", "body"))
    elements = F.try_variant_get(F.col("__env.records"), "$", "array<variant>")
    exploded = parsed.select("post_id", "topic", "received_ts",
                             F.posexplode(elements).alias("record_index", "e"))
    e = F.col("e")
    key_v = F.try_variant_get(e, "$.key", "variant")
    part_v = F.try_variant_get(e, "$.partition", "variant")
    value_v = F.try_variant_get(e, "$.value", "variant")
    value_text = F.when(value_v.isNotNull() & (_kind(value_v) != "VOID"), F.to_json(value_v))
    return (exploded.where(_kind(e).startswith("OBJECT"))
            .select("post_id", "topic", "received_ts",
                    F.col("record_index").cast("int").alias("record_index"),
                    F.when(_kind(key_v) == "STRING",
                           F.try_variant_get(key_v, "$", "string")).alias("key"),
                    F.when(_kind(part_v).isin(*_INTEGRAL),
                           F.try_variant_get(part_v, "$", "int")).alias("partition"),
                    value_text.alias("value")))


def rejects(posts: DataFrame) -> DataFrame:
    """Posts whose body yields no message, with the first reason that applies."""
    parsed = _parse(posts.select("post_id", "topic", "body"))
    return (parsed.withColumn("reason", _reason(parsed))
            .where(F.col("reason").isNotNull())
            .select("post_id", "topic", "reason"))


def as_messages(unpacked: DataFrame) -> DataFrame:
    """Unpacked records as decoder input: a JSON string value is not an
    object, so it stays quoted and is rejected as malformed."""
    return unpacked.select("post_id", "record_index", "topic",
                           F.col("received_ts").alias("arrival_ts"),
                           F.col("value").alias("raw"))
