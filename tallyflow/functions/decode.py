"""Lenient, never-failing decoding of counter messages.

A message is the JSON object ``{"user": ..., "counter": ...}``.  Decoding
follows the rules of the original mapper with default settings:

* ``counter``: a JSON integer, or a string holding an optionally signed
  integer with optional surrounding blanks, gives that value; any other JSON
  number is truncated toward zero; missing, null, a blank string or the string
  ``"null"`` give 0; the result must fit a 32-bit int.
* ``user``: a string is kept exactly; a number becomes its token as written
  (``2.50`` stays ``2.50``) and a boolean its text.
* A repeated field keeps its last occurrence; text after the object is
  ignored; unknown field names (case-sensitive) reject the message.

A message that cannot be decoded gets a ``reject_reason`` instead of failing
the job: the first of ``malformed``, ``unknown_field``, ``bad_user``,
``bad_counter`` and ``null_key`` that applies.

All of it is built from JVM-side expressions: one ``from_json`` of the whole
message into a variant, read as a map of field name to value (last duplicate
wins), and ``schema_of_variant`` to branch on each field's JSON type before
any cast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field names a message may carry, as declared by the event record.
EVENT_FIELDS = ("user", "counter")

# Reject reasons in the order they are checked.
REJECT_REASONS = ("malformed", "unknown_field", "bad_user", "bad_counter", "null_key")

# Strict JSON: no single quotes, NaN, leading zeros, unquoted names or comments.
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}

# The number token of the last "user" field.  Keys may be written with escapes.
_USER_KEY = "".join(rf"(?:{c}|\\u00{ord(c):x})" for c in "user")
# First every string but the user keys goes, so that what is left has no quoted brackets;
_OTHER_STRING = rf'(?s)("{_USER_KEY}"(?=\s*:))|"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# then every nested value, since fields that a later one overwrites may hold objects.
_NESTED = r"[^\[\]{}]*+"
for _ in range(32):
    _NESTED = rf"(?:[^\[\]{{}}]++|[\[{{]{_NESTED}[\]}}])*+"
_NESTED = rf"(:\s*)[\[{{]{_NESTED}[\]}}]"
# The first closing brace now ends the message; the last key before it counts.
_USER_NUMBER = rf'\A[^}}]*"{_USER_KEY}"\s*:\s*(-?[0-9][0-9.eE+-]*)'


def _user_token(raw: Column) -> Column:
    plain = F.regexp_replace(F.regexp_replace(raw, _OTHER_STRING, "$1"), _NESTED, "$1")
    return F.regexp_extract(plain, _USER_NUMBER, 1)


INT32_MIN = -(2 ** 31)
INT32_MAX = 2 ** 31 - 1

# Characters the original mapper trims around a textual counter (all <= U+0020).
_BLANKS = "[\\x00-\\x20]"


def utf8_text(binary: Column) -> Column:
    """Bytes as UTF-8 text, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def _kind_of(type_name: Column, v: Column) -> Column:
    """JSON kind of a variant from its ``schema_of_variant`` text."""
    return (F.when(v.isNull() | (type_name == "VOID"), F.lit("null"))
            .when(type_name.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.lit("integer"))
            .when(type_name.startswith("DECIMAL") | type_name.isin("FLOAT", "DOUBLE"),
                  F.lit("number"))
            .when(type_name == "STRING", F.lit("string"))
            .when(type_name == "BOOLEAN", F.lit("boolean"))
            .otherwise(F.lit("nested")))


def _in_int32(x: Column) -> Column:
    return (x >= F.lit(INT32_MIN)) & (x <= F.lit(INT32_MAX))


def decode(df: DataFrame, raw: str = "raw", forms: bool = False, unknown: bool = False) -> DataFrame:
    """Add ``user``, ``counter`` and ``reject_reason`` decoded from ``raw``.

    With ``forms``, also add ``counter_form`` (integer, number, string or
    default) and ``user_form`` (string or scalar): how an accepted message
    wrote its fields, that is which lenient coercion applied.

    With ``unknown``, fields of other names don't reject a message; the column
    ``has_unknown`` tells which messages have some.

    The JSON text is parsed once per row: the parse result passes through a
    one-row generator, which stops the optimizer from copying the parse into
    later filters and projections.
    """
    # The whole message parses once into a variant; an object becomes a map
    # from field name to value (null for any other root).  Repeated fields
    # keep their last occurrence, which the session must allow for variants.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = F.from_json(F.col(raw), "variant", _JSON_OPTIONS)
    fields = F.try_variant_get(parsed, "$", "map<string,variant>")
    staged = df.withColumn("__parse", F.explode(F.array(F.struct(fields.alias("m")))))

    # Stage 1: every variant inspection and cast once per row.
    m = F.col("__parse.m")
    user_v = F.try_element_at(m, F.lit("user"))
    counter_v = F.try_element_at(m, F.lit("counter"))
    staged = staged.withColumn("__f", F.struct(
        (F.col(raw).isNull() | m.isNull()).alias("malformed"),
        (F.size(F.array_except(F.map_keys(m), F.array(*[F.lit(f) for f in EVENT_FIELDS])))
         > 0).alias("unknown"),
        _kind_of(F.schema_of_variant(user_v), user_v).alias("uk"),
        _kind_of(F.schema_of_variant(counter_v), counter_v).alias("ck"),
        F.try_variant_get(user_v, "$", "string").alias("u_text"),
        F.when(F.schema_of_variant(user_v).rlike("^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"),
               _user_token(F.col(raw))).alias("u_token"),
        F.try_variant_get(counter_v, "$", "bigint").alias("c_long"),
        F.try_variant_get(counter_v, "$", "double").alias("c_double"),
        F.regexp_replace(F.try_variant_get(counter_v, "$", "string"),
                         f"^{_BLANKS}+|{_BLANKS}+$", "").alias("c_trim"),
    ))

    # Stage 2: decisions from those values.
    f = F.col("__f")
    user_kind, counter_kind = f["uk"], f["ck"]
    as_double = f["c_double"]
    trimmed = f["c_trim"]
    truncated = F.when(as_double >= 0, F.floor(as_double)).otherwise(F.ceil(as_double))
    signed_digits = F.regexp_replace(trimmed, "^[+]", "")
    from_text = (F.when((trimmed == "") | (trimmed == "null"), F.lit(0).cast("decimal(38,0)"))
                 .when(trimmed.rlike("^[+-]?[0-9]+$"),
                       signed_digits.try_cast("decimal(38,0)")))
    counter_long = (F.when(counter_kind == "null", F.lit(0).cast("decimal(38,0)"))
                    .when(counter_kind == "integer", f["c_long"].cast("decimal(38,0)"))
                    .when(counter_kind == "number",
                          F.when(F.abs(as_double) < F.lit(1e12), truncated.cast("decimal(38,0)")))
                    .when(counter_kind == "string", from_text))
    staged = staged.withColumn("__c", counter_long)
    counter_ok = F.col("__c").isNotNull() & _in_int32(F.col("__c"))

    reason = (F.when(f["malformed"], F.lit("malformed"))
              .when(F.lit(False) if unknown else f["unknown"], F.lit("unknown_field"))
              .when(user_kind == "nested", F.lit("bad_user"))
              .when(~counter_ok, F.lit("bad_counter"))
              .when(user_kind == "null", F.lit("null_key")))
    # A number user becomes its JSON token as written; a boolean its text.
    user_text = F.coalesce(F.nullif(f["u_token"], F.lit("")), f["u_text"])
    accepted = reason.isNull()
    outputs = [reason.alias("reject_reason"),
               F.when(accepted, user_text).alias("user"),
               F.when(accepted, F.col("__c").cast("int")).alias("counter")]
    if unknown:
        outputs.append(F.coalesce(f["unknown"], F.lit(False)).alias("has_unknown"))
    if forms:
        blank_text = (trimmed == "") | (trimmed == "null")
        counter_form = (F.when(counter_kind == "integer", F.lit("integer"))
                        .when(counter_kind == "number", F.lit("number"))
                        .when((counter_kind == "string") & ~blank_text, F.lit("string"))
                        .otherwise(F.lit("default")))
        user_form = F.when(user_kind == "string", F.lit("string")).otherwise(F.lit("scalar"))
        outputs += [F.when(accepted, counter_form).alias("counter_form"),
                    F.when(accepted, user_form).alias("user_form")]
    # A second one-row generator: filters on the outcome stop above it
    # instead of inlining the decision expressions into the scan side.
    names = [c for c in staged.columns if c not in ("__parse", "__f", "__c")]
    return (staged.select(*names, F.explode(F.array(F.struct(*outputs))).alias("__out"))
            .select(*names, "__out.*"))
