"""Message decoding: the documented cases, odd rows, and a brute-force cross-check."""

import json
import math
import re

import pytest

from tallyflow.functions.decode import decode
from tallyflow.operators.events import decoded
from tallyflow.sources.tables import read_table

# (raw, user, counter, reject_reason)
CASES = [
    ('{"user":"a","counter":2}', "a", 2, None),
    ('{"user":"a","counter":"2"}', "a", 2, None),
    ('{"user":"a","counter":" 7 "}', "a", 7, None),
    ('{"user":"a","counter":-3}', "a", -3, None),
    ('{"user":"a","counter":2.9}', "a", 2, None),
    ('{"user":"a","counter":-2.9}', "a", -2, None),
    ('{"user":"a","counter":1e2}', "a", 100, None),
    ('{"user":"a"}', "a", 0, None),
    ('{"user":"a","counter":null}', "a", 0, None),
    ('{"user":"a","counter":""}', "a", 0, None),
    ('{"user":"a","counter":"null"}', "a", 0, None),
    ('{"user":42,"counter":1}', "42", 1, None),
    ('{"user":2.50,"counter":1}', "2.50", 1, None),
    ('{"user":1e2,"counter":1}', "1e2", 1, None),
    ('{"user":"x","user":-0}', "-0", 0, None),
    ('{"user":true,"counter":1}', "true", 1, None),
    ('{"user":"a","counter":1,"counter":5}', "a", 5, None),
    ('{"user":"a","counter":1} x', "a", 1, None),
    ('{"user":"a","counter":"+4"}', "a", 4, None),
    ('{"user":" A\\t","counter":"-0"}', " A\t", 0, None),
    ('{"user":"a","counter":2147483647}', "a", 2147483647, None),
    ('{"user":"a","counter":-2147483648}', "a", -2147483648, None),
    ('{"user":"a","counter":"2.9"}', None, None, "bad_counter"),
    ('{"user":"a","counter":"abc"}', None, None, "bad_counter"),
    ('{"user":"a","counter":true}', None, None, "bad_counter"),
    ('{"user":"a","counter":[1]}', None, None, "bad_counter"),
    ('{"user":"a","counter":2147483648}', None, None, "bad_counter"),
    ('{"user":"a","counter":"99999999999999999999999"}', None, None, "bad_counter"),
    ('{"user":{"n":1},"counter":1}', None, None, "bad_user"),
    ('{"user":["a"],"counter":"x"}', None, None, "bad_user"),
    ('{"user":"a","counter":1,"x":1}', None, None, "unknown_field"),
    ('{"User":"a","counter":1}', None, None, "unknown_field"),
    ("{'user':'a','counter':1}", None, None, "malformed"),
    ('[{"user":"a","counter":1}]', None, None, "malformed"),
    ('{"user":"a","counter":', None, None, "malformed"),
    ('{"user":"a","counter":NaN}', None, None, "malformed"),
    ("null", None, None, "malformed"),
    ("", None, None, "malformed"),
    (None, None, None, "malformed"),
    ('{"counter":1}', None, None, "null_key"),
    ('{"user":null,"counter":1}', None, None, "null_key"),
    ("{}", None, None, "null_key"),
    ('{\n  "user": "p",\n  "counter": "3"\n}', "p", 3, None),
]


def test_documented_cases(spark):
    df = spark.createDataFrame([(i, r) for i, (r, *_rest) in enumerate(CASES)], "i int, raw string")
    got = {r.i: (r.user, r.counter, r.reject_reason)
           for r in decode(df, "raw").collect()}
    for i, (raw, user, counter, reason) in enumerate(CASES):
        assert got[i] == (user, counter, reason), raw


def test_kafka_value_bytes(spark):
    # Made-up Kafka rows: a null value and the invalid UTF-8 bytes 61 ff.
    rows = [("user-counter-events", 0, 1, None, None),
            ("user-counter-events", 0, 2, None, bytes([0x61, 0xFF])),
            ("user-counter-events", 0, 3, b"k", b'{"user":"\xc3\xa9","counter":1}')]
    df = spark.createDataFrame(
        [r + (None, 0) for r in rows],
        "topic string, partition int, offset bigint, key binary, value binary, "
        "timestamp timestamp, timestampType int")
    out = {r.offset: r for r in decoded(df).collect()}
    assert out[1].raw is None and out[1].reject_reason == "malformed"
    assert out[2].raw == "a�" and out[2].reject_reason == "malformed"
    assert out[3].user == "é" and out[3].key_text == "k"


def _const(_):
    raise ValueError("not a number")


class _IntToken(str):
    """An integer token, kept as written."""


class _FloatToken(str):
    """A fractional or exponent number token, kept as written."""


_DECODER = json.JSONDecoder(object_pairs_hook=lambda pairs: ("obj", pairs), parse_constant=_const,
                            parse_int=_IntToken, parse_float=_FloatToken)


def brute_force(raw):
    """An independent, plain-Python statement of the decoding rules."""
    if raw is None:
        return None, None, "malformed"
    try:
        val, _ = _DECODER.raw_decode(raw.lstrip(" \t\r\n"))
    except ValueError:
        return None, None, "malformed"
    if not (isinstance(val, tuple) and val[0] == "obj"):
        return None, None, "malformed"
    fields = dict(val[1])
    if set(fields) - {"user", "counter"}:
        return None, None, "unknown_field"
    user, c = fields.get("user"), fields.get("counter")
    if isinstance(user, (tuple, list)):
        return None, None, "bad_user"
    if c is None:
        n = 0
    elif isinstance(c, bool) or isinstance(c, (tuple, list)):
        n = None
    elif isinstance(c, _IntToken):
        n = int(c)
    elif isinstance(c, _FloatToken):
        f = float(c)
        n = None if math.isinf(f) else int(f)
    else:
        t = re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", c)
        n = 0 if t in ("", "null") else (int(t) if re.fullmatch(r"[+-]?[0-9]+", t) else None)
    if n is None or not -2**31 <= n < 2**31:
        return None, None, "bad_counter"
    if user is None:
        return None, None, "null_key"
    if isinstance(user, bool):
        user = "true" if user else "false"
    return str(user), n, None  # number tokens are kept as written


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_matches_brute_force_on_whole_tables(spark, data_root, folder):
    records = read_table(spark, f"{data_root}/{folder}", "topic_records")
    rows = decoded(records, None).select("raw", "user", "counter", "reject_reason").collect()
    assert len(rows) == records.count()
    bad = [r for r in rows if brute_force(r.raw) != (r.user, r.counter, r.reject_reason)]
    assert not bad, bad[:3]


def test_accepted_plus_rejected_is_input(spark, odd_dir):
    from tallyflow.plans import queries
    n = read_table(spark, odd_dir, "topic_records").count()
    assert queries.drop_invalid(spark, odd_dir).count() + \
        queries.decode_rejects(spark, odd_dir).count() == n


def test_parse_runs_once_in_aggregate_plan(spark, odd_dir):
    from tallyflow.plans import queries
    df = queries.tumbling_window_sum(spark, odd_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
    assert "schemaOfVariant" not in plan.split("Generate")[-1]
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_text_after_the_object_never_changes_the_user(spark):
    # Made-up messages with text after the object or an escaped field name.
    cases = {'{"user":1,"counter":1}{"user":2,"counter":2}': "1",
             '{"user":"a}b","counter":1} {"user":7}': "a}b",
             '{"counter":1,"user":2.50} "user":9': "2.50",
             '{"\\u0075ser":2.50,"counter":1}': "2.50"}
    rows = decode(spark.createDataFrame([(m,) for m in cases], "raw string")).collect()
    assert {r.raw: r.user for r in rows} == cases
