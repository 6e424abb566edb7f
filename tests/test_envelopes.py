"""Producer request bodies: unpacking, reject reasons and retries."""

import datetime as dt
import json

from tallyflow.functions.decode import decode
from tallyflow.sources import bridge
from tallyflow.sources.tables import BRIDGE_POSTS
from tallyflow.operators.requests import duplicate_posts

T = dt.datetime(2024, 3, 4, 10, 0, tzinfo=dt.timezone.utc)

# Made-up request bodies covering each unpacking rule.
BODIES = [
    (1, '{"records":[{"value":{"user":"odile","counter":"31"}}]}'),
    (2, '{"records":[{"key":"k","partition":3,"value":{"user":"a","counter":1,"counter":4}},'
        ' 7, {"value":null}, {"key":5,"partition":"x"}, {"value":"{\\"user\\":\\"b\\"}"}],'
        ' "extra":true}'),
    (3, None), (4, "   "), (5, "{oops"), (6, "[1]"), (7, '{"Records":[{"value":{}}]}'),
    (8, '{"records":{"value":1}}'), (9, '{"records":[]}'), (10, '{"records":[1, "x"]}'),
]

def _posts(spark, bodies=BODIES):
    return spark.createDataFrame([(i, T, "user-counter-events", "application/json", b)
                                  for i, b in bodies],
                                 "post_id bigint, received_ts timestamp, topic string, "
                                 "content_type string, body string")


def test_unpack(spark):
    rows = {(r.post_id, r.record_index): r for r in bridge.unpack(_posts(spark)).collect()}
    assert set(rows) == {(1, 0), (2, 0), (2, 2), (2, 3), (2, 4)}
    assert json.loads(rows[(1, 0)].value) == {"user": "odile", "counter": "31"}
    r = rows[(2, 0)]
    assert (r.key, r.partition) == ("k", 3)
    assert json.loads(r.value) == {"user": "a", "counter": 4}
    assert rows[(2, 2)].value is None
    assert (rows[(2, 3)].key, rows[(2, 3)].partition, rows[(2, 3)].value) == (None, None, None)
    assert json.loads(rows[(2, 4)].value) == '{"user":"b"}'


def test_rejects(spark):
    got = {r.post_id: r.reason for r in bridge.rejects(_posts(spark)).collect()}
    assert got == {3: "no_body", 4: "no_body", 5: "malformed", 6: "malformed",
                   7: "no_records", 8: "no_records", 9: "empty", 10: "empty"}


def test_string_values_are_malformed(spark):
    msgs = bridge.as_messages(bridge.unpack(_posts(spark)))
    out = {(r.post_id, r.record_index): r.reject_reason for r in decode(msgs, "raw").collect()}
    assert out[(1, 0)] is None and out[(2, 0)] is None
    assert out[(2, 4)] == "malformed" and out[(2, 2)] == "malformed"


def test_duplicate_posts(spark):
    body = '{"records":[{"value":{"user":"a","counter":1}}]}'
    rows = [(1, 0, body), (2, 30, body), (3, 100, body), (4, 101, body + " "),
            (5, 86400 * 1 - 20, body), (6, 86400 + 10, body)]
    df = spark.createDataFrame([(i, T + dt.timedelta(seconds=s), "t", None, b) for i, s, b in rows],
                               "post_id bigint, received_ts timestamp, topic string, "
                               "content_type string, body string")
    got = sorted((r.post_id, r.previous_post_id, r.gap_seconds) for r in duplicate_posts(df).collect())
    # Post 6 follows post 5 across midnight; post 3 is 70 s after post 2.
    assert got == [(2, 1, 30.0), (6, 5, 30.0)]


def _brute_unpack(body):
    """Plain-Python statement of the unpacking rules: (records, reject reason)."""
    if body is None or body.strip() == "":
        return [], "no_body"
    try:
        doc = json.loads(body, parse_constant=lambda _: (_ for _ in ()).throw(ValueError()))
    except ValueError:
        return [], "malformed"
    if not isinstance(doc, dict):
        return [], "malformed"
    records = doc.get("records")
    if not isinstance(records, list):
        return [], "no_records"
    out = []
    for i, e in enumerate(records):
        if not isinstance(e, dict):
            continue
        key = e.get("key") if isinstance(e.get("key"), str) else None
        p = e.get("partition")
        part = p if isinstance(p, int) and not isinstance(p, bool) and -2**31 <= p < 2**31 else None
        out.append((i, key, part, e.get("value")))
    return out, (None if out else "empty")


import pytest  # noqa: E402


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_unpack_matches_brute_force(spark, data_root, folder):
    from tallyflow.sources.tables import read_table
    posts = read_table(spark, f"{data_root}/{folder}", "bridge_posts")
    bodies = {r.post_id: r.body for r in posts.select("post_id", "body").collect()}
    got = {}
    for r in bridge.unpack(posts).collect():
        got.setdefault(r.post_id, []).append(
            (r.record_index, r.key, r.partition, None if r.value is None else json.loads(r.value)))
    reasons = {r.post_id: r.reason for r in bridge.rejects(posts).collect()}
    for pid, body in bodies.items():
        want, reason = _brute_unpack(body)
        assert sorted(got.get(pid, []), key=lambda x: x[0]) == want, pid
        assert reasons.get(pid) == reason, pid


def test_text_after_the_envelope_is_malformed(spark):
    # Made-up bodies: only the first and last are one JSON object.
    bodies = ['{"records":[{"value":1}]}', '{"records":[{"value":1}]} x', '{"records":[{"value":1}]}]',
              '{"records":[{"value":1}]},{}', '[{"records":[]}]', ' {"records":[{"value":1}]}\n']
    posts = spark.createDataFrame([(i, None, "t", None, b) for i, b in enumerate(bodies)], BRIDGE_POSTS)
    assert {r.post_id: r.reason for r in bridge.rejects(posts).collect()} == dict.fromkeys(
        range(1, 5), "malformed")
    assert sorted(r.post_id for r in bridge.unpack(posts).collect()) == [0, 5]
