"""Whole-table checks of topic queries against plain-Python versions."""

import collections
import datetime as dt

import pytest

from tallyflow.plans import queries
from tallyflow.sources.tables import read_table

from .test_decode import brute_force

TOPIC = "user-counter-events"


@pytest.fixture(scope="module")
def topic_rows(spark, odd_dir):
    return read_table(spark, odd_dir, "topic_records").collect()


def _accepted(rows):
    out = []
    for r in rows:
        if r.topic != TOPIC:
            continue
        raw = None if r.value is None else bytes(r.value).decode("utf-8", "replace")
        user, counter, reason = brute_force(raw)
        if reason is None:
            out.append((r, raw, user, counter))
    return out


def _hour(ts):
    return ts.replace(minute=0, second=0, microsecond=0, tzinfo=None)


def test_invalid_utf8(spark, odd_dir, topic_rows):
    want = {}
    for r in topic_rows:
        if r.value is None:
            continue
        b = bytes(r.value)
        try:
            b.decode("utf-8")
        except UnicodeDecodeError:
            want[(r.topic, r.partition, r.offset)] = (len(b), b.decode("utf-8", "replace"))
    got = {(r.topic, r.partition, r.offset): (r.byte_length, r.raw)
           for r in queries.invalid_utf8_report(spark, odd_dir).collect()}
    assert got == want


def test_near_duplicates(spark, odd_dir, topic_rows):
    groups = collections.defaultdict(collections.Counter)
    for _, _, user, _ in _accepted(topic_rows):
        groups[user.strip().lower()][user] += 1
    want = {k: (sorted(v), sum(v.values())) for k, v in groups.items() if len(v) >= 2}
    got = {r.normalized: (list(r.variants), r.messages)
           for r in queries.near_duplicate_users(spark, odd_dir).collect()}
    assert got == want


def test_coercion_forms(spark, odd_dir, topic_rows):
    import json
    import re
    want = collections.Counter()
    for _, raw, _, _ in _accepted(topic_rows):
        doc = dict(json.JSONDecoder(object_pairs_hook=list).raw_decode(raw.lstrip(" \t\r\n"))[0])
        c, u = doc.get("counter"), doc.get("user")
        if isinstance(c, bool) or c is None:
            cf = "default"
        elif isinstance(c, int):
            cf = "integer"
        elif isinstance(c, float):
            cf = "number"
        else:
            t = re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", c)
            cf = "default" if t in ("", "null") else "string"
        want[(cf, "string" if isinstance(u, str) else "scalar")] += 1
    got = {(r.counter_form, r.user_form): r.messages
           for r in queries.decode_coercion_report(spark, odd_dir).collect()}
    assert got == dict(want)


def test_top_users_and_running_totals(spark, odd_dir, topic_rows):
    acc = _accepted(topic_rows)
    hourly = collections.Counter()
    windows = collections.Counter()
    for r, _, user, counter in acc:
        hourly[(_hour(r.timestamp), user)] += counter
        ts = r.timestamp.astimezone(dt.timezone.utc).replace(tzinfo=None)
        start = ts - dt.timedelta(seconds=ts.second % 5, microseconds=ts.microsecond)
        windows[(start, user)] += counter
    by_hour = collections.defaultdict(list)
    for (h, u), t in hourly.items():
        by_hour[h].append((-t, u.encode("utf-32-be"), u, t))
    want = {}
    for h, items in by_hour.items():
        for rank, (_, _, u, t) in enumerate(sorted(items)[:10], 1):
            want[(h, rank)] = (u, t)
    got = {(r.hour, r.rank): (r.user, r.total)
           for r in queries.top_users_per_hour(spark, odd_dir).collect()}
    assert got == want

    running = {}
    per_user = collections.defaultdict(list)
    for (start, u), t in windows.items():
        per_user[u].append((start, t))
    for u, items in per_user.items():
        acc_sum = 0
        for start, t in sorted(items):
            acc_sum += t
            running[(start, u)] = (t, acc_sum)
    got_running = {(r.window_start, r.user): (r.total, r.running_total)
                   for r in queries.user_running_total(spark, odd_dir).collect()}
    assert got_running == running


def _window_start(ts):
    ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts - dt.timedelta(seconds=ts.second % 5, microseconds=ts.microsecond)


def _wrap(total):
    return (total + 2**31) % 2**32 - 2**31


def test_deduplicated_and_wrapped_sums(spark, odd_dir, topic_rows):
    by_part = collections.defaultdict(list)
    for r in topic_rows:
        by_part[(r.topic, r.partition)].append(r)
    retries = set()
    for rows in by_part.values():
        rows.sort(key=lambda r: r.offset)
        for prev, cur in zip(rows, rows[1:]):
            if cur.value is not None and cur.value == prev.value and cur.key == prev.key:
                retries.add((cur.topic, cur.partition, cur.offset))
    dedup = collections.defaultdict(lambda: [0, 0])
    full = collections.Counter()
    for r, _, user, counter in _accepted(topic_rows):
        full[(_window_start(r.timestamp), user)] += counter
        if (r.topic, r.partition, r.offset) not in retries:
            entry = dedup[(_window_start(r.timestamp), user)]
            entry[0] += counter
            entry[1] += 1
    got = {(x.window_start, x.user): [x.total, x.messages]
           for x in queries.deduplicated_window_sum(spark, odd_dir).collect()}
    assert got == dict(dedup)
    wrapped = {(x.window_start, x.user): x.total for x in queries.int32_wrap_sum(spark, odd_dir).collect()}
    assert wrapped == {k: _wrap(v) for k, v in full.items()}
    over = {(x.window_start, x.user): (x.total, x.wrapped)
            for x in queries.counter_overflow_report(spark, odd_dir).collect()}
    assert over == {k: (v, _wrap(v)) for k, v in full.items() if not -2**31 <= v < 2**31}


def test_outcome_counts_sums_and_renderings(spark, odd_dir, topic_rows):
    import json
    by_hour = collections.Counter()
    by_part = collections.defaultdict(lambda: [0, 0])
    for r in topic_rows:
        raw = None if r.value is None else bytes(r.value).decode("utf-8", "replace")
        reason = brute_force(raw)[2]
        if r.topic == TOPIC:
            by_hour[(_hour(r.timestamp), reason or "accepted")] += 1
        by_part[(r.topic, r.partition)][0] += 1
        by_part[(r.topic, r.partition)][1] += reason is not None
    got = {(x.hour, x.outcome): x.messages for x in queries.reject_reason_counts(spark, odd_dir).collect()}
    assert got == dict(by_hour)
    got = {(x.topic, x.partition): [x.messages, x.rejected]
           for x in queries.reject_rate_by_partition(spark, odd_dir).collect()}
    assert got == {k: v for k, v in by_part.items()}

    keyed = collections.Counter()
    windows = collections.Counter()
    displays = {}
    for r, _, user, counter in _accepted(topic_rows):
        keyed[user] += counter
        windows[(_window_start(r.timestamp), user)] += counter
        displays[(r.topic, r.partition, r.offset)] = f"User: {user} / counter: {counter}"
    assert {x.user: x.total for x in queries.keyed_sum(spark, odd_dir).collect()} == dict(keyed)
    lines = queries.json_line_sink(spark, odd_dir).collect()
    assert {(x.window_start, x.user): json.loads(x.line) for x in lines} == \
        {k: {"user": k[1], "total": v} for k, v in windows.items()}
    assert all(x.log_line == "Sending aggregated Request: " + x.line for x in lines)
    shown = {(x.topic, x.partition, x.offset): x.display
             for x in queries.event_display(spark, odd_dir).collect() if x.topic == TOPIC}
    assert shown == displays
