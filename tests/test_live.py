"""Live windows by trigger, the offsets that triggers skipped, and their backfill."""

import datetime as dt
import random
from collections import Counter

import pytest

from tallyflow.operators import live, windows
from tallyflow.operators.events import accepted_events
from tallyflow.plans import queries
from tallyflow.sources.tables import TOPIC_RECORDS, TRIGGER_LOG, read_table
from tallyflow.streaming import live as slive

T = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
TOPIC = "user-counter-events"


def _reader(log, topic, partition, offset):
    """The earliest trigger whose range has the offset, of all ranges."""
    return min((t for t, tp, p, a, b in log if (tp, p) == (topic, partition) and a <= offset < b), default=None)


@pytest.mark.parametrize("stretch", [7, 50_000])
def test_readers_equal_brute_force(spark, stretch):
    rng = random.Random(stretch)
    log = []
    for _ in range(60):  # overlapping, nested, repeated and empty ranges
        first = rng.randrange(120)
        log.append((T + dt.timedelta(seconds=5 * rng.randrange(50)), rng.choice(["x", "y"]), rng.randrange(2),
                    first, first + rng.choice([0, 1, 3, 3, 40])))
    log += log[:9]
    messages = [(t, p, o) for t in ("x", "y", "z") for p in range(3) for o in range(0, 170, 1 + p)]
    frame = spark.createDataFrame(messages, "topic string, partition int, offset bigint").repartition(3)
    triggers = spark.createDataFrame(log, TRIGGER_LOG)
    got = {(r.topic, r.partition, r.offset): r.trigger_ts for r in live.read_by(frame, triggers, stretch).collect()}
    assert {k: v and v.astimezone(dt.timezone.utc) for k, v in got.items()} == {m: _reader(log, *m) for m in messages}
    last = {}
    for _, topic, partition, a, b in log:
        if a < b:
            last[topic, partition] = max(a, last.get((topic, partition), -1))
    skipped = live.within(frame, live.offset_gaps(triggers)).collect()
    assert sorted(map(tuple, skipped)) == sorted(m for m in messages if not got[m] and m[2] < last.get(m[:2], -1))


def test_every_message_counts_once(spark, odd_dir):
    events = accepted_events(read_table(spark, odd_dir, "topic_records"))
    triggers = read_table(spark, odd_dir, "trigger_log")
    log = [tuple(r) for r in triggers.select("trigger_ts", "topic", "partition", "from_offset", "until_offset")
           .distinct().collect()]
    by_place = {}
    for row in log:
        by_place.setdefault(row[1:3], []).append(row)
    want = Counter()
    for e in events.collect():
        trigger = _reader(by_place.get((e.topic, e.partition), ()), e.topic, e.partition, e.offset)
        if trigger:
            want[trigger, e.user] += e.counter
    got = {(r.trigger_ts, r.user): r.total for r in queries.live_window_sum(spark, odd_dir).collect()}
    assert got == dict(want)
    unread = live.read_by(events, triggers).where("trigger_ts IS NULL")
    skipped = live.within(events, live.offset_gaps(triggers))
    assert 0 < skipped.count() <= unread.count() and skipped.join(unread, ["partition", "offset"], "left_anti").isEmpty()


def _messages(first, count):
    """Made-up messages; every fifth can't be decoded."""
    return [(TOPIC, i % 2, i, None, b"oops" if i % 5 == 0 else b'{"user":"u%d","counter":%d}' % (i % 3, i),
             T + dt.timedelta(seconds=i), 0) for i in range(first, first + count)]


def test_redeployed_job_is_backfilled_once(spark, scratch, monkeypatch):
    root, table = f"{scratch}/live", f"{scratch}/topic"
    batches = [_messages(0, 20), _messages(20, 30), _messages(50, 20)]
    for number in (0, 2):  # the job is down while the second batch arrives, and starts with a new checkpoint
        folder = f"{scratch}/seen-{number}"
        spark.createDataFrame(batches[number], TOPIC_RECORDS).coalesce(1).write.parquet(folder)
        stream = spark.readStream.schema(TOPIC_RECORDS).parquet(folder)
        slive.start_live_totals(stream, root, f"{scratch}/checkpoint-{number}",
                                trigger={"availableNow": True}).awaitTermination()
    spark.createDataFrame(sum(batches, []), TOPIC_RECORDS).write.parquet(table)
    records = spark.read.schema(TOPIC_RECORDS).parquet(table)

    def delivered():
        return windows.keyed_sum(slive.read_live_totals(spark, root).withColumnRenamed("total", "counter"))

    def wanted(*numbers):
        rows = spark.createDataFrame(sum((batches[n] for n in numbers), []), TOPIC_RECORDS)
        return sorted(map(tuple, windows.keyed_sum(accepted_events(rows)).collect()))

    assert sorted(map(tuple, delivered().collect())) == wanted(0, 2)
    write, calls = slive.write_batch, []

    def fail_before_the_log(rows, path, *args, **how):
        calls.append(path)
        if path.endswith("trigger_log"):
            raise OSError("made-up failure")
        write(rows, path, *args, **how)

    monkeypatch.setattr(slive, "write_batch", fail_before_the_log)
    with pytest.raises(OSError):
        slive.backfill_skipped(records, root)
    monkeypatch.setattr(slive, "write_batch", write)
    assert sorted(map(tuple, delivered().collect())) == wanted(0, 2)  # nothing of the failed run counts
    for _ in range(2):
        slive.backfill_skipped(records, root)
        assert sorted(map(tuple, delivered().collect())) == wanted(0, 1, 2)
