"""End-to-end examples: producer posts to a JSON line, router lines to the dashboard."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tallyflow.functions.decode import decode
from tallyflow.operators import metrics, routing, windows
from tallyflow.sources import bridge

T = dt.datetime(2024, 3, 4, 9, 0, 1, tzinfo=dt.timezone.utc)


def test_posts_in_one_window_make_one_total(spark):
    # Made-up posts of two records each.
    body = '{"records":[{"value":{"user":"ines","counter":"7"}},{"value":{"user":"ines","counter":-1}}]}'
    posts = spark.createDataFrame(
        [(i, T + dt.timedelta(milliseconds=900 * i), "user-counter-events", "application/json", body)
         for i in range(3)],
        "post_id bigint, received_ts timestamp, topic string, content_type string, body string")
    events = decode(bridge.as_messages(bridge.unpack(posts)), "raw").where("reject_reason is null")
    lines = windows.json_lines(windows.window_sum(events, 5)).collect()
    assert len(lines) == 1
    assert json.loads(lines[0].line) == {"user": "ines", "total": 18}
    assert lines[0].line == '{"user":"ines","total":18}'


def test_router_counters_drive_the_indicator(spark):
    rows = [("run-1", i, T + dt.timedelta(seconds=i), v)
            for i, v in enumerate(["order-17", "INVALID", "order-18", "INVALID", "order-19"])]
    lines = spark.createDataFrame(rows, "run_id string, seq int, emitted_ts timestamp, value string")
    counts = routing.outcome_counters(lines).collect()
    assert [(r.success_counter, r.error_counter) for r in counts] == [(3, 2)]
    samples = routing.as_metric_samples(routing.counter_samples(lines))
    start = T.replace(second=0)
    r = metrics.refresh(samples, start=start, end=start + dt.timedelta(minutes=2))
    ind = r.indicator.collect()
    assert [(x.value, x.colour) for x in ind] == [(2.0, "red")]
    last = r.steps.orderBy(F.desc("step_ts")).first()
    assert (last.error_total, last.success_total) == (2.0, 3.0)
