"""Dashboard refreshes and error shares against hand-computed and brute-force values."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tallyflow.operators import events, forecast, metrics, windows
from tallyflow.sources.tables import METRIC_SAMPLES, TOPIC_RECORDS, read_table
from tallyflow.streaming import aggregate, replay
from tallyflow.streaming.dashboard import start_dashboard

T = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def _sample(seconds, metric, job, value, attempt=0):
    return (T + dt.timedelta(seconds=seconds), metric, job, "router", 0, attempt, "tm", "prom-a", value)


def _made_up_samples(hours):
    rng = random.Random(6)
    rows = [_sample(rng.uniform(0, hours * 3600), m, rng.choice("abc"), rng.choice([0.0, 0.0, 1.0, 2.0, 0.5, None]))
            for m in (metrics.ERROR_COUNTER, metrics.SUCCESS_COUNTER, metrics.RUNNING_JOBS) for _ in range(90)]
    return rows


def test_refreshes_equal_a_range_query_each(spark):
    samples = spark.createDataFrame(_made_up_samples(26), METRIC_SAMPLES)
    end = T + dt.timedelta(hours=26)
    how = {"start": T, "end": end, "step_seconds": 60}
    series = metrics.series_values(samples, **how).collect()
    got = {r.refresh_ts.astimezone(dt.timezone.utc): r
           for r in metrics.live_refreshes(samples, range_seconds=300, **how).collect()}
    assert len(got) == 26 * 60 + 1
    for moment, r in got.items():
        failing = [s for s in series if s.metric == metrics.ERROR_COUNTER and s.value > 0
                   and moment - dt.timedelta(seconds=300) <= s.step_ts.astimezone(dt.timezone.utc) <= moment]
        last = max(failing, key=lambda s: (s.step_ts, s.job_id), default=None)
        assert r.failing_series == len({s.job_id for s in failing})
        assert r.indicator == (last and last.value)
        assert r.colour == ("red" if last and last.value >= 1 else "green")
        for metric, shown in ((metrics.ERROR_COUNTER, r.error_total), (metrics.RUNNING_JOBS, r.running_jobs)):
            values = [s.value for s in series if s.metric == metric
                      and s.step_ts.astimezone(dt.timezone.utc) == moment]
            assert shown == (sum(values) if values else None)


def test_dashboard_reads_the_routers_metrics(spark, scratch):
    rows = [_sample(s, metrics.ERROR_COUNTER, "a", 2.0) for s in range(0, 900, 5)]
    (spark.createDataFrame(rows, METRIC_SAMPLES).withColumn("day", F.lit(T.date()))
     .write.partitionBy("day").parquet(f"{scratch}/metrics"))
    start_dashboard(spark, f"{scratch}/metrics", f"{scratch}/out", f"{scratch}/checkpoint",
                    clock=lambda: T + dt.timedelta(seconds=602), trigger={"once": True}).awaitTermination()
    steps = spark.read.parquet(f"{scratch}/out/steps").collect()
    assert len(steps) == 61 and {(r.error_total, r.errors_above_zero) for r in steps} == {(2.0, 1)}
    assert max(r.step_ts for r in steps).astimezone(dt.timezone.utc) == T + dt.timedelta(seconds=600)


def test_error_shares_by_hand(spark):
    bad = {(0, 5): 2, (7, 5): 4, (14, 5): 6, (1, 5): 10, (3, 9): 1}  # (day, hour): errors of 20 lines
    lines = [("r", i, T + dt.timedelta(days=day, hours=hour), "INVALID" if i < errors else "crate")
             for (day, hour), errors in bad.items() for i in range(20)]
    samples = [_sample(3600 * 30, metrics.ERROR_COUNTER, "a", 9.0), _sample(3600 * 31, metrics.ERROR_COUNTER, "a", 1.0, 1),
               _sample(3600 * 31 + 9, metrics.SUCCESS_COUNTER, "a", 3.0, 1), _sample(3600 * 55, metrics.SUCCESS_COUNTER, None, 8.0)]
    got = {(r.source, r.hour.astimezone(dt.timezone.utc) - T): r for r in forecast.error_share_anomalies(
        spark.createDataFrame(lines, "run_id string, seq int, emitted_ts timestamp, value string"),
        spark.createDataFrame(samples, METRIC_SAMPLES)).collect()}
    hour = lambda day, h: dt.timedelta(days=day, hours=h)
    first = got["lines", hour(0, 5)]
    assert (first.expected_share, first.anomaly) == (0.25, False)  # ten errors in the other two Mondays' 40 lines
    assert first.z_score == pytest.approx((0.1 - 0.25) / (0.25 * 0.75 / 20) ** 0.5)
    other = got["lines", hour(1, 5)]  # the only Tuesday: all other days at five
    assert other.expected_share == 0.2 and other.z_score == pytest.approx(0.3 / (0.16 / 20) ** 0.5) and other.anomaly
    alone = got["lines", hour(3, 9)]
    assert (alone.expected_share, alone.z_score, alone.anomaly) == (None, None, False)
    run, unnamed = got["counters", hour(1, 7)], got["counters", hour(2, 7)]
    assert (run.lines, run.errors, run.expected_share, run.z_score, run.anomaly) == (4, 1, 0, None, True)
    assert (unnamed.lines, unnamed.errors, unnamed.expected_share) == (8, 0, 0.25) and len(got) == 7


def test_replayed_dead_letters_count_once(spark, scratch):
    values = [b'{"user":"a","counter":1}', b'{"user":"a","counter":2,"v":{"user":"x"}}', b'{"counter":3,"v":1}',
              b'{"User":"b","user":"b","counter":"4"}', b"oops"]  # made-up messages
    rows = [("user-counter-events", 0, i, None, v, T, 0) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows, TOPIC_RECORDS)
    places = [f"{scratch}/{n}" for n in ("totals", "dead", "ledger")]
    aggregate.write_batch(windows.window_sum(events.accepted_events(records)).drop("window_end"), places[0], 0)

    def totals():
        return {r.user: (r.total, r.messages) for r in aggregate.read_merged_totals(spark, places[0]).collect()}

    for _ in range(2):
        replay.replay_dead_letters(records, *places)
        assert totals() == {"a": (3, 2), "b": (4, 1)}
    assert [(r.offset, r.reject_reason) for r in spark.read.parquet(places[1]).collect()] == [(2, "null_key")]
    newer = spark.createDataFrame([*rows, ("user-counter-events", 0, 9, None, values[1], T, 0)], TOPIC_RECORDS)
    replay.replay_dead_letters(newer, *places)
    assert totals() == {"a": (5, 3), "b": (4, 1)}
