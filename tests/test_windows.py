"""Window sums: bounds, overflow and wrap-around, laws and plan shape."""

import datetime as dt

from pyspark.sql import functions as F

from tallyflow.operators import windows
from tallyflow.plans import queries

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _events(spark, rows):
    data = [(T0 + dt.timedelta(seconds=s), u, c) for s, u, c in rows]
    return spark.createDataFrame(data, "arrival_ts timestamp, user string, counter int")


def test_window_bounds_and_overflow(spark):
    ev = _events(spark, [(0, "a", 2), (4.999, "a", 3), (5, "a", 7), (1, "b", 4), (2, "b", -4),
                         (15, "c", 2147483647), (16, "c", 1)])
    t0 = T0.replace(tzinfo=None)
    got = {(int((r.window_start - t0).total_seconds()), r.user): (r.total, r.messages)
           for r in windows.window_sum(ev, 5).collect()}
    assert got == {(0, "a"): (5, 2), (5, "a"): (7, 1), (0, "b"): (0, 2),
                   (15, "c"): (2147483648, 2)}
    wrapped = {r.user: r.total for r in windows.wrapped_window_sum(ev, 5).collect()
               if r.user == "c"}
    assert wrapped == {"c": -2147483648}
    over = windows.overflowing_windows(ev, 5).collect()
    assert [(r.user, r.total, r.wrapped) for r in over] == [("c", 2147483648, -2147483648)]


def test_window_end_and_negative_epoch(spark):
    ev = spark.createDataFrame([(dt.datetime(1969, 12, 31, 23, 59, 58, tzinfo=dt.timezone.utc), "x", 1)],
                               "arrival_ts timestamp, user string, counter int")
    r = windows.window_sum(ev, 5).collect()[0]
    assert r.window_start == dt.datetime(1969, 12, 31, 23, 59, 55)
    assert r.window_end == dt.datetime(1970, 1, 1, 0, 0, 0)


def test_totals_add_up_for_any_length(spark, odd_dir):
    ev = queries._accepted(spark, odd_dir).cache()
    total = ev.agg(F.sum(F.col("counter").cast("bigint"))).first()[0]
    for length in (5, 3600, 86400):
        assert windows.window_sum(ev, length).agg(F.sum("total")).first()[0] == total
    assert windows.keyed_sum(ev).agg(F.sum("total")).first()[0] == total
    daily = {(r.day, r.user): r.total for r in windows.daily_totals(ev).collect()}
    by_day = {(r.window_start.date(), r.user): r.total
              for r in windows.window_sum(ev, 86400).collect()}
    assert daily == by_day
    ev.unpersist()


def test_running_total_ends_at_keyed_sum(spark, odd_dir):
    running = queries.user_running_total(spark, odd_dir)
    last = {r.user: r.running_total for r in
            running.groupBy("user").agg(F.max_by("running_total", "window_start")
                                        .alias("running_total")).collect()}
    keyed = {r.user: r.total for r in queries.keyed_sum(spark, odd_dir).collect()}
    assert last == keyed


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    ev = queries._accepted(spark, odd_dir)
    a = sorted(map(tuple, windows.window_sum(ev, 5).collect()))
    b = sorted(map(tuple, windows.window_sum(ev.repartition(7, "user"), 5).collect()))
    assert a == b


def test_top_users_ranks(spark, odd_dir):
    top = queries.top_users_per_hour(spark, odd_dir).collect()
    by_hour = {}
    for r in top:
        by_hour.setdefault(r.hour, []).append(r)
    for rows in by_hour.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert len(rows) <= 10
        keys = [(-r.total, r.user.encode("utf-16-be")) for r in rows]
        assert keys == sorted(keys)


def test_json_lines(spark):
    ev = _events(spark, [(0, 'Zoë "q"\\', 3)])
    r = windows.json_lines(windows.window_sum(ev, 5)).collect()[0]
    assert r.line == '{"user":"Zoë \\"q\\"\\\\","total":3}'
    assert r.log_line == "Sending aggregated Request: " + r.line


def test_one_exchange_in_aggregate_plan(spark, odd_dir):
    plan = queries.tumbling_window_sum(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan
    assert plan.count("hashpartitioning") == 1
