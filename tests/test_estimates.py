"""Estimating queries stay within their stated error bounds of the exact answers."""

import math

from pyspark.sql import functions as F

from tallyflow.plans import queries


def test_distinct_users_within_five_percent(spark, sf001):
    ev = queries._accepted(spark, sf001)
    exact = {r.hour: r.n for r in ev.groupBy(F.date_trunc("hour", "arrival_ts").alias("hour"))
             .agg(F.countDistinct("user").alias("n")).collect()}
    est = {r.hour: r.distinct_users for r in queries.approx_distinct_users(spark, sf001).collect()}
    assert set(est) == set(exact)
    for h, n in exact.items():
        assert abs(est[h] - n) <= 0.05 * n


def test_quantiles_within_rank_tolerance(spark, sf001):
    ev = queries._accepted(spark, sf001)
    by_hour = {}
    for r in ev.select(F.date_trunc("hour", "arrival_ts").alias("hour"), "counter").collect():
        by_hour.setdefault(r.hour, []).append(r.counter)
    for r in queries.approx_counter_quantiles(spark, sf001).collect():
        values = sorted(by_hour[r.hour])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            tol = max(1, 0.01 * n)
            assert lo - tol <= target <= hi + tol


def test_heavy_hitters_and_hot_keys(spark, sf001):
    ev = queries._accepted(spark, sf001)
    n = ev.count()
    counts = {r.user: r.c for r in ev.groupBy("user").agg(F.count("*").alias("c")).collect()}
    heavy = {r.user: r.messages_estimate for r in queries.heavy_hitter_users(spark, sf001).collect()}
    for user, c in counts.items():
        if c >= 0.01 * n:
            assert user in heavy
        if c < 0.009 * n:
            assert user not in heavy
    for user, est in heavy.items():
        assert abs(est - counts[user]) <= 0.001 * n
    hot = {r.user: (r.messages, r.share) for r in queries.hot_key_report(spark, sf001).collect()}
    assert hot == {u: (c, c / n) for u, c in counts.items() if c / n >= 0.01}


def test_near_duplicate_users(spark):
    # Made-up user names differing only in case or surrounding white space.
    rows = [("Anna", 1), ("anna ", 1), ("\tANNA", 1), ("Bob", 1), ("bob", 1), ("bob", 1),
            ("Zoë", 1), ("Zoë", 1), ("İx", 1), ("i̇x", 1)]
    ev = spark.createDataFrame(rows, "user string, counter int")
    from tallyflow.operators.windows import near_duplicate_users
    got = {r.normalized: (list(r.variants), r.messages) for r in near_duplicate_users(ev).collect()}
    assert got["anna"] == (sorted(["Anna", "anna ", "\tANNA"]), 3)
    assert got["bob"] == (["Bob", "bob"], 3)
    assert "zoë" not in got
    assert got["i̇x"] == (sorted(["İx", "i̇x"]), 2)


def test_coercion_forms_add_up(spark, sf001):
    forms = queries.decode_coercion_report(spark, sf001)
    assert forms.agg(F.sum("messages")).first()[0] == queries._accepted(spark, sf001).count()
    assert {r.counter_form for r in forms.collect()} <= {"integer", "number", "string", "default"}
