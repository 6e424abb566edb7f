"""Range queries over counter samples: staleness, lookback, sums and the indicator."""

import datetime as dt

from tallyflow.operators import metrics

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
E = metrics.ERROR_COUNTER


def _samples(spark):
    # Made-up scrapes: job a goes stale at 15 s; job b reports at 7 and 12 s.
    rows = [(0, "a", 0.0), (5, "a", 1.0), (10, "a", 1.0), (15, "a", None),
            (7, "b", 2.0), (12, "b", 3.0), (12, "b", 3.0)]
    data = [(T0 + dt.timedelta(seconds=s), E, j, "router", 0, 0, "i1", "prom-a", v)
            for s, j, v in rows]
    return spark.createDataFrame(data, metrics_schema())


def metrics_schema():
    from tallyflow.sources.tables import METRIC_SAMPLES
    return METRIC_SAMPLES


def _series(spark):
    return metrics.series_values(_samples(spark), start=T0, end=T0 + dt.timedelta(seconds=30),
                                 step_seconds=5, lookback_seconds=10)


def _sec(ts):
    return int((ts - T0.replace(tzinfo=None)).total_seconds())


def test_values_per_step(spark):
    got = sorted((_sec(r.step_ts), r.job_id, r.value) for r in _series(spark).collect())
    assert got == [(0, "a", 0.0), (5, "a", 1.0), (10, "a", 1.0), (10, "b", 2.0),
                   (15, "b", 3.0), (20, "b", 3.0)]


def test_totals_filter_and_indicator(spark):
    s = _series(spark)
    totals = {_sec(r.step_ts): r.error_total for r in metrics.counter_totals(s).collect()}
    assert totals == {0: 0.0, 5: 1.0, 10: 3.0, 15: 3.0, 20: 3.0}
    kept = sorted((_sec(r.step_ts), r.job_id) for r in metrics.error_filter(s).collect())
    assert kept == [(5, "a"), (10, "a"), (10, "b"), (15, "b"), (20, "b")]
    ind = metrics.error_indicator(metrics.error_filter(s)).collect()
    assert [(r.value, r.colour) for r in ind] == [(3.0, "red")]


def test_indicator_without_errors_is_green(spark):
    empty = _series(spark).where("value > 100")
    ind = metrics.error_indicator(metrics.error_filter(empty)).collect()
    assert [(r.value, r.colour) for r in ind] == [(None, "green")]


def test_alert_episodes(spark):
    s = _series(spark)
    eps = metrics.alert_episodes(metrics.counter_totals(s), start=T0, step_seconds=5).collect()
    assert [(_sec(r.episode_start), _sec(r.episode_end), r.steps, r.peak) for r in eps] == \
        [(5, 20, 4, 3.0)]


def test_replica_merge_and_gaps(spark):
    base = [(0, "prom-a"), (5, "prom-a"), (30, "prom-a"), (1, "prom-b"), (12, "prom-b"),
            (17, "prom-b")]
    data = [(T0 + dt.timedelta(seconds=s), E, "j", "t", 0, 0, "i", rep, 1.0) for s, rep in base]
    df = spark.createDataFrame(data, metrics_schema())
    merged = sorted((_sec(r.sample_ts), r.replica) for r in metrics.merge_replicas(df).collect())
    assert merged == [(0, "prom-a"), (5, "prom-a"), (12, "prom-b"), (17, "prom-b"), (30, "prom-a")]
    gaps = sorted((r.replica, _sec(r.gap_start), _sec(r.gap_end))
                  for r in metrics.scrape_gaps(df).collect())
    assert gaps == [("prom-a", 5, 30), ("prom-b", 1, 12)]


def test_stale_series(spark):
    r = metrics.stale_series(_samples(spark)).collect()
    got = {x.job_id: (_sec(x.first_ts), _sec(x.last_value_ts), x.last_value,
                      None if x.stale_ts is None else _sec(x.stale_ts)) for x in r}
    assert got == {"a": (0, 10, 1.0, 15), "b": (7, 12, 3.0, None)}


def test_refresh_bundle_and_live_range(spark):
    r = metrics.refresh(_samples(spark), start=T0, end=T0 + dt.timedelta(seconds=30),
                        step_seconds=5, lookback_seconds=10)
    assert r.series.count() == 6 and r.failing.count() == 5
    assert [(x.value, x.colour) for x in r.indicator.collect()] == [(3.0, "red")]
    start, end = metrics.live_range(T0 + dt.timedelta(seconds=13, milliseconds=500))
    assert end == T0 + dt.timedelta(seconds=10) and start == end - dt.timedelta(minutes=5)


def test_replica_merge_tolerance_is_inclusive(spark):
    data = [(T0 + dt.timedelta(seconds=s), E, "j", "t", 0, 0, "i", rep, 1.0)
            for s, rep in [(5, "prom-a"), (10, "prom-b"), (10.000001, "prom-b")]]
    df = spark.createDataFrame(data, metrics_schema())
    kept = sorted((round((r.sample_ts - T0.replace(tzinfo=None)).total_seconds(), 6), r.replica)
                  for r in metrics.merge_replicas(df).collect())
    assert kept == [(5.0, "prom-a"), (10.000001, "prom-b")]
