"""Job status: latest snapshots, run concurrency and schedule gaps."""

import datetime as dt

from tallyflow.operators import runs
from tallyflow.plans import queries
from tallyflow.sources.tables import read_table

UTC = dt.timezone.utc


def _intervals(spark, data_dir):
    return [(r.start_ts, r.end_ts) for r in
            runs.run_intervals(read_table(spark, data_dir, "job_status")).collect()]


def test_peak_per_hour_matches_brute_force(spark, odd_dir):
    iv = [(s, e) for s, e in _intervals(spark, odd_dir) if s < e]
    # Brute force: the count only changes at starts and ends, so check every
    # change instant and every hour start.
    instants = {t for pair in iv for t in pair}
    hours = {t.replace(minute=0, second=0, microsecond=0) for t in instants}
    lo, hi = min(hours), max(hours)
    h = lo
    while h <= hi:
        instants.add(h)
        h += dt.timedelta(hours=1)
    peak = {}
    for t in instants:
        n = sum(1 for s, e in iv if s <= t < e)
        hour = t.replace(minute=0, second=0, microsecond=0)
        peak[hour] = max(peak.get(hour, 0), n)
    want = {h: n for h, n in peak.items() if n > 0}
    got = {r.hour: r.peak_running for r in queries.concurrent_runs_peak(spark, odd_dir).collect()}
    assert got == want


def test_latest_run_status_is_one_row(spark, odd_dir):
    rows = queries.latest_run_status(spark, odd_dir).collect()
    assert len(rows) == 1
    status = read_table(spark, odd_dir, "job_status")
    newest = max((r.created_ts, r.resource_name) for r in status.collect())
    assert rows[0].resource_name == newest[1]


def test_state_history_collapses_repeats(spark):
    t = dt.datetime(2024, 3, 4, tzinfo=UTC)
    snaps = [("r", t + dt.timedelta(minutes=m), s) for m, s in
             [(0, "RUNNING"), (1, "RUNNING"), (2, "RESTARTING"), (3, "RUNNING"), (3, "RUNNING")]]
    df = spark.createDataFrame([(n, o, t, None, None, s, None, None, None) for n, o, s in snaps],
                               "resource_name string, observed_ts timestamp, created_ts timestamp, "
                               "job_id string, job_name string, state string, start_time string, "
                               "update_time string, error string")
    got = [(r.seq, r.state, r.since.minute) for r in
           runs.state_history(df).orderBy("seq").collect()]
    assert got == [(1, "RUNNING", 0), (2, "RESTARTING", 2), (3, "RUNNING", 3)]


def test_a_run_that_starts_after_the_open_end_changes_no_count(spark):
    # Made-up snapshots: one run lasts to the end, the other starts a minute after it.
    from tallyflow.operators.runs import WEEK_END, WEEK_START, running_per_step
    from tallyflow.sources.tables import JOB_STATUS

    def snapshot(name, start):
        ms = str(int(start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000))
        return (name, start, start, name, name, "RUNNING", ms, ms, None)

    status = spark.createDataFrame([snapshot("a", WEEK_START.replace(tzinfo=None)),
                                    snapshot("b", WEEK_END.replace(tzinfo=None) + dt.timedelta(minutes=1))],
                                   JOB_STATUS)
    counts = running_per_step(spark, status, open_end=WEEK_END + dt.timedelta(seconds=30)).collect()
    assert {r.running for r in counts} == {1} and len(counts) == 7 * 24 * 60 + 1
