"""Cross-checks between router input, published counters and written files."""

import datetime as dt

from tallyflow.operators.reconcile import counter_reconciliation, output_landing_check
from tallyflow.sources.tables import BUCKET_OBJECTS, METRIC_SAMPLES, ROUTE_LINES

T = dt.datetime(2024, 3, 5, 13, 10, tzinfo=dt.timezone.utc)
E = "task_operator_linerouter_error_counter"
S = "task_operator_linerouter_success_counter"


def _lines(spark):
    # Made-up input of two runs; r2's value holds a line break.
    rows = [("r1", 0, "a"), ("r1", 1, "INVALID"), ("r2", 0, "b\nc"), ("r2", 1, None)]
    return spark.createDataFrame([(r, s, T, v) for r, s, v in rows], ROUTE_LINES)


def test_counter_reconciliation(spark):
    samples = [(T, S, "r1", "t", 0, 0, "i", "prom-a", 1.0), (T, E, "r1", "t", 0, 0, "i", "prom-a", 1.0),
               (T, S, "r2", "t", 0, 0, "i", "prom-a", 0.0), (T, E, "r2", "t", 0, 0, "i", "prom-a", 1.0),
               (T, S, "r3", "t", 0, 0, "i", "prom-a", 4.0)]
    df = counter_reconciliation(_lines(spark), spark.createDataFrame(samples, METRIC_SAMPLES))
    got = {r.run_id: (r.success_lines, r.error_lines, r.matches) for r in df.collect()}
    assert got == {"r1": (1, 1, True), "r2": (1, 1, False), "r3": (None, None, False)}


def test_output_landing_check(spark):
    objects = [("data/2024-03-05--13/part-1", "x", 0, T, "Processed: a\nProcessed: b\n"),
               ("errors/2024-03-05--13/part-2", "x", 0, T, "Invalid Row: INVALID\nInvalid Row: null\n")]
    df = output_landing_check(_lines(spark), spark.createDataFrame(objects, BUCKET_OBJECTS))
    got = {(r.route, r.bucket): (r.expected_lines, r.committed_lines, r.missing_lines)
           for r in df.collect()}
    assert got == {("data", "2024-03-05--13"): (3, 2, 1), ("errors", "2024-03-05--13"): (2, 2, 0)}
