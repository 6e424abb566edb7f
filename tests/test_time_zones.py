"""Results are in UTC whatever the session time zone is."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, TimestampType

from tallyflow.plans import queries

QUERIES = ["reject_reason_counts", "user_daily_totals", "top_users_per_hour",
           "approx_distinct_users", "partition_throughput", "concurrent_runs_peak",
           "route_job", "route_outcome_by_hour", "missed_schedules", "running_jobs_from_runs",
           "error_series", "error_rate_anomaly", "message_volume_forecast", "aggregate_from_latest",
           "tumbling_window_sum", "user_running_total", "late_record_report", "stale_series_report"]


def _portable(df):
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, TimestampType):
            cols.append(F.unix_micros(f.name).alias(f.name))
        elif isinstance(f.dataType, DateType):
            cols.append(F.unix_date(f.name).alias(f.name))
        elif isinstance(f.dataType, DoubleType):
            # Sums of doubles may differ in the last bits with summation order.
            cols.append(F.round(f.name, 6).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


@pytest.mark.parametrize("name", QUERIES)
def test_same_result_in_any_session_zone(spark, odd_dir, name):
    fn = getattr(queries, name)
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "Asia/Kolkata", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(_portable(fn(spark, odd_dir)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert results[0] == results[1] == results[2]
