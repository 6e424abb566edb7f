"""Helpers to compare a Spark result with rows computed another way."""

from __future__ import annotations

import math
import os

import pandas as pd

TABLES = ["topic_records", "bridge_posts", "route_lines", "bucket_objects", "trigger_log",
          "metric_samples", "job_status", "run_objects", "run_counters"]


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if type(v).__module__ == "numpy" and getattr(v, "ndim", 1) == 0:
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm_value(x) for x in v.tolist())
    return v


def normalized_rows(pdf: pd.DataFrame) -> list[tuple]:
    for c in pdf.columns:
        if pd.api.types.is_datetime64_any_dtype(pdf[c]):
            col = pdf[c]
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_convert("UTC").dt.tz_localize(None)
            pdf[c] = col.astype("datetime64[us]")
    rows = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(None if (x is pd.NaT) else x) for x in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return normalized_rows(df.toPandas())


def duckdb_rows(sql: str, data_dir: str, columns: list[str]) -> list[tuple]:
    import duckdb
    con = duckdb.connect()
    con.execute(f"SET TimeZone='{os.environ.get("DUCKDB_TZ", "UTC")}'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    pdf = con.execute(sql).df()
    pdf.columns = columns
    return normalized_rows(pdf)
