"""The counter aggregate job as a batch replay, and its JSON-line sink."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.events import accepted_events
from tallyflow.operators.windows import window_sum
from tallyflow.functions.text import json_line
from tallyflow.sources.topic import DEFAULT_TOPIC


def aggregate(records: DataFrame, topic: str = DEFAULT_TOPIC, length_seconds: int = 5) -> DataFrame:
    """Window totals with their JSON line: window_start, user, total, line."""
    totals = window_sum(accepted_events(records, topic), length_seconds)
    return totals.select("window_start", "user", "total",
                         json_line(F.col("user"), F.col("total")).alias("line"))


def write_json_lines(rendered: DataFrame, path: str, column: str = "line") -> None:
    """Write one line per row to a text sink (one UTF-8 line per window total)."""
    rendered.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)
