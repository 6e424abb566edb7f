"""Scalar column functions shared by the jobs: renderings, time buckets, wrap-around."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefixes the line router writes before each value.
SUCCESS_PREFIX = "Processed: "
ERROR_PREFIX = "Invalid Row: "
# Log prefix of the aggregate job's output line.
LOG_PREFIX = "Sending aggregated Request: "
# Folder names of the hourly output buckets follow yyyy-MM-dd--HH (UTC).

TWO_32 = 2 ** 32
TWO_31 = 2 ** 31


def null_as_text(value: Column) -> Column:
    """A string with null written as the four letters ``null``."""
    return F.coalesce(value, F.lit("null"))


_HOUR_US = 3_600_000_000
_DAY_US = 86_400_000_000


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour, whatever the session time zone."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(_HOUR_US)))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_US)).cast("int"))


def utc_hour_of_day(ts: Column) -> Column:
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(_HOUR_US)), F.lit(24)).cast("int")


def hour_bucket(ts: Column) -> Column:
    """The UTC hour folder name ``yyyy-MM-dd--HH`` of a timestamp.

    Built from the UTC date and hour, so it does not follow the session
    time zone (formatting a DATE gives the same text in every zone).
    """
    return F.concat(F.date_format(utc_day(ts), "yyyy-MM-dd"), F.lit("--"),
                    F.lpad(utc_hour_of_day(ts).cast("string"), 2, "0"))


def epoch_millis(text: Column) -> Column:
    """Epoch milliseconds written as text, as a timestamp (null when absent or bad)."""
    return F.timestamp_millis(text.try_cast("bigint"))


def window_start(ts: Column, length_seconds: int) -> Column:
    """Start of the epoch-aligned, half-open tumbling window holding ``ts``."""
    length_us = int(length_seconds * 1_000_000)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(length_us)))


def wrap_int32(total: Column) -> Column:
    """A 64-bit integer reduced modulo 2^32 into -2^31..2^31-1 (two's complement)."""
    return (F.pmod(total + F.lit(TWO_31), F.lit(TWO_32)) - F.lit(TWO_31)).cast("int")


def json_line(user: Column, total: Column) -> Column:
    """Compact JSON ``{"user":...,"total":...}`` with non-ASCII text unescaped."""
    return F.to_json(F.struct(user.alias("user"), total.alias("total")),
                     {"ignoreNullFields": "false"})


def event_display(user: Column, counter: Column) -> Column:
    """Display form of an event: ``User: <user> / counter: <n>``."""
    return F.concat(F.lit("User: "), null_as_text(user), F.lit(" / counter: "),
                    counter.cast("string"))
