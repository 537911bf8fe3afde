"""Time helpers: epoch conversions and epoch-aligned window bounds.

Bounds are computed with integer arithmetic on epoch values, so they do not depend on
the session time zone and stay inside code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_to_ts(seconds: Column) -> Column:
    """Epoch seconds as a UTC timestamp; null where a timestamp cannot hold them."""
    return F.timestamp_micros(F.try_multiply(seconds.cast("long"), F.lit(1_000_000).cast("long")))


def millis_to_ts(millis: Column) -> Column:
    """Epoch milliseconds as a UTC timestamp; null where a timestamp cannot hold them."""
    return F.timestamp_micros(F.try_multiply(millis.cast("long"), F.lit(1_000).cast("long")))


def utc_day(seconds: Column) -> Column:
    """UTC calendar date of an epoch-seconds value, independent of the session zone."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def tumbling_start_seconds(seconds: Column, size_s: int) -> Column:
    """Start, in epoch seconds, of the epoch-aligned window of ``size_s`` holding ``seconds``."""
    return F.try_subtract(seconds, F.pmod(seconds, F.lit(size_s)))


def tumbling_bounds_seconds(seconds: Column, size_s: int) -> tuple[Column, Column]:
    """``(window_start, window_end)`` timestamps of the tumbling window holding ``seconds``."""
    start = tumbling_start_seconds(seconds, size_s)
    return seconds_to_ts(start), seconds_to_ts(F.try_add(start, F.lit(size_s).cast("long")))


def tumbling_bounds(ts: Column, size_s: float) -> tuple[Column, Column]:
    """``(window_start, window_end)`` of the epoch-aligned window of ``size_s`` seconds
    holding timestamp ``ts`` (microsecond precision kept)."""
    size_us = int(round(size_s * 1_000_000))
    micros = F.unix_micros(ts)
    start = micros - F.pmod(micros, F.lit(size_us))
    return F.timestamp_micros(start), F.timestamp_micros(start + F.lit(size_us))


def with_event_time(df, source: str, unit: str = "s", delay: str | None = "0 seconds", name: str = "event_time"):
    """Take event time from an epoch column (``unit`` ``"s"`` or ``"ms"``) as ``name``.

    On a stream, also set a watermark ``delay`` behind the largest event time seen
    (zero by default: times are taken to arrive in order); windowed aggregations then
    emit a window once the watermark passes its end and drop rows for closed windows.
    """
    ts = millis_to_ts(F.col(source)) if unit == "ms" else seconds_to_ts(F.col(source))
    timed = df.withColumn(name, ts)
    if df.isStreaming and delay is not None:
        timed = timed.withWatermark(name, delay)
    return timed
