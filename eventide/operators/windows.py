"""Window operators over batch DataFrames: event-time windows with lateness, count
windows, gap sessions.

Streaming forms live in :mod:`eventide.streaming`; these give the same results on
bounded input and are written so that no key, however hot, lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import tumbling_bounds_seconds
from eventide.operators.running import (global_running_aggregate, running_aggregate, running_max,
                                        running_sum)


def drop_late(df: DataFrame, time_s: str, order: str, size_s: int) -> DataFrame:
    """Drop rows that arrive after their tumbling event-time window closed.

    Walking rows in ``order``, a row is late when an earlier row, of any key, has an
    event time (epoch seconds) at or after the end of this row's window: with a
    zero-delay watermark that window had already fired. The prefix maximum of earlier
    times is computed in two levels, so the walk is not a one-task window. Adds
    ``window_start`` and ``window_end``.
    """
    start, end = tumbling_bounds_seconds(F.col(time_s), size_s)
    seen = global_running_aggregate(df, [order], {"_max_before": running_max(F.col(time_s), exclusive=True)})
    left = F.lit(size_s) - F.pmod(F.col(time_s), F.lit(size_s))
    since = F.try_subtract("_max_before", F.col(time_s))  # null: further apart than a long holds
    kept = seen.where(F.col("_max_before").isNull() | F.coalesce(since < left, F.col("_max_before") < F.col(time_s)))
    return kept.drop("_max_before").withColumns({"window_start": start, "window_end": end})


def event_time_window_counts(df: DataFrame, key: str, time_s: str, order: str, size_s: int) -> DataFrame:
    """Rows per ``key`` and tumbling event-time window, late rows dropped (see :func:`drop_late`)."""
    return (drop_late(df.select(key, time_s, order), time_s, order, size_s)
            .groupBy(key, "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("n")))


#: Rows of one key that one window task holds when count windows are summed.
COUNT_BLOCK = 1 << 20


def count_window_sums(df: DataFrame, keys: list[str], order: list[str], value: str, size: int,
                      slide: int, block_rows: int = COUNT_BLOCK) -> DataFrame:
    """Per key, on every ``slide``-th row, the sum of ``value`` over the key's last ``size`` rows.

    A key's rows are numbered (``k``, from 1 in ``order``) and cut into blocks, so that a hot key spreads over
    tasks. The last ``size - 1`` rows of a block are copied to the next one, whose first sums reach back to them.
    Adds ``k`` and ``total``.
    """
    rows = max(block_rows, size)
    place, before = F.col("k") - 1, size - 1
    block = F.floor(place / rows)
    blocks = F.when(F.pmod(place, F.lit(rows)) >= rows - before, F.array(block, block + 1)).otherwise(F.array(block))
    numbered = running_aggregate(df, keys, order, {"k": running_sum(F.lit(1))})
    last = Window.partitionBy(*keys, "_block").orderBy("k").rowsBetween(-before, Window.currentRow)
    return (numbered.select("*", F.explode(blocks).alias("_block")).withColumn("total", F.sum(value).over(last).cast("long"))
            .where((F.col("_block") == block) & (F.col("k") % slide == 0))
            .select(*df.columns, F.col("k").cast("long").alias("k"), "total"))


def gap_sessions(df: DataFrame, keys: list[str], time_us: str, gap_us: int,
                 sums: dict[str, Column] | None = None) -> DataFrame:
    """Sessions per key: a new session starts where the gap to the key's previous time is
    strictly more than ``gap_us``; times exactly one gap apart share a session.

    Returns ``keys, session_start_us, session_end_us`` and ``sums``, where the end is the last time
    plus the gap and ``sums`` are columns to add up (by default ``n``, the rows). Equal times are folded
    first; both scans (previous time, latest session start) are two-level running aggregates.
    """
    sums = sums or {"n": F.lit(1)}
    points = df.groupBy(*keys, time_us).agg(*[F.sum(column).alias(name) for name, column in sums.items()])
    prev = running_aggregate(points, keys, [time_us], {"_prev": running_max(F.col(time_us), exclusive=True)},
                             materialize_input=True)
    flagged = prev.withColumn(
        "_start_here", F.when(F.col("_prev").isNull() | (F.col(time_us) - F.col("_prev") > gap_us),
                              F.col(time_us)))
    started = running_aggregate(flagged.drop("_prev"), keys, [time_us],
                                {"session_start_us": running_max(F.col("_start_here"))}, materialize_input=True)
    return (started.groupBy(*keys, "session_start_us")
            .agg((F.max(time_us) + F.lit(gap_us)).alias("session_end_us"),
                 *[F.sum(name).cast("long").alias(name) for name in sums]))
