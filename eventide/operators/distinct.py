"""Events of a log that was delivered with copies, in tasks whose memory does not grow with the log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows that one task holds, about; longer logs get more tasks instead of larger ones.
ROWS_PER_TASK = 1 << 19
# Shares of the offsets per task: several, so that tasks get about equally many rows.
SHARES_PER_TASK = 32


def task_count(rows: DataFrame) -> int:
    """Tasks that hold about :data:`ROWS_PER_TASK` of ``rows`` each, at least one per core. One job counts the rows."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK))


def distinct_shares(events: DataFrame, tasks: int) -> DataFrame:
    """One row per ``log_offset``, with the ``share`` of the offsets that it belongs to.

    Rows are dealt out before copies are looked for, so no task remembers the offsets of a whole
    input file. A share lies in one task: grouping by it and other columns moves no rows.
    """
    share = F.pmod(F.xxhash64("log_offset"), F.lit(SHARES_PER_TASK * tasks))
    return events.withColumn("share", share).repartition(tasks, "share").dropDuplicates(["share", "log_offset"])


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per ``log_offset``; replayed copies are equal, so any copy serves."""
    return distinct_shares(events, task_count(events)).drop("share")
