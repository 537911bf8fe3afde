"""App-store marketing counts (``marketing_events``).

A replayed row repeats its ``log_offset`` and counts once. Channel and behavior compare
exactly; a null channel is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.distinct import distinct_events
from eventide.operators.running import running_aggregate, running_sum
from eventide.sources.tables import read_log

KEYS = ["channel", "behavior"]


def count_by(events: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct events per ``keys``."""
    return events.groupBy(*keys).agg(F.count_distinct("log_offset").alias("n"))


def marketing_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct app-store events per channel and behavior."""
    return count_by(read_log(spark, folder, "marketing_events"), KEYS)


def marketing_by_behavior(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct app-store events per behavior over all channels, null channels included."""
    return count_by(read_log(spark, folder, "marketing_events"), ["behavior"])


def marketing_by_channel_running(spark: SparkSession, folder: str) -> DataFrame:
    """On every distinct event, in log order, the running total of its channel and behavior."""
    events = distinct_events(read_log(spark, folder, "marketing_events").select("log_offset", *KEYS))
    return (running_aggregate(events, KEYS, ["log_offset"], {"n": running_sum(F.lit(1))}, materialize_input=True)
            .select("log_offset", *KEYS, F.col("n").cast("long").alias("n")))


MARKETING_BY_CHANNEL_SQL = """
SELECT channel, behavior, count(DISTINCT log_offset) AS n FROM marketing_events GROUP BY channel, behavior
"""

MARKETING_BY_BEHAVIOR_SQL = """
SELECT behavior, count(DISTINCT log_offset) AS n FROM marketing_events GROUP BY behavior
"""

MARKETING_BY_CHANNEL_RUNNING_SQL = """
WITH e AS (SELECT DISTINCT log_offset, channel, behavior FROM marketing_events)
SELECT log_offset, channel, behavior,
       count(*) OVER (PARTITION BY channel, behavior ORDER BY log_offset
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
FROM e
"""
