"""Jobs that reshape raw feeds: redistribution, union, per-feed mapping and task-aware
user code (``user_behavior``, ``text_lines``, ``sensor_feed``)."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.parsing import parse_reading_batch
from eventide.operators.combine import co_map, prefixed, union_all
from eventide.operators.partitioning import partition_by_key, rebalance, rescale, shuffle_rows
from eventide.operators.task_map import TaskMapper, map_with_resource
from eventide.sources.tables import read_log

PARTITIONS = 8
SEED = 42


def partition_clicks_by_item(spark: SparkSession, folder: str, n: int = PARTITIONS) -> DataFrame:
    """The clickstream hash-partitioned on ``item_id`` into ``n`` partitions, with ``part_id``."""
    return partition_by_key(read_log(spark, folder, "user_behavior"), ["item_id"], n)


def shuffle_chat_rows(spark: SparkSession, folder: str, n: int = PARTITIONS, seed: int = SEED) -> DataFrame:
    """Chat-feed rows sent to seeded pseudo-random partitions, reproducible under retries."""
    return shuffle_rows(read_log(spark, folder, "text_lines"), n, seed)


def rebalance_chat_rows(spark: SparkSession, folder: str, n: int = PARTITIONS) -> DataFrame:
    """Chat-feed rows spread round-robin so partition sizes differ by at most one."""
    return rebalance(read_log(spark, folder, "text_lines"), n)


def rescale_chat_rows(spark: SparkSession, folder: str, source: int = 2, target: int = 5) -> DataFrame:
    """The chat feed held in ``source`` partitions, rescaled to ``target`` partitions."""
    held = read_log(spark, folder, "text_lines").repartition(source)
    return rescale(held, target)


def union_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """The sensor feed and the chat feed merged into one feed, every row kept."""
    return union_all(read_log(spark, folder, "sensor_feed"), read_log(spark, folder, "text_lines"))


def co_map_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Chat lines and sensor lines, each mapped by its own function, as one text feed."""
    return co_map(
        read_log(spark, folder, "text_lines"), read_log(spark, folder, "sensor_feed"),
        lambda d: d.select("log_offset", prefixed("map1 : ", F.col("line")).alias("value")),
        lambda d: d.select("log_offset", prefixed("map2 : ", F.col("line")).alias("value")))


class SensorLineParser(TaskMapper):
    """Parses sensor lines in Python and stamps each reading with its task."""

    def __init__(self) -> None:
        self.tasks_seen: list[str] = []

    def setup(self, task: str) -> None:
        self.tasks_seen.append(task)

    def map(self, batch: pd.DataFrame, task: str) -> pd.DataFrame:
        out = parse_reading_batch(batch)
        out["task"] = task
        return out


def map_with_task_context(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor lines parsed by per-task user code; each reading names the task that mapped it."""
    return map_with_resource(read_log(spark, folder, "sensor_feed"), SensorLineParser(),
                             "log_offset long, id string, ts long, vc int, task string")


UNION_FEEDS_SQL = """
SELECT log_offset, received_at, line FROM sensor_feed
UNION ALL
SELECT log_offset, received_at, line FROM text_lines
"""

CO_MAP_FEEDS_SQL = """
SELECT log_offset, 'map1 : ' || line AS value FROM text_lines
UNION ALL
SELECT log_offset, 'map2 : ' || line AS value FROM sensor_feed
"""
