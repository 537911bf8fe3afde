"""Traffic metrics over the shop clickstream (``user_behavior``).

A page view is a row whose ``behavior`` is exactly ``pv``. A replayed block repeats a
row with its ``log_offset``, so event counts count distinct offsets; distinct-user
metrics need no de-duplication because a repeated row never adds a user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import tumbling_bounds_seconds, tumbling_start_seconds, utc_day
from eventide.operators.distinct import distinct_events, distinct_shares, task_count
from eventide.operators.running import global_running_aggregate, running_sum
from eventide.operators.windows import gap_sessions
from eventide.sources.tables import read_log

HOUR = 3600
# Relative standard deviation asked of the HyperLogLog++ sketches: about 1% error,
# a few kilobytes per group whatever the number of users.
SKETCH_RSD = 0.01


def page_view_rows(clicks: DataFrame) -> DataFrame:
    """Rows whose behavior is exactly ``pv`` (``PV``, ``pv `` and nulls are not)."""
    return clicks.where(F.col("behavior") == "pv")


def page_view_events(clicks: DataFrame) -> DataFrame:
    """One row per distinct page-view event: ``log_offset``, ``user_id``, ``ts``."""
    return distinct_events(page_view_rows(clicks).select("log_offset", "user_id", "ts"))


def count_page_views(clicks: DataFrame) -> DataFrame:
    return (page_view_rows(clicks)
            .agg(F.count_distinct("log_offset").alias("n"))
            .select(F.lit("pv").alias("metric"), "n"))


def count_unique_visitors(clicks: DataFrame) -> DataFrame:
    return (page_view_rows(clicks)
            .agg(F.count_distinct("user_id").alias("n"))
            .select(F.lit("uv").alias("metric"), "n"))


def page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Total page-view events in the clickstream, as one row ``(metric='pv', n)``."""
    return count_page_views(read_log(spark, folder, "user_behavior"))


def unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct page-viewing users, as one row ``(metric='uv', n)``."""
    return count_unique_visitors(read_log(spark, folder, "user_behavior"))


def extract_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Visitor id of every distinct page-view event: ``(log_offset, user_id)``."""
    return page_view_events(read_log(spark, folder, "user_behavior")).select("log_offset", "user_id")


def _hourly(clicks: DataFrame) -> DataFrame:
    start, end = tumbling_bounds_seconds(F.col("ts"), HOUR)
    return page_view_rows(clicks).withColumns({"window_start": start, "window_end": end})


def hourly_page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Page-view events per epoch-aligned event-time hour; late rows count in their own hour."""
    return (_hourly(read_log(spark, folder, "user_behavior"))
            .groupBy("window_start", "window_end")
            .agg(F.count_distinct("log_offset").alias("n")))


def hourly_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct page-viewing users per event-time hour."""
    return (_hourly(read_log(spark, folder, "user_behavior"))
            .groupBy("window_start", "window_end")
            .agg(F.count_distinct("user_id").alias("n")))


def daily_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct page-viewing users per UTC calendar day."""
    return (page_view_rows(read_log(spark, folder, "user_behavior"))
            .groupBy(utc_day(F.col("ts")).alias("day"))
            .agg(F.count_distinct("user_id").alias("n")))


def approx_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct page-viewing users from a fixed-size sketch (no shuffle of users)."""
    return (page_view_rows(read_log(spark, folder, "user_behavior"))
            .agg(F.approx_count_distinct("user_id", SKETCH_RSD).cast("double").alias("estimate"))
            .select(F.lit("uv").alias("metric"), "estimate"))


def approx_unique_visitors_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct page-viewing users per event-time hour, one sketch per hour."""
    return (_hourly(read_log(spark, folder, "user_behavior"))
            .groupBy("window_start", "window_end")
            .agg(F.approx_count_distinct("user_id", SKETCH_RSD).cast("double").alias("estimate")))


def page_views_running(spark: SparkSession, folder: str) -> DataFrame:
    """A global page-view counter emitted on every distinct page-view event, in log order."""
    events = page_view_events(read_log(spark, folder, "user_behavior")).select("log_offset")
    return (global_running_aggregate(events, ["log_offset"], {"n": running_sum(F.lit(1))}, materialize_input=True)
            .select("log_offset", F.col("n").cast("long").alias("n")))


def running_distinct_count(events: DataFrame, key: str, order: str, firsts: DataFrame | None = None, before: int = 0) -> DataFrame:
    """On every row, in ``order``, the number of distinct ``key`` values seen so far.

    Each key's first row is found by an aggregation (partial, so a hot key costs one
    row), then a global running sum counts first rows at or before each row. The first
    rows travel as extra marker rows, sorted before an event at the same position.
    Where earlier events had ``before`` values, ``firsts`` holds the first rows of the new ones.
    """
    if firsts is None:
        firsts = events.groupBy(key).agg(F.min(order).alias(order))
    firsts = firsts.select(order, key, F.lit(1).alias("_first"), F.lit(0).alias("_is_event"))
    marked = events.select(order, key, F.lit(0).alias("_first"), F.lit(1).alias("_is_event"))
    counted = global_running_aggregate(marked.unionByName(firsts), [order, "_is_event"],
                                       {"n": running_sum(F.col("_first"))}, materialize_input=True)
    return counted.where(F.col("_is_event") == 1).select(order, key, (F.col("n") + before).cast("long").alias("n"))


def unique_visitors_running(spark: SparkSession, folder: str) -> DataFrame:
    """On every distinct page-view event, in log order, the distinct visitors seen so far."""
    events = page_view_events(read_log(spark, folder, "user_behavior")).select("log_offset", "user_id")
    return running_distinct_count(events, "user_id", "log_offset").select("log_offset", "user_id", "n")


def top_items_by_page_views_hourly(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` items with most page views of every event-time hour; of equal items the smaller id comes first.

    Views are counted within each share of the offsets first, so a hot item sends one row per share and hour.
    """
    hour = tumbling_start_seconds(F.col("ts"), HOUR).alias("hour")
    views = page_view_rows(read_log(spark, folder, "user_behavior")).select("log_offset", "item_id", hour)
    tasks = task_count(views)
    counts = (distinct_shares(views, tasks).groupBy("share", "hour", "item_id").agg(F.count(F.lit(1)).alias("n"))
              .repartition(tasks, "hour", "item_id").groupBy("hour", "item_id").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("hour").orderBy(F.desc("n"), "item_id")
    start, end = tumbling_bounds_seconds(F.col("hour"), HOUR)
    return (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(start.alias("window_start"), end.alias("window_end"), "rank", "item_id", "n"))


def item_purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per item the users that viewed it, those that then put it in the cart, and those that then bought it.

    Events of a user and item are ordered by time, then offset. Only the earliest view, and the earliest cart
    event after it, decide whether later steps count, so each step joins one row per user and item.
    """
    pair = ["user_id", "item_id"]
    events = read_log(spark, folder, "user_behavior").select(*pair, "behavior", F.struct("ts", "log_offset").alias("at"))

    def earliest(behavior: str, name: str, after: DataFrame | None = None) -> DataFrame:
        rows = events.where(F.col("behavior") == behavior)
        if after is not None:
            rows = rows.join(after.toDF(*pair, "previous"), pair).where("at > previous")
        return rows.groupBy(*pair).agg(F.min("at").alias(name))

    viewed = earliest("pv", "viewed")
    carted = earliest("cart", "carted", viewed)
    bought = earliest("buy", "bought", carted)
    return (viewed.join(carted, pair, "left").join(bought, pair, "left")
            .groupBy("item_id").agg(*[F.count(step).alias(step) for step in ("viewed", "carted", "bought")]))


def user_sessions(spark: SparkSession, folder: str, gap_s: int = 1800) -> DataFrame:
    """Visits of every user, separated by more than ``gap_s`` seconds without an event, with their events,
    page views and purchases."""
    events = distinct_events(read_log(spark, folder, "user_behavior").select("log_offset", "user_id", "behavior", "ts"))
    behavior = F.col("behavior")
    sessions = gap_sessions(events.withColumn("t", F.col("ts") * 1_000_000), ["user_id"], "t", gap_s * 1_000_000, {
        "events": F.lit(1), "page_views": F.when(behavior == "pv", 1).otherwise(0),
        "purchases": F.when(behavior == "buy", 1).otherwise(0)})
    return sessions.select("user_id", F.timestamp_micros("session_start_us").alias("session_start"),
                           F.timestamp_micros("session_end_us").alias("session_end"), "events", "page_views", "purchases")


TOP_ITEMS_BY_PAGE_VIEWS_HOURLY_SQL = """
WITH c AS (SELECT ts - ts % 3600 AS h, item_id, count(DISTINCT log_offset) AS n
           FROM user_behavior WHERE behavior = 'pv' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY h ORDER BY n DESC, item_id) AS rank FROM c)
SELECT make_timestamp(h * 1000000) AS window_start, make_timestamp((h + 3600) * 1000000) AS window_end, rank, item_id, n
FROM r WHERE rank <= 10
"""

ITEM_PURCHASE_FUNNEL_SQL = """
WITH e AS (SELECT user_id, item_id, behavior, {'ts': ts, 'log_offset': log_offset} AS place FROM user_behavior),
v AS (SELECT user_id, item_id, min(place) AS place FROM e WHERE behavior = 'pv' GROUP BY 1, 2),
c AS (SELECT user_id, item_id, min(e.place) AS place FROM e JOIN v USING (user_id, item_id)
      WHERE behavior = 'cart' AND e.place > v.place GROUP BY 1, 2),
b AS (SELECT DISTINCT user_id, item_id FROM e JOIN c USING (user_id, item_id) WHERE behavior = 'buy' AND e.place > c.place)
SELECT item_id, count(*) AS viewed, (SELECT count(*) FROM c WHERE c.item_id = v.item_id) AS carted,
       (SELECT count(*) FROM b WHERE b.item_id = v.item_id) AS bought
FROM v GROUP BY item_id
"""

USER_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT log_offset, user_id, behavior, ts FROM user_behavior),
g AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, log_offset) > 1800, true) AS new FROM e),
s AS (SELECT *, sum(new::INT) OVER (PARTITION BY user_id ORDER BY ts, log_offset) AS k FROM g)
SELECT user_id, make_timestamp(min(ts) * 1000000) AS session_start, make_timestamp((max(ts) + 1800) * 1000000) AS session_end,
       count(*) AS events, count(*) FILTER (behavior = 'pv') AS page_views, count(*) FILTER (behavior = 'buy') AS purchases
FROM s GROUP BY user_id, k
"""

PAGE_VIEWS_SQL = """
SELECT 'pv' AS metric, count(DISTINCT log_offset) AS n
FROM user_behavior WHERE behavior = 'pv'
"""

UNIQUE_VISITORS_SQL = """
SELECT 'uv' AS metric, count(DISTINCT user_id) AS n
FROM user_behavior WHERE behavior = 'pv'
"""

EXTRACT_VISITORS_SQL = """
SELECT DISTINCT log_offset, user_id FROM user_behavior WHERE behavior = 'pv'
"""

HOURLY_PAGE_VIEWS_SQL = """
SELECT make_timestamp((ts - ts % 3600) * 1000000) AS window_start,
       make_timestamp((ts - ts % 3600 + 3600) * 1000000) AS window_end,
       count(DISTINCT log_offset) AS n
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1, 2
"""

HOURLY_UNIQUE_VISITORS_SQL = """
SELECT make_timestamp((ts - ts % 3600) * 1000000) AS window_start,
       make_timestamp((ts - ts % 3600 + 3600) * 1000000) AS window_end,
       count(DISTINCT user_id) AS n
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1, 2
"""

DAILY_UNIQUE_VISITORS_SQL = """
SELECT CAST(make_timestamp((ts - ts % 86400) * 1000000) AS DATE) AS day, count(DISTINCT user_id) AS n
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
"""

PAGE_VIEWS_RUNNING_SQL = """
WITH e AS (SELECT DISTINCT log_offset FROM user_behavior WHERE behavior = 'pv')
SELECT log_offset, CAST(row_number() OVER (ORDER BY log_offset) AS BIGINT) AS n FROM e
"""

UNIQUE_VISITORS_RUNNING_SQL = """
WITH e AS (SELECT DISTINCT log_offset, user_id FROM user_behavior WHERE behavior = 'pv'),
f AS (SELECT log_offset, user_id,
             CASE WHEN log_offset = min(log_offset) OVER (PARTITION BY user_id) THEN 1 ELSE 0 END AS first
      FROM e)
SELECT log_offset, user_id,
       CAST(sum(first) OVER (ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS n
FROM f
"""
