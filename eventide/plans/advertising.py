"""Ad-click metrics per province and ad (``ad_click_log``).

Every logged row is one click: a click logged twice under a new offset counts twice.
Province and ad are taken exactly as stored, so dirty spellings form their own groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import tumbling_bounds_seconds
from eventide.operators.distinct import distinct_events
from eventide.operators.running import running_aggregate, running_max, running_sum
from eventide.sources.tables import read_log

KEYS = ["province", "ad_id"]


def count_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per ``(province, ad_id)``; partial aggregation keeps hot pairs cheap."""
    return clicks.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"))


def ad_clicks_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per province and ad: ``(province, ad_id, n)``."""
    return count_clicks(read_log(spark, folder, "ad_click_log"))


def ad_clicks_hourly_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per province, ad and epoch-aligned event-time hour."""
    start, end = tumbling_bounds_seconds(F.col("ts"), 3600)
    return (read_log(spark, folder, "ad_click_log")
            .groupBy(*KEYS, start.alias("window_start"), end.alias("window_end"))
            .agg(F.count(F.lit(1)).alias("n")))


def running_clicks(clicks: DataFrame) -> DataFrame:
    """On every click, in log order, the clicks of its ``(province, ad_id)`` so far."""
    return (running_aggregate(clicks.select("log_offset", *KEYS), KEYS, ["log_offset"],
                              {"n": running_sum(F.lit(1))})
            .select("log_offset", *KEYS, F.col("n").cast("long").alias("n")))


def ad_clicks_running(spark: SparkSession, folder: str) -> DataFrame:
    """Running click total of each click's province and ad, one row per click."""
    return running_clicks(read_log(spark, folder, "ad_click_log"))


def credited_purchases(clicks: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every purchase ``(user_id, log_offset, ts)`` with the ad that its user clicked last before it, null without one.

    Clicks and purchases of a user are one sequence by time, a click before a purchase of the same second, and
    the latest click so far is a running maximum. So no purchase is joined to all clicks of its user.
    """
    click = F.when(F.col("ad_id").isNotNull(), F.struct("ts", "log_offset", "ad_id"))
    events = (clicks.select("user_id", "ts", "log_offset", "ad_id", F.lit(0).alias("bought"))
              .unionByName(purchases.select("user_id", "ts", "log_offset", F.lit(1).alias("bought")), allowMissingColumns=True))
    latest = running_aggregate(events, ["user_id"], ["ts", "bought", "log_offset"], {"click": running_max(click)},
                               materialize_input=True)
    return latest.where("bought = 1").select("user_id", "log_offset", "ts", "click.ad_id")


def ad_purchase_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks of every ad, and the purchases and buyers whose latest click before was on it."""
    clicks = read_log(spark, folder, "ad_click_log")
    purchases = distinct_events(read_log(spark, folder, "user_behavior").where("behavior = 'buy'"))
    credited = (credited_purchases(clicks, purchases).where("ad_id IS NOT NULL").groupBy("ad_id")
                .agg(F.count(F.lit(1)).alias("purchases"), F.count_distinct("user_id").alias("buyers")))
    return (clicks.groupBy("ad_id").agg(F.count(F.lit(1)).alias("clicks")).join(credited, "ad_id", "left")
            .fillna(0, ["purchases", "buyers"]))


AD_PURCHASE_ATTRIBUTION_SQL = """
WITH b AS (SELECT DISTINCT log_offset, user_id, ts FROM user_behavior WHERE behavior = 'buy'),
c AS (SELECT b.log_offset, b.user_id, arg_max(a.ad_id, {'ts': a.ts, 'log_offset': a.log_offset}) AS ad_id
      FROM b JOIN ad_click_log a ON a.user_id = b.user_id AND a.ts <= b.ts GROUP BY 1, 2),
p AS (SELECT ad_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers FROM c GROUP BY ad_id),
k AS (SELECT ad_id, count(*) AS clicks FROM ad_click_log GROUP BY ad_id)
SELECT ad_id, clicks, coalesce(purchases, 0) AS purchases, coalesce(buyers, 0) AS buyers FROM k LEFT JOIN p USING (ad_id)
"""

AD_CLICKS_BY_PROVINCE_SQL = """
SELECT province, ad_id, count(*) AS n FROM ad_click_log GROUP BY province, ad_id
"""

AD_CLICKS_HOURLY_BY_PROVINCE_SQL = """
SELECT province, ad_id,
       make_timestamp((ts - ts % 3600) * 1000000) AS window_start,
       make_timestamp((ts - ts % 3600 + 3600) * 1000000) AS window_end,
       count(*) AS n
FROM ad_click_log GROUP BY 1, 2, 3, 4
"""

AD_CLICKS_RUNNING_SQL = """
SELECT log_offset, province, ad_id,
       count(*) OVER (PARTITION BY province, ad_id ORDER BY log_offset
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
FROM ad_click_log
"""
