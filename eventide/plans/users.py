"""Reports on single users across the logs: activity profiles and failed logins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import millis_to_ts, seconds_to_ts, tumbling_bounds_seconds
from eventide.operators.distinct import distinct_events
from eventide.sources.tables import read_log


def login_failures_by_user_window(spark: SparkSession, folder: str, size_s: int = 3600) -> DataFrame:
    """Failed logins per user and event-time window. Late ones count in their own window: an alert misses none."""
    start, end = tumbling_bounds_seconds(F.col("ts"), size_s)
    return (read_log(spark, folder, "login_log").where("status = 'fail'")
            .groupBy("user_id", start.alias("window_start"), end.alias("window_end")).agg(F.count(F.lit(1)).alias("n")))


def user_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One row per user: counts of its actions in clickstream, ad clicks, app store and logins, first and last time.

    Offsets of different logs never meet, so events delivered twice drop out of all logs in one pass.
    """
    seconds, nothing = seconds_to_ts(F.col("ts")), F.lit(None).cast("string")

    def events(log: str, kind: Column, at: Column = seconds) -> DataFrame:
        return read_log(spark, folder, log).select("log_offset", "user_id", kind.alias("kind"), at.alias("at"))

    def only(column: str, **kinds: str) -> Column:
        kind = nothing
        for name, value in kinds.items():
            kind = F.when(F.col(column) == value, name).otherwise(kind)
        return kind

    rows = (events("user_behavior", only("behavior", page_views="pv", purchases="buy"))
            .unionByName(events("ad_click_log", F.lit("ad_clicks")))
            .unionByName(events("marketing_events", only("behavior", installs="install"), millis_to_ts(F.col("ts_ms"))))
            .unionByName(events("login_log", only("status", failed_logins="fail"))))
    counts = ["page_views", "purchases", "ad_clicks", "installs", "failed_logins"]
    return distinct_events(rows).groupBy("user_id").agg(
        *[F.count_if(F.col("kind").eqNullSafe(kind)).alias(kind) for kind in counts],
        F.min("at").alias("first_seen"), F.max("at").alias("last_seen"))


LOGIN_FAILURES_BY_USER_WINDOW_SQL = """
SELECT user_id, make_timestamp((ts - ts % 3600) * 1000000) AS window_start,
       make_timestamp((ts - ts % 3600 + 3600) * 1000000) AS window_end, count(*) AS n
FROM login_log WHERE status = 'fail' GROUP BY 1, 2, 3
"""

USER_ACTIVITY_PROFILE_SQL = """
WITH e AS (
  SELECT DISTINCT log_offset, user_id, 'click ' || behavior AS kind, ts * 1000000 AS t FROM user_behavior
  UNION ALL SELECT DISTINCT log_offset, user_id, 'ad', ts * 1000000 FROM ad_click_log
  UNION ALL SELECT DISTINCT log_offset, user_id, 'app ' || behavior, ts_ms * 1000 FROM marketing_events
  UNION ALL SELECT DISTINCT log_offset, user_id, 'login ' || status, ts * 1000000 FROM login_log)
SELECT user_id, count(*) FILTER (kind = 'click pv') AS page_views, count(*) FILTER (kind = 'click buy') AS purchases,
       count(*) FILTER (kind = 'ad') AS ad_clicks, count(*) FILTER (kind = 'app install') AS installs,
       count(*) FILTER (kind = 'login fail') AS failed_logins,
       make_timestamp(min(t)) AS first_seen, make_timestamp(max(t)) AS last_seen
FROM e GROUP BY user_id
"""
