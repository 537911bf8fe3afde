"""Water-level sensor jobs: parsing the raw feed, running maxima, odd levels and
event-time window counts (``sensor_feed``).

A reading is ``id ts vc`` (see :func:`eventide.functions.parsing.reading_fields`);
malformed lines are set aside, never guessed at. Arrival order is ``log_offset``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.parsing import readings, strict_readings, with_reading
from eventide.operators.running import running_aggregate, running_max, running_min
from eventide.operators.windows import event_time_window_counts
from eventide.session import new_run_dir, table_path
from eventide.sources.sharded import read_sharded
from eventide.sources.tables import read_log

WINDOW_S = 5


def sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings of the feed: ``(log_offset, id, ts, vc)``."""
    return readings(read_log(spark, folder, "sensor_feed"))


def land_parsed_feed(feed: DataFrame, out: str, *, strict: bool = False) -> tuple[str, str]:
    """Parse the feed once and land it: valid readings and quarantined lines.

    Both land in one pass as the two partitions ``kind=reading`` / ``kind=quarantine``
    of one write; readers of either side read only their partition. ``strict`` fails the job
    at the first malformed line instead. Returns the two folders.
    """
    if strict:
        parsed = strict_readings(feed).withColumn("valid", F.lit(True))
        parsed = parsed.withColumns({"received_at": F.lit(None).cast("timestamp"),
                                     "line": F.lit(None).cast("string")})
    else:
        parsed = with_reading(feed)
    kind = F.when(F.col("valid"), F.lit("reading")).otherwise(F.lit("quarantine")).alias("kind")
    (parsed.select("log_offset", "id", "ts", "vc", "received_at", "line", kind)
     .write.mode("overwrite").partitionBy("kind").parquet(out))
    return f"{out}/kind=reading", f"{out}/kind=quarantine"


def read_landed_readings(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).where(F.col("kind") == "reading").select("log_offset", "id", "ts", "vc")


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return (spark.read.parquet(out).where(F.col("kind") == "quarantine")
            .select("log_offset", "received_at", "line"))


def parse_sensor_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw feed into typed readings, landing malformed lines in a quarantine
    table; returns the landed readings."""
    out = new_run_dir(spark, "parse_sensor_lines")
    land_parsed_feed(read_log(spark, folder, "sensor_feed"), out)
    return read_landed_readings(spark, out)


def running_max_first_fields(rd: DataFrame) -> DataFrame:
    """Per sensor, the maximum level so far; ``ts`` stays that of the sensor's first reading."""
    out = running_aggregate(rd, ["id"], ["log_offset"], {
        "_first": running_min(F.struct("log_offset", "ts")),
        "_vc": running_max(F.col("vc")),
    })
    return out.select("log_offset", "id", F.col("_first.ts").alias("ts"), F.col("_vc").alias("vc"))


def running_max_by(rd: DataFrame, ties: str = "first") -> DataFrame:
    """Per sensor, the whole reading holding the maximum level so far.

    ``ties="first"`` lets the earliest of equal levels win, ``"last"`` the latest.
    """
    tie = -F.col("log_offset") if ties == "first" else F.col("log_offset")
    out = running_aggregate(rd, ["id"], ["log_offset"], {
        "_best": running_max(F.struct(F.col("vc").alias("vc"), tie.alias("tie"), F.col("ts").alias("ts"))),
    })
    return out.select("log_offset", "id", F.col("_best.ts").alias("ts"), F.col("_best.vc").alias("vc"))


def running_reduce(rd: DataFrame) -> DataFrame:
    """Per sensor, fold each reading into the previous result: current ``ts``, highest ``vc``."""
    out = running_aggregate(rd, ["id"], ["log_offset"], {"_vc": running_max(F.col("vc"))})
    return out.select("log_offset", "id", "ts", F.col("_vc").alias("vc"))


def sensor_running_max(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, the running maximum level; ts stays that of the sensor's first reading."""
    return running_max_first_fields(sensor_readings(spark, folder))


def sensor_running_max_by_first(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, the reading holding the maximum level so far; the earliest wins ties."""
    return running_max_by(sensor_readings(spark, folder), "first")


def sensor_running_max_by_last(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, the reading holding the maximum level so far; the latest wins ties."""
    return running_max_by(sensor_readings(spark, folder), "last")


def sensor_running_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, each reading folded into the last result: current ts, highest level."""
    return running_reduce(sensor_readings(spark, folder))


def odd_levels(rd: DataFrame) -> DataFrame:
    """Readings whose level has truncating remainder 1: 1 and 3 pass, -3, 0 and 2 do not."""
    return rd.where(F.col("vc") % 2 == 1)


def odd_water_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose level is odd by truncating remainder (negative odd levels drop out)."""
    return odd_levels(sensor_readings(spark, folder))


def sensor_event_time_window(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per sensor in five-second event-time windows, late readings dropped."""
    return event_time_window_counts(sensor_readings(spark, folder), "id", "ts", "log_offset", WINDOW_S)


def login_event_time_window(spark: SparkSession, folder: str) -> DataFrame:
    """Login attempts per user in five-second event-time windows, late attempts dropped."""
    return event_time_window_counts(read_log(spark, folder, "login_log"), "user_id", "ts", "log_offset", WINDOW_S)


# Valid readings of the feed, as SQL: the shared first step of the statements below.
READINGS_CTE = """
WITH p AS (SELECT log_offset, string_split(rtrim(line, ' '), ' ') AS f FROM sensor_feed),
r AS (
  SELECT log_offset, f[1] AS id, TRY_CAST(f[2] AS BIGINT) AS ts, TRY_CAST(f[3] AS INTEGER) AS vc
  FROM p
  WHERE len(f) >= 3
    AND regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
    AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL)
"""

PARSE_SENSOR_LINES_SQL = READINGS_CTE + "SELECT log_offset, id, ts, vc FROM r"

ODD_WATER_LEVELS_SQL = READINGS_CTE + "SELECT log_offset, id, ts, vc FROM r WHERE vc % 2 = 1"

SENSOR_RUNNING_MAX_SQL = READINGS_CTE + """
SELECT log_offset, id,
       first_value(ts) OVER (PARTITION BY id ORDER BY log_offset) AS ts,
       max(vc) OVER (PARTITION BY id ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vc
FROM r
"""

SENSOR_RUNNING_MAX_BY_FIRST_SQL = READINGS_CTE + """
, b AS (SELECT log_offset, id,
       max({'vc': vc, 'tie': -log_offset, 'ts': ts}) OVER (PARTITION BY id ORDER BY log_offset
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best FROM r)
SELECT log_offset, id, best.ts AS ts, best.vc AS vc FROM b
"""

SENSOR_RUNNING_MAX_BY_LAST_SQL = READINGS_CTE + """
, b AS (SELECT log_offset, id,
       max({'vc': vc, 'tie': log_offset, 'ts': ts}) OVER (PARTITION BY id ORDER BY log_offset
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best FROM r)
SELECT log_offset, id, best.ts AS ts, best.vc AS vc FROM b
"""

SENSOR_RUNNING_REDUCE_SQL = READINGS_CTE + """
SELECT log_offset, id, ts,
       max(vc) OVER (PARTITION BY id ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vc
FROM r
"""

SENSOR_EVENT_TIME_WINDOW_SQL = READINGS_CTE + """
, m AS (SELECT id, ts, max(ts) OVER (ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
        FROM r)
SELECT id, make_timestamp((ts - ts % 5) * 1000000) AS window_start,
       make_timestamp((ts - ts % 5 + 5) * 1000000) AS window_end, count(*) AS n
FROM m WHERE seen IS NULL OR seen < ts - ts % 5 + 5
GROUP BY 1, 2, 3
"""

LOGIN_EVENT_TIME_WINDOW_SQL = """
WITH m AS (SELECT user_id, ts,
                  max(ts) OVER (ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
           FROM login_log)
SELECT user_id, make_timestamp((ts - ts % 5) * 1000000) AS window_start,
       make_timestamp((ts - ts % 5 + 5) * 1000000) AS window_end, count(*) AS n
FROM m WHERE seen IS NULL OR seen < ts - ts % 5 + 5
GROUP BY 1, 2, 3
"""


def sharded_sensor_source(spark: SparkSession, folder: str, shards: int = 3) -> DataFrame:
    """Readings of the raw feed read through ``shards`` parallel user-defined shard readers."""
    return read_sharded(spark, table_path(folder, "sensor_feed"), shards)
