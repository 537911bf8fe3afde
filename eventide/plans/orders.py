"""Order payment reconciliation against payment-provider receipts (``order_log``,
``receipt_log``), and JSON payloads of order events.

Payments are ``pay`` rows with a non-empty transaction id; ``create`` rows and pays
without an id never match. A replayed receipt (same ``log_offset``) is one receipt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.json import json_payload
from eventide.operators.matching import match_once
from eventide.sources.tables import read_log

MATCH_COLUMNS = ["order_offset", "receipt_offset", "order_id", "tx_id", "pay_time", "receipt_time", "pay_channel"]


def payments(orders: DataFrame) -> DataFrame:
    """Pay events that can match: ``order_offset, order_id, tx_id, pay_time``."""
    return (orders.where((F.col("event_type") == "pay") & (F.col("tx_id") != ""))
            .select(F.col("log_offset").alias("order_offset"), "order_id", "tx_id",
                    F.col("event_time").alias("pay_time")))


def receipts(notices: DataFrame) -> DataFrame:
    """Distinct receipts: ``receipt_offset, tx_id, receipt_time, pay_channel``.

    Copies share their offset and all values, so de-duplication groups by the offset:
    that exchange is even however hot a transaction id is, and copies are folded
    map-side. The join then exchanges on ``tx_id``, where adaptive execution can split
    a hot id.
    """
    return (notices.dropDuplicates(["log_offset"])
            .select(F.col("log_offset").alias("receipt_offset"), "tx_id",
                    F.col("event_time").alias("receipt_time"), "pay_channel"))


def reconcile(orders: DataFrame, notices: DataFrame) -> DataFrame:
    """Every payment/receipt pair with equal ``tx_id``, however far apart in time.

    A sort-merge join on ``tx_id``; adaptive execution splits a skewed transaction id.
    """
    return payments(orders).join(receipts(notices), "tx_id", "inner").select(*MATCH_COLUMNS)


def reconcile_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Payments matched to receipts by transaction id, with no bound on the time between."""
    return reconcile(read_log(spark, folder, "order_log"), read_log(spark, folder, "receipt_log"))


def pair_once(orders: DataFrame, notices: DataFrame) -> DataFrame:
    """Payments and receipts paired one-to-one per ``tx_id``: each record used at most
    once, the newest waiting record winning. Per key, records are taken by event time,
    payments before receipts at equal times, then by offset."""
    pays = payments(orders).select("tx_id", F.col("pay_time").alias("t"), F.lit(0).alias("side"),
                                   F.col("order_offset").alias("off"), "order_id",
                                   F.lit(None).cast("string").alias("pay_channel"))
    recs = receipts(notices).select("tx_id", F.col("receipt_time").alias("t"), F.lit(1).alias("side"),
                                    F.col("receipt_offset").alias("off"),
                                    F.lit(None).cast("long").alias("order_id"), "pay_channel")
    pairs = match_once(pays.unionByName(recs), "tx_id", ["t", "side", "off"], "side", ["order_id", "pay_channel"])
    return pairs.select(F.col("a_off").alias("order_offset"), F.col("b_off").alias("receipt_offset"),
                        F.col("a_order_id").alias("order_id"), "tx_id", F.col("a_t").alias("pay_time"),
                        F.col("b_t").alias("receipt_time"), F.col("b_pay_channel").alias("pay_channel"))


def match_once_orders(spark: SparkSession, folder: str) -> DataFrame:
    """One-to-one payment/receipt pairs under consume-once, newest-waiting-wins rules."""
    return pair_once(read_log(spark, folder, "order_log"), read_log(spark, folder, "receipt_log"))


def order_payloads(orders: DataFrame) -> DataFrame:
    """Each order event as compact JSON: ``order_id, event_type, tx_id, event_time``."""
    return orders.select("log_offset", json_payload(["order_id", "event_type", "tx_id", "event_time"]).alias("value"))


def json_records(spark: SparkSession, folder: str) -> DataFrame:
    """Order log rows as JSON payload text, one per row."""
    return order_payloads(read_log(spark, folder, "order_log"))


def order_payment_delay_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per pay channel, how many seconds receipts follow their payments: extremes, mean and exact percentiles.

    A percentile is the smallest delay that at least so many percent of the pairs do not exceed. Pairs are
    counted per delay first, so a channel's window has at most one row per second of difference.
    """
    counts = (reconcile_orders(spark, folder).groupBy("pay_channel", (F.col("receipt_time") - F.col("pay_time")).alias("delay"))
              .agg(F.count(F.lit(1)).alias("c")))
    channel = Window.partitionBy("pay_channel")
    ranked = counts.withColumns({"upto": F.sum("c").over(channel.orderBy("delay")), "all": F.sum("c").over(channel)})
    return ranked.groupBy("pay_channel").agg(
        F.sum("c").alias("n"), F.min("delay").alias("min_delay"), F.max("delay").alias("max_delay"),
        (F.sum(F.col("c") * F.col("delay")) / F.sum("c")).alias("mean_delay"),
        *[F.min(F.when(F.col("upto") * 100 >= F.col("all") * p, F.col("delay"))).alias(f"p{p}") for p in (50, 95, 99)])


def unmatched_payments_report(spark: SparkSession, folder: str, delay: int = 900) -> DataFrame:
    """Payments that had no receipt within ``delay`` seconds, as of the latest time in either log.

    Payments without a transaction id can have no receipt; they skip the join, where they would all meet in one task.
    """
    orders, notices = read_log(spark, folder, "order_log"), read_log(spark, folder, "receipt_log")
    now = orders.select("event_time").unionByName(notices.select("event_time")).agg(F.max("event_time")).first()[0]
    due = F.col("pay_time") + delay
    overdue = (orders.where("event_type = 'pay'")
               .select(F.col("log_offset").alias("order_offset"), "order_id", "tx_id", F.col("event_time").alias("pay_time"))
               .where(due < F.lit(now)))
    earliest = notices.where("tx_id <> ''").groupBy("tx_id").agg(F.min("event_time").alias("received"))
    waiting = (overdue.where("tx_id <> ''").join(earliest, "tx_id", "left")
               .where(F.col("received").isNull() | (F.col("received") > due)).select(*overdue.columns))
    return waiting.unionByName(overdue.where("coalesce(tx_id, '') = ''"))


def unpaid_orders_report(spark: SparkSession, folder: str, limit: int = 900) -> DataFrame:
    """Orders not paid within ``limit`` seconds of their creation, as of the latest time in the log."""
    log = read_log(spark, folder, "order_log")
    now = log.agg(F.max("event_time")).first()[0]

    def first(event: str) -> Column:
        return F.min(F.when(F.col("event_type") == event, F.col("event_time")))

    due = F.col("create_time") + limit
    return (log.groupBy("order_id").agg(first("create").alias("create_time"), first("pay").alias("pay_time"))
            .where((due < F.lit(now)) & (F.col("pay_time").isNull() | (F.col("pay_time") > due)))
            .select("order_id", "create_time"))


RECONCILE_ORDERS_SQL = """
WITH p AS (SELECT log_offset, order_id, tx_id, event_time FROM order_log WHERE event_type = 'pay' AND tx_id <> ''),
r AS (SELECT DISTINCT log_offset, tx_id, pay_channel, event_time FROM receipt_log)
SELECT p.log_offset AS order_offset, r.log_offset AS receipt_offset, p.order_id, p.tx_id,
       p.event_time AS pay_time, r.event_time AS receipt_time, r.pay_channel
FROM p JOIN r ON p.tx_id = r.tx_id
"""

JSON_RECORDS_SQL = """
SELECT log_offset, to_json(struct_pack(order_id, event_type, tx_id, event_time))::VARCHAR AS value FROM order_log
"""

ORDER_PAYMENT_DELAY_STATS_SQL = f"""
WITH d AS (SELECT pay_channel, receipt_time - pay_time AS delay FROM ({RECONCILE_ORDERS_SQL}))
SELECT pay_channel, count(*) AS n, min(delay) AS min_delay, max(delay) AS max_delay, avg(delay) AS mean_delay,
       quantile_disc(delay, 0.5) AS p50, quantile_disc(delay, 0.95) AS p95, quantile_disc(delay, 0.99) AS p99
FROM d GROUP BY pay_channel
"""

UNMATCHED_PAYMENTS_REPORT_SQL = """
SELECT log_offset AS order_offset, order_id, tx_id, event_time AS pay_time FROM order_log o
WHERE event_type = 'pay'
  AND event_time + 900 < (SELECT max(t) FROM (SELECT max(event_time) AS t FROM order_log UNION ALL SELECT max(event_time) FROM receipt_log))
  AND NOT EXISTS (SELECT 1 FROM receipt_log r WHERE r.tx_id = o.tx_id AND r.tx_id <> '' AND r.event_time <= o.event_time + 900)
"""

UNPAID_ORDERS_REPORT_SQL = """
WITH c AS (SELECT order_id, min(event_time) AS create_time FROM order_log WHERE event_type = 'create' GROUP BY order_id)
SELECT order_id, create_time FROM c
WHERE create_time + 900 < (SELECT max(event_time) FROM order_log)
  AND NOT EXISTS (SELECT 1 FROM order_log p WHERE p.order_id = c.order_id AND event_type = 'pay' AND event_time <= create_time + 900)
"""
