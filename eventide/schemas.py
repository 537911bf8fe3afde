"""Declared schemas of the raw logs and of the records parsed from them.

Every reader in this package reads with these schemas and fails on a mismatch, so a
changed upstream format stops a job instead of silently producing nulls.
"""

from __future__ import annotations

from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


USER_BEHAVIOR = _schema(("log_offset", LongType()), ("user_id", LongType()), ("item_id", LongType()),
                        ("category_id", IntegerType()), ("behavior", StringType()), ("ts", LongType()))

AD_CLICK_LOG = _schema(("log_offset", LongType()), ("user_id", LongType()), ("ad_id", LongType()),
                       ("province", StringType()), ("city", StringType()), ("ts", LongType()))

MARKETING_EVENTS = _schema(("log_offset", LongType()), ("user_id", LongType()), ("behavior", StringType()),
                           ("channel", StringType()), ("ts_ms", LongType()))

ORDER_LOG = _schema(("log_offset", LongType()), ("order_id", LongType()), ("event_type", StringType()),
                    ("tx_id", StringType()), ("event_time", LongType()))

RECEIPT_LOG = _schema(("log_offset", LongType()), ("tx_id", StringType()), ("pay_channel", StringType()),
                      ("event_time", LongType()))

SENSOR_FEED = _schema(("log_offset", LongType()), ("received_at", TimestampType()), ("line", StringType()))

TEXT_LINES = _schema(("log_offset", LongType()), ("received_at", TimestampType()), ("line", StringType()))

LOGIN_LOG = _schema(("log_offset", LongType()), ("user_id", LongType()), ("ip", StringType()),
                    ("status", StringType()), ("ts", LongType()))

LOGS: dict[str, StructType] = {
    "user_behavior": USER_BEHAVIOR,
    "ad_click_log": AD_CLICK_LOG,
    "marketing_events": MARKETING_EVENTS,
    "order_log": ORDER_LOG,
    "receipt_log": RECEIPT_LOG,
    "sensor_feed": SENSOR_FEED,
    "text_lines": TEXT_LINES,
    "login_log": LOGIN_LOG,
}

# A water-level reading parsed from a sensor line: sensor id, epoch seconds, level.
READING = _schema(("log_offset", LongType()), ("id", StringType()), ("ts", LongType()), ("vc", IntegerType()))


def same_shape(actual: StructType, declared: StructType) -> bool:
    """Names and types equal, in order; nullability is not compared."""
    return [(f.name, f.dataType) for f in actual.fields] == [(f.name, f.dataType) for f in declared.fields]


# Records as the raw text logs carry them, in field order (comma-delimited, no header).
USER_BEHAVIOR_RECORD = _schema(("user_id", LongType()), ("item_id", LongType()), ("category_id", IntegerType()),
                               ("behavior", StringType()), ("ts", LongType()))
AD_CLICK_RECORD = _schema(("user_id", LongType()), ("ad_id", LongType()), ("province", StringType()),
                          ("city", StringType()), ("ts", LongType()))
ORDER_RECORD = _schema(("order_id", LongType()), ("event_type", StringType()), ("tx_id", StringType()),
                       ("event_time", LongType()))
RECEIPT_RECORD = _schema(("tx_id", StringType()), ("pay_channel", StringType()), ("event_time", LongType()))
# A sensor reading as a space-delimited line: id, epoch seconds, level.
SENSOR_RECORD = _schema(("id", StringType()), ("ts", LongType()), ("vc", IntegerType()))
