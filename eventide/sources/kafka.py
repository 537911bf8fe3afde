"""Kafka input: subscribe to a topic and decode message values as text.

Progress is tracked in the streaming query's checkpoint (not in consumer-group
commits), so a restarted query resumes after the last processed offset. Reading needs
the Spark Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.streaming.jobs import word_count_stream
from eventide.streaming.runner import append_to_files

# Columns of a Kafka source row, as Spark's connector delivers them.
MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, *, starting_offsets: str = "latest",
                 options: dict | None = None) -> DataFrame:
    """A stream of the topic's messages, starting at ``starting_offsets`` (``latest`` by
    default, or ``earliest``, or per-partition JSON) when the checkpoint is new."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def decode_lines(messages: DataFrame) -> DataFrame:
    """Message values as UTF-8 text: ``(log_offset, line)`` with the message offset."""
    return messages.select(F.col("offset").alias("log_offset"), F.col("value").cast("string").alias("line"))


def land_topic_lines(messages: DataFrame, out: str, checkpoint: str, **kw):
    """Append every consumed message as a text row to the table at ``out``."""
    return append_to_files(decode_lines(messages), out, checkpoint, **kw)


def topic_word_count(messages: DataFrame, out: str, checkpoint: str, **kw):
    """Per-token totals of the topic's messages, upserted per micro-batch into ``out``."""
    return word_count_stream(decode_lines(messages), out, checkpoint, **kw)
