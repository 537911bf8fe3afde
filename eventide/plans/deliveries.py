"""Delivery jobs: sensor readings written to result tables, topics, databases, per-task
writers, key-value stores and search indexes (``sensor_feed``).

Jobs that need an external service take its address and credentials as arguments.
Jobs for key-value stores and indexes write the entries to a table first, send them on where the
caller names a store, and return the table; the Kafka and JDBC forms return the exact rows to publish or insert.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.sensors import READINGS_CTE, sensor_readings
from eventide.session import materialize, new_run_dir
from eventide.sinks.folder import json_lines_writer
from eventide.sinks.published import publish, read_published
from eventide.sinks.writers import (IndexClient, KeyValueClient, index_documents, kafka_messages, latest_json_by_key, write_jdbc,
                                    write_kafka, write_key_values, write_labeled, write_per_task)

READING_COLUMNS = ["id", "ts", "vc"]


def labeled_result_sink(spark: SparkSession, folder: str, label: str | None = "sensor") -> DataFrame:
    """Valid readings written to a result table under ``label``; returns the written table."""
    out = new_run_dir(spark, "labeled_result_sink")
    write_labeled(sensor_readings(spark, folder), out, label)
    return spark.read.parquet(out)


def reading_messages(readings: DataFrame) -> DataFrame:
    """Readings as Kafka messages: no key, compact JSON ``{"id","ts","vc"}`` as value."""
    return kafka_messages(readings, READING_COLUMNS)


def sensor_kafka_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The messages publishing every reading produces (publish with
    :func:`eventide.sinks.writers.write_kafka`)."""
    return reading_messages(sensor_readings(spark, folder))


def publish_readings(spark: SparkSession, folder: str, bootstrap_servers: str, topic: str,
                     options: dict | None = None) -> None:
    write_kafka(reading_messages(sensor_readings(spark, folder)), bootstrap_servers, topic, options)


def sensor_jdbc_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The rows appending every reading inserts: ``(id, ts, vc)`` (insert with
    :func:`insert_readings`)."""
    return sensor_readings(spark, folder).select(*READING_COLUMNS)


def insert_readings(spark: SparkSession, folder: str, url: str, table: str, **jdbc_kw) -> None:
    """Append every reading to a database table in batched inserts."""
    write_jdbc(sensor_jdbc_sink(spark, folder), url, table, **jdbc_kw)


def sensor_partition_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Readings delivered through one writer per task; returns what the writers received."""
    out = new_run_dir(spark, "sensor_partition_sink")
    write_per_task(sensor_readings(spark, folder), json_lines_writer(out))
    return spark.read.schema("log_offset long, id string, ts long, vc int").json(out)


def sensor_published_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Readings delivered as a whole: none is visible before all are written. Returns what was published."""
    out = new_run_dir(spark, "sensor_published_sink")
    publish(sensor_readings(spark, folder), out)
    return read_published(spark, out, "log_offset long, id string, ts long, vc int")


def latest_readings(readings: DataFrame) -> DataFrame:
    """Per sensor, the JSON of its latest reading (largest offset): ``(key, value)``."""
    return latest_json_by_key(readings, "id", "log_offset", READING_COLUMNS)


def sensor_latest_kv_sink(spark: SparkSession, folder: str, open_client: Callable[[], KeyValueClient] | None = None,
                          batch_size: int = 500) -> DataFrame:
    """Each sensor's latest reading as an entry of a key-value store, sent through ``open_client`` if given."""
    entries = materialize(latest_readings(sensor_readings(spark, folder)), "sensor_latest_kv_sink")
    if open_client is not None:
        write_key_values(entries, open_client, batch_size)
    return entries


def sensor_documents(readings: DataFrame, index: str) -> DataFrame:
    """Per sensor, its latest reading as a document ``(index, doc_id, source)``."""
    return latest_readings(readings).select(F.lit(index).alias("index"), F.col("key").alias("doc_id"),
                                            F.col("value").alias("source"))


def sensor_document_index(spark: SparkSession, folder: str, index: str = "sensor",
                          open_client: Callable[[], IndexClient] | None = None, flush_size: int = 500) -> DataFrame:
    """Each sensor's latest reading as a document of a search index, sent through ``open_client`` if given."""
    documents = materialize(sensor_documents(sensor_readings(spark, folder), index), "sensor_document_index")
    if open_client is not None:
        index_documents(documents, open_client, flush_size)
    return documents


# The JSON of a reading as DuckDB writes it; used by the statements below.
_READING_JSON = "to_json(struct_pack(id, ts, vc))::VARCHAR"

SENSOR_KAFKA_SINK_SQL = READINGS_CTE + f"SELECT CAST(NULL AS VARCHAR) AS message_key, {_READING_JSON} AS value FROM r"

SENSOR_JDBC_SINK_SQL = READINGS_CTE + "SELECT id, ts, vc FROM r"

LABELED_RESULT_SINK_SQL = READINGS_CTE + "SELECT 'sensor' AS label, log_offset, id, ts, vc FROM r"

SENSOR_PARTITION_SINK_SQL = READINGS_CTE + "SELECT log_offset, id, ts, vc FROM r"

SENSOR_LATEST_KV_SINK_SQL = READINGS_CTE + f"""
SELECT id AS key, arg_max({_READING_JSON}, log_offset) AS value FROM r GROUP BY id
"""

SENSOR_DOCUMENT_INDEX_SQL = READINGS_CTE + f"""
SELECT 'sensor' AS index, id AS doc_id, arg_max({_READING_JSON}, log_offset) AS source FROM r GROUP BY id
"""
