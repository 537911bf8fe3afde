"""Rows appear as a whole or not at all, and once however often a micro-batch runs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from eventide.plans import deliveries
from eventide.sinks.published import PublishedStreamWriter, publish, publish_stream, read_published
from tests.oracle import assert_same


def test_published_readings(spark, odd):
    assert_same(deliveries.sensor_published_sink(spark, odd), odd, deliveries.SENSOR_PARTITION_SINK_SQL)


def test_failed_job_publishes_nothing(spark, scratch):
    rows = spark.range(0, 100, 1, 4)
    with pytest.raises(Exception, match="made to fail"):
        publish(rows.withColumn("x", F.when(F.col("id") == 99, F.raise_error(F.lit("made to fail"))).otherwise(1)), scratch)
    assert read_published(spark, scratch, "id long").count() == 0
    for _ in range(2):
        publish(rows, scratch, "once")
    assert read_published(spark, scratch, "id long").count() == 100


def test_micro_batches_are_published_once(spark, scratch):
    source, out = f"{scratch}/in", f"{scratch}/out"
    for start in (0, 10):
        spark.range(start, start + 10).write.mode("append").parquet(source)
        publish_stream(spark.readStream.schema("id long").parquet(source), out, "numbers", f"{scratch}/ckpt")
    again = PublishedStreamWriter(out, "numbers")
    again.commit([again.write(iter(spark.range(10, 20).collect())), None], 1)
    assert sorted(x.id for x in read_published(spark, out, "id long").collect()) == list(range(20))
    assert len(os.listdir(f"{out}/published")) == 2
