"""Log readers enforce the declared schemas; text sources read lines as they are."""

from __future__ import annotations

import os

import pytest

from eventide.sources.tables import SchemaMismatch, read_log, stream_log
from eventide.sources.text import text_scan


def test_batch_reader_rejects_changed_types(spark, scratch):
    # A made-up clickstream whose user ids arrive as text.
    spark.createDataFrame([(1, "u1", 2, 3, "pv", 4)],
                          "log_offset long, user_id string, item_id long, category_id int, behavior string, ts long"
                          ).coalesce(1).write.parquet(os.path.join(scratch, "user_behavior.parquet"))
    with pytest.raises(SchemaMismatch):
        read_log(spark, scratch, "user_behavior")


def test_batch_reader_rejects_missing_columns(spark, scratch):
    spark.createDataFrame([(1, "s1 1 2")], "log_offset long, line string").coalesce(1).write.parquet(
        os.path.join(scratch, "sensor_feed.parquet"))
    with pytest.raises(SchemaMismatch, match="received_at"):
        read_log(spark, scratch, "sensor_feed")


def test_stream_reader_rejects_changed_types(spark, scratch):
    landing = os.path.join(scratch, "landing")
    spark.createDataFrame([(1, "x", "pay", "t", 5)],
                          "log_offset long, order_id string, event_type string, tx_id string, event_time long"
                          ).coalesce(1).write.parquet(landing)
    with pytest.raises(SchemaMismatch):
        stream_log(spark, landing, "order_log", glob="*.parquet")


def test_stream_reader_accepts_declared_shape(spark, odd):
    assert stream_log(spark, odd, "order_log").isStreaming


def test_text_scan_keeps_lines_as_they_are(spark, scratch):
    path = os.path.join(scratch, "words.txt")
    with open(path, "w") as fh:
        fh.write("hello world\n  two  spaces \n\nlast")
    got = [r["line"] for r in text_scan(spark, path).collect()]
    assert got == ["hello world", "  two  spaces ", "", "last"]


def test_scale_settings_size_partitions_to_input():
    from eventide.session import scale_settings
    big = scale_settings(8000, 100 << 40)
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    small = scale_settings(8, 1 << 20)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert "RocksDB" in big["spark.sql.streaming.stateStore.providerClass"]
