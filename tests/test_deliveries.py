"""Sink jobs: what lands in each (stand-in) store equals the readings it was given."""

from __future__ import annotations

import json
import os

import pytest

from eventide.plans import deliveries
from eventide.sinks.writers import bulk_body, index_documents, write_key_values
from tests import stores
from tests.oracle import assert_same

CASES = [
    (deliveries.labeled_result_sink, deliveries.LABELED_RESULT_SINK_SQL),
    (deliveries.sensor_kafka_sink, deliveries.SENSOR_KAFKA_SINK_SQL),
    (deliveries.sensor_jdbc_sink, deliveries.SENSOR_JDBC_SINK_SQL),
    (deliveries.sensor_partition_sink, deliveries.SENSOR_PARTITION_SINK_SQL),
    (deliveries.sensor_latest_kv_sink, deliveries.SENSOR_LATEST_KV_SINK_SQL),
    (deliveries.sensor_document_index, deliveries.SENSOR_DOCUMENT_INDEX_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same(query(spark, folder), folder, sql)


def test_label_may_be_absent(spark, odd):
    rows = deliveries.labeled_result_sink(spark, odd, label=None)
    assert rows.where("label IS NOT NULL").count() == 0 and rows.count() > 0


def test_rewriting_store_changes_nothing(spark, odd, scratch):
    pairs = deliveries.latest_readings(deliveries.sensor_readings(spark, odd))
    write_key_values(pairs, lambda: stores.FolderKeyValueStore(scratch), 7)
    first = sorted(tuple(r) for r in stores.read_key_values(spark, scratch).collect())
    write_key_values(pairs, lambda: stores.FolderKeyValueStore(scratch), 3)
    assert sorted(tuple(r) for r in stores.read_key_values(spark, scratch).collect()) == first


def test_stores_hold_what_the_jobs_return(spark, odd, scratch):
    entries = deliveries.sensor_latest_kv_sink(spark, odd, lambda: stores.FolderKeyValueStore(f"{scratch}/kv"), 7)
    documents = deliveries.sensor_document_index(spark, odd, "levels", lambda: stores.FolderIndex(f"{scratch}/index"), 7)
    assert sorted(stores.read_key_values(spark, f"{scratch}/kv").collect()) == sorted(entries.collect())
    assert sorted(stores.read_index(spark, f"{scratch}/index").collect()) == sorted(documents.collect())


def test_failed_task_leaves_no_rows(spark, scratch):
    from eventide.sinks.folder import JsonLinesWriter
    from eventide.sinks.writers import write_per_task

    class Failing(JsonLinesWriter):
        def write(self, record):
            super().write(record)
            if record["id"] == 7:
                raise RuntimeError("disk full")

        def close(self):
            super().close()
            open(f"{scratch}/closed-{self.final[-11:]}", "w").close()

    with pytest.raises(Exception, match="disk full"):
        write_per_task(spark.range(8).coalesce(1), lambda: Failing(f"{scratch}/out"))
    assert os.listdir(scratch).count("closed-00000.jsonl") == 1
    assert [name for name in os.listdir(f"{scratch}/out") if not name.startswith("_")] == []


def test_bulk_body_shape():
    body = bulk_body([("sensor", "s1", '{"id":"s1","ts":1,"vc":2}')])
    action, source = body.rstrip("\n").split("\n")
    assert json.loads(action) == {"index": {"_index": "sensor", "_id": "s1"}}
    assert json.loads(source)["vc"] == 2


def test_writer_closed_on_failure(spark, scratch):
    class Failing:
        def __init__(self):
            self.buf = []

        def bulk(self, body):
            raise RuntimeError("index unavailable")

        def close(self):
            with open(f"{scratch}/closed", "a") as fh:
                fh.write("x")

    docs = spark.createDataFrame([("i", "d", "{}")], "index string, doc_id string, source string").coalesce(1)
    with pytest.raises(Exception):
        index_documents(docs, Failing, 10)
    assert open(f"{scratch}/closed").read().startswith("x")


def test_streamed_latest_values_equal_batch(spark, odd, scratch):
    import os

    import pyarrow.parquet as pq

    from eventide.functions.parsing import readings
    from eventide.sinks.writers import stream_documents, stream_key_values
    from eventide.sources.tables import stream_log
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    table = pq.read_table(os.path.join(odd, "sensor_feed.parquet")).sort_by("log_offset")
    step = -(-table.num_rows // 3)
    for i in range(3):
        path = os.path.join(landing, f"p{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    kv, idx = os.path.join(scratch, "kv"), os.path.join(scratch, "idx")
    src = readings(stream_log(spark, landing, "sensor_feed", glob="*.parquet", files_per_trigger=1))
    stream_key_values(src, "id", "log_offset", ["id", "ts", "vc"], lambda: stores.FolderKeyValueStore(kv),
                      os.path.join(scratch, "c1"))
    stream_documents(src, "sensor", "id", "log_offset", ["id", "ts", "vc"], lambda: stores.FolderIndex(idx),
                     os.path.join(scratch, "c2"))
    want = sorted(tuple(r) for r in deliveries.latest_readings(deliveries.sensor_readings(spark, odd)).collect())
    assert sorted(tuple(r) for r in stores.read_key_values(spark, kv).collect()) == want
    got_docs = sorted((r["doc_id"], r["source"]) for r in stores.read_index(spark, idx).collect())
    assert got_docs == want


def test_jdbc_writer_passes_batching_and_credentials(spark, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    from eventide.sinks.writers import write_jdbc
    calls = {}

    def fake_jdbc(self, url, table, mode=None, properties=None):
        calls.update(url=url, table=table, mode=mode, properties=properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_jdbc)
    rows = spark.createDataFrame([("s1", 1, 2)], "id string, ts long, vc int")
    # Made-up address and credentials for the test.
    write_jdbc(rows, "jdbc:example://db/test", "sensor", user="u", password="p", batch_size=250, num_connections=4)
    assert calls["url"] == "jdbc:example://db/test" and calls["table"] == "sensor"
    assert calls["properties"] == {"batchsize": "250", "user": "u", "password": "p", "numPartitions": "4"}


def smoke_folder() -> str:
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_kafka_writer_options(spark, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    from eventide.sinks.writers import write_kafka
    seen = {}
    original_options = DataFrameWriter.options

    def record_options(self, **opts):
        seen.update(opts)
        return original_options(self, **opts)

    monkeypatch.setattr(DataFrameWriter, "options", record_options)
    monkeypatch.setattr(DataFrameWriter, "save", lambda self, *a, **k: seen.setdefault("saved", True))
    msgs = deliveries.reading_messages(deliveries.sensor_readings(spark, smoke_folder()))
    write_kafka(msgs, "broker:9092", "sensor", {"kafka.security.protocol": "SSL"})
    assert seen == {"kafka.bootstrap.servers": "broker:9092", "topic": "sensor",
                    "kafka.security.protocol": "SSL", "saved": True}
    assert msgs.where("message_key IS NOT NULL").count() == 0


def test_kafka_source_subscribes_from_latest_by_default(spark, monkeypatch):
    from pyspark.sql.streaming.readwriter import DataStreamReader

    from eventide.sources.kafka import kafka_stream
    seen = {}
    original_option = DataStreamReader.option

    def record_option(self, key, value):
        seen[key] = value
        return original_option(self, key, value)

    monkeypatch.setattr(DataStreamReader, "option", record_option)
    monkeypatch.setattr(DataStreamReader, "load", lambda self, *a, **k: "loaded")
    assert kafka_stream(spark, "broker:9092", "chat") == "loaded"
    assert seen == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "chat", "startingOffsets": "latest"}
    seen.clear()
    kafka_stream(spark, "broker:9092", "chat", starting_offsets="earliest")
    assert seen["startingOffsets"] == "earliest"
