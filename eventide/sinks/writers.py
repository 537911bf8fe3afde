"""Result sinks: labeled result tables, Kafka, JDBC, per-task writers, key-value stores and
search indexes.

Row-at-a-time delivery is replaced by per-partition batches: each task opens one
connection, sends rows in chunks of a configurable size and closes the connection even
when sending fails. Addresses and credentials always come from the caller.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Callable, Iterable, Iterator
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.json import json_payload
from eventide.session import ship_package
from eventide.streaming.runner import drain, level_path


# --- labeled result table ------------------------------------------------------------

def labeled(df: DataFrame, label: str | None) -> DataFrame:
    """Prefix rows with a ``label`` column (null when no label is given)."""
    return df.select(F.lit(label).cast("string").alias("label"), *df.columns)


def write_labeled(df: DataFrame, out: str, label: str | None, mode: str = "append") -> None:
    """Write ``df`` under ``label`` to the parquet table at ``out``."""
    labeled(df, label).write.mode(mode).parquet(out)


def stream_labeled(stream: DataFrame, out: str, label: str | None, checkpoint: str, output_mode: str = "append", **kw):
    """Streaming form: append mode uses the file sink; update mode keeps each micro-batch's
    changed rows as a level of its own, for :func:`eventide.streaming.runner.read_latest`."""
    rows = labeled(stream, label)
    if output_mode == "append":
        return drain(rows.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint, **kw)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(level_path(out, (batch_id, 1)))

    return drain(rows.writeStream.outputMode(output_mode).foreachBatch(write), checkpoint, **kw)


# --- Kafka ---------------------------------------------------------------------------

def kafka_messages(df: DataFrame, value_columns: list[str], key: str | None = None) -> DataFrame:
    """Messages ``(message_key, value)``: compact JSON of ``value_columns``, and the key
    column as text or null (no message key)."""
    key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(key_col.alias("message_key"), json_payload(value_columns).alias("value"))


def _kafka_options(bootstrap_servers: str, topic: str, options: dict | None) -> dict:
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}
    opts.update(options or {})
    return opts


def write_kafka(messages: DataFrame, bootstrap_servers: str, topic: str, options: dict | None = None) -> None:
    """Publish ``(message_key, value)`` rows to ``topic`` (needs the Spark Kafka connector)."""
    (messages.select(F.col("message_key").alias("key"), "value").write.format("kafka")
     .options(**_kafka_options(bootstrap_servers, topic, options)).save())


def stream_kafka(messages: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str,
                 options: dict | None = None, **kw):
    """Streaming form of :func:`write_kafka`; progress is in ``checkpoint``."""
    writer = (messages.select(F.col("message_key").alias("key"), "value").writeStream.format("kafka")
              .options(**_kafka_options(bootstrap_servers, topic, options)))
    return drain(writer, checkpoint, **kw)


# --- JDBC ------------------------------------------------------------------------------

def write_jdbc(df: DataFrame, url: str, table: str, *, user: str | None = None, password: str | None = None,
               batch_size: int = 1000, driver: str | None = None, num_connections: int | None = None) -> None:
    """Append rows to a database table with batched ``INSERT``s; never an upsert.

    ``num_connections`` caps concurrent connections (partitions are merged down to it).
    """
    props = {"batchsize": str(batch_size)}
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver:
        props["driver"] = driver
    if num_connections:
        props["numPartitions"] = str(num_connections)
    df.write.mode("append").jdbc(url, table, properties=props)


def stream_jdbc(stream: DataFrame, url: str, table: str, checkpoint: str, **jdbc_kw):
    """Streaming form of :func:`write_jdbc`, one batched append per micro-batch.

    Every row arrives at least once: a micro-batch that is repeated after a failure inserts its rows again.
    Where that matters, include a key of the row and let a unique index of the table reject copies.
    """
    kw = {k: jdbc_kw.pop(k) for k in ("trigger_once_available",) if k in jdbc_kw}
    return drain(stream.writeStream.foreachBatch(lambda b, _i: write_jdbc(b, url, table, **jdbc_kw)), checkpoint, **kw)


# --- per-task writers ----------------------------------------------------------------

class RecordWriter(Protocol):
    def write(self, record: dict) -> None: ...

    def commit(self) -> None: ...

    def close(self) -> None: ...


def write_per_task(df: DataFrame, open_writer: Callable[[], RecordWriter]) -> None:
    """Open one writer per task, give it each of the task's rows, commit, and close it even on failure."""

    def run(rows: Iterable) -> None:
        writer = open_writer()
        try:
            for row in rows:
                writer.write(row.asDict())
            writer.commit()
        finally:
            writer.close()

    ship_package(df.sparkSession)
    df.foreachPartition(run)


# --- key-value stores ----------------------------------------------------------------

class KeyValueClient(Protocol):
    def set_many(self, pairs: list[tuple[str, str]]) -> None: ...

    def close(self) -> None: ...


def latest_json_by_key(df: DataFrame, key: str, order: str, value_columns: list[str]) -> DataFrame:
    """Per key, the JSON of its row with the largest ``order``: ``(key, value)``.

    ``max_by`` aggregates partially before the exchange, so a hot key costs one row.
    """
    return (df.groupBy(F.col(key).alias("key"))
            .agg(F.max_by(json_payload(value_columns), F.col(order)).alias("value")))


def _chunks(items: Iterator, size: int) -> Iterator[list]:
    while True:
        chunk = list(itertools.islice(items, size))
        if not chunk:
            return
        yield chunk


def write_key_values(pairs: DataFrame, open_client: Callable[[], KeyValueClient], batch_size: int = 500) -> None:
    """``SET key value`` for every row, pipelined in chunks, one client per task.

    Writing the same pairs again leaves the store unchanged.
    """

    def run(rows: Iterable) -> None:
        client = open_client()
        try:
            for chunk in _chunks(((r["key"], r["value"]) for r in rows), batch_size):
                client.set_many(chunk)
        finally:
            client.close()

    ship_package(pairs.sparkSession)
    pairs.select("key", "value").foreachPartition(run)


def redis_client_factory(host: str, port: int = 6379, **kw) -> Callable[[], KeyValueClient]:
    """A factory of Redis clients (requires the ``redis`` package on executors)."""

    def open_client() -> KeyValueClient:
        import redis

        conn = redis.Redis(host=host, port=port, **kw)

        class _Client:
            def set_many(self, pairs):
                pipe = conn.pipeline(transaction=False)
                for k, v in pairs:
                    pipe.set(k, v)
                pipe.execute()

            def close(self):
                conn.close()

        return _Client()

    return open_client


# --- search indexes --------------------------------------------------------------------

class IndexClient(Protocol):
    def bulk(self, body: str) -> None: ...

    def close(self) -> None: ...


def bulk_body(docs: list[tuple[str, str, str]]) -> str:
    """Bulk request text: an ``index`` action line and a source line per document."""
    lines = []
    for index, doc_id, source in docs:
        lines.append(json.dumps({"index": {"_index": index, "_id": doc_id}}, separators=(",", ":")))
        lines.append(source)
    return "\n".join(lines) + "\n"


def index_documents(docs: DataFrame, open_client: Callable[[], IndexClient], flush_size: int = 500) -> None:
    """Index ``(index, doc_id, source)`` rows with bulk requests of ``flush_size`` actions.

    Documents are addressed by ``doc_id``, so indexing the same input again changes nothing.
    """

    def run(rows: Iterable) -> None:
        client = open_client()
        try:
            for chunk in _chunks(((r["index"], r["doc_id"], r["source"]) for r in rows), flush_size):
                client.bulk(bulk_body(chunk))
        finally:
            client.close()

    ship_package(docs.sparkSession)
    docs.select("index", "doc_id", "source").foreachPartition(run)


def http_index_client_factory(base_url: str, post: Callable[[str, str], None]) -> Callable[[], IndexClient]:
    """A factory of bulk clients that send bodies with ``post(url, body)`` (caller-supplied
    transport, for example an authenticated HTTP session)."""

    def open_client() -> IndexClient:
        class _Client:
            def bulk(self, body):
                post(f"{base_url.rstrip('/')}/_bulk", body)

            def close(self):
                pass

        return _Client()

    return open_client


# --- streaming forms of the store writers ---------------------------------------------

def stream_key_values(stream: DataFrame, key: str, order: str, value_columns: list[str],
                      open_client: Callable[[], KeyValueClient], checkpoint: str, batch_size: int = 500, **kw):
    """Per micro-batch, write each key's latest row (largest ``order``) as JSON.

    Batches arrive in stream order, so the store ends with each key's latest row when
    the stream arrives in ``order``; a re-executed batch writes the same pairs again,
    which leaves the store unchanged.
    """

    def write(batch: DataFrame, _batch_id: int) -> None:
        write_key_values(latest_json_by_key(batch, key, order, value_columns), open_client, batch_size)

    return drain(stream.writeStream.foreachBatch(write), checkpoint, **kw)


def stream_documents(stream: DataFrame, index: str, key: str, order: str, value_columns: list[str],
                     open_client: Callable[[], IndexClient], checkpoint: str, flush_size: int = 500, **kw):
    """Per micro-batch, index each key's latest row as the document ``key`` in ``index``."""

    def write(batch: DataFrame, _batch_id: int) -> None:
        docs = latest_json_by_key(batch, key, order, value_columns).select(
            F.lit(index).alias("index"), F.col("key").alias("doc_id"), F.col("value").alias("source"))
        index_documents(docs, open_client, flush_size)

    return drain(stream.writeStream.foreachBatch(write), checkpoint, **kw)
