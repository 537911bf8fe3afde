"""Stand-ins for a key-value store and a search index: tasks write JSON lines into a local folder.

A write records a sequence stamp, so that the last write per key wins as in the real store.
"""

from __future__ import annotations

import json
import os
import time
import uuid

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _task_tag() -> str:
    ctx = TaskContext.get()
    if ctx is None:
        return f"driver-{uuid.uuid4().hex}"
    return f"{ctx.stageId()}-{ctx.partitionId()}-{ctx.attemptNumber()}-{uuid.uuid4().hex[:8]}"


class FolderKeyValueStore:
    """``set_many`` appends ``{key, value, seq}`` lines to this task's file."""

    def __init__(self, folder: str):
        os.makedirs(folder, exist_ok=True)
        self.fh = open(os.path.join(folder, f"kv-{_task_tag()}.jsonl"), "w", encoding="utf-8")

    def set_many(self, pairs):
        seq = time.time_ns()
        for i, (k, v) in enumerate(pairs):
            self.fh.write(json.dumps({"key": k, "value": v, "seq": seq + i}, ensure_ascii=False) + "\n")

    def close(self):
        self.fh.close()


def read_key_values(spark: SparkSession, folder: str) -> DataFrame:
    """The store's content: per key, the value of its last write."""
    log = spark.read.schema("key string, value string, seq long").json(folder)
    return log.groupBy("key").agg(F.max_by("value", "seq").alias("value"))


class FolderIndex:
    """``bulk`` parses the request's action/source line pairs and appends documents."""

    def __init__(self, folder: str):
        os.makedirs(folder, exist_ok=True)
        self.fh = open(os.path.join(folder, f"docs-{_task_tag()}.jsonl"), "w", encoding="utf-8")

    def bulk(self, body: str) -> None:
        lines = body.rstrip("\n").split("\n")
        seq = time.time_ns()
        for i in range(0, len(lines), 2):
            action = json.loads(lines[i])["index"]
            doc = {"index": action["_index"], "doc_id": action["_id"], "source": lines[i + 1], "seq": seq + i}
            self.fh.write(json.dumps(doc, ensure_ascii=False) + "\n")

    def close(self) -> None:
        self.fh.close()


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index content: per ``(index, doc_id)``, the source of its last indexing."""
    log = spark.read.schema("index string, doc_id string, source string, seq long").json(folder)
    return log.groupBy("index", "doc_id").agg(F.max_by("source", "seq").alias("source"))
