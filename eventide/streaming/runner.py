"""Running streaming queries and the result tables they write.

Append-only results go to the parquet file sink, whose commit log makes each
micro-batch land exactly once. Update-mode results (changed aggregates) go to a table of
*levels*, each of which holds the latest rows of the keys that some micro-batches changed.
A micro-batch writes a level of its own and merges earlier ones of the same size into it,
so there are only as many levels as its number has binary digits, and a row is written
again as often at most. Which levels merge depends on that number alone: a micro-batch
that is run again finds the same ones and replaces its own output.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventide.session import filesystem


def drain(writer: DataStreamWriter, checkpoint: str, *, trigger_once_available: bool = True) -> StreamingQuery:
    """Start ``writer`` with its checkpoint and, by default, process everything available
    now (in as many micro-batches as the source limits allow), then stop.

    Pass ``trigger_once_available=False`` to keep the query running; the caller stops it.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger_once_available:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if trigger_once_available:
        query.awaitTermination()
        err = query.exception()
        if err is not None:
            raise RuntimeError(f"streaming query failed: {err}")
    return query


def append_to_files(stream: DataFrame, out: str, checkpoint: str, **kw) -> StreamingQuery:
    """Append a stream's rows to a parquet table at ``out``, exactly once per micro-batch."""
    return drain(stream.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint, **kw)


#: A level: the number of the latest micro-batch in it, and how many it covers.
Level = tuple[int, int]


def level_path(out: str, level: Level) -> str:
    return f"{out}/batch_id={level[0]}/merged={level[1]}"


def merged_levels(batch_id: int) -> list[Level]:
    """The levels that a micro-batch merges with its own rows: one for each 1 at the end of its binary number."""
    last, size, found = batch_id - 1, 1, []
    while batch_id & size:
        found.append((last, size))
        last, size = last - size, 2 * size
    return found


def levels_before(batch_id: int) -> list[Level]:
    """The levels that cover all micro-batches before this one: one for each 1 of its binary number."""
    found, end = [], batch_id
    while end:
        size = end & -end
        found.append((end - 1, size))
        end -= size
    return found


def _latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's row of the latest micro-batch, with ``batch_id``."""
    values = [name for name in rows.columns if name not in keys and name != "merged"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{name}").alias(name) for name in values])


def level_writer(keys: list[str], out: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that puts each micro-batch's rows, one for a key, into the levels at ``out``."""
    written: set[Level] = set()

    def write(batch: DataFrame, batch_id: int) -> None:
        merged = merged_levels(batch_id)
        rows = batch
        if merged:
            held = batch.sparkSession.read.option("basePath", out).parquet(*[level_path(out, level) for level in merged])
            rows = _latest(held.drop("merged").unionByName(batch.withColumn("batch_id", F.lit(batch_id))), keys).drop("batch_id")
        level = (batch_id, 1 << len(merged))
        rows.write.mode("overwrite").parquet(level_path(out, level))
        # What the micro-batch before this one merged is needed no more: that one is complete.
        for old in written.intersection(merged_levels(batch_id - 1) if batch_id else []):
            files, path = filesystem(level_path(out, old))
            files.delete_dir(path)
            written.discard(old)
        written.add(level)

    return write


def upsert_levels(stream: DataFrame, keys: list[str], out: str, checkpoint: str, mode: str = "update", **kw) -> StreamingQuery:
    """Keep the latest row of each key of a stream, such as a stateful aggregation's changes, in a table at ``out``.

    Read it with :func:`read_latest`. A micro-batch holds one row for a key at most.
    """
    return drain(stream.writeStream.outputMode(mode).foreachBatch(level_writer(keys, out)), checkpoint, **kw)


#: What reading a table says that no micro-batch has written to yet.
_NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def current_levels(files: list[str]) -> list[Level]:
    """The levels that together cover all micro-batches once, among those that files are left of."""
    names = (re.search(r"batch_id=(\d+)/merged=(\d+)/", unquote(file)) for file in files)
    found, first = [], None
    for last, size in sorted({(int(x[1]), int(x[2])) for x in names if x}, reverse=True):
        if first is None or last < first:
            found.append((last, size))
            first = last - size + 1
    return found


def read_latest(spark: SparkSession, out: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """Current state of a table of levels: per key, the row of the latest micro-batch.

    Null keys are a key of their own. A table without any micro-batch gives an empty one of ``schema``.
    """
    try:
        levels = current_levels(spark.read.parquet(out).inputFiles())
    except AnalysisException as error:
        if schema is None or error.getCondition() not in _NOTHING_WRITTEN:
            raise
        return spark.createDataFrame([], schema)
    return read_levels(spark, out, levels, keys)


def read_levels(spark: SparkSession, out: str, levels: list[Level], keys: list[str]) -> DataFrame:
    """Per key, the row of the latest micro-batch in the given levels."""
    rows = spark.read.option("basePath", out).parquet(*[level_path(out, level) for level in levels])
    return _latest(rows, keys).drop("batch_id")


def read_files(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """A file-sink table; empty (with ``schema``) when nothing was committed."""
    try:
        return spark.read.parquet(out)
    except AnalysisException as error:
        if error.getCondition() not in _NOTHING_WRITTEN:
            raise
        return spark.createDataFrame([], schema)
