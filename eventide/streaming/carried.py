"""Streams whose micro-batches go through the batch operators, with a table carried from one to the next.

The operators split hot keys over tasks, so a micro-batch may hold one key only and be as large as a whole
log. What later micro-batches need (totals per key, open sessions) is a table in the stream's
checkpoint folder. It has two places that take turns: a micro-batch reads what the one before it left and
writes the other place. A micro-batch that is run again therefore finds the same input and replaces its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.running import Running, running_aggregate
from eventide.operators.windows import gap_sessions
from eventide.session import materialize
from eventide.streaming.runner import drain

#: Takes a micro-batch and the table carried to it (None at first); returns the rows to append and the table to carry on.
Step = Callable[[DataFrame, DataFrame | None], tuple[DataFrame, DataFrame]]


def append_carried(stream: DataFrame, step: Step, out: str, checkpoint: str, **kw) -> StreamingQuery:
    """Append what ``step`` makes of each micro-batch to the table at ``out``, one folder per micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        places = [f"{checkpoint}/carried/{i}" for i in (0, 1)]
        held = batch.sparkSession.read.parquet(places[(batch_id - 1) % 2]) if batch_id else None
        staged = f"{checkpoint}/carried/rows"  # one place, which the next micro-batch takes over
        batch.write.mode("overwrite").parquet(staged)
        rows, carried = step(batch.sparkSession.read.parquet(staged), held)
        rows.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        carried.write.mode("overwrite").parquet(places[batch_id % 2])

    return drain(stream.writeStream.foreachBatch(write), checkpoint, **kw)


def running_step(keys: list[str], order: list[str], aggs: dict[str, Running]) -> Step:
    """Running aggregates as in :func:`eventide.operators.running.running_aggregate`, continued over micro-batches.

    The first column of ``order`` is never null in the stream: carried totals join the rows with a null there,
    which sorts before all of them.
    """
    inner = {name: Running(agg.kind, F.col(f"_{name}")) for name, agg in aggs.items()}

    def step(batch: DataFrame, held: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        rows = batch.withColumns({f"_{name}": agg.expr for name, agg in aggs.items()})
        if held is not None:
            rows = rows.unionByName(held, allowMissingColumns=True)
        running = running_aggregate(rows, keys, order, inner).where(F.col(order[0]).isNotNull())
        totals = rows.groupBy(*keys).agg(*[agg.over_all().alias(f"_{name}") for name, agg in inner.items()])
        return running.select(*batch.columns, *aggs), totals

    return step


def session_step(gap_us: int) -> Step:
    """Sessions per word of lines ``(received_at, word)``, each once, when a line after its end has arrived.

    ``word`` is null for a line without words: it closes sessions but belongs to none. Lines come in
    the order of ``received_at``. An open session is carried as its first time, last time and count.
    """

    def step(batch: DataFrame, held: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        latest = batch.agg(F.max(F.unix_micros("received_at"))).first()[0]
        points = batch.where("word IS NOT NULL").select("word", F.unix_micros("received_at").alias("t"), F.lit(1).alias("n"))
        if held is not None:
            points = points.unionByName(held.select("word", F.col("last").alias("t"), "n"))
        found = gap_sessions(points, ["word"], "t", gap_us, {"n": F.col("n")})
        start = F.col("session_start_us")
        if held is not None:
            before = held.select("word", F.col("last").alias("session_start_us"), "first")
            found, start = found.join(before, ["word", "session_start_us"], "left"), F.coalesce("first", start)
        found = materialize(found.select("word", start.alias("first"), "session_end_us", "n"), "sessions")
        closed = F.lit(False) if latest is None else F.col("session_end_us") < latest
        return (found.where(closed).select("word", F.timestamp_micros("first").alias("session_start"),
                                           F.timestamp_micros("session_end_us").alias("session_end"), "n"),
                found.where(~closed).select("word", "first", (F.col("session_end_us") - gap_us).alias("last"), "n"))

    return step
