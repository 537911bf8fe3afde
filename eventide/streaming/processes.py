"""User code over the rows of each key of a stream, with state that outlives micro-batches and restarts.

Spark calls a stateful processor once for each group of a micro-batch, which costs more than most keys'
rows. Keys are therefore hashed into groups, and each group keeps a map from key to state. A micro-batch reads
and writes the entries of its own keys only, whatever else the map holds. A task holds the
rows of one group and micro-batch, so a source with very large ones should limit them (``files_per_trigger``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from eventide.operators.keyed import each_group
from eventide.session import ship_package

#: Session settings that streams with user code need: state that need not fit memory, of which changes are saved.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

#: Groups that keys are hashed into, unless the caller says otherwise. A checkpoint needs the number it was made with.
GROUPS = 256

#: Takes a key, its state (None at first) and its new rows in order; returns rows to emit, or None, and the new
#: state, or None to forget the key.
ProcessFn = Callable[[tuple, tuple | None, pd.DataFrame], tuple[pd.DataFrame | None, tuple | None]]


class _Processor(StatefulProcessor):
    def __init__(self, keys: list[str], order: list[str], fn: ProcessFn, key_schema: StructType, state_schema: str) -> None:
        self.keys, self.order, self.fn, self.key_schema, self.state_schema = keys, order, fn, key_schema, state_schema

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.states = handle.getMapState("states", self.key_schema, self.state_schema)

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        frames = [frame for frame in rows if len(frame)]
        if not frames:
            return
        held = pd.concat(frames, ignore_index=True).sort_values([*self.keys, *self.order], kind="stable")

        def step(name: tuple, chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            name = tuple(None if pd.isna(x) else getattr(x, "item", lambda x=x: x)() for x in name)
            before = self.states.getValue(name)
            found, state = self.fn(name, None if before is None else tuple(before), pd.concat(chunks))
            if state is not None:
                self.states.updateValue(name, state)
            elif before is not None:
                self.states.removeKey(name)
            if found is not None and len(found):
                yield found

        yield from each_group(iter([held]), self.keys, step)

    def close(self) -> None:
        pass


@contextmanager
def state_store(spark: SparkSession) -> Iterator[None]:
    """Streams started inside use the settings STATE_STORE; the session's own return afterwards."""
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def stateful_process(stream: DataFrame, keys: list[str], order: list[str], fn: ProcessFn, schema: str, state_schema: str,
                     groups: int = GROUPS) -> DataFrame:
    """What ``fn`` emits (``schema``) for the new rows of each key of ``stream``, in append mode.

    ``fn`` gets a key's state as a tuple of ``state_schema``. Null keys are a key of their own. Start the stream
    within :func:`state_store`.
    """
    spark = stream.sparkSession
    ship_package(spark)
    processor = _Processor(keys, order, fn, StructType([stream.schema[name] for name in keys]), state_schema)
    return (stream.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(groups))).groupBy("_group")
            .transformWithStateInPandas(processor, schema, "Append", "None"))
