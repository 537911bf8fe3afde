"""Per-key user code over batch DataFrames, walking each key's rows in order.

Rows are hash-partitioned by key and sorted by key and order inside each partition, so
every key is one contiguous run; one ``mapInPandas`` call per partition walks the runs
and hands each key's rows to the user function as an iterator of chunks. A key is never
held in memory at once, and many keys share one Python call. A key's rows are processed
by one task, as sequential user code over them requires.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from eventide.session import ship_package

# Outputs of many small groups are handed back to Spark together, in frames of about
# this many rows, instead of one Arrow conversion per group.
OUTPUT_BATCH_ROWS = 10_000

GroupFn = Callable[[tuple, Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]


def keyed_process(df: DataFrame, keys: list[str], order: list[str], fn: GroupFn, schema: str) -> DataFrame:
    """Run ``fn(key, chunks)`` once per key over the key's rows in ``order``; ``fn`` may
    keep any state while it walks them and emit any rows (``schema``)."""
    laid_out = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    ship_package(df.sparkSession)
    return laid_out.mapInPandas(lambda batches: each_group(batches, keys, fn), schema)


def each_group(batches: Iterator[pd.DataFrame], group: list[str], fn: GroupFn) -> Iterator[pd.DataFrame]:
    """Call ``fn(key, chunks)`` for every run of equal ``group`` values in sorted batches.

    A run may continue into the next batch; its chunks are produced lazily as ``fn``
    consumes them, and anything ``fn`` leaves unread is skipped.
    """
    runs = _Peekable(_runs(batches, group))
    ready, rows = [], 0
    while runs.peek() is not None:
        key = runs.peek()[0]

        def chunks(key=key):
            while (nxt := runs.peek()) is not None and _same(nxt[0], key):
                runs.pop()
                yield nxt[1]

        produced = chunks()
        for out in fn(key, produced):
            ready.append(out)
            rows += len(out)
            if rows >= OUTPUT_BATCH_ROWS:
                yield pd.concat(ready, ignore_index=True)
                ready, rows = [], 0
        for _ in produced:
            pass
    if ready:
        yield pd.concat(ready, ignore_index=True)


class _Peekable:
    def __init__(self, it):
        self.it, self.head, self.done = it, None, False

    def peek(self):
        if self.head is None and not self.done:
            self.head = next(self.it, None)
            self.done = self.head is None
        return self.head

    def pop(self):
        head, self.head = self.peek(), None
        return head


def _same(a: tuple, b: tuple) -> bool:
    return all(x == y or (pd.isna(x) and pd.isna(y)) for x, y in zip(a, b))


def _runs(batches: Iterator[pd.DataFrame], group: list[str]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """``(key, chunk)`` for each stretch of equal ``group`` values, in batch order."""
    for batch in batches:
        if batch.empty:
            continue
        keys, prev = batch[group], batch[group].shift()
        change = (keys.ne(prev) & ~(keys.isna() & prev.isna())).any(axis=1).to_numpy()
        change[0] = True
        starts = change.nonzero()[0].tolist() + [len(batch)]
        for a, b in zip(starts[:-1], starts[1:]):
            chunk = batch.iloc[a:b]
            yield tuple(chunk[c].iloc[0] for c in group), chunk


