"""Streaming forms of the window operators over a stream of tokens.

Each takes a token stream with a time column on which a watermark is set (see
:func:`timed_tokens`) and runs in append mode: a window is emitted once, when the
watermark passes its end, and rows that arrive for a closed window are dropped. Run
them with :func:`eventide.streaming.runner.append_to_files`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.functions.parsing import tokens
from eventide.session import ship_package
from eventide.streaming.stateful import STATE_GROUPS


def timed_tokens(lines: DataFrame, time_col: str = "received_at", delay: str = "0 seconds") -> DataFrame:
    """Tokens ``(log_offset, position, word, <time_col>)`` of a line stream, with a
    watermark ``delay`` behind the latest ``time_col`` seen."""
    return (lines.withWatermark(time_col, delay)
            .select("log_offset", time_col, F.posexplode(tokens(F.col("line"))).alias("position", "word")))


def _bounds(col: str = "w") -> list:
    return [F.col(f"{col}.start").alias("window_start"), F.col(f"{col}.end").alias("window_end")]


def window_counts(toks: DataFrame, time_col: str, size: str, slide: str | None = None) -> DataFrame:
    """Tokens per word in tumbling (or, with ``slide``, sliding) windows."""
    win = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return (toks.groupBy("word", win.alias("w")).agg(F.count(F.lit(1)).alias("n"))
            .select("word", *_bounds(), "n"))


def session_counts(toks: DataFrame, time_col: str, gap: str) -> DataFrame:
    """Tokens per word in sessions closed by more than ``gap`` without the word; a
    session ends at its last time plus the gap."""
    return (toks.groupBy("word", F.session_window(time_col, gap).alias("w")).agg(F.count(F.lit(1)).alias("n"))
            .select("word", F.col("w.start").alias("session_start"), F.col("w.end").alias("session_end"), "n"))


def window_first_word(toks: DataFrame, time_col: str, size: str) -> DataFrame:
    """Per window, over all tokens: the first token in arrival order and the token count."""
    return (toks.groupBy(F.window(time_col, size).alias("w"))
            .agg(F.min_by("word", F.struct("log_offset", "position")).alias("first_word"),
                 F.count(F.lit(1)).alias("n"))
            .select(*_bounds(), "first_word", "n"))


def _window_elements(toks: DataFrame, time_col: str, size: str) -> DataFrame:
    return (toks.groupBy(F.window(time_col, size).alias("w"))
            .agg(F.collect_list(F.struct("log_offset", "position", "word")).alias("items")))


def window_concat(toks: DataFrame, time_col: str, size: str) -> DataFrame:
    """Per window, every token as ``(word,1)`` followed by a space, in arrival order.

    The window's elements are held in state until it closes, as the text needs them all.
    """
    ordered = F.array_sort(F.col("items"))
    text = F.array_join(F.transform(ordered, lambda x: F.concat(F.lit("("), x["word"], F.lit(",1) "))), "")
    return _window_elements(toks, time_col, size).select(*_bounds(), text.alias("text"))


def window_release(toks: DataFrame, time_col: str, size: str) -> DataFrame:
    """Unkeyed windows that release every token they hold when they close."""
    held = _window_elements(toks, time_col, size)
    return held.select(*_bounds(), F.explode("items").alias("x")).select(
        "x.log_offset", "x.position", "window_start", "window_end",
        F.concat(F.lit("("), F.col("x.word"), F.lit(",1)")).alias("element"))


def window_process(toks: DataFrame, time_col: str, size: str,
                   fn: Callable[[tuple, Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """Hand each closed window to ``fn(key, chunks)`` as in the batch form; the key is
    ``(window_start, window_end)`` and the chunk holds the window's tokens."""
    held = _window_elements(toks, time_col, size).select(*_bounds(), "items")
    ship_package(toks.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, end, items in zip(batch["window_start"], batch["window_end"], batch["items"]):
                rows = pd.DataFrame(list(items), columns=["log_offset", "position", "word"])
                yield from fn((start, end), iter([rows]))

    return held.mapInPandas(run, schema)


# --- count windows -------------------------------------------------------------------

COUNT_WINDOW_OUT = "word string, log_offset long, position int, total long"
# State of one bucket of words: occurrences so far and the values of the latest ones.
COUNT_WINDOW_STATE = "words array<string>, seen array<long>, recent array<array<long>>"


def count_window_stream(toks: DataFrame, size: int = 5, slide: int = 2, value: str | None = None,
                        buckets: int = STATE_GROUPS) -> DataFrame:
    """Per word, on every ``slide``-th occurrence, the sum of its last ``size`` values
    (1 per token unless ``value`` names a column). Words are hashed into state groups
    that keep, per word, its count and its latest ``size - 1`` values."""
    spark = toks.sparkSession
    ship_package(spark)
    val = F.col(value).cast("long") if value else F.lit(1).cast("long")

    def step(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        frames = [c for c in chunks if len(c)]
        if not frames:
            return
        rows = pd.concat(frames, ignore_index=True).sort_values(["log_offset", "position"], kind="stable")
        seen, recent = {}, {}
        if state.exists:
            for w, k, r in zip(*state.get):
                seen[w], recent[w] = k, list(r)
        out = []
        for w, lo, pos, v in zip(rows["word"].tolist(), rows["log_offset"].tolist(),
                                 rows["position"].tolist(), rows["_v"].tolist()):
            k = seen.get(w, 0) + 1
            last = recent.get(w, []) + [int(v)]
            if k % slide == 0:
                out.append((w, lo, pos, int(np.sum(last[-size:]))))
            seen[w], recent[w] = k, last[-(size - 1):] if size > 1 else []
        state.update((list(seen), [seen[w] for w in seen], [recent[w] for w in seen]))
        if out:
            yield pd.DataFrame(out, columns=["word", "log_offset", "position", "total"])

    return (toks.select("log_offset", "position", "word", val.alias("_v"))
            .withColumn("_bucket", F.pmod(F.xxhash64("word"), F.lit(buckets)))
            .groupBy("_bucket")
            .applyInPandasWithState(step, COUNT_WINDOW_OUT, COUNT_WINDOW_STATE, "append",
                                    GroupStateTimeout.NoTimeout))
