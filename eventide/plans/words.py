"""Word counts and time windows over the chat feed (``text_lines``).

Tokens follow the feed's single-space rule (:func:`eventide.functions.parsing.tokens`);
arrival order is ``(log_offset, position)``. A token's time is its line's
``received_at``, which stands for processing time in the windowed jobs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.parsing import tokens
from eventide.functions.time import tumbling_bounds
from eventide.operators.running import running_aggregate, running_sum
from eventide.operators.keyed import each_group
from eventide.operators.windows import count_window_sums, gap_sessions
from eventide.session import new_run_dir, ship_package
from eventide.sources.tables import read_log


def tokenize(lines: DataFrame, keep: tuple[str, ...] = ("log_offset",)) -> DataFrame:
    """One row per token: ``keep`` columns, ``position`` (0-based in its line) and ``word``."""
    return lines.select(*keep, F.posexplode(tokens(F.col("line"))).alias("position", "word"))


def word_totals(lines: DataFrame) -> DataFrame:
    """Occurrences per distinct token; partial aggregation bounds the shuffle per word."""
    return (lines.select(F.explode(tokens(F.col("line"))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_log(spark, folder, "text_lines")


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of every chat line with its line offset and position."""
    return tokenize(_lines(spark, folder))


def batch_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per distinct token over the whole feed, written to a result table."""
    out = new_run_dir(spark, "batch_word_count")
    word_totals(_lines(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def running_word_totals(toks: DataFrame) -> DataFrame:
    """On every token, in arrival order, that word's occurrences so far."""
    return (running_aggregate(toks.select("log_offset", "position", "word"), ["word"],
                              ["log_offset", "position"], {"n": running_sum(F.lit(1))})
            .select("log_offset", "position", "word", F.col("n").cast("long").alias("n")))


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of the feed with its word's running total, in arrival order."""
    return running_word_totals(tokenize_lines(spark, folder))


def count_window_word_sum(spark: SparkSession, folder: str, size: int = 5, slide: int = 2) -> DataFrame:
    """Per word, on every ``slide``-th occurrence, the summed counts of its last ``size``
    occurrences (each token counts 1)."""
    toks = tokenize_lines(spark, folder).withColumn("one", F.lit(1))
    out = count_window_sums(toks, ["word"], ["log_offset", "position"], "one", size, slide)
    return out.select("word", "log_offset", "position", "total")


def _timed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return tokenize(_lines(spark, folder), keep=("log_offset", "received_at"))


def windowed_word_counts(toks: DataFrame, size_s: float, slide_s: float | None = None) -> DataFrame:
    """Tokens per word and epoch-aligned window of ``received_at`` (sliding when
    ``slide_s`` is given); empty windows emit nothing."""
    if slide_s is None:
        start, end = tumbling_bounds(F.col("received_at"), size_s)
        keyed = toks.select("word", start.alias("window_start"), end.alias("window_end"))
    else:
        win = F.window("received_at", f"{int(size_s * 1e6)} microseconds", f"{int(slide_s * 1e6)} microseconds")
        keyed = toks.select("word", win.start.alias("window_start"), win.end.alias("window_end"))
    return keyed.groupBy("word", "window_start", "window_end").agg(F.count(F.lit(1)).alias("n"))


def tumbling_window_word_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per word in five-second windows."""
    return windowed_word_counts(_timed_tokens(spark, folder), 5)


def sliding_window_word_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per word in six-second windows advancing every three seconds."""
    return windowed_word_counts(_timed_tokens(spark, folder), 6, 3)


def window_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each word's three-second windows with bounds and element counts."""
    return windowed_word_counts(_timed_tokens(spark, folder), 3)


def session_window_word_stats(spark: SparkSession, folder: str, gap_s: int = 3) -> DataFrame:
    """Per word, sessions closed by more than ``gap_s`` seconds without the word."""
    toks = _timed_tokens(spark, folder).select("word", F.unix_micros("received_at").alias("t_us"))
    sessions = gap_sessions(toks, ["word"], "t_us", gap_s * 1_000_000)
    return sessions.select("word", F.timestamp_micros("session_start_us").alias("session_start"),
                           F.timestamp_micros("session_end_us").alias("session_end"), "n")


def window_all_tokens(spark: SparkSession, folder: str, size_s: float = 3) -> DataFrame:
    """Every token released with its unkeyed window's bounds, as the element ``(word,1)``."""
    toks = _timed_tokens(spark, folder)
    start, end = tumbling_bounds(F.col("received_at"), size_s)
    return toks.select("log_offset", "position", start.alias("window_start"), end.alias("window_end"),
                       F.concat(F.lit("("), F.col("word"), F.lit(",1)")).alias("element"))


def _line_windows(spark: SparkSession, folder: str, size_s: float) -> DataFrame:
    """Lines with at least one token, their tokens and their window (all tokens of a
    line share its time, hence its window)."""
    lines = _lines(spark, folder).withColumn("toks", tokens(F.col("line")))
    start, end = tumbling_bounds(F.col("received_at"), size_s)
    return (lines.where(F.size("toks") > 0)
            .select("log_offset", "toks", start.alias("window_start"), end.alias("window_end")))


def window_reduce_first_word(spark: SparkSession, folder: str, size_s: float = 5) -> DataFrame:
    """Per window, over all tokens as one group: the first token in arrival order and the
    token count. Folded per line first, so no token list is ever built."""
    lw = _line_windows(spark, folder, size_s)
    return (lw.groupBy("window_start", "window_end")
            .agg(F.min_by(F.get("toks", 0), F.col("log_offset")).alias("first_word"),
                 F.sum(F.size("toks")).cast("long").alias("n")))


def window_concat_words(spark: SparkSession, folder: str, size_s: float = 5) -> DataFrame:
    """Per window, every token as ``(word,1)`` followed by a space, in arrival order.

    Each line's elements are joined inside the line, then the window joins its lines
    ordered by offset.
    """
    lw = _line_windows(spark, folder, size_s)
    per_line = lw.select("window_start", "window_end", "log_offset", F.array_join(
        F.transform("toks", lambda w: F.concat(F.lit("("), w, F.lit(",1) "))), "").alias("piece"))
    return (per_line.groupBy("window_start", "window_end")
            .agg(F.expr("listagg(piece, '') WITHIN GROUP (ORDER BY log_offset)").alias("text")))


WindowFn = Callable[[tuple, Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]


def reemit_elements(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Window user code that emits every element once as ``(word, 1)`` with the bounds."""
    start, end = key[0], key[1]
    for batch in batches:
        yield pd.DataFrame({"log_offset": batch["log_offset"], "position": batch["position"],
                            "window_start": start, "window_end": end, "word": batch["word"], "one": 1})


def window_process(toks: DataFrame, size_s: float, fn: WindowFn, schema: str, keys: tuple[str, ...] = (),
                   order: tuple[str, ...] = ("log_offset", "position")) -> DataFrame:
    """Hand each window (per ``keys``) to ``fn(key, batches)``, which may emit any rows.

    ``key`` is ``(window_start, window_end, *keys)``. Rows are hash-partitioned by window
    and sorted by window and ``order`` inside each partition, so every window is one
    contiguous run; ``mapInPandas`` walks the runs and hands each window to ``fn`` as an
    iterator of chunks in arrival order. A window is never held in memory at once, and
    a partition serves many windows in one Python call.
    """
    start, end = tumbling_bounds(F.col("received_at"), size_s)
    framed = toks.withColumns({"window_start": start, "window_end": end})
    group = ["window_start", "window_end", *keys]
    laid_out = framed.repartition(*group).sortWithinPartitions(*group, *order)
    ship_package(toks.sparkSession)
    return laid_out.mapInPandas(lambda batches: each_group(batches, group, fn), schema)


def window_process_reemit(spark: SparkSession, folder: str, size_s: float = 5) -> DataFrame:
    """Whole five-second windows handed to user code that re-emits each element."""
    schema = ("log_offset long, position int, window_start timestamp, window_end timestamp, "
              "word string, one long")
    return window_process(_timed_tokens(spark, folder), size_s, reemit_elements, schema)


# Tokens of every line, as SQL: the shared first step of the statements below.
TOKENS_CTE = """
WITH l AS (
  SELECT log_offset, received_at,
         CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM text_lines),
t AS (SELECT log_offset, received_at, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position,
             unnest(toks) AS word FROM l)
"""

TOKENIZE_LINES_SQL = TOKENS_CTE + "SELECT log_offset, position, word FROM t"

BATCH_WORD_COUNT_SQL = TOKENS_CTE + "SELECT word, count(*) AS n FROM t GROUP BY word"

RUNNING_WORD_COUNT_SQL = TOKENS_CTE + """
SELECT log_offset, position, word,
       count(*) OVER (PARTITION BY word ORDER BY log_offset, position
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
FROM t
"""

COUNT_WINDOW_WORD_SUM_SQL = TOKENS_CTE + """
, k AS (SELECT word, log_offset, position,
               row_number() OVER (PARTITION BY word ORDER BY log_offset, position) AS k FROM t)
SELECT word, log_offset, position, CAST(least(k, 5) AS BIGINT) AS total FROM k WHERE k % 2 = 0
"""

TUMBLING_WINDOW_WORD_SUM_SQL = TOKENS_CTE + """
SELECT word, make_timestamp(epoch_us(received_at) - epoch_us(received_at) % 5000000) AS window_start,
       make_timestamp(epoch_us(received_at) - epoch_us(received_at) % 5000000 + 5000000) AS window_end,
       count(*) AS n
FROM t GROUP BY 1, 2, 3
"""

WINDOW_SUMMARY_SQL = TOKENS_CTE + """
SELECT word, make_timestamp(epoch_us(received_at) - epoch_us(received_at) % 3000000) AS window_start,
       make_timestamp(epoch_us(received_at) - epoch_us(received_at) % 3000000 + 3000000) AS window_end,
       count(*) AS n
FROM t GROUP BY 1, 2, 3
"""

SLIDING_WINDOW_WORD_SUM_SQL = TOKENS_CTE + """
, s AS (SELECT word, epoch_us(received_at) - epoch_us(received_at) % 3000000 - o AS ws
        FROM t, (VALUES (0), (3000000)) AS v(o))
SELECT word, make_timestamp(ws) AS window_start, make_timestamp(ws + 6000000) AS window_end, count(*) AS n
FROM s GROUP BY 1, 2, 3
"""

SESSION_WINDOW_WORD_STATS_SQL = TOKENS_CTE + """
, c AS (SELECT word, epoch_us(received_at) AS us, count(*) AS k FROM t GROUP BY 1, 2),
p AS (SELECT word, us, k, lag(us) OVER (PARTITION BY word ORDER BY us) AS prev FROM c),
g AS (SELECT word, us, k, sum(CASE WHEN prev IS NULL OR us - prev > 3000000 THEN 1 ELSE 0 END)
               OVER (PARTITION BY word ORDER BY us ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM p)
SELECT word, make_timestamp(min(us)) AS session_start, make_timestamp(max(us) + 3000000) AS session_end,
       CAST(sum(k) AS BIGINT) AS n
FROM g GROUP BY word, sid
"""

WINDOW_ALL_TOKENS_SQL = TOKENS_CTE + """
SELECT log_offset, position,
       make_timestamp(epoch_us(received_at) - epoch_us(received_at) % 3000000) AS window_start,
       make_timestamp(epoch_us(received_at) - epoch_us(received_at) % 3000000 + 3000000) AS window_end,
       '(' || word || ',1)' AS element
FROM t
"""

WINDOW_REDUCE_FIRST_WORD_SQL = TOKENS_CTE + """
SELECT make_timestamp(epoch_us(received_at) - epoch_us(received_at) % 5000000) AS window_start,
       make_timestamp(epoch_us(received_at) - epoch_us(received_at) % 5000000 + 5000000) AS window_end,
       arg_min(word, (log_offset, position)) AS first_word, count(*) AS n
FROM t GROUP BY 1, 2
"""

WINDOW_CONCAT_WORDS_SQL = TOKENS_CTE + """
SELECT make_timestamp(epoch_us(received_at) - epoch_us(received_at) % 5000000) AS window_start,
       make_timestamp(epoch_us(received_at) - epoch_us(received_at) % 5000000 + 5000000) AS window_end,
       string_agg('(' || word || ',1) ', '' ORDER BY log_offset, position) AS text
FROM t GROUP BY 1, 2
"""

WINDOW_PROCESS_REEMIT_SQL = TOKENS_CTE + """
SELECT log_offset, position,
       make_timestamp(epoch_us(received_at) - epoch_us(received_at) % 5000000) AS window_start,
       make_timestamp(epoch_us(received_at) - epoch_us(received_at) % 5000000 + 5000000) AS window_end,
       word, CAST(1 AS BIGINT) AS one
FROM t
"""
