"""Streaming window operators equal the batch statements on the windows they closed."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventide.plans import words
from eventide.sources.text import line_table_stream
from eventide.streaming import windows as sw
from eventide.streaming.runner import append_to_files
from tests.oracle import assert_same

FLUSH_AT = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def feed(tmp_path_factory, spark):
    """The odd chat feed in offset order, landed as three files plus a last file whose
    one line is far in the future, so every earlier window closes."""
    root = tmp_path_factory.mktemp("stream-windows")
    table = pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "text_lines.parquet")).sort_by("log_offset")
    tables = root / "tables"
    tables.mkdir()
    pq.write_table(table, tables / "text_lines.parquet")
    landing = root / "landing"
    landing.mkdir()
    step = -(-table.num_rows // 3)
    for i in range(3):
        path = landing / f"p{i}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    flush = pa.table({"log_offset": pa.array([10**15], pa.int64()),
                      "received_at": pa.array([FLUSH_AT], pa.timestamp("us", tz="UTC")),
                      "line": pa.array(["flushword"])})
    path = landing / "p9.parquet"
    pq.write_table(flush, path)
    os.utime(path, (1_700_000_009, 1_700_000_009))
    return str(tables), str(landing), root


def _run(spark, feed, build, name):
    tables, landing, root = feed
    toks = sw.timed_tokens(line_table_stream(spark, landing, files_per_trigger=1))
    out = str(root / name)
    append_to_files(build(toks), out + "/o", out + "/c")
    return spark.read.parquet(out + "/o")


CASES = [
    ("tumbling", lambda t: sw.window_counts(t, "received_at", "5 seconds"), words.TUMBLING_WINDOW_WORD_SUM_SQL, "window_start"),
    ("sliding", lambda t: sw.window_counts(t, "received_at", "6 seconds", "3 seconds"), words.SLIDING_WINDOW_WORD_SUM_SQL, "window_start"),
    ("summary", lambda t: sw.window_counts(t, "received_at", "3 seconds"), words.WINDOW_SUMMARY_SQL, "window_start"),
    ("session", lambda t: sw.session_counts(t, "received_at", "3 seconds"), words.SESSION_WINDOW_WORD_STATS_SQL, "session_start"),
    ("first", lambda t: sw.window_first_word(t, "received_at", "5 seconds"), words.WINDOW_REDUCE_FIRST_WORD_SQL, "window_start"),
    ("concat", lambda t: sw.window_concat(t, "received_at", "5 seconds"), words.WINDOW_CONCAT_WORDS_SQL, "window_start"),
    ("release", lambda t: sw.window_release(t, "received_at", "3 seconds"), words.WINDOW_ALL_TOKENS_SQL, "window_start"),
]


@pytest.mark.parametrize("name,build,sql,start", CASES, ids=[c[0] for c in CASES])
def test_closed_windows_equal_batch(spark, feed, name, build, sql, start):
    got = _run(spark, feed, build, name).where(F.col(start) < F.lit(FLUSH_AT))
    assert_same(got, feed[0], sql)


def test_window_process_stream(spark, feed):
    schema = "log_offset long, position int, window_start timestamp, window_end timestamp, word string, one long"
    got = _run(spark, feed, lambda t: sw.window_process(t, "received_at", "5 seconds", words.reemit_elements, schema),
               "process")
    assert_same(got.where(F.col("window_start") < F.lit(FLUSH_AT)), feed[0], words.WINDOW_PROCESS_REEMIT_SQL)


def test_count_window_stream(spark, feed):
    got = _run(spark, feed, lambda t: sw.count_window_stream(t, 5, 2), "count")
    assert_same(got.where(F.col("word") != "flushword"), feed[0], words.COUNT_WINDOW_WORD_SUM_SQL)
