"""Tokenizer, word counts and time windows over chat lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.operators.windows import count_window_sums, gap_sessions
from eventide.operators.keyed import each_group
from eventide.plans import words
from tests.oracle import assert_same

CASES = [
    (words.tokenize_lines, words.TOKENIZE_LINES_SQL),
    (words.batch_word_count, words.BATCH_WORD_COUNT_SQL),
    (words.running_word_count, words.RUNNING_WORD_COUNT_SQL),
    (words.count_window_word_sum, words.COUNT_WINDOW_WORD_SUM_SQL),
    (words.tumbling_window_word_sum, words.TUMBLING_WINDOW_WORD_SUM_SQL),
    (words.sliding_window_word_sum, words.SLIDING_WINDOW_WORD_SUM_SQL),
    (words.window_summary, words.WINDOW_SUMMARY_SQL),
    (words.session_window_word_stats, words.SESSION_WINDOW_WORD_STATS_SQL),
    (words.window_all_tokens, words.WINDOW_ALL_TOKENS_SQL),
    (words.window_reduce_first_word, words.WINDOW_REDUCE_FIRST_WORD_SQL),
    (words.window_concat_words, words.WINDOW_CONCAT_WORDS_SQL),
    (words.window_process_reemit, words.WINDOW_PROCESS_REEMIT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same(query(spark, folder), folder, sql)


def _lines(spark, texts, start=0.0, step=0.0):
    base = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    rows = [(i, base + dt.timedelta(seconds=start + i * step), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "log_offset long, received_at timestamp, line string")


def test_tokenizer_edge_cases(spark):
    df = _lines(spark, ["a  b  ", " a", "  ", "", "x\ty, Z"])
    got = {}
    for r in words.tokenize(df).collect():
        got.setdefault(r["log_offset"], []).append((r["position"], r["word"]))
    assert [w for _, w in sorted(got[0])] == ["a", "", "b"]
    assert [w for _, w in sorted(got[1])] == ["", "a"]
    assert 2 not in got
    assert got[3] == [(0, "")]
    assert [w for _, w in sorted(got[4])] == ["x\ty,", "Z"]


def test_count_window_nine_tokens(spark):
    toks = spark.createDataFrame([(i, 0, "w", 1) for i in range(9)], "log_offset long, position int, word string, one int")
    got = [r["total"] for r in count_window_sums(toks, ["word"], ["log_offset", "position"], "one", 5, 2)
           .orderBy("log_offset").collect()]
    assert got == [2, 4, 5, 5]


def test_count_window_general_values(spark):
    vals = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5]
    toks = spark.createDataFrame([(i, 0, "w", v) for i, v in enumerate(vals)],
                                 "log_offset long, position int, word string, v int")
    got = [r["total"] for r in count_window_sums(toks, ["word"], ["log_offset", "position"], "v", 5, 2)
           .orderBy("log_offset").collect()]
    want = [sum(vals[max(0, k - 5):k]) for k in range(1, len(vals) + 1) if k % 2 == 0]
    assert got == want


def test_sessions_gap_rule(spark):
    df = spark.createDataFrame([("w", t * 1_000_000) for t in (0, 3, 7)], "word string, t long")
    got = sorted((r["session_start_us"] // 10**6, r["session_end_us"] // 10**6, r["n"])
                 for r in gap_sessions(df, ["word"], "t", 3_000_000).collect())
    assert got == [(0, 6, 2), (7, 10, 1)]


def test_reduce_and_concat_examples(spark, monkeypatch):
    df = _lines(spark, ["b a b"])
    monkeypatch.setattr(words, "_lines", lambda s, f: df)
    r = words.window_reduce_first_word(spark, "unused").first()
    assert (r["first_word"], r["n"]) == ("b", 3)
    df2 = _lines(spark, ["b", "a"], step=0.1)
    monkeypatch.setattr(words, "_lines", lambda s, f: df2)
    assert words.window_concat_words(spark, "unused").first()["text"] == "(b,1) (a,1) "


def test_sliding_puts_each_token_in_two_windows(spark, sf001):
    totals = {r["word"]: r["n"] for r in words.batch_word_count(spark, sf001).collect()}
    slid = words.sliding_window_word_sum(spark, sf001).groupBy("word").agg(F.sum("n").alias("s"))
    assert {r["word"]: r["s"] for r in slid.collect()} == {w: 2 * n for w, n in totals.items()}


def test_each_group_streams_runs_across_batches():
    import pandas as pd
    # Runs of equal keys split across three batches; the function reads only part of one.
    batches = [pd.DataFrame({"k": [1, 1, 2], "v": [1, 2, 3]}), pd.DataFrame({"k": [2, 2], "v": [4, 5]}),
               pd.DataFrame({"k": [2, 3, None], "v": [6, 7, 8]}), pd.DataFrame({"k": [None], "v": [9]})]
    seen = []

    def fn(key, chunks):
        vals = [v for c in chunks for v in c["v"]]
        seen.append((None if pd.isna(key[0]) else key[0], vals))
        yield pd.DataFrame({"n": [len(vals)]})

    out = list(each_group(iter(batches), ["k"], fn))
    assert seen == [(1, [1, 2]), (2, [3, 4, 5, 6]), (3, [7]), (None, [8, 9])]
    assert pd.concat(out)["n"].tolist() == [2, 4, 1, 2]

    def first_only(key, chunks):
        yield next(iter(chunks))[["v"]]
    got = pd.concat(list(each_group(iter(batches), ["k"], first_only)))["v"].tolist()
    assert got == [1, 2, 3, 7, 8]


def test_keyed_process_user_code_running_count(spark, odd):
    import pandas as pd

    from eventide.operators.keyed import keyed_process

    def count(key, chunks):
        seen = 0
        for chunk in chunks:
            n = seen + pd.RangeIndex(1, len(chunk) + 1)
            seen += len(chunk)
            yield pd.DataFrame({"log_offset": chunk["log_offset"], "position": chunk["position"],
                                "word": key[0], "n": n})

    toks = words.tokenize_lines(spark, odd)
    got = keyed_process(toks, ["word"], ["log_offset", "position"], count,
                        "log_offset long, position int, word string, n long")
    want = words.running_word_count(spark, odd)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_count_windows_reach_back_over_blocks(spark):
    from pyspark.sql import functions as F

    from eventide.operators.windows import count_window_sums
    rows = spark.range(23).select(F.lit("a").alias("word"), "id", (F.col("id") * F.col("id")).alias("v"))
    for size, block in ((5, 7), (1, 4), (6, 6), (9, 2)):
        got = {r.id: r.total for r in count_window_sums(rows, ["word"], ["id"], "v", size, 2, block).collect()}
        assert got == {i: sum(j * j for j in range(max(0, i - size + 1), i + 1)) for i in range(1, 23, 2)}
