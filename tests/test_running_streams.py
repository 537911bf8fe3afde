"""Streams that emit on every event, and streamed windows, equal the batch jobs over several micro-batches and a restart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventide.functions.parsing import readings
from eventide.plans import advertising, clickstream, sensors, words
from eventide.sources.tables import read_log
from eventide.streaming import jobs
from eventide.streaming.carried import append_carried
from eventide.streaming.runner import current_levels
from eventide.streaming.seen import append_distinct
from tests.test_streaming import _two_runs, bag


def levels(spark, folder):
    first = sensors.sensor_running_max_by_first(spark, folder).withColumnRenamed("ts", "first_ts")
    last = sensors.sensor_running_max_by_last(spark, folder).select("log_offset", F.col("ts").alias("last_ts"))
    return first.join(last, "log_offset").select("log_offset", "id", "vc", "first_ts", "last_ts")


def closed(batch, end, strictly):
    def query(spark, folder):
        latest = read_log(spark, folder, "text_lines").agg(F.max("received_at")).first()[0]
        ends = F.col(end)
        return batch(spark, folder).where(ends < latest if strictly else ends <= latest)
    return query


QUERIES = [
    (jobs.ad_clicks_running_stream, advertising.ad_clicks_running),
    (jobs.page_views_running_stream, clickstream.page_views_running),
    (jobs.unique_visitors_running_stream, clickstream.unique_visitors_running),
    (jobs.sensor_running_max_by_stream, levels),
    (jobs.sensor_running_reduce_stream, sensors.sensor_running_reduce),
    (jobs.count_window_word_sum_stream, words.count_window_word_sum),
    (jobs.tumbling_window_word_sum_stream, closed(words.tumbling_window_word_sum, "window_end", False)),
    (jobs.session_window_word_stats_stream, closed(words.session_window_word_stats, "session_end", True)),
]


@pytest.mark.parametrize("stream,batch", QUERIES, ids=[s.__name__ for s, _ in QUERIES])
def test_stream_equals_batch(spark, odd, stream, batch):
    got, want = stream(spark, odd), batch(spark, odd)
    assert set(got.columns) == set(want.columns)
    assert bag(got, want.columns) == bag(want)


CARRIED = [
    ("ad_click_log", jobs.click_totals, advertising.ad_clicks_running),
    ("user_behavior", jobs.page_view_counter, clickstream.page_views_running),
    ("sensor_feed", lambda s: jobs.folded_readings(readings(s)),
     lambda spark, d: sensors.sensor_running_reduce(spark, d).withColumnRenamed("vc", "highest")),
    ("text_lines", jobs.word_sessions, closed(words.session_window_word_stats, "session_end", True)),
]


@pytest.mark.parametrize("table,build,batch", CARRIED, ids=["clicks", "page views", "levels", "sessions"])
def test_carried_values_survive_restart(spark, odd, scratch, table, build, batch):
    out = _two_runs(spark, scratch, odd, table, lambda s, o, c: append_carried(*build(s), o, c))
    want = batch(spark, odd)
    assert bag(spark.read.parquet(out), want.columns) == bag(want)


def test_visitors_seen_survive_restart(spark, odd, scratch):
    out = _two_runs(spark, scratch, odd, "user_behavior", jobs.visitor_counter)
    want = clickstream.unique_visitors_running(spark, odd)
    assert bag(spark.read.parquet(out), want.columns) == bag(want)


def test_only_touched_bitmaps_are_written(spark, scratch):
    batches = [[1, 2, None, 1], [-5, 0, 40_000, 2], [None, 2, 3], [3, 1 << 40, -(1 << 40), 32_768, 32_769], [9, 9]]
    source, out, ckpt = (f"{scratch}/{name}" for name in ("in", "out", "ckpt"))
    seen, want = set(), []
    for i, users in enumerate(batches):
        rows = [(10 * i + j, user) for j, user in enumerate(users)]
        spark.createDataFrame(rows, "at long, user long").coalesce(1).write.mode("append").parquet(source)
        for at, user in rows:
            seen.add(user)
            want.append((at, user, len(seen)))
        append_distinct(spark.readStream.schema("at long, user long").parquet(source), "user", "at", out, ckpt)
    assert sorted(map(tuple, spark.read.parquet(out).select("at", "user", "n").collect())) == want
    blocks = f"{ckpt}/seen/blocks"
    assert current_levels(spark.read.parquet(blocks).inputFiles()) == [(4, 1), (3, 4)]
    assert spark.read.parquet(f"{blocks}/batch_id=4").count() == 1
