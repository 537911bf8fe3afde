"""Streaming jobs equal their batch counterparts, whatever the micro-batch split, and
resume after a stop without loss or repeats."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from eventide import schemas
from eventide.functions.parsing import readings
from eventide.plans import advertising, clickstream, marketing, orders, sensors, words
from eventide.sources.tables import read_log, stream_log
from eventide.sources.text import text_stream
from eventide.streaming import jobs
from eventide.streaming.runner import append_to_files, current_levels, level_writer, read_latest
from eventide.streaming.stateful import keyed_running_count, keyed_running_max
from tests.oracle import assert_same


def bag(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r) for r in df.select(*cols).collect())


PARITY = [
    (jobs.ad_clicks_by_province_stream, advertising.ad_clicks_by_province),
    (jobs.marketing_by_channel_stream, marketing.marketing_by_channel),
    (jobs.page_views_stream, clickstream.page_views),
    (jobs.unique_visitors_stream, clickstream.unique_visitors),
    (jobs.stream_word_count, words.batch_word_count),
    (jobs.keyed_state_word_count, words.running_word_count),
    (jobs.sensor_running_max_stream, sensors.sensor_running_max),
    (jobs.reconcile_orders_stream, orders.reconcile_orders),
    (jobs.match_once_stream, orders.match_once_orders),
]


@pytest.mark.parametrize("stream_q,batch_q", PARITY, ids=[s.__name__ for s, _ in PARITY])
def test_stream_equals_batch(spark, odd, stream_q, batch_q):
    want = batch_q(spark, odd)
    got = stream_q(spark, odd)
    assert bag(got, want.columns) == bag(want)


INGEST = [
    (jobs.ingest_user_behavior, jobs.INGEST_USER_BEHAVIOR_SQL),
    (jobs.ingest_ad_click_log, jobs.INGEST_AD_CLICK_LOG_SQL),
    (jobs.ingest_marketing_events, jobs.INGEST_MARKETING_EVENTS_SQL),
    (jobs.ingest_order_log, jobs.INGEST_ORDER_LOG_SQL),
    (jobs.ingest_receipt_log, jobs.INGEST_RECEIPT_LOG_SQL),
    (jobs.ingest_login_log, jobs.INGEST_LOGIN_LOG_SQL),
]


@pytest.mark.parametrize("query,sql", INGEST, ids=[q.__name__ for q, _ in INGEST])
def test_ingest_matches_sql(spark, odd, query, sql):
    assert_same(query(spark, odd), odd, sql)


def test_ingest_sensor_feed_splits_feed(spark, odd):
    got = jobs.ingest_sensor_feed(spark, odd)
    feed = read_log(spark, odd, "sensor_feed")
    want = readings(feed, keep=("log_offset", "received_at"))
    assert bag(got, ["log_offset", "id", "ts", "vc", "received_at"]) == bag(want, ["log_offset", "id", "ts", "vc", "received_at"])
    assert got.where(F.col("event_time") != F.timestamp_seconds("ts")).count() == 0


def test_stamp_ingest_time_between_start_and_end(spark, odd):
    start = dt.datetime.now(dt.timezone.utc)
    got = jobs.stamp_sensor_lines(spark, odd)
    rows = got.collect()
    end = dt.datetime.now(dt.timezone.utc)
    assert len(rows) == read_log(spark, odd, "sensor_feed").count()
    for r in rows[:200]:
        stamp = r["ingest_time"].replace(tzinfo=dt.timezone.utc)
        assert start - dt.timedelta(seconds=1) <= stamp <= end + dt.timedelta(seconds=1)


def _land(table_path: str, landing: str, parts: int, first: int, last: int) -> None:
    """Write slices ``first..last-1`` of a table, in offset order, as files with rising
    modification times: the stream then arrives in offset order."""
    table = pq.read_table(table_path).sort_by("log_offset")
    step = -(-table.num_rows // parts)
    os.makedirs(landing, exist_ok=True)
    for i in range(first, last):
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _two_runs(spark, scratch, odd, name, build, parts=4):
    """Land half the files, run, stop; land the rest, run again from the checkpoint."""
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    src = os.path.join(odd, f"{name}.parquet")
    _land(src, landing, parts, 0, parts // 2)
    build(stream_log(spark, landing, name, glob="*.parquet", files_per_trigger=1), out, ckpt)
    _land(src, landing, parts, parts // 2, parts)
    build(stream_log(spark, landing, name, glob="*.parquet", files_per_trigger=1), out, ckpt)
    return out


def test_marketing_counts_survive_restart(spark, odd, scratch):
    out = _two_runs(spark, scratch, odd, "marketing_events",
                    lambda s, o, c: jobs.upsert_levels(jobs.marketing_counts(s), ["channel", "behavior"], o, c))
    got = read_latest(spark, out, ["channel", "behavior"])
    assert bag(got) == bag(marketing.marketing_by_channel(spark, odd))


def test_ingest_survives_restart(spark, odd, scratch):
    out = _two_runs(spark, scratch, odd, "user_behavior",
                    lambda s, o, c: jobs.land_log(s, "user_behavior", o, c))
    got = spark.read.parquet(out)
    assert got.count() == got.select("log_offset").distinct().count()
    assert_same(got, odd, jobs.INGEST_USER_BEHAVIOR_SQL)


def test_keyed_word_state_survives_restart(spark, odd, scratch):
    def build(s, o, c):
        toks = s.select("log_offset", F.posexplode(jobs.tokens(F.col("line"))).alias("position", "word"))
        append_to_files(keyed_running_count(toks), o, c)
    out = _two_runs(spark, scratch, odd, "text_lines", build, parts=6)
    assert bag(spark.read.parquet(out)) == bag(words.running_word_count(spark, odd))


def test_running_max_state_survives_restart(spark, odd, scratch):
    out = _two_runs(spark, scratch, odd, "sensor_feed",
                    lambda s, o, c: append_to_files(keyed_running_max(readings(s)), o, c))
    assert bag(spark.read.parquet(out)) == bag(sensors.sensor_running_max(spark, odd))


def test_text_landing_folder_word_count(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    # Made-up chat lines for the test, with doubled and trailing spaces.
    batches = [["a b  a", "", "b "], ["  ", "a"], ["c a", " b"]]
    for i, lines in enumerate(batches):
        path = os.path.join(landing, f"f{i}.txt")
        with open(path, "w") as fh:
            fh.write("\n".join(lines) + "\n")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        jobs.word_count_stream(text_stream(spark, landing, files_per_trigger=1), out, ckpt)
    got = {r["word"]: r["n"] for r in read_latest(spark, out, ["word"]).collect()}
    assert got == {"a": 4, "b": 3, "": 3, "c": 1}


def test_event_time_window_stream_drops_late_rows(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    times = [1, 6, 7, 2, 11, 100]
    for i, t in enumerate(times):
        df = spark.createDataFrame([(i, "s1", t, 1)], "log_offset long, id string, ts long, vc int")
        df.write.parquet(os.path.join(landing, f"b{i}"))
    src = (spark.readStream.schema("log_offset long, id string, ts long, vc int")
           .option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(landing))
    append_to_files(jobs.event_time_window_stream(src, "id"), out, ckpt)
    got = sorted((int(r["window_start"].timestamp()), r["n"]) for r in spark.read.parquet(out).collect())
    assert got == [(0, 1), (5, 2), (10, 1)]


def test_late_first_delivery_is_kept(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("in", "out", "ckpt"))
    columns = "log_offset long, user_id long, ip string, status string, ts long"
    for rows in ([(1, 1, None, "fail", 1_000_000)], [(2, 1, None, "fail", 10), (1, 1, None, "fail", 1_000_000)]):
        spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(landing)
        jobs.land_log(stream_log(spark, landing, "login_log", glob="*.parquet", files_per_trigger=1), "login_log", out, ckpt)
    assert sorted(r.log_offset for r in spark.read.parquet(out).collect()) == [1, 2]


def test_tables_stored_as_folders_of_part_files(spark, odd, scratch):
    for name in ("ad_click_log", "sensor_feed", "text_lines"):
        spark.read.parquet(os.path.join(odd, f"{name}.parquet")).repartition(3).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    assert bag(jobs.ad_clicks_by_province_stream(spark, scratch)) == bag(advertising.ad_clicks_by_province(spark, odd))
    assert bag(jobs.sensor_running_max_stream(spark, scratch)) == bag(sensors.sensor_running_max(spark, odd))
    assert bag(jobs.stream_word_count(spark, scratch)) == bag(words.batch_word_count(spark, odd))
    with pytest.raises(AnalysisException):
        stream_log(spark, scratch, "order_log")


def test_state_survives_a_restart_on_a_cluster_of_another_size(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("in", "out", "ckpt"))
    large = 9007199254740993  # a double cannot hold it
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for i, partitions in enumerate((4, 7)):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            rows = [(10 * i + k, f"s{k}", large + i, 5 - i) for k in range(6)]
            spark.createDataFrame(rows, "log_offset long, id string, ts long, vc int").coalesce(1).write.mode("append").parquet(landing)
            source = spark.readStream.schema("log_offset long, id string, ts long, vc int").parquet(landing)
            append_to_files(keyed_running_max(source), out, ckpt)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {(r.ts, r.vc) for r in spark.read.parquet(out).collect()} == {(large, 5)}


def test_reconcile_stream_survives_restart(spark, odd, scratch):
    orders_in, receipts_in = os.path.join(scratch, "orders"), os.path.join(scratch, "receipts")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")

    def run():
        joined = jobs.reconcile_stream(
            stream_log(spark, orders_in, "order_log", glob="*.parquet", files_per_trigger=1),
            stream_log(spark, receipts_in, "receipt_log", glob="*.parquet", files_per_trigger=1))
        append_to_files(joined, out, ckpt)

    _land(os.path.join(odd, "order_log.parquet"), orders_in, 4, 0, 2)
    _land(os.path.join(odd, "receipt_log.parquet"), receipts_in, 4, 0, 1)
    run()
    _land(os.path.join(odd, "order_log.parquet"), orders_in, 4, 2, 4)
    _land(os.path.join(odd, "receipt_log.parquet"), receipts_in, 4, 1, 4)
    run()
    assert bag(spark.read.parquet(out), orders.MATCH_COLUMNS) == bag(orders.reconcile_orders(spark, odd))


@pytest.mark.parametrize("mode,batch", [("first", lambda rd: sensors.running_max_by(rd, "first")),
                                        ("last", lambda rd: sensors.running_max_by(rd, "last")),
                                        ("reduce", sensors.running_reduce)])
def test_running_holder_stream_survives_restart(spark, odd, scratch, mode, batch):
    from eventide.streaming.stateful import keyed_running_holder
    out = _two_runs(spark, scratch, odd, "sensor_feed",
                    lambda s, o, c: append_to_files(keyed_running_holder(readings(s), mode), o, c), parts=5)
    assert bag(spark.read.parquet(out)) == bag(batch(sensors.sensor_readings(spark, odd)))


def test_running_holder_tie_rules(spark, scratch):
    from eventide.streaming.stateful import keyed_running_holder
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    # Made-up readings of one sensor, one file per reading: (ts, vc) = (1,3) (2,5) (3,5) (4,2).
    for i, (ts, vc) in enumerate([(1, 3), (2, 5), (3, 5), (4, 2)]):
        path = os.path.join(landing, f"r{i}.parquet")
        spark.createDataFrame([(i, "s1", ts, vc)], "log_offset long, id string, ts long, vc int").toPandas() \
            .to_parquet(path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    src = (spark.readStream.schema("log_offset long, id string, ts long, vc int")
           .option("maxFilesPerTrigger", 1).parquet(landing))
    last = {}
    for mode in ("first", "last", "reduce"):
        out = os.path.join(scratch, mode)
        append_to_files(keyed_running_holder(src, mode), out + "/o", out + "/c")
        r = spark.read.parquet(out + "/o").orderBy(F.desc("log_offset")).first()
        last[mode] = (r["ts"], r["vc"])
    assert last == {"first": (2, 5), "last": (3, 5), "reduce": (4, 5)}


def test_running_click_totals_stream_survives_restart(spark, odd, scratch):
    from eventide.streaming.stateful import keyed_running_total
    out = _two_runs(spark, scratch, odd, "ad_click_log",
                    lambda s, o, c: append_to_files(keyed_running_total(s, ["province", "ad_id"], ["log_offset"]), o, c))
    assert bag(spark.read.parquet(out), ["log_offset", "province", "ad_id", "n"]) == \
        bag(advertising.ad_clicks_running(spark, odd))


def test_running_marketing_totals_stream_with_null_keys_and_replays(spark, odd, scratch):
    from eventide.streaming.stateful import keyed_running_total
    out = _two_runs(spark, scratch, odd, "marketing_events",
                    lambda s, o, c: append_to_files(
                        keyed_running_total(s.dropDuplicates(["log_offset"]), ["channel", "behavior"], ["log_offset"]),
                        o, c))
    assert bag(spark.read.parquet(out), ["log_offset", "channel", "behavior", "n"]) == \
        bag(marketing.marketing_by_channel_running(spark, odd))


def test_processing_time_sliding_counts_cover_each_token_twice(spark, odd, scratch):
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    lines = stream_log(spark, odd, "text_lines")
    jobs.upsert_levels(jobs.processing_time_counts(lines, "6 seconds", "3 seconds"), ["word", "window_start"], out, ckpt)
    got = read_latest(spark, out, ["word", "window_start"]).groupBy("word").agg(F.sum("n").alias("s"))
    totals = {r["word"]: r["n"] for r in words.batch_word_count(spark, odd).collect()}
    assert {r["word"]: r["s"] for r in got.collect()} == {w: 2 * n for w, n in totals.items()}


def test_labeled_stream_in_update_mode(spark, odd, scratch):
    from eventide.sinks.writers import stream_labeled
    out = _two_runs(spark, scratch, odd, "ad_click_log",
                    lambda s, o, c: stream_labeled(advertising.count_clicks(s), o, "clicks", c, output_mode="update"))
    got = read_latest(spark, out, ["province", "ad_id"])
    assert got.where("label <> 'clicks'").count() == 0
    assert bag(got, ["province", "ad_id", "n"]) == bag(advertising.ad_clicks_by_province(spark, odd))


def test_levels_stay_few_and_hold_the_latest_rows(spark, scratch):
    out, write, want = os.path.join(scratch, "out"), level_writer(["k"], os.path.join(scratch, "out")), {}
    for batch_id in range(12):
        rows = [(k if k else None, 100 * batch_id + k) for k in range(batch_id % 5)]
        if batch_id == 6:
            write = level_writer(["k"], out)  # as after a restart
        for _ in range(2 if batch_id in (5, 7) else 1):  # some micro-batches are run again
            write(spark.createDataFrame(rows, "k long, n long"), batch_id)
        want |= dict(rows)
        assert dict(map(tuple, read_latest(spark, out, ["k"]).collect())) == want
    levels = current_levels(spark.read.parquet(out).inputFiles())
    assert levels == [(11, 4), (7, 8)]


def test_streamed_pairs_keep_large_order_ids(spark, scratch):
    large = 2**53 + 1
    landed = {"order_log": [(1, large, "pay", "a", 10), (2, large + 2, "pay", "b", 11)], "receipt_log": [(3, "a", "x", 12), (4, "b", None, 13)]}
    for name, rows in landed.items():
        spark.createDataFrame(rows, schemas.LOGS[name]).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    assert {x.tx_id: x.order_id for x in jobs.match_once_stream(spark, scratch).collect()} == {"a": large, "b": large + 2}
