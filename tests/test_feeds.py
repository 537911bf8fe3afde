"""Redistribution, union, co-map and task-aware mapping keep every row."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.functions.parsing import readings
from eventide.operators.partitioning import rebalance, shuffle_rows
from eventide.plans import feeds
from eventide.sources.tables import read_log
from tests.oracle import assert_same


def _rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_partition_by_key(spark, odd):
    src = read_log(spark, odd, "user_behavior")
    out = feeds.partition_clicks_by_item(spark, odd, 8)
    assert _rows(out, src.columns) == _rows(src, src.columns)
    per_item = out.groupBy("item_id").agg(F.countDistinct("part_id").alias("k"))
    assert per_item.where("k > 1").count() == 0
    assert out.where("part_id < 0 OR part_id >= 8").count() == 0


def test_shuffle_is_reproducible(spark, odd):
    src = read_log(spark, odd, "text_lines")
    a = {r["log_offset"]: r["part_id"] for r in feeds.shuffle_chat_rows(spark, odd, 8, 7).collect()}
    b = {r["log_offset"]: r["part_id"] for r in shuffle_rows(src.repartition(3), 8, 7).collect()}
    assert a == b and len(a) == src.count()
    assert set(a.values()) <= set(range(8))


@pytest.mark.parametrize("n", [1, 5, 8, 13])
def test_rebalance_sizes_differ_by_at_most_one(spark, odd, n):
    src = read_log(spark, odd, "text_lines").repartition(3)
    out = rebalance(src, n)
    sizes = Counter(r["part_id"] for r in out.select("part_id").collect())
    assert set(sizes) == set(range(n))
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert _rows(out, src.columns) == _rows(src, src.columns)


def test_rescale_keeps_rows_and_fills_all(spark, odd):
    src = read_log(spark, odd, "text_lines")
    out = feeds.rescale_chat_rows(spark, odd)
    assert out.rdd.getNumPartitions() == 5
    assert set(r["part_id"] for r in out.select("part_id").distinct().collect()) == set(range(5))
    assert _rows(out, src.columns) == _rows(src, src.columns)


@pytest.mark.parametrize("query,sql", [(feeds.union_feeds, feeds.UNION_FEEDS_SQL),
                                       (feeds.co_map_feeds, feeds.CO_MAP_FEEDS_SQL)])
def test_union_and_co_map(spark, odd, query, sql):
    assert_same(query(spark, odd), odd, sql)


def test_task_mapper_equals_column_parser(spark, odd):
    got = feeds.map_with_task_context(spark, odd)
    want = readings(read_log(spark, odd, "sensor_feed"))
    assert _rows(got, ["log_offset", "id", "ts", "vc"]) == _rows(want, ["log_offset", "id", "ts", "vc"])
    tasks = {r["task"] for r in got.select("task").distinct().collect()}
    assert tasks and all(t.startswith("stage-") for t in tasks)


@pytest.mark.parametrize("shards", [1, 3, 7])
def test_sharded_source_same_for_any_shard_count(spark, odd, shards):
    from eventide.plans.sensors import sharded_sensor_source
    got = sharded_sensor_source(spark, odd, shards)
    assert got.rdd.getNumPartitions() == shards
    want = readings(read_log(spark, odd, "sensor_feed"))
    assert _rows(got, ["log_offset", "id", "ts", "vc"]) == _rows(want, ["log_offset", "id", "ts", "vc"])


def test_sharded_stream_reader(spark, odd, scratch):
    import os
    import shutil
    from eventide.sources.sharded import stream_sharded
    from eventide.streaming.runner import append_to_files
    landing = os.path.join(scratch, "feed")
    os.makedirs(landing)
    shutil.copy(os.path.join(odd, "sensor_feed.parquet"), os.path.join(landing, "a.parquet"))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    append_to_files(stream_sharded(spark, landing, 3), out, ckpt)
    want = readings(read_log(spark, odd, "sensor_feed"))
    assert _rows(spark.read.parquet(out), ["log_offset", "id", "ts", "vc"]) == _rows(want, ["log_offset", "id", "ts", "vc"])


def test_rescale_shrinks_without_shuffle(spark, odd):
    from eventide.operators.partitioning import rescale
    src = read_log(spark, odd, "text_lines").repartition(6)
    out = rescale(src, 2)
    assert out.rdd.getNumPartitions() == 2
    final = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("Exchange") == 1 and "Coalesce" in final  # only the input's own exchange
    assert _rows(out, src.columns) == _rows(src, src.columns)


def test_rescale_feeds_own_share_of_new_partitions(spark):
    from eventide.operators.partitioning import rescale
    src = spark.range(0, 300, 1, 3).withColumn("origin", F.spark_partition_id())
    found = rescale(src, 7).groupBy("origin", "part_id").count().collect()
    assert {x["part_id"]: x["origin"] for x in found} == {0: 0, 1: 0, 2: 1, 3: 1, 4: 2, 5: 2, 6: 2}
    assert len(found) == 7 and max(x["count"] for x in found) <= 50


def test_union_of_any_number_of_feeds(spark, odd):
    from eventide.operators.combine import union_all
    a = read_log(spark, odd, "text_lines")
    b = read_log(spark, odd, "sensor_feed")
    got = union_all(a, b, a)
    assert got.count() == 2 * a.count() + b.count()


def test_sharded_stream_reads_new_files_after_restart(spark, odd, scratch):
    import os
    import shutil

    from eventide.sources.sharded import stream_sharded
    from eventide.streaming.runner import append_to_files
    landing = os.path.join(scratch, "feed")
    os.makedirs(landing)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    shutil.copy(os.path.join(odd, "sensor_feed.parquet"), os.path.join(landing, "m.parquet"))
    append_to_files(stream_sharded(spark, landing, 3), out, ckpt)
    for name in ("a", "z", "n"):  # before, after and next to the file already read
        rows = spark.createDataFrame([(ord(name), f"{name} 1 2")], "log_offset long, line string")
        rows.toPandas().to_parquet(os.path.join(landing, f"{name}.parquet"))
    append_to_files(stream_sharded(spark, landing, 3), out, ckpt)
    want = readings(read_log(spark, odd, "sensor_feed"))
    cols = ["log_offset", "id", "ts", "vc"]
    added = Counter({(ord(name), name, 1, 2): 1 for name in "azn"})
    assert _rows(spark.read.parquet(out), cols) == _rows(want, cols) + added


def test_sharded_stream_from_another_working_directory(odd, scratch):
    """A fresh process that finds the package by ``sys.path`` alone, as a submitted job does."""
    import os
    import subprocess
    import sys

    import eventide
    root = os.path.dirname(os.path.dirname(eventide.__file__))
    job = (f"import sys; sys.path.insert(0, {root!r})\n"
           "from eventide.session import build_session\n"
           "from eventide.sources.sharded import stream_sharded\n"
           "from eventide.streaming.runner import append_to_files\n"
           "spark = build_session('local[2]')\n"
           "append_to_files(stream_sharded(spark, 'feed', 2), 'out', 'checkpoint')\n"
           "assert spark.read.parquet('out').count() > 0\n")
    job = job.replace("'feed'", repr(os.path.join(odd, "sensor_feed.parquet")))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", job], cwd=scratch, env=env, capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr[-2000:]
