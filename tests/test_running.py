"""The two-level running aggregate equals a sequential scan, whatever the bucketing."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.operators.running import bucket_of, even_buckets, running_aggregate, running_max, running_min, running_sum
from tests.test_orders import _pair_once_rows, sequential_pairs


def sequential(rows):
    """Per key, in order: inclusive sum, inclusive max, exclusive max, inclusive min."""
    state, out = {}, {}
    for seq, key, v in sorted(rows, key=lambda r: r[0]):
        s, mx, mn = state.get(key, (0, None, None))
        before = mx
        s, mx, mn = s + v, v if mx is None else max(mx, v), v if mn is None else min(mn, v)
        state[key] = (s, mx, mn)
        out[seq] = (s, mx, before, mn)
    return out


@settings(max_examples=12, deadline=None)
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(-50, 50)), min_size=1, max_size=60),
       width=st.integers(1, 7))
def test_matches_sequential_scan(spark, rows, width):
    data = [(i * 3 + 1000, k, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, key string, v long").repartition(3)
    got = running_aggregate(df, ["key"], ["seq"], {
        "s": running_sum(F.col("v")), "mx": running_max(F.col("v")),
        "before": running_max(F.col("v"), exclusive=True), "mn": running_min(F.col("v")),
    }, bucket_by=(1000, width))
    assert {r["seq"]: (r["s"], r["mx"], r["before"], r["mn"]) for r in got.collect()} == sequential(data)


def test_unkeyed_scan_with_computed_buckets(spark):
    data = [(i, None, (i * 37) % 11 - 5) for i in range(2000)]
    df = spark.createDataFrame(data, "seq long, key string, v long")
    got = running_aggregate(df.drop("key"), [], ["seq"], {
        "s": running_sum(F.col("v")), "mx": running_max(F.col("v")),
        "before": running_max(F.col("v"), exclusive=True), "mn": running_min(F.col("v")),
    })
    assert {r["seq"]: (r["s"], r["mx"], r["before"], r["mn"]) for r in got.collect()} == sequential(data)


def test_hot_transaction_consume_once(spark):
    # One transaction id carries thousands of alternating and repeated records.
    pattern = [0, 0, 1, 0, 1, 1, 1, 0]
    records = [("hot", i // 3, pattern[i % len(pattern)], (0 if pattern[i % len(pattern)] == 0 else 10**6) + i)
               for i in range(3000)]
    records += [("cold", 1, 0, 5_000_000), ("cold", 2, 1, 6_000_000)]
    assert _pair_once_rows(spark, records) == sequential_pairs(records)


def test_stray_values_leave_buckets_even(spark):
    usual = F.expr("CASE WHEN id < 90000 THEN id ELSE 5000000 + id * 7 END")  # two busy stretches, far apart
    strays = spark.createDataFrame([(-(10**17),), (10**17,), (None,)], "t long")
    df = spark.range(100_000).select(usual.alias("t")).unionByName(strays)
    stretches = even_buckets(df, "t", min_buckets=48)
    found = {x["b"]: x["count"] for x in df.groupBy(bucket_of(F.col("t"), stretches).alias("b")).count().collect()}
    assert found.pop(None) == 1 and len(found) >= 48
    assert max(found.values()) < 3 * 100_000 / 48
    bounds = df.where("t IS NOT NULL").groupBy(bucket_of(F.col("t"), stretches).alias("b")).agg(F.min("t").alias("lo"), F.max("t").alias("hi")).orderBy("b").collect()
    assert all(x["b"] <= x["lo"] for x in bounds) and all(x["hi"] < y["b"] for x, y in zip(bounds, bounds[1:]))
