"""Explicit redistribution of rows over partitions.

Each operator keeps the multiset of rows and adds ``part_id``, the partition that holds
the row after the exchange (``spark_partition_id()``), so placement can be checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def partition_by_key(df: DataFrame, keys: list[str], n: int) -> DataFrame:
    """Hash-partition into ``n`` partitions so equal keys share a partition.

    A key's rows cannot be split without breaking that promise, so one hot key fills
    one partition; downstream per-key work should pre-aggregate before this exchange.
    """
    return df.repartition(n, *keys).withColumn("part_id", F.spark_partition_id())


def shuffle_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Send each row to a pseudo-random partition chosen by a seeded hash of its values.

    The choice depends only on the row, the seed and ``n``, so a retried task or a rerun
    places every row exactly as before.
    """
    route = F.xxhash64(*[F.col(c) for c in df.columns], F.lit(seed))
    return (df.withColumn("_route", route).repartition(n, "_route")
            .drop("_route").withColumn("part_id", F.spark_partition_id()))


def _position(row_id: Column) -> Column:
    """Place of a row in its partition, from 0, out of its ``monotonically_increasing_id``."""
    return row_id.bitwiseAND(F.lit((1 << 33) - 1))


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Round-robin over ``n`` partitions so that partition sizes differ by at most one.

    Rows are numbered globally without moving them: per-input-partition counts (one
    number per input partition reaches the driver) give each partition its starting
    number, and a row's number is that start plus its position. Row number modulo ``n``
    is its partition.
    """
    spark = df.sparkSession
    tagged = df.withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
    counts = sorted((r["_pid"], r["c"]) for r in tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("c")).collect())
    starts, total = [], 0
    for pid, c in counts:
        starts.append((pid, total))
        total += c
    if not starts:
        return df.withColumn("part_id", F.spark_partition_id())
    # One row per input partition: small by construction, so it is broadcast.
    start_of = spark.createDataFrame(starts, "_pid int, _start long")
    target = F.pmod(F.col("_start") + _position(F.col("_mid")), F.lit(n)).cast("int")
    return (tagged.join(F.broadcast(start_of), "_pid").repartitionById(n, target)
            .drop("_pid", "_mid", "_start").withColumn("part_id", F.spark_partition_id()))


def rescale(df: DataFrame, n: int) -> DataFrame:
    """Change the partition count to ``n`` so that each partition exchanges rows with few others.

    When shrinking, neighbouring partitions are merged without a shuffle. When growing, each
    one deals its rows in turn over its own share of the new ones, which no other feeds
    (where ``n`` is no multiple of the old count, shares differ by one partition).
    """
    current = df.rdd.getNumPartitions()
    if n <= current:
        return df.coalesce(n).withColumn("part_id", F.spark_partition_id())
    tagged = df.withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
    first, end = (F.floor((F.col("_pid") + i) * n / max(1, current)) for i in (0, 1))
    target = (first + F.pmod(_position(F.col("_mid")), end - first)).cast("int")
    return tagged.repartitionById(n, target).drop("_pid", "_mid").withColumn("part_id", F.spark_partition_id())
