"""Running number of distinct values over a stream, with the values seen kept as bitmaps.

A bitmap covers 32,768 neighbouring ids, so ids that are given out in sequence take about one bit each.
(Ids scattered over a far larger range stay right, but take a bitmap of their own each.) A micro-batch
writes only the bitmaps that it adds an id to, into a table of levels that merge as they grow
(see :mod:`eventide.streaming.runner`), and looks up all its ids in one join. Users with very many
events cost no more than others: they are reduced to their first event before anything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.plans.clickstream import running_distinct_count
from eventide.streaming.runner import drain, level_writer, levels_before, read_levels


def _is_set(bits: Column, place: Column) -> Column:
    """Whether a bitmap has a bit; each byte starts with its lowest one."""
    byte = F.conv(F.hex(F.substring(bits, F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.pmod(F.floor(byte / F.pow(F.lit(2), place % 8)), F.lit(2)) == 1


def append_distinct(stream: DataFrame, key: str, order: str, out: str, checkpoint: str, **kw) -> StreamingQuery:
    """Append each row's ``order``, ``key`` and number ``n`` of distinct keys up to it to the table at ``out``.

    ``key`` is a whole number; null counts as one value. Rows of a micro-batch are taken in ``order``. One that
    is run again reads what the one before it left, and replaces its own output.
    """
    blocks, work = f"{checkpoint}/seen/blocks", f"{checkpoint}/seen"
    keep = level_writer(["block"], blocks)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def stored(rows: DataFrame, name: str) -> DataFrame:
            rows.write.mode("overwrite").parquet(f"{work}/{name}")
            return spark.read.parquet(f"{work}/{name}")

        rows = stored(batch.select(order, key), "rows")
        firsts = (rows.groupBy(key).agg(F.min(order).alias(order))
                  .withColumns({"_block": F.bitmap_bucket_number(key), "_place": F.coalesce(F.bitmap_bit_position(key), F.lit(0))}))
        before, held = 0, None
        if batch_id:
            before = spark.read.parquet(f"{work}/total-{(batch_id - 1) % 2}").first()["n"]
            held = read_levels(spark, blocks, levels_before(batch_id), ["block"])
            firsts = (firsts.join(held, F.col("_block").eqNullSafe(F.col("block")), "left")
                      .where(F.col("bits").isNull() | ~_is_set(F.col("bits"), F.col("_place"))))
        new = stored(firsts.select(order, key, "_block", "_place"), "new")
        added = new.groupBy(F.col("_block").alias("block")).agg(F.bitmap_construct_agg("_place").alias("bits"))
        if held is not None:
            touched = added.select(F.col("block").alias("_block"))
            old = held.join(touched, F.col("block").eqNullSafe(F.col("_block")), "left_semi")
            added = added.unionByName(old).groupBy("block").agg(F.bitmap_or_agg("bits").alias("bits"))
        running_distinct_count(rows, key, order, new.select(order, key), before).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        keep(added, batch_id)
        new.agg((F.count(F.lit(1)) + before).alias("n")).write.mode("overwrite").parquet(f"{work}/total-{batch_id % 2}")

    return drain(stream.writeStream.foreachBatch(write), checkpoint, **kw)
