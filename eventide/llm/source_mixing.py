"""Interleaving of sources by target weights, in proportionate fair (Pfair) order.

Each source's rows are cut into blocks. With a weight of w, its i-th block is released at slot
floor((i - 1) / w) and due by slot ceil(i / w); of the released blocks, the one due first takes the
next slot. At any point each source is then within one block of its share of the slots.

Weights are taken as they are, in whole-number arithmetic, so no rounding adds up over a long
mixture. When a source has no more blocks, the others go on by the same rule from that slot on.
Blocks grow with the corpus, so that their order, which is worked out ahead, stays a small table.
"""

from __future__ import annotations

from fractions import Fraction
from heapq import heapify, heappop, heappush
from math import lcm

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.batches import free_name, put_back, set_aside
from eventide.session import table_path

#: Fewest rows of a block.
BLOCK_ROWS = 64
#: Full blocks that a corpus is cut into at most; a larger one gets larger blocks.
MOST_BLOCKS = 1 << 18
#: Rows of one source that a task numbers, on average.
CELL_ROWS = 2_000


def fair_slots(weights: list[float], blocks: list[int]) -> list[tuple[int, int]]:
    """The source and its block, both from 0, of every slot: earliest deadline first among released blocks."""
    exact, done, slots = [Fraction(x) for x in weights], [0] * len(blocks), []
    while left := [i for i, n in enumerate(blocks) if done[i] < n]:
        scale = lcm(*(exact[i].denominator for i in left))
        share = {i: int(exact[i] * scale) for i in left}
        total, start, before = sum(share.values()), len(slots), done.copy()
        waiting, ready = [(0, i) for i in left], []
        heapify(waiting)
        while True:
            while waiting and waiting[0][0] <= len(slots) - start:
                i = heappop(waiting)[1]
                heappush(ready, (-(-(done[i] - before[i] + 1) * total // share[i]), i))
            i = heappop(ready)[1]
            slots.append((i, done[i]))
            done[i] += 1
            if done[i] == blocks[i]:
                break
            heappush(waiting, ((done[i] - before[i]) * total // share[i], i))
    return slots


def flattened_weights(docs: DataFrame, power: float = 0.5) -> dict[str | None, float]:
    """Row counts of all sources raised to a power, which lifts small sources over their size."""
    return {x["source"]: float(x["count"]) ** power for x in docs.groupBy("source").count().collect()}


def _placed(docs: DataFrame, weights: dict[str | None, float]) -> tuple[DataFrame, int]:
    """``docs`` with block, slot and position, and the number of slots."""
    if any(not weight > 0 for weight in weights.values()):
        raise ValueError("every weight must be above zero")
    spark = docs.sparkSession
    docs = docs.drop("block", "slot", "position")
    sizes = {x["source"]: x["count"] for x in docs.groupBy("source").count().collect()}
    names = [name for name in sizes if name in weights]
    others = [name for name in sizes if name not in weights]
    rows = [sizes[name] for name in names] + [sum(sizes[name] for name in others)]
    block_rows = max(BLOCK_ROWS, -(-sum(rows) // MOST_BLOCKS))
    slots = fair_slots([weights[name] for name in names] + [min(weights.values(), default=1)], [-(-n // block_rows) for n in rows])

    # Both tables are small: one row for a source, and one for a block, of which MOST_BLOCKS are full.
    # A key is never null, so that joins and windows can share one exchange of the rows.
    key, mixed, cells, cell, order, row, first = (
        free_name(docs, x) for x in ("source_key", "mixed", "cells", "cell", "hash", "row", "first_row"))
    keyed = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    number = {name: i for i, name in enumerate(names)}
    of_source = [("" if name is None else f"={name}", i := number.get(name, len(names)), -(-rows[i] // CELL_ROWS)) for name in sizes]
    of_source = spark.createDataFrame(of_source, f"{key} string, {mixed} int, {cells} long")
    plan = pd.DataFrame(slots, columns=["plan_source", "plan_block"], dtype="int64")
    plan = spark.createDataFrame(plan.assign(slot=plan.index), "plan_source long, plan_block long, slot long")

    dealt = (docs.withColumn(key, keyed).join(F.broadcast(of_source), key).withColumn(order, F.xxhash64("doc_id"))
             .withColumn(cell, F.pmod(F.xxhash64(order), cells)))
    before = Window.partitionBy(mixed).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(mixed, cell).count().select(mixed, cell, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(first))
    numbered = (dealt.withColumn(row, F.row_number().over(Window.partitionBy(mixed, cell).orderBy(order, "doc_id")) - 1)
                .join(starts, [mixed, cell]).withColumn(row, F.col(row) + F.col(first))
                .withColumn("block", F.floor(F.col(row) / block_rows)))
    placed = (numbered.join(F.broadcast(plan), (F.col(mixed) == F.col("plan_source")) & (F.col("block") == F.col("plan_block")))
              .withColumn("position", F.col("slot") * block_rows + F.col(row) % block_rows))
    return placed.select(*docs.columns, "block", "slot", "position"), len(slots)


def mix_sources(docs: DataFrame, weights: dict[str | None, float]) -> DataFrame:
    """``docs`` with ``block``, ``slot`` and ``position`` for every row; sort by position to read the mixture.

    ``weights`` holds the target weights of sources by name, where None stands for rows without
    one. Sources that it leaves out form one more source together, with the smallest weight given.
    There must be few enough sources for a list of them to fit the driver. No row is dropped or
    repeated: the mixture keeps its weights until a source runs out, and those of the rest
    after that. Within a source, rows come in the order of a hash of their ``doc_id``; repeated
    rows stand side by side. Columns of ``docs`` that have one of the new names are replaced.
    """
    return _placed(docs, weights)[0]


def in_mixed_order(docs: DataFrame, weights: dict[str | None, float]) -> DataFrame:
    """``docs`` sorted into the mixture, over files and within them; its columns are unchanged."""
    mixed, slots = _placed(set_aside(docs, "doc_id", "source"), weights)
    parts = max(1, min(slots, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    part = F.floor(F.col("slot") * parts / max(1, slots)).cast("int")
    return put_back(mixed.repartitionById(parts, part).sortWithinPartitions("position"), docs.columns, "doc_id", "source")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in a mixture whose weights are the square roots of the source sizes."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "source")
    return mix_sources(docs, flattened_weights(docs))
