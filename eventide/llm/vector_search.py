"""Exact top-k search by inner product with a bit-sliced index.

Vectors are quantised to a few bits an attribute, and every bit of every attribute is stored as a
bitmap over the rows of a block. For a query, the slices of its attributes are added with bitmap
arithmetic, which gives an estimate for all rows at once, again in slices. From the highest slice
down, these name the rows that may be among the best; their exact scores decide.

Queries and candidates are dealt out in blocks, so a task holds one block of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import materialize, ship_package, table_path

SCALE = 1024
#: Rows of a block of the index, and of a block of queries.
BLOCK_ROWS = 1 << 16
QUERY_ROWS = 256
#: Bits that an attribute keeps in the index, and that a query's weight keeps.
SLICES = 5
WEIGHT_BITS = 4


def add_slices(total: list[np.ndarray], slices: list[np.ndarray], shift: int) -> None:
    """Add numbers in slices, lowest first, times 2 ** shift to the total, for all rows at once."""
    carry = None
    for i in range(shift, len(total)):
        part = slices[i - shift] if i - shift < len(slices) else None
        if part is None and carry is None:
            return
        one, other = (part, carry) if part is not None else (carry, None)
        old = total[i]
        if other is None:
            total[i], carry = old ^ one, old & one
        else:
            half = old ^ one
            total[i], carry = half ^ other, (old & one) | (half & other)


def rows_at_least(total: list[np.ndarray], least: int) -> np.ndarray:
    """Bitmap of the rows whose sliced number is not below least, decided from the highest slice down."""
    above, equal = np.zeros_like(total[0]), ~np.zeros_like(total[0])
    for i in reversed(range(len(total))):
        if least >> i & 1:
            equal = equal & total[i]
        else:
            above |= equal & total[i]
            equal = equal & ~total[i]
    return above | equal


def kth_largest(total: list[np.ndarray], rows: np.ndarray, k: int) -> int:
    """The k-th largest sliced number among the rows of a bitmap, found from the highest slice down."""
    value = 0
    for i in reversed(range(len(total))):
        high = rows & total[i]
        count = int(np.bitwise_count(high).sum())
        if count >= k:
            rows, value = high, value | 1 << i
        else:
            rows, k = rows & ~total[i], k - count
    return value


class SlicedIndex:
    """Bitmaps of the quantised attributes of one block, beside the exact vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.low = int(vectors.min())
        self.step = max(0, int(vectors.max() - self.low).bit_length() - SLICES)
        coarse = ((self.vectors - self.low) >> self.step).astype(np.uint8)
        n = len(ids)
        padded = np.zeros((-(-n // 64) * 64, vectors.shape[1]), np.uint8)
        padded[:n] = coarse
        pack = lambda bits: np.packbits(bits, axis=0, bitorder="little").T.copy().view(np.uint64)
        self.slices = np.stack([pack(padded >> i & 1) for i in range(SLICES)], axis=1)
        self.opposite = ~self.slices
        self.rows = np.packbits(np.arange(len(padded)) < n, bitorder="little").view(np.uint64)
        self.rest = self.vectors - self.low - (coarse.astype(np.int64) << self.step)

    def best(self, query: np.ndarray, k: int, own: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and exact scores of the k best rows of other ids than own, ties to the smaller id."""
        rows, (first, last) = self.rows, (np.searchsorted(self.ids, own, side) for side in ("left", "right"))
        if first < last:
            others = np.unpackbits(rows.view(np.uint8), bitorder="little")
            others[first:last] = 0
            rows = np.packbits(others, bitorder="little").view(np.uint64)
        k = min(k, len(self.ids) - int(last - first))
        if not k:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        shift = max(0, int(np.abs(query).max()).bit_length() - WEIGHT_BITS)
        weights = (np.abs(query) + (1 << shift >> 1)) >> shift
        size = (int(weights.sum()) * ((1 << SLICES) - 1)).bit_length() + 1
        total = [np.zeros_like(self.rows) for _ in range(size)]
        for at in np.flatnonzero(weights).tolist():
            slices = list((self.slices if query[at] > 0 else self.opposite)[at])
            for bit in range(WEIGHT_BITS + 1):
                if weights[at] >> bit & 1:
                    add_slices(total, slices, bit)
        # exact = unit * estimate + constant + error, with an error within these bounds for every row
        unit = 1 << (shift + self.step)
        signed = np.where(query > 0, weights, -weights) << shift
        drift = query - signed
        top = (1 << SLICES) - 1 << self.step
        errors = [np.minimum(0, drift * top).sum() + np.minimum(0, query * ((1 << self.step) - 1)).sum(),
                  np.maximum(0, drift * top).sum() + np.maximum(0, query * ((1 << self.step) - 1)).sum()]
        least = kth_largest(total, rows, k) - int(-(-(errors[1] - errors[0]) // unit))
        found = np.unpackbits((rows_at_least(total, max(0, least)) & rows).view(np.uint8), bitorder="little").nonzero()[0]
        scores = self.vectors[found] @ query
        order = np.lexsort((self.ids[found], -scores))[:k]
        return found[order], scores[order]


def _blocks(rows: int):
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Vectors of a partition in blocks of equal dimension, each as one row."""
        held: dict[int, list[pd.DataFrame]] = {}
        number = TaskContext.get().partitionId() << 32

        def block(size: int) -> pd.DataFrame:
            nonlocal number
            number += 1
            frame = pd.concat(held.pop(size))
            return pd.DataFrame({"block": [number], "size": [size], "ids": [frame["id"].to_numpy(np.int64).tobytes()],
                                 "vectors": [np.stack(frame["vector"].to_numpy()).astype(np.int32).tobytes()]})

        for frame in frames:
            for size, part in frame.groupby(frame["vector"].map(len)):
                held.setdefault(size, []).append(part)
                if sum(map(len, held[size])) >= rows:
                    yield block(size)
        for size in list(held):
            yield block(size)
    return pack


def _searched(k: int):
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The best rows of a block for every query of another."""
        index, name = None, None
        for frame in frames:
            for block, ids, vectors, query_ids, queries in frame[["block", "ids", "vectors", "query_ids", "queries"]].itertuples(index=False):
                if block != name:
                    ids = np.frombuffer(ids, np.int64)
                    index, name = SlicedIndex(ids, np.frombuffer(vectors, np.int32).reshape(len(ids), -1).astype(np.int64)), block
                query_ids = np.frombuffer(query_ids, np.int64)
                queries = np.frombuffer(queries, np.int32).reshape(len(query_ids), -1).astype(np.int64)
                for own, query in zip(query_ids.tolist(), queries):
                    found, scores = index.best(query, k, own)
                    yield pd.DataFrame({"query_id": own, "vec_id": index.ids[found], "score": scores, "block": block, "place": found})
    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k best rows of ``vectors(id, vector)`` for every row of ``queries(id, vector)``.

    Vectors are arrays of whole numbers that fit 32 bits. The score is the inner product; ties go to
    the smaller id. A query is not compared with rows of its own id, nor with vectors of another
    length. Rows with a null id or vector, or an empty vector, take no part. Repeated rows of one
    id and vector count once; an id with several vectors has a row for each.
    Returns ``query_id, rank`` (from 1), ``vec_id, score``; fewer than k rows where there are fewer.
    """
    ship_package(vectors.sparkSession)
    packed = "block long, size int, ids binary, vectors binary"
    usable = lambda rows: rows.select("id", "vector").where("id is not null and size(vector) > 0").distinct()
    blocks = materialize(usable(vectors).mapInPandas(_blocks(BLOCK_ROWS), packed), "index")
    parts = max(1, blocks.count())
    asked = (usable(queries).mapInPandas(_blocks(QUERY_ROWS), packed)
             .select("size", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
                     F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")))
    best = (blocks.withColumn("part", F.pmod(F.xxhash64("block"), F.lit(parts)).cast("int")).join(asked, ["part", "size"])
            .mapInPandas(_searched(k), "query_id long, vec_id long, score long, block long, place long").distinct())
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """``embeddings(vec_id, embedding)`` in steps of 1 / scale; without vectors that hold a null or a value that is not finite."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (embeddings.where(F.col("embedding").isNotNull() & ~odd)
            .select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches, among all embeddings, of every hundredth one."""
    vectors = whole_vectors(spark.read.parquet(table_path(folder, "embeddings")))
    return nearest(vectors, vectors.where("id % 100 = 0"), 10)
