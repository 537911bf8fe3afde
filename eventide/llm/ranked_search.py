"""Ranked lexical search: the documents that match the words of a query best.

Every word of a query has a posting list: the documents that hold it, with what the word adds to their
scores there. A sparse table beside each list gives the largest addend of any range of documents at once,
so the sum over a query's words bounds the score of every document in the range. The search takes the range
of the highest bound, scores the document that holds its largest addend, goes on with the ranges on both
sides of it, and ends once no range can hold a better document than those found.

The index is built in shards of a bounded size, each inside one task, and searched for all queries there.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import materialize, ship_package, table_path

#: ASCII letters in lower case; all other ASCII characters but digits separate terms.
FOLDED = bytes(x + 32 if 65 <= x <= 90 else x if x >= 128 or chr(x).isalnum() else 32 for x in range(256))
#: Postings of a shard, and of a range that is scored as a whole.
SHARD = 1 << 20
LEAF = 1 << 9
#: Characters of queries that are searched for in one pass over the documents.
QUERY_CHARS = 1 << 24


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLDED).split()


class Shard:
    """Posting lists of some documents, one after the other, and the sparse tables over them."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray, words: np.ndarray, addends: np.ndarray) -> None:
        rank = np.empty(len(ids), np.int64)
        by_id = np.argsort(ids, kind="stable")
        rank[by_id] = np.arange(len(ids))
        self.ids = ids[by_id]
        keys = words.astype(np.int64) * len(ids) + np.repeat(rank, counts)
        order = np.argsort(keys, kind="stable")
        self.keys, self.addends = keys[order], addends[order]
        longest = int(np.bincount(words).max(initial=1))
        # Level i names the largest addend of the 2 ** i postings from every place on.
        self.largest = np.zeros((longest.bit_length(), len(keys)), np.int32)
        self.largest[0] = np.arange(len(keys))
        for level in range(1, len(self.largest)):
            below, width = self.largest[level - 1], 1 << level - 1
            a, b = below[: len(keys) - 2 * width + 1], below[width : len(keys) - width + 1]
            self.largest[level, : len(a)] = np.where(self.addends[b] > self.addends[a], b, a)

    def peaks(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The place of the largest addend in each of the ranges, none of which is empty."""
        level = np.frexp((ends - starts).astype(np.float64))[1] - 1
        a, b = self.largest[level, starts], self.largest[level, ends - (1 << level)]
        return np.where(self.addends[b] > self.addends[a], b, a)

    def search(self, words: np.ndarray, k: int, best: list[tuple[int, int]]) -> None:
        """Put the documents that are among the k best into the heap ``best`` of scores and negative ids."""
        ranges, number = [], itertools.count()

        def offer(score: int, document: int) -> None:
            found = (score, -int(self.ids[document]))
            if score > 0:
                heapq.heappush(best, found) if len(best) < k else heapq.heappushpop(best, found)

        def open_range(lists: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
            filled = starts < ends
            if filled.any():
                lists, starts, ends = lists[filled], starts[filled], ends[filled]
                peaks = self.peaks(starts, ends)
                addends = self.addends[peaks]
                top = int(addends.argmax())
                heapq.heappush(ranges, (-int(addends.sum()), next(number), int(self.keys[peaks[top]] - lists[top]), lists, starts, ends))

        lists = words.astype(np.int64) * len(self.ids)
        open_range(lists, np.searchsorted(self.keys, lists), np.searchsorted(self.keys, lists + len(self.ids)))
        while ranges and (len(best) < k or -ranges[0][0] >= best[0][0]):
            _, _, middle, lists, starts, ends = heapq.heappop(ranges)
            sizes = ends - starts
            if (total := int(sizes.sum())) <= LEAF:
                places = np.arange(total) + np.repeat(starts - (sizes.cumsum() - sizes), sizes)
                documents = self.keys[places] - np.repeat(lists, sizes)
                order = np.argsort(documents, kind="stable")
                documents, firsts = np.unique(documents[order], return_index=True)
                scores = np.add.reduceat(self.addends[places[order]], firsts)
                least = best[0][0] if len(best) == k else 1
                for i in np.flatnonzero(scores >= least).tolist():
                    offer(int(scores[i]), documents[i])
            else:
                cuts = np.searchsorted(self.keys, lists + middle)
                held = (cuts < ends) & (self.keys[np.minimum(cuts, len(self.keys) - 1)] == lists + middle)
                offer(int(self.addends[cuts[held]].sum()), middle)
                open_range(lists, starts, cuts)
                open_range(lists, cuts + held, ends)


def _counted(numbers):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Terms of every document, and how often it holds each one that a query asks for."""
        known = numbers.value
        for batch in batches:
            sizes, words, times = [], [], []
            for text in batch.column("text"):
                found = terms(text.as_py())
                held = Counter(filter(known.__contains__, found))
                sizes.append(len(found))
                words.append(np.fromiter(map(known.__getitem__, held), np.int32, len(held)).tobytes())
                times.append(np.fromiter(held.values(), np.int32, len(held)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(words, pa.binary()), pa.array(times, pa.binary())],
                                             names=["doc_id", "size", "words", "times"])
    return count


def _holders(n: int):
    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many documents of a partition hold each word."""
        total = np.zeros(n, np.int64)
        for batch in batches:
            for words in batch.column("words"):
                total[np.frombuffer(words.as_py(), np.int32)] += 1
        held = total.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["word", "n"])
    return holders


def _searched(shared, k: int, size: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best documents of a partition for every query."""
        queries, weights, documents, length = shared.value
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        held, postings = [], 0

        def close() -> None:
            ids, sizes, words, times = (list(x) for x in zip(*held))
            counts, words = np.array([len(x) // 4 for x in words]), np.frombuffer(b"".join(words), np.int32)
            times = np.frombuffer(b"".join(times), np.int32).astype(np.int64)
            norm = np.repeat(10 + 90 * np.array(sizes, np.int64) * documents // length, counts)
            shard = Shard(np.array(ids, np.int64), counts, words, weights[words] * (1_000_000_000 * times // (1000 * times + 8 * norm)))
            for query, found in zip(queries, best):
                shard.search(query, k, found)

        for batch in batches:
            for row in zip(*(batch.column(x).to_pylist() for x in ("doc_id", "size", "words", "times"))):
                held.append(row)
                postings += len(row[2]) // 4
                if postings >= size:
                    close()
                    held, postings = [], 0
        if held:
            close()
        rows = [(query, -name, score) for query, found in enumerate(best) for score, name in found]
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in rows], pa.int64()) for i in range(3)], names=["query", "doc_id", "score"])
    return search


def _search_all(docs: DataFrame, asked: list, k: int, size: int) -> DataFrame:
    """The k best documents for each of some queries ``(item_id, text)``, in one pass over the documents."""
    spark = docs.sparkSession
    words = [sorted(set(terms(x["text"]))) for x in asked]
    numbers = {word: i for i, word in enumerate(sorted(set().union(*words)))}
    counted = docs.mapInArrow(_counted(spark.sparkContext.broadcast(numbers)), "doc_id long, size long, words binary, times binary")
    counted = materialize(counted.where("size > 0"), "counted_terms")
    documents, length = counted.agg(F.count("size"), F.coalesce(F.sum("size"), F.lit(0))).first()
    weights = np.zeros(len(numbers), np.int64)
    # One row for each word of the queries.
    held = counted.select("words").mapInArrow(_holders(len(numbers)), "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    for word, n in held.collect():
        weights[word] = math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
    queries = [np.array([numbers[x] for x in found], np.int64) for found in words]
    shared = spark.sparkContext.broadcast((queries, weights, documents, length))
    best = counted.where("length(words) > 0").mapInArrow(_searched(shared, k, size), "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    names = spark.createDataFrame([(i, x["item_id"]) for i, x in enumerate(asked)], "query long, item_id long")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(names, "query").select("item_id", "rank", "doc_id", "score"))


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int, *, shard: int = SHARD, query_chars: int = QUERY_CHARS) -> DataFrame:
    """The k documents of ``docs(doc_id, text)`` with the highest scores above 0 for every row of ``queries(item_id, text)``.

    Terms are runs of ASCII letters, in any case, digits and characters beyond ASCII. Rare terms weigh more,
    repeated ones add less each time, and long documents get less for each; all documents with a term count
    for these statistics. Ties go to the smaller ``doc_id``. Rows of ``docs`` without an id take no part;
    repeated ones count and are ranked each. Repeated queries count once; an id with several texts gets
    results for each. Null texts have no terms. Returns ``item_id, rank`` (from 1), ``doc_id, score``.

    The index is built in shards of about ``shard`` postings. Queries are taken in blocks of about
    ``query_chars`` characters, with one pass over the documents for each.
    """
    ship_package(docs.sparkSession)
    docs, queries = docs.select("doc_id", "text").where("doc_id IS NOT NULL"), queries.select("item_id", "text").distinct()
    blocks = 1 + (queries.agg(F.sum(F.length("text"))).first()[0] or 0) // query_chars
    found = None
    for block in range(blocks):
        asked = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        part = _search_all(docs, asked, k, shard)
        found = part if found is None else found.unionByName(part)
    return found


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs, items = (spark.read.parquet(table_path(folder, name)) for name in ("documents", "benchmark"))
    return ranked_documents(docs, items, 10)
