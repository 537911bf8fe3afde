"""Removal of byte strings that already stand in an earlier document, by suffix arrays.

A byte goes if a string of WIDTH bytes around it also starts in a document with a smaller id.
The job runs in three passes over batches of documents:

1. Every string of WIDTH bytes contains an anchor: its 24-byte part with the smallest hash.
   Batches send out fingerprints of their anchors, and hear which occur in other documents.
2. Only strings under such anchors can be repeated. They travel, as short pieces of text, to
   the bucket of their anchor. A bucket indexes them in document order by a family of suffix
   arrays: new suffixes are sorted, scanned against every level, and added as a new level;
   levels of equal size merge, so a suffix is merged a logarithmic number of times.
3. The answers go back, one bit for each string, and the batches cut their texts.

Anchors are a function of the string alone, so equal strings always meet. An anchor that very
many batches hold, such as one in a notice on every page, sends its strings to buckets of their
own hashes instead. Pieces that repeat within a batch are sent once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from eventide.llm.batches import free_name, put_back, set_aside
from eventide.llm.fingerprints import BASE, mixed, prefix_sums, span_hashes, window_hashes
from eventide.session import materialize, new_run_dir, ship_package, table_path

WIDTH = 50
ANCHOR = 24
#: Text bytes of a batch. There are twice as many buckets as batches, so a larger corpus wants larger batches.
BATCH_BYTES = 4 << 20
CACHED_BYTES = 1 << 18
#: An anchor in more batches than this has its strings dealt out singly.
COMMON = 1024
#: Suffixes that enter the index at a time.
STEP = 1 << 17


def _packed(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of whole rows, each as one compressed value."""
    held: list[pa.RecordBatch] = []
    size = number = 0

    def pack() -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(pa.Table.from_batches(held).combine_chunks())
        return pa.RecordBatch.from_arrays(
            [pa.array([(TaskContext.get().partitionId() << 32) + number]), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
            names=["batch", "rows"])

    for frame in frames:
        lengths = pa.compute.fill_null(pa.compute.binary_length(frame.column(1)), 0).to_numpy(zero_copy_only=False)
        start = 0
        for i, length in enumerate(lengths.tolist()):
            size += length
            if size >= BATCH_BYTES:
                held.append(frame.slice(start, i + 1 - start))
                yield pack()
                held, size, start, number = [], 0, i + 1, number + 1
        if start < len(lengths):
            held.append(frame.slice(start))
    if held:
        yield pack()


class _Batch:
    """Documents of a batch as one byte array, and the runs of strings that share an anchor."""

    def __init__(self, rows: bytes) -> None:
        self.table = pa.ipc.open_stream(rows).read_all().combine_chunks()
        ids, texts = self.table.column(0), self.table.column(1)
        last = np.iinfo(np.int64).max
        self.ids = np.array(ids.fill_null(last).to_numpy(), np.int64)
        parts = [(x.as_py() or "").encode("utf-8", "surrogatepass") for x in texts]
        self.ends = np.cumsum([len(x) for x in parts], dtype=np.int64)
        self.data = np.frombuffer(b"".join(parts), np.uint8)
        found, first = [], 0
        while first < len(parts):  # in steps that fit the processor's cache
            start = int(self.ends[first - 1]) if first else 0
            last = max(first + 1, int(np.searchsorted(self.ends, start + CACHED_BYTES)))
            found.append(self._runs(start, self.ends[first:last] - start))
            first = last
        empty = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        self.starts, self.counts, self.anchors, self.hashes = map(np.concatenate, zip(empty, *found))
        self.owners = np.searchsorted(self.ends, self.starts, side="right")

    def _runs(self, start: int, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Runs of strings with one anchor, in the documents between start and the last end: start, length, anchor, hash."""
        data = self.data[start : start + ends[-1]]
        n = len(data) - WIDTH + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        sums = prefix_sums(data)
        least, width, reach = window_hashes(sums, ANCHOR), 1, WIDTH - ANCHOR + 1
        while width * 2 <= reach:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:n], least[reach - width : reach - width + n])
        inside = np.ones(n + WIDTH, bool)
        for end in ends.tolist():
            inside[max(0, end - WIDTH + 1) : end] = False
        edge = np.ones(n + 1, bool)
        edge[1:n] = (least[1:] != least[:-1]) | (inside[1:n] != inside[: n - 1])
        edges = np.flatnonzero(edge)
        starts, counts = edges[:-1], np.diff(edges)
        mine = inside[starts]
        starts, counts = starts[mine], counts[mine]
        return starts + start, counts, least[starts], span_hashes(sums, starts, starts + counts + WIDTH - 1)

    def keys(self, buckets: int) -> np.ndarray:
        """Bucket and 32-bit fingerprint of every run's anchor."""
        return ((self.anchors >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32)) | (self.anchors & np.uint64(0xFFFFFFFF))

    def pieces(self, buckets: int, found: list) -> tuple[np.ndarray, ...]:
        """Start, number of strings, document and bucket of the runs that may be repeated.

        found: of each bucket, how this batch's anchors in it, in order, occur elsewhere:
        0 not, 1 repeated, 2 in many batches.
        """
        keys = self.keys(buckets)
        known, inverse = np.unique(keys, return_inverse=True)
        answers = np.concatenate([np.frombuffer(x["answers"], np.uint8) for x in sorted(found, key=lambda x: x["bucket"])] or [known[:0]])
        kind = answers[inverse]
        some, many = np.flatnonzero(kind == 1), np.flatnonzero(kind == 2)
        counts = self.counts[many]
        single = np.repeat(self.starts[many] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        own = self._string_hashes(single)
        starts = np.concatenate([self.starts[some], single])
        return (starts, np.concatenate([self.counts[some], np.ones(len(single), np.int64)]),
                np.concatenate([self.owners[some], np.repeat(self.owners[many], counts)]),
                np.concatenate([keys[some] >> np.uint64(32), own % np.uint64(buckets)]).astype(np.int64),
                np.concatenate([self.hashes[some], own]))

    def _string_hashes(self, starts: np.ndarray) -> np.ndarray:
        """Hashes of the strings of WIDTH bytes at the given places."""
        hashes = np.full(len(starts), WIDTH, np.uint64)
        for i in range(0, len(starts), 1 << 15):
            part = np.zeros((len(starts[i : i + (1 << 15)]), -(-WIDTH // 8) * 8), np.uint8)
            part[:, :WIDTH] = np.lib.stride_tricks.sliding_window_view(self.data, WIDTH)[starts[i : i + (1 << 15)]]
            for word in part.view(np.uint64).T:
                hashes[i : i + (1 << 15)] = mixed(hashes[i : i + (1 << 15)] * BASE + word)
        return hashes

    def sent(self, owners: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which pieces are sent, which piece speaks for each, and which are repeated within the batch.

        Of equal pieces the one of the smallest document id is sent; those of larger ids are repeated.
        """
        ids = self.ids[owners]
        order = np.lexsort((ids, hashes))
        first = np.ones(len(order), bool)
        first[1:] = hashes[order[1:]] != hashes[order[:-1]]
        speaks = np.zeros(len(order), np.int64)
        speaks[order] = order[np.flatnonzero(first)[np.cumsum(first) - 1]] if len(order) else order
        return np.sort(order[first]), speaks, ids[speaks] < ids


def _rows(names: str, found: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(found, columns=names.split())


def _anchors(buckets: int):
    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Fingerprints of a batch's anchors by bucket, and whether several of its documents hold them."""
        for frame in frames:
            for name, packed in frame[["batch", "rows"]].itertuples(index=False):
                batch = _Batch(packed)
                keys = batch.keys(buckets)
                order = np.lexsort((batch.owners, keys))
                keys, owners = keys[order], batch.owners[order]
                first = np.ones(len(keys), bool)
                first[1:] = keys[1:] != keys[:-1]
                starts = np.flatnonzero(first)
                last = np.append(starts[1:], len(keys))[: len(starts)] - 1
                several = owners[starts] != owners[last]
                keys = keys[starts]
                held, cuts = np.unique(keys >> np.uint64(32), return_index=True)
                cuts = np.append(cuts, len(keys))
                if len(held):
                    yield _rows("batch bucket anchors several", [
                        (name, int(b), keys[i:j].astype(np.uint32).tobytes(), several[i:j].tobytes())
                        for b, i, j in zip(held, cuts, cuts[1:])])
    return rows


def _repeated(common: int):
    def answers(group: pd.DataFrame) -> pd.DataFrame:
        """How the anchors of each batch in one bucket occur in other documents."""
        anchors = [np.frombuffer(x, np.uint32) for x in group["anchors"]]
        _, inverse, counts = np.unique(np.concatenate(anchors), return_inverse=True, return_counts=True)
        several = np.zeros(len(counts), bool)
        several[inverse[np.frombuffer(b"".join(group["several"]), bool)]] = True
        kind = np.where(counts > common, 2, (counts > 1) | several).astype(np.uint8)
        parts = np.split(kind[inverse], np.cumsum([len(x) for x in anchors])[:-1])
        return pd.DataFrame({"batch": group["batch"], "bucket": group["bucket"], "answers": [x.tobytes() for x in parts]})
    return answers


def _suffixes(buckets: int):
    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Pieces of text under repeated anchors, by bucket."""
        for frame in frames:
            for name, packed, found in frame[["batch", "rows", "found"]].itertuples(index=False):
                batch = _Batch(packed)
                starts, counts, owners, where, hashes = batch.pieces(buckets, found)
                sent, _, _ = batch.sent(owners, hashes)
                sent = sent[np.argsort(where[sent], kind="stable")]
                held, cuts = np.unique(where[sent], return_index=True)
                rows = []
                for b, i, j in zip(held, cuts, np.append(cuts[1:], len(sent))):
                    mine = sent[i:j]
                    lengths = counts[mine] + WIDTH - 1
                    at = np.repeat(starts[mine] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
                    rows.append((name, int(b), pa.compress(batch.data[at].tobytes(), "zstd", asbytes=True), int(lengths.sum()),
                                 counts[mine].astype(np.uint32).tobytes(),
                                 pa.compress(batch.ids[owners[mine]].tobytes(), "zstd", asbytes=True)))
                if rows:
                    yield _rows("batch bucket text size counts ids", rows)
    return rows


class SuffixIndex:
    """Suffix arrays of WIDTH-byte suffixes in levels; a suffix keeps its smallest document id."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, suffixes: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Add a batch in the order of ids; tells which suffixes an earlier document has."""
        order = np.argsort(suffixes, kind="stable")
        suffixes, ids = suffixes[order], ids[order]
        first = np.ones(len(order), bool)
        first[1:] = suffixes[1:] != suffixes[:-1]
        kept = np.flatnonzero(first)
        earliest, new = ids[kept], suffixes[kept]
        seen = earliest.copy()
        for known, owners in self.levels:
            at = np.minimum(np.searchsorted(known, new), len(known) - 1)
            seen = np.where(known[at] == new, np.minimum(seen, owners[at]), seen)
        level = new, earliest
        while self.levels and len(self.levels[-1][0]) <= len(level[0]):
            level = self._merged(self.levels.pop(), level)
        self.levels.append(level)
        repeated = np.zeros(len(order), bool)
        repeated[order] = seen[np.cumsum(first) - 1] < ids
        return repeated

    @staticmethod
    def _merged(older: tuple, newer: tuple) -> tuple[np.ndarray, np.ndarray]:
        suffixes, ids = np.concatenate([older[0], newer[0]]), np.concatenate([older[1], newer[1]])
        order = np.argsort(suffixes, kind="stable")
        suffixes = suffixes[order]
        first = np.ones(len(order), bool)
        first[1:] = suffixes[1:] != suffixes[:-1]
        return suffixes[first], ids[order][first]


def _matched(group: pd.DataFrame) -> pd.DataFrame:
    """Of every string sent to one bucket, whether an earlier document has it: a bit each."""
    text = np.frombuffer(b"".join(pa.decompress(x, n, "zstd", asbytes=True) for x, n in zip(group["text"], group["size"])), np.uint8)
    counts = [np.frombuffer(x, np.uint32).astype(np.int64) for x in group["counts"]]
    ids = np.frombuffer(b"".join(pa.decompress(x, 8 * len(n), "zstd", asbytes=True) for x, n in zip(group["ids"], counts)), np.int64)
    ends, counts = np.cumsum([x.sum() for x in counts]), np.concatenate(counts)
    starts = np.cumsum(counts + WIDTH - 1) - counts - WIDTH + 1
    bits, index = np.zeros(counts.sum(), bool), SuffixIndex()
    order = np.argsort(ids, kind="stable")
    places = np.cumsum(counts) - counts
    steps = np.cumsum(counts[order]) // STEP
    strings = np.lib.stride_tricks.sliding_window_view(text, WIDTH)
    for mine in np.split(order, np.flatnonzero(np.diff(steps)) + 1):
        n = counts[mine]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        suffixes = np.ascontiguousarray(strings[np.repeat(starts[mine], n) + within]).view(f"S{WIDTH}").ravel()
        bits[np.repeat(places[mine], n) + within] = index.add(suffixes, np.repeat(ids[mine], n))
    return pd.DataFrame({"batch": group["batch"], "bucket": group["bucket"],
                         "bits": [np.packbits(x).tobytes() for x in np.split(bits, ends[:-1])]})


def _cut(buckets: int, schema: pa.Schema):
    def rows(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The batch's rows, with the removed spans of their texts and what is left of them."""
        for frame in frames:
            for row in frame.select(["rows", "found", "matched"]).to_pylist():
                batch = _Batch(row["rows"])
                starts, counts, owners, where, hashes = batch.pieces(buckets, row["found"] or [])
                sent, speaks, gone = batch.sent(owners, hashes)
                sent = sent[np.argsort(where[sent], kind="stable")]
                held, cuts = np.unique(where[sent], return_index=True)
                answers = {x["bucket"]: np.frombuffer(x["bits"], np.uint8) for x in row["matched"] or []}
                bits = [np.unpackbits(answers[int(b)], count=int(counts[sent[i:j]].sum())).astype(bool)
                        for b, i, j in zip(held, cuts, np.append(cuts[1:], len(sent)))]
                bits = np.concatenate(bits or [np.zeros(0, bool)])
                places = np.zeros(len(starts), np.int64)
                places[sent] = np.cumsum(counts[sent]) - counts[sent]
                within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                repeated = np.repeat(gone, counts) | bits[np.repeat(places[speaks], counts) + within]
                at = np.unique((np.repeat(starts, counts) + within)[repeated])
                owners = np.searchsorted(batch.ends, at, side="right")
                new = np.ones(len(at) + 1, bool)
                new[1:-1] = (np.diff(at) > WIDTH) | (np.diff(owners) > 0)
                edges = np.flatnonzero(new)
                removed: dict[int, list[tuple[int, int]]] = {}
                for owner, start, last in zip(owners[edges[:-1]].tolist(), at[edges[:-1]].tolist(), at[edges[1:] - 1].tolist()):
                    removed.setdefault(owner, []).append((start, last + WIDTH))
                spans, kept, begin = [], [], 0
                for i, end in enumerate(batch.ends.tolist()):
                    own = removed.get(i, [])
                    edges = [begin, *[x for span in own for x in span], end]
                    spans.append([[x - begin, y - begin] for x, y in own])
                    kept.append(b"".join(batch.data[x:y].tobytes() for x, y in zip(edges[::2], edges[1::2])))
                    begin = end
                columns = [*batch.table.columns[2:], pa.array(np.diff(batch.ends, prepend=0)), pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.binary())]
                for part in pa.table(columns, schema=schema).to_batches(max_chunksize=1000):
                    yield part
    return rows


def _bucketed(packed: DataFrame) -> DataFrame:
    """The batches, written once in buckets, so that later joins move the answers and not the texts."""
    spark = packed.sparkSession
    path = new_run_dir(spark, "stage/batches")
    table = f"eventide_batches_{path.rsplit('/', 1)[1]}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed.write.bucketBy(buckets, "batch").option("path", path).saveAsTable(table)
    return spark.table(table)


def repeated_spans(docs: DataFrame, *, common: int = COMMON) -> DataFrame:
    """``docs`` with ``n_bytes``, ``removed`` and ``kept`` for every row; its own columns are unchanged.

    ``removed`` lists the ``[start, end)`` byte offsets of the spans of ``text`` that earlier
    documents have, in order and with a gap between them; ``kept`` holds the remaining bytes.
    Needs columns ``doc_id`` (long) and ``text``. Null texts count as empty. Rows of equal
    ``doc_id`` do not count as earlier than each other; a null ``doc_id`` comes after all others.
    Columns of ``docs`` that have one of the new names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.drop("n_bytes", "removed", "kept")
    key, text = free_name(docs, "key"), free_name(docs, "content")
    rows = docs.select(F.col("doc_id").cast("long").alias(key), F.col("text").alias(text), *docs.columns)
    packed = _bucketed(rows.mapInArrow(_packed, "batch long, rows binary"))
    buckets = max(8, 2 * packed.select("batch").count())
    found = (packed.mapInPandas(_anchors(buckets), "batch long, bucket int, anchors binary, several binary")
             .groupBy("bucket").applyInPandas(_repeated(common), "batch long, bucket int, answers binary"))
    found = materialize(found.groupBy("batch").agg(F.collect_list(F.struct("bucket", "answers")).alias("found")), "anchors")
    packed = packed.join(found, "batch", "left")
    matched = (packed.where("found is not null")
               .mapInPandas(_suffixes(buckets), "batch long, bucket int, text binary, size long, counts binary, ids binary")
               .groupBy("bucket").applyInPandas(_matched, "batch long, bucket int, bits binary"))
    matched = materialize(matched.groupBy("batch").agg(F.collect_list(F.struct("bucket", "bits")).alias("matched")), "matches")
    schema = StructType([*docs.schema.fields, StructField("n_bytes", LongType()),
                         StructField("removed", ArrayType(ArrayType(LongType()))), StructField("kept", BinaryType())])
    return packed.join(matched, "batch", "left").mapInArrow(_cut(buckets, to_arrow_schema(schema)), schema)


def drop_repeated_spans(docs: DataFrame) -> DataFrame:
    """``docs`` without the spans that earlier documents have; a cut character is dropped whole.

    Documents that have nothing left go; those that were empty before stay.
    """
    found = repeated_spans(set_aside(docs, "doc_id", "text"))
    left = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    cut = found.where("n_bytes = 0 or length(kept) > 0").withColumn("text", F.when(F.size("removed") == 0, F.col("text")).otherwise(left))
    return put_back(cut, docs.columns, "doc_id", "text")


def repeated_span_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes of what earlier documents repeat, for each of the documents, and a digest of the rest."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    return repeated_spans(docs).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
