"""Near-duplicate documents by an LSH forest over MinHash signatures.

Documents are linked when the Jaccard similarity of their sets of five-word shingles
reaches a threshold; linked documents form groups, of which the one with the smallest id
stays. The forest keeps several sorted orders of the signatures. In each order, documents
with a common prefix lie together in a region:

- a small region is compared as a whole;
- a larger one is cut, in signature order, into blocks of neighbours with the longest common
  prefixes, and the document nearest to the region's typical signature joins every block;
- afterwards, whatever is still outside the main group of a large region is compared with all
  of the region, so that the cut loses no link.

Links are confirmed on full shingle sets. Equal sets are merged before anything is compared,
so thousands of copies cost one comparison.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.batches import free_name, sorted_groups
from eventide.llm.components import connected_components
from eventide.llm.fingerprints import mixed, shingles
from eventide.session import materialize, ship_package, table_path

TREES = 16
DEPTH = 4
HASHES = TREES * DEPTH
#: Rows that are compared with each other in one go; larger regions are cut.
BLOCK = 128

_SEEDS = mixed(np.arange(1, 2 * HASHES + 1, dtype=np.uint64))
_FLIPS, _FACTORS = _SEEDS[:HASHES, None], _SEEDS[HASHES:, None] | np.uint64(1)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of HASHES hash functions."""
    least = np.full(HASHES, np.iinfo(np.uint64).max)
    for i in range(0, len(hashes), 2048):
        least = np.minimum(least, ((hashes[None, i : i + 2048] ^ _FLIPS) * _FACTORS).min(axis=1))
    return (least >> np.uint64(32)).astype(np.uint32)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, ids, signs = [], [], []
        for text in batch.column(1):
            hashes = shingles(text.as_py())
            sizes.append(len(hashes))
            ids.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest())
            signs.append(signature(hashes).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(signs, pa.binary())],
            names=["doc_id", "text_key", "n_shingles", "set_id", "signature"])


def _regions(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The forest's prefixes of each signature, one row a tree, and the order below the prefix."""
    for frame in frames:
        signs = np.frombuffer(b"".join(frame["signature"]), np.uint32).reshape(-1, HASHES)
        for tree in range(TREES):
            turned = np.roll(signs, -tree * DEPTH, axis=1)
            region = np.full(len(signs), tree + 1, np.uint64)
            for i in range(DEPTH):
                region = mixed(region * _FACTORS[i] + turned[:, i])
            yield pd.DataFrame({"region": region.view(np.int64), "set_id": frame["set_id"],
                                "below": [row.astype(">u4").tobytes() for row in turned[:, DEPTH : 4 * DEPTH]]})


def _matrix(frame: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(frame["signature"]), np.uint32).reshape(-1, HASHES)


def _blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Regions, or at most BLOCK sorted neighbours of a large one. No more than a block waits for its next rows."""
    held = None
    for frame in frames:
        frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
        starts = [*(frame["region"] != frame["region"].shift()).to_numpy().nonzero()[0].tolist(), len(frame)]
        cuts = [cut for start, end in zip(starts, starts[1:]) for cut in range(start, end, BLOCK)]
        for start, end in zip(cuts, cuts[1:]):
            yield frame.iloc[start:end]
        held = frame.iloc[cuts[-1]:].copy() if cuts else None
    if held is not None:
        yield held


def _typical(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of each block, the row that agrees most with the commonest value of every hash."""
    for block in _blocks(frames):
        signs = _matrix(block)
        agreement = np.zeros(len(signs))
        for column in signs.T:
            values, inverse, counts = np.unique(column, return_inverse=True, return_counts=True)
            agreement += counts[inverse] == counts.max()
        best = int(agreement.argmax())
        yield pd.DataFrame({"region": block["region"].iloc[:1], "agreement": [int(agreement[best])],
                            "set_id": [block["set_id"].iloc[best]], "signature": [block["signature"].iloc[best]]})


class _Sets:
    """Union-find over the rows of one comparison."""

    def __init__(self, n: int) -> None:
        self.root = list(range(n))

    def find(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = self.root[self.root[i]]
            i = self.root[i]
        return i

    def join(self, i: int, j: int) -> bool:
        i, j = self.find(i), self.find(j)
        self.root[max(i, j)] = min(i, j)
        return i != j


def _alike(signs: np.ndarray, others: np.ndarray, threshold: float) -> np.ndarray:
    """Whether similarity may reach the threshold: within 4.5 standard deviations of the estimate."""
    least = HASHES * threshold - 4.5 * (HASHES * threshold * (1 - threshold)) ** 0.5
    return np.stack([(others == row).sum(axis=1) >= least for row in signs])


def _candidates(threshold: float):
    def lists(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Lists of sets, at most BLOCK + 1 long, within which every possible link lies."""
        for block in _blocks(frames):
            ids, signs = block["set_id"].tolist(), _matrix(block)
            hub = block["hub_id"].iloc[0]
            if hub is not None and hub not in ids:
                ids, signs = [*ids, hub], np.vstack([signs, np.frombuffer(block["hub_signature"].iloc[0], np.uint32)])
            groups = _Sets(len(ids))
            for i, j in zip(*np.triu(_alike(signs, signs, threshold), 1).nonzero()):
                groups.join(int(i), int(j))
            members: dict[int, list[bytes]] = {}
            for i, name in enumerate(ids):
                members.setdefault(groups.find(i), []).append(name)
            if found := [sorted(x) for x in members.values() if len(x) > 1]:
                yield pd.DataFrame({"members": found})
    return lists


def _rest(threshold: float):
    def lists(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Of a block and some rows outside the region's main group, those that may be linked across groups."""
        for frame in frames:
            for block, outside in frame.itertuples(index=False):
                rows, others = pd.DataFrame([*block]), pd.DataFrame([*outside])
                open_pairs = _alike(_matrix(rows), _matrix(others), threshold)
                open_pairs &= rows["root"].to_numpy()[:, None] != others["root"].to_numpy()[None]
                found = [*rows["set_id"][open_pairs.any(axis=1)], *others["set_id"][open_pairs.any(axis=0)]]
                if found:
                    yield pd.DataFrame({"members": [sorted(set(found))]})
    return lists


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two sets."""
    owners = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = counts > 1
    owners, columns = owners[common[columns]], (np.cumsum(common) - 1)[columns[common[columns]]]
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    shared = np.zeros((len(sets), len(sets)))
    for start in range(0, int(common.sum()), 4096):
        lo, hi = np.searchsorted(columns, [start, start + 4096])
        held = np.zeros((len(sets), 4096), np.float32)
        held[owners[lo:hi], columns[lo:hi] - start] = 1
        shared += held @ held.T
    return shared.astype(np.int64)


def _confirmed(percent: int):
    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Links between full sets; a link inside a group that is already joined is not repeated."""
        for group in sorted_groups(frames, "list_id"):
            group = group.drop_duplicates("set_id")
            sets, ids = [shingles(text) for text in group["text"]], group["set_id"].tolist()
            sizes, shared = np.array([len(x) for x in sets]), _shared(sets)
            linked = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
            groups = _Sets(len(sets))
            found = [(ids[i], ids[j]) for i, j in zip(*(x.tolist() for x in np.triu(linked, 1).nonzero())) if groups.join(i, j)]
            if found:
                yield pd.DataFrame(found, columns=["a", "b"])
    return links


def _confirm(lists: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` inside the candidate lists, from the texts of their members."""
    members = (lists.distinct().select(F.xxhash64("members").alias("list_id"), F.explode("members").alias("set_id")))
    return (members.join(texts, "set_id").repartition("list_id").sortWithinPartitions("list_id")
            .mapInPandas(_confirmed(percent), "a binary, b binary"))


def near_duplicate_groups(docs: DataFrame, *, percent: int = 85) -> DataFrame:
    """Group near-duplicate documents of ``docs(doc_id, text)``.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its shingle set),
    ``component_id`` (smallest ``doc_id`` reachable over links), ``kept`` (whether that is
    the row's own) and ``text_key`` (hash of the text, to tell rows of equal id apart).
    Two documents are linked when ``100 * shared >= percent * union`` of their sets.
    A text of fewer than five words is one shingle. Null and empty texts are linked with
    nothing and kept. A null ``doc_id`` takes part in links and counts as larger than all
    others; alone, its ``component_id`` is null and it is kept. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    signed = materialize(docs.mapInArrow(
        _signatures, "doc_id long, text_key long, n_shingles long, set_id binary, signature binary"), "signatures")
    sets = materialize(
        signed.where("n_shingles > 0").groupBy("set_id")
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key", "signature")).alias("x"))
        .select("set_id", "x.doc_id", "x.text_key", "x.signature"), "sets")

    forest = sets.select("set_id", "signature").mapInPandas(_regions, "region long, set_id binary, below binary")
    sizes = forest.groupBy("region").count().where("count > 1")
    crowded = (forest.join(sizes, "region")
               .select("region", "set_id", F.when(F.col("count") > BLOCK, F.col("below")).alias("below")))
    crowded = materialize(crowded.join(sets.select("set_id", "signature"), "set_id"), "regions")

    # A large region may be dealt over several tasks, even where all its signatures are equal; a small one stays whole.
    finest = F.when(F.col("below").isNotNull(), F.col("set_id"))
    in_order = lambda rows: rows.repartitionByRange("region", "below", finest).sortWithinPartitions("region", "below", "set_id")
    large = crowded.where("below is not null")
    hubs = (in_order(large).select("region", "set_id", "signature")
            .mapInPandas(_typical, "region long, agreement int, set_id binary, signature binary")
            .groupBy("region").agg(F.max(F.struct("agreement", "set_id", "signature")).alias("x"))
            .select("region", F.col("x.set_id").alias("hub_id"), F.col("x.signature").alias("hub_signature")))
    threshold = percent / 100
    lists = in_order(crowded.join(hubs, "region", "left")).mapInPandas(_candidates(threshold), "members array<binary>")

    texts = docs.join(sets.select("set_id", "doc_id", "text_key"),
                      docs["doc_id"].eqNullSafe(sets["doc_id"]) & (docs["text_key"] == sets["text_key"])).select("set_id", "text")
    links = materialize(_confirm(lists, texts, percent), "confirmed")
    roots = connected_components(links)

    # What the cut of large regions may have missed: rows outside a region's main group.
    rows = materialize(large.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
                       .select("region", "set_id", "signature", F.coalesce("root", "set_id").alias("root")), "large")
    main = (rows.groupBy("region", "root").count().groupBy("region")
            .agg(F.max(F.struct("count", "root")).alias("x"), F.sum("count").alias("n"))
            .select("region", "n", F.col("x.count").alias("n_main"), F.col("x.root").alias("main")).where("n > n_main"))
    rows = rows.join(main, "region")
    dealt = lambda n: F.pmod(F.xxhash64("set_id"), F.ceil(n / BLOCK)).alias("part")
    packed = F.collect_list(F.struct("set_id", "signature", "root"))
    blocks = rows.groupBy("region", dealt(F.col("n"))).agg(packed.alias("block")).drop("part")
    outside = (rows.where("root != main").groupBy("region", dealt(F.col("n") - F.col("n_main")))
               .agg(packed.alias("outside")).drop("part"))
    more = blocks.join(outside, "region").select("block", "outside").mapInPandas(_rest(threshold), "members array<binary>")
    late = materialize(_confirm(more, texts, percent), "confirmed")
    if not late.isEmpty():
        roots = connected_components(links.unionByName(late))

    named = sets.select("set_id", "doc_id").join(roots.withColumnRenamed("node", "set_id"), "set_id")
    groups = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    grouped = named.join(groups, "root").select("set_id", "component_id")
    own = sets.select("set_id", F.col("doc_id").alias("first_id"))
    named = own.join(grouped, "set_id", "left").select("set_id", F.coalesce("component_id", "first_id").alias("component_id"))
    return (signed.drop("signature").join(named, "set_id", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"), "text_key")
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_key"))


def drop_near_duplicates(docs: DataFrame, *, percent: int = 85) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all its columns unchanged.

    The one with the smallest ``doc_id`` stays; repeated rows of one id and text count once.
    """
    key = free_name(docs, "text_key")
    groups = near_duplicate_groups(docs, percent=percent)
    gone = groups.where("not kept").select("doc_id", F.col("text_key").alias(key)).distinct()
    return docs.withColumn(key, F.xxhash64("text")).join(gone, ["doc_id", key], "left_anti").dropDuplicates(["doc_id", key]).drop(key)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table, one row per document."""
    return near_duplicate_groups(spark.read.parquet(table_path(folder, "documents"))).drop("text_key")
