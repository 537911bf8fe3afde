"""Byte-level BPE by a table of ranks, where long texts are encoded in overlapping chunks.

A text is first cut into pieces by a pattern, and each piece is encoded by itself. Where a piece starts
depends on all text before it, so a long text seems to need one pass from its start. But two passes that
once end a piece at the same place go on alike. Chunks of a long text therefore overlap: each is cut into
pieces in parallel, neighbours are joined at the first place where both end a piece, and the pieces between
these seams are encoded in parallel too. Texts without such a place in an overlap, such as a single word of
a million letters, are cut again in longer chunks.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from eventide.llm.batches import put_back, set_aside
from eventide.session import materialize, ship_package, table_path

#: How vocabularies of this family cut a text into pieces.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters of a chunk, and of its overlap with the next one.
CHUNK = 1 << 15
OVERLAP = 1 << 9
#: Characters before the end of a chunk where pieces may end differently once more text follows.
LOOK_AHEAD = 16
#: Pieces whose tokens a worker remembers.
REMEMBERED = 1 << 18
#: Bytes of text that are encoded and handed back at a time.
STEP = 1 << 20


class RankedBytes:
    """Encoder and decoder for a table of byte strings and their ranks, which are also their ids."""

    def __init__(self, table: bytes, pattern: str = PATTERN) -> None:
        pairs = (line.split() for line in table.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.bytes = {rank: token for token, rank in self.ranks.items()}
        self.pieces = regex.compile(pattern).findall
        self.packed = lru_cache(REMEMBERED)(lambda piece: array("I", self.merged(piece.encode())).tobytes())

    def merged(self, piece: bytes) -> list[int]:
        """Ids of one piece: the neighbours that form the token of lowest rank are joined, leftmost first, until none do."""
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        n = len(piece)
        end, before = list(range(1, n + 1)), list(range(-1, n))
        pairs = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(piece[i : i + 2])) is not None]
        heapq.heapify(pairs)
        while pairs:
            _, i, stop = heapq.heappop(pairs)
            middle = end[i]
            if not middle or middle == n or end[middle] != stop:
                continue  # one of the two has been joined with another since
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
                if (rank := ranks.get(piece[i : end[stop]])) is not None:
                    heapq.heappush(pairs, (rank, i, end[stop]))
            if (left := before[i]) >= 0 and (rank := ranks.get(piece[left:stop])) is not None:
                heapq.heappush(pairs, (rank, left, stop))
        return [ranks[piece[i:stop]] for i, stop in enumerate(end) if stop]

    def encode(self, pieces: list[str]) -> bytes:
        return b"".join(map(self.packed, pieces))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes.__getitem__, array("I", ids)))


_LOADED: dict[tuple[bytes, str], RankedBytes] = {}


def ranked_bytes(table: bytes, pattern: str) -> RankedBytes:
    """The codec of a table of ranks, kept by the worker from task to task."""
    if (table, pattern) not in _LOADED:
        _LOADED.clear()
        _LOADED[table, pattern] = RankedBytes(table, pattern)
    return _LOADED[table, pattern]


def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with about STEP bytes of text at a time, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).cumsum(dtype="int64")
        start = 0
        while start < len(batch):
            stop = max(start + 1, int(sizes.searchsorted((sizes[start - 1] if start else 0) + STEP, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def _chunks(chunk: int, overlap: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Chunks of every text, each with the start of the next one."""
        for batch in batches:
            for key, text in zip(batch.column("key"), batch.column("text")):
                text = text.as_py()
                for place, start in enumerate(range(0, len(text), chunk)):
                    yield pa.RecordBatch.from_pydict({"key": [key.as_py()], "place": pa.array([place], pa.int32()),
                                                      "text": [text[start : start + chunk + overlap]]})
    return cut


def _places(codec, chunk: int, overlap: int):
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Where the pieces of every chunk end: all of it, and what the chunks before and after it may see as well."""
        pieces = ranked_bytes(*codec.value).pieces
        for batch in batches:
            for row in range(len(batch)):
                text = batch.column("text")[row].as_py()
                ends = [0, *accumulate(map(len, pieces(text)))]
                # Behind the cut a piece may go on, or a longer one may start a few characters before it.
                sure = [x for x in ends[:-1] if x < len(text) - LOOK_AHEAD] if len(text) == chunk + overlap else ends
                yield pa.RecordBatch.from_arrays([*batch.slice(row, 1).columns, pa.array([array("i", ends).tobytes()]),
                                                  pa.array([[x for x in sure if x < overlap]], pa.list_(pa.int32())),
                                                  pa.array([[x - chunk for x in sure if x >= chunk]], pa.list_(pa.int32()))],
                                                 names=["key", "place", "text", "ends", "head", "tail"])
    return places


def _with_ids(rows: DataFrame, codec, pieces: Callable[[RankedBytes, dict], list[str]]) -> DataFrame:
    """``rows`` with the ids and bytes of the tokens of their ``pieces``."""
    out = StructType([*rows.schema.fields, StructField("token_ids", BinaryType()), StructField("decoded", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = ranked_bytes(*codec.value)
        for part in steps(batches):
            used = part.select([name for name in ("text", "ends", "start", "stop") if name in part.schema.names])
            ids = [known.encode(pieces(known, row)) for row in used.to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary()), pa.array(map(known.decode, ids), pa.binary())], names=out.names)

    return rows.mapInArrow(run, out)


def _between_seams(known: RankedBytes, row: dict) -> list[str]:
    text, stop = row["text"], row["stop"]
    ends = [x for x in array("i", row["ends"]) if row["start"] <= x and (stop is None or x <= stop)]
    return [text[a:b] for a, b in zip(ends, ends[1:])]


def _long_tokens(texts: DataFrame, codec, chunk: int, overlap: int) -> DataFrame:
    """``key, token_ids, decoded`` of the rows of ``texts(key, text)``, encoded in chunks."""
    chunks = (texts.mapInArrow(_chunks(chunk, overlap), "key long, place int, text string").repartition("key", "place")
              .mapInArrow(_places(codec, chunk, overlap), "key long, place int, text string, ends binary, head array<int>, tail array<int>"))
    chunks = materialize(chunks, "chunks")
    order = Window.partitionBy("key").orderBy("place")
    seam = F.when(F.col("place") == 0, 0).otherwise(F.array_min(F.array_intersect(F.lag("tail").over(order), "head")))
    seams = chunks.select("key", "place", seam.alias("start"))
    seams = materialize(seams.withColumn("stop", F.lead("start").over(order) + chunk), "seams")
    apart = seams.where("start IS NULL").select("key").distinct()
    parts = _with_ids(chunks.drop("head", "tail").join(seams.join(apart, "key", "left_anti"), ["key", "place"]), codec, _between_seams)
    whole = parts.groupBy("key").agg(F.array_sort(F.collect_list(
        F.struct("place", F.hex("token_ids").alias("token_ids"), F.hex("decoded").alias("decoded")))).alias("parts"))
    found = whole.select("key", *[F.unhex(F.array_join(f"parts.{name}", "")).alias(name) for name in ("token_ids", "decoded")])
    if apart.isEmpty():
        return found
    return found.unionByName(_long_tokens(texts.join(apart, "key", "left_semi"), codec, 8 * chunk, 8 * overlap))


def with_chunked_tokens(docs: DataFrame, ranks: bytes, pattern: str = PATTERN, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``docs`` with ``token_ids`` (little-endian unsigned 32-bit integers) and ``decoded`` (the bytes of the tokens).

    ``ranks`` is the content of a rank file: a token in base 64 and its rank on every line. Texts of more
    than ``chunk`` characters are encoded in chunks; ``overlap`` is less than that. Names of special tokens
    are ordinary text, null texts count as empty, and repeated rows stay. Other columns are unchanged;
    those of ``docs`` with one of the new names are replaced.
    """
    ship_package(docs.sparkSession)
    codec = docs.sparkSession.sparkContext.broadcast((ranks, pattern))
    docs = docs.drop("token_ids", "decoded")
    columns, own, rows = docs.columns, ("text", "token_ids", "decoded"), set_aside(docs, "text")
    size = F.coalesce(F.length("text"), F.lit(0))
    found = _with_ids(rows.where(size <= chunk), codec, lambda known, row: known.pieces(row["text"] or ""))
    large = materialize(rows.where(size > chunk).withColumn("key", F.monotonically_increasing_id()), "long_texts")
    if not large.isEmpty():
        found = found.unionByName(large.join(_long_tokens(large.select("key", "text"), codec, chunk, overlap), "key").drop("key"))
    return put_back(found, [*columns, "token_ids", "decoded"], *own)


def rank_file(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> bytes:
    """Content of a rank file in a folder, which is that of TOKENIZER_DIR by default."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def chunked_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Number of tokens of every document, and digests of its token ids and of the bytes they decode to."""
    coded = with_chunked_tokens(docs.select("doc_id", "text"), ranks)
    return coded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_chunked_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token digests of the documents table, with the ranks in TOKENIZER_DIR."""
    return chunked_digests(spark.read.parquet(table_path(folder, "documents")), rank_file())
