"""Which tokens of one tokenizer stand for which of another, in every text and over the whole corpus.

Both tokenizers cut the same bytes. Where both end a token, they cut a text into groups; tokens of one group
are linked. Most groups hold one token of each with the same bytes. These are known before any text is read:
an array names, for each token of the first vocabulary, the one of the second with its bytes. Documents that
hold such a link are counted in a vector as long as the vocabulary. Only other links are counted by a shuffle.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.llm.batches import put_back, set_aside
from eventide.llm.chunked_tokens import PATTERN, rank_file, steps
from eventide.session import materialize, ship_package, table_path

#: Steps of rows whose links are counted, and get their counts, together.
BLOCK_STEPS = 8

#: What :func:`with_alignment` adds to a document.
ADDED = "n_a long, n_b long, n_groups long, n_links long, groups string, links binary, times binary, block long"


class Aligner:
    """Links between the tokens of a rank file (a) and of a SentencePiece model (b)."""

    def __init__(self, ranks: bytes, model: bytes) -> None:
        a = {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in ranks.splitlines() if x.strip())}
        self.encode_a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=a, special_tokens={}).encode_ordinary
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.bytes_b = [bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(names)]
        self.sizes_b = np.array([len(x) for x in self.bytes_b])
        self.sizes_a, self.same = np.zeros(max(a.values()) + 1, np.int64), np.full(max(a.values()) + 1, -1, np.int64)
        written = {x: i for i, x in enumerate(self.bytes_b) if not (self.b.is_byte(i) or self.b.is_control(i) or self.b.is_unknown(i))}
        for token, rank in a.items():
            self.sizes_a[rank], self.same[rank] = len(token), written.get(token, -1)
        #: A link is a * width + b.
        self.width = len(names)
        self.kind = np.min_scalar_type(len(self.same) * self.width)
        self.numbers = pa.array([str(i) for i in range(max(len(self.same), self.width))])

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """The columns ADDED but the last, for some texts at once."""
        b = self.b.encode([x or "" for x in texts], num_threads=1)
        used = [bool(x) and b"".join(map(self.bytes_b.__getitem__, ids)) == f" {x}".encode() for x, ids in zip(texts, b)]
        a = [self.encode_a(f" {x}") if ok else [] for x, ok in zip(texts, used)]
        b = [ids if ok else [] for ids, ok in zip(b, used)]
        n_a, n_b = (np.array([len(ids) for ids in x]) for x in (a, b))
        a, b = (np.fromiter(chain.from_iterable(x), np.int64, n.sum()) for x, n in ((a, n_a), (b, n_b)))
        # Both end every text at the same byte, so ends can be counted through all of them.
        ends_a, ends_b = self.sizes_a[a].cumsum(), self.sizes_b[b].cumsum()
        places = np.searchsorted(ends_b, ends_a)
        shared = ends_b[places] == ends_a
        stops_a, stops_b = np.flatnonzero(shared) + 1, places[shared] + 1
        group_ends = np.searchsorted(stops_a, n_a.cumsum(), "right")
        in_a, in_b = np.diff(stops_a, prepend=0), np.diff(stops_b, prepend=0)
        pairs = in_a * in_b
        group, place = np.repeat(np.arange(len(pairs)), pairs), np.arange(pairs.sum()) - np.repeat(pairs.cumsum() - pairs, pairs)
        links = a[(stops_a - in_a)[group] + place // in_b[group]] * self.width + b[(stops_b - in_b)[group] + place % in_b[group]]
        n_links = np.diff(np.append(0, pairs.cumsum())[group_ends], prepend=0)
        span = len(self.same) * self.width
        distinct, times = np.unique(np.repeat(np.arange(len(texts)), n_links) * span + links, return_counts=True)
        cuts = np.searchsorted(distinct, np.arange(1, len(texts)) * span)
        shown = pc.binary_join_element_wise(*(_joined(self.numbers.take(pa.array(ids)), stops, ",") for ids, stops in ((a, stops_a), (b, stops_b))), "|")
        packed = [pa.array([x.tobytes() for x in np.split(values, cuts)], pa.binary())
                  for values in ((distinct % span).astype(self.kind), times.astype(np.uint32))]
        return [*map(pa.array, (n_a, n_b, np.diff(group_ends, prepend=0), n_links)), _joined(shown, group_ends, ";"), *packed]


def _joined(parts: pa.Array, stops: np.ndarray, by: str) -> pa.Array:
    """Texts of the parts up to each stop."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, stops), pa.int32()), parts), by)


_LOADED: dict[tuple[bytes, bytes], Aligner] = {}


def aligner(ranks: bytes, model: bytes) -> Aligner:
    """The aligner of two vocabularies, kept by the worker from task to task."""
    if (ranks, model) not in _LOADED:
        _LOADED.clear()
        _LOADED[ranks, model] = Aligner(ranks, model)
    return _LOADED[ranks, model]


def with_alignment(docs: DataFrame, vocabularies) -> DataFrame:
    """``docs`` with its tokens, groups and links.

    ``vocabularies`` is a broadcast pair: the content of a rank file (a) and of a SentencePiece model (b). Texts
    are encoded with a space before them and without special tokens. ``groups`` lists the ids of every group,
    as in ``a1,a2|b1;a3|b2,b3``. ``links`` holds the distinct links of the document, ``times`` how often
    each occurs, and ``block`` names rows that were read together. A text that is null, empty, or changed by
    the second tokenizer has no tokens: its numbers are 0 and its ``groups`` empty. Repeated rows stay.
    Columns of ``docs`` with one of the new names are replaced.
    """
    ship_package(docs.sparkSession)
    added = StructType.fromDDL(ADDED)
    docs = docs.drop(*added.names)
    columns, rows = docs.columns, set_aside(docs, "text")
    out = StructType([*rows.schema.fields, *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, first = aligner(*vocabularies.value), TaskContext.get().partitionId() << 32
        for step, part in enumerate(steps(batches)):
            made = known.align(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([*part.columns, *made, pa.array(np.full(len(part), first + step // BLOCK_STEPS))], names=out.names)

    return put_back(rows.mapInArrow(run, out), [*columns, *added.names], "text", *added.names)


def _counted(vocabularies):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents for each link: those of equal bytes over a whole partition, without a block, others by block."""
        known = aligner(*vocabularies.value)
        alike, block, held = np.zeros(len(known.same), np.int64), None, []

        def others() -> pa.RecordBatch:
            links, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(links), block)), pa.array(links.astype(np.int64)), pa.array(n)], names=["block", "link", "n"])

        for batch in batches:
            for name, links in zip(batch.column("block").to_pylist(), batch.column("links")):
                if name != block and held:
                    yield others()
                    held = []
                block, links = name, np.frombuffer(links.as_py(), known.kind)
                a = links // known.width
                equal = known.same[a] == links % known.width
                alike[a[equal]] += 1
                held.append(links[~equal])
        if held:
            yield others()
        a = alike.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.nulls(len(a), pa.int64()), pa.array(a * known.width + known.same[a]), pa.array(alike[a])], names=["block", "link", "n"])
    return count


def _weighed(vocabularies, alike, most):
    def weigh(docs: pa.Table, counts: pa.Table) -> pa.Table:
        """Sums over the links of every document of a block; ``counts`` has those that join tokens of other bytes."""
        known = aligner(*vocabularies.value)
        names, totals = (counts.column(x).to_numpy() for x in ("link", "total"))
        order = names.argsort()
        names, totals = names[order], totals[order]
        best, sums = [], []
        for links, times in zip(docs.column("links"), docs.column("times")):
            links, times = np.frombuffer(links.as_py(), known.kind).astype(np.int64), np.frombuffer(times.as_py(), np.uint32).astype(np.int64)
            a = links // known.width
            n, other = alike.value[a], known.same[a] != links % known.width
            n[other] = totals[np.searchsorted(names, links[other])]
            best.append(int(times[n == most.value[a]].sum()))
            sums.append(int(times @ n))
        return docs.drop_columns(["links", "times", "block"]).append_column("n_best", pa.array(best, pa.int64())).append_column("count_sum", pa.array(sums, pa.int64()))
    return weigh


def alignment_report(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """How the tokens of every document of ``docs(doc_id, text)`` align, measured by the whole corpus.

    The count of a link is the number of documents that hold it. ``count_sum`` adds the counts of all links of
    a document, ``n_best`` is the number of those that have the highest count of their first token. For the
    rest see :func:`with_alignment`; ``groups_sha256`` is empty where there are no tokens.
    """
    spark = docs.sparkSession
    vocabularies = spark.sparkContext.broadcast((ranks, model))
    found = with_alignment(docs.select("doc_id", "text"), vocabularies)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = materialize(found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest.alias("groups_sha256"), "links", "times", "block"), "aligned")
    counted = materialize(found.select("block", "links").mapInArrow(_counted(vocabularies), "block long, link long, n long"), "links")
    others = counted.where("block IS NOT NULL")
    totals = materialize(others.groupBy("link").agg(F.sum("n").alias("total")), "link_counts")
    # One row for each token of the first vocabulary at most.
    local = aligner(ranks, model)
    alike, most = np.zeros(len(local.same), np.int64), np.zeros(len(local.same), np.int64)
    for link, n in counted.where("block IS NULL").groupBy("link").agg(F.sum("n")).collect():
        alike[link // local.width] = most[link // local.width] = n
    for a, n in totals.groupBy(F.expr(f"link div {local.width}")).agg(F.max("total")).collect():
        most[a] = max(most[a], n)
    weigh = _weighed(vocabularies, spark.sparkContext.broadcast(alike), spark.sparkContext.broadcast(most))
    wanted = others.join(totals, "link").select("block", "link", "total")
    return (found.groupBy("block").cogroup(wanted.groupBy("block"))
            .applyInArrow(weigh, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))


def model_file(name: str = "piece_bpe_32k.model", folder: str | None = None) -> bytes:
    """Content of a SentencePiece model in a folder, which is that of TOKENIZER_DIR by default."""
    return rank_file(name, folder)


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of two public vocabularies in TOKENIZER_DIR over the documents table."""
    return alignment_report(spark.read.parquet(table_path(folder, "documents")), rank_file(), model_file())
