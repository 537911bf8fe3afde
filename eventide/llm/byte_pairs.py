"""Byte-level BPE: texts to token ids and back, with the vocabulary of a tokenizer file.

The merges of a piece of text are found with a segment tree over the ranks of its adjacent
pairs. The root names the leftmost pair of the lowest rank; after a merge only the two pairs
beside it change, which costs a logarithmic number of steps. Pieces without any white space,
such as long encoded strings, therefore stay fast.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from eventide.session import ship_package, table_path

#: How byte-level vocabularies of this family cut a text into pieces.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces whose tokens a worker remembers: up to twice as many.
REMEMBERED = 1 << 16
#: Rows that are encoded and handed back at a time.
STEP_ROWS = 200

_NEVER = 1 << 62


def byte_letters() -> dict[str, int]:
    """The printable letters that stand for bytes in the vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [x for x in range(256) if x not in shown]
    return {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(hidden)}


class _Remembered(dict):
    """Encoded pieces by text; a missing one is made by the given function.

    When it is full, the pieces become the older half; those still in use come back from there.
    """

    def __init__(self, make: Callable[[bytes], bytes]) -> None:
        super().__init__()
        self.make, self.older = make, {}

    def __missing__(self, piece: str) -> bytes:
        found = self[piece] = self.older.get(piece) or self.make(piece.encode("utf-8", "surrogatepass"))
        return found

    def forget(self) -> None:
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()


class BytePairs:
    """Encoder and decoder for the JSON file of a byte-level BPE tokenizer."""

    def __init__(self, definition: str) -> None:
        loaded = json.loads(definition)
        letters = byte_letters()
        ids = loaded["model"]["vocab"]
        self.bytes = {i: bytes(letters[x] for x in token) for token, i in ids.items()}
        self.letters = [0] * 256
        for letter, value in letters.items():
            self.letters[value] = ids[letter]
        pairs = [x.split(" ") if isinstance(x, str) else x for x in loaded["model"]["merges"]]
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.special = {x["content"]: x["id"] for x in loaded["added_tokens"]}
        self.bytes |= {i: x.encode() for x, i in self.special.items()}
        self.pieces = regex.compile(PIECES)
        self.around = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.known = _Remembered(lambda piece: array("I", self.merged(piece)).tobytes())

    def merged(self, piece: bytes) -> tuple[int, ...]:
        """Tokens of one piece."""
        tokens = [self.letters[x] for x in piece]
        n = len(tokens)
        if n < 2:
            return tuple(tokens)
        merges, size = self.merges, 1 << (n - 1).bit_length()
        tree = [_NEVER] * (2 * size)
        for i in range(n - 1):
            if found := merges.get((tokens[i], tokens[i + 1])):
                tree[size + i] = found[0] * size + i
        for i in range(size - 1, 0, -1):
            a, b = tree[2 * i], tree[2 * i + 1]
            tree[i] = a if a < b else b
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))

        def put(i: int, rank: int) -> None:
            i += size
            tree[i] = rank
            while i > 1:
                other = tree[i ^ 1]
                i >>= 1
                least = rank if rank < other else other
                if tree[i] == least:
                    return
                tree[i] = rank = least

        while tree[1] != _NEVER:
            at = tree[1] % size
            gone = after[at]
            tokens[at] = merges[tokens[at], tokens[gone]][1]
            tokens[gone] = -1
            following = after[at] = after[gone]
            if tree[size + gone] != _NEVER:
                put(gone, _NEVER)
            if following < n:
                before[following] = at
                found = merges.get((tokens[at], tokens[following]))
                put(at, found[0] * size + at if found else _NEVER)
            else:
                put(at, _NEVER)
            if (previous := before[at]) >= 0:
                found = merges.get((tokens[previous], tokens[at]))
                put(previous, found[0] * size + previous if found else _NEVER)
        return tuple(x for x in tokens if x >= 0)

    def encode(self, text: str) -> bytes:
        """Token ids of a text as 32-bit integers; names of special tokens in it become those tokens."""
        self.known.forget()
        found = []
        for part in self.around.split(text) if self.special else [text]:
            if part in self.special:
                found.append(array("I", [self.special[part]]).tobytes())
            else:
                found.extend(map(self.known.__getitem__, self.pieces.findall(part)))
        return b"".join(found)

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.bytes.__getitem__, array("I", ids))).decode("utf-8", "replace")


_LOADED: dict[str, BytePairs] = {}


def _codec(definition: str) -> BytePairs:
    """The codec of a tokenizer file, kept by the worker from task to task."""
    if definition not in _LOADED:
        _LOADED.clear()
        _LOADED[definition] = BytePairs(definition)
    return _LOADED[definition]


def with_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with ``token_ids`` (little-endian unsigned 32-bit integers) and ``decoded`` for every row.

    ``tokenizer`` is the text of the tokenizer's JSON file. Whole texts are encoded, and the ids
    decoded again. Null texts count as empty. Other columns are unchanged; those of ``docs``
    with one of the new names are replaced.
    """
    ship_package(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)
    docs = docs.drop("token_ids", "decoded")
    at = [name.lower() for name in docs.columns].index("text")
    names = [*docs.columns, "token_ids", "decoded"]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(definition.value)
        for batch in batches:
            for start in range(0, len(batch), STEP_ROWS):
                rows = batch.slice(start, STEP_ROWS)
                ids = [codec.encode(text.as_py() or "") for text in rows.column(at)]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(ids, pa.binary()), pa.array(map(codec.decode, ids), pa.string())], names=names)

    return docs.mapInArrow(coded, StructType([*docs.schema.fields, StructField("token_ids", BinaryType()), StructField("decoded", StringType())]))


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Text of a tokenizer file in a folder, which is that of TOKENIZER_DIR by default."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Number of tokens of every document, and digests of its token ids and of the decoded text."""
    coded = with_tokens(docs.select("doc_id", "text"), tokenizer)
    return coded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token digests of the documents table, with the vocabulary in TOKENIZER_DIR."""
    return token_digests(spark.read.parquet(table_path(folder, "documents")), tokenizer_file())
