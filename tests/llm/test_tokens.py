"""Chunked encoding and alignment of tokenizers against the libraries, on invented rows that hold every odd case."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from eventide.llm.byte_pairs import byte_letters
from eventide.llm.chunked_tokens import PATTERN, RankedBytes, chunked_digests, rank_file, with_chunked_tokens
from eventide.llm.token_alignment import alignment_report, model_file


@pytest.fixture(scope="module")
def library():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file().splitlines())}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def texts():
    """Invented texts: words, white space of all kinds, contractions, runs longer than a chunk, and odd values."""
    draw = random.Random(11)
    some = lambda letters, n: "".join(draw.choices(letters, k=n))
    found = [some("abc dé's'll \n\t12漢 .,!", draw.randint(1, 900)) for _ in range(60)]
    found += ["a" * 700 + " b" * 90, " " * 900 + "x", "\n" * 500 + "\n x", "'s" * 400, "word " * 300, some("ab", 5000) + " end", "12 " * 200]
    return [*found, "", None, " ", "one", "one", "<|endoftext|> x", "\x00 ▁ \x1c\x85\xa0 ", some("etaoin shrdlu ", 20000)]


def test_merges_equal_the_library(library):
    draw, own = random.Random(3), RankedBytes(rank_file())
    for _ in range(2000):
        piece = "".join(draw.choices("etaoinsé漢", k=draw.randint(1, 40)))
        assert own.merged(piece.encode()) == library._encode_single_piece(piece)


@pytest.mark.parametrize("chunk, overlap", [(1 << 15, 1 << 9), (100, 40), (64, 20)])
def test_chunks_are_joined_where_their_pieces_end_alike(spark, library, texts, chunk, overlap):
    schema = "doc_id long, text string, key string, start int, rest string, token_ids string"
    docs = spark.createDataFrame([(i, text, "k", 1, "r", "t") for i, text in enumerate(texts)], schema)
    found = with_chunked_tokens(docs, rank_file(), chunk=chunk, overlap=overlap)
    assert found.columns == ["doc_id", "text", "key", "start", "rest", "token_ids", "decoded"]
    rows = found.collect()
    assert Counter(x.doc_id for x in rows) == Counter(range(len(texts)))
    for x in rows:
        assert x.text == texts[x.doc_id] and (x.key, x.start, x.rest) == ("k", 1, "r")
        assert list(memoryview(bytes(x.token_ids)).cast("I")) == library.encode_ordinary(x.text or "")
        assert bytes(x.decoded) == (x.text or "").encode()


def test_digests_of_repeated_rows_null_ids_and_empty_tables(spark, library):
    rows = [(1, "a b"), (1, "a b"), (None, "a  b"), (None, None)]
    want = Counter()
    for name, text in rows:
        ids = library.encode_ordinary(text or "")
        packed = b"".join(x.to_bytes(4, "little") for x in ids)
        want[name, len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()] += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter(map(tuple, chunked_digests(docs, rank_file()).collect())) == want
    assert chunked_digests(docs.where("false"), rank_file()).count() == 0


def aligned(texts):
    """The same report by comparing all ends of tokens, with the tokenizers' own libraries on whole texts."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = byte_letters()
    rows, holders = [], Counter()
    for text in texts:
        ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids
        ids_b = b.encode(text or "")
        bytes_a = [bytes(letters[x] for x in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            rows.append(([], [], [], []))
            continue
        ends_a, ends_b = ([sum(map(len, x[: i + 1])) for i in range(len(x))] for x in (bytes_a, bytes_b))
        groups, last = [], 0
        for end in sorted({*ends_a} & {*ends_b}):
            groups.append(([i for i, x in zip(ids_a, ends_a) if last < x <= end], [i for i, x in zip(ids_b, ends_b) if last < x <= end]))
            last = end
        links = [(x, y) for g, h in groups for x in g for y in h]
        rows.append((ids_a, ids_b, groups, links))
        holders.update(set(links))
    most = {}
    for (x, _), n in holders.items():
        most[x] = max(n, most.get(x, 0))
    for ids_a, ids_b, groups, links in rows:
        shown = ";".join(f"{','.join(map(str, g))}|{','.join(map(str, h))}" for g, h in groups)
        yield (len(ids_a), len(ids_b), len(groups), len(links), sum(holders[x] == most[x[0]] for x in links), sum(holders[x] for x in links),
               hashlib.sha256(shown.encode()).hexdigest() if shown else "")


def test_alignment_equals_a_comparison_of_all_ends(spark, texts):
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdeilnorst", k=draw.randint(1, 9))) for _ in range(150)]
    texts = [x[:800] if x else x for x in texts] + [" ".join(draw.choices(words, k=40)) + draw.choice([".", "\n  x", " "]) for _ in range(150)]
    texts += ["<s> a <|endoftext|>", "ﬁ Ⅳ é é", "a\n  b \n c\t \x1c d", texts[-1]]
    names = [None, 5, 5, *range(100, 97 + len(texts))]
    docs = spark.createDataFrame([(i, text, 1, "x") for i, text in zip(names, texts)], "doc_id long, text string, block int, links string").repartition(3)
    found = alignment_report(docs, rank_file(), model_file()).collect()
    assert Counter(map(tuple, found)) == Counter((i, *x) for i, x in zip(names, aligned(texts)))
    assert alignment_report(docs.where("false"), rank_file(), model_file()).count() == 0
