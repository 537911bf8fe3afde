"""Ranked search against scores of every document, on invented rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from eventide.llm import ranked_search
from eventide.llm.ranked_search import ranked_documents


def split(text):
    low = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", low)


def all_scores(docs, queries, k):
    counted = [(name, Counter(split(text))) for name, text in docs if name is not None]
    counted = [(name, held, held.total()) for name, held in counted if held]
    n, length = len(counted), sum(x[2] for x in counted)
    found = set()
    for item, text in queries:
        scores = []
        for name, held, size in counted:
            m = 10 + 90 * size * n // length
            score = 0
            for term in set(split(text)):
                df = sum(term in x[1] for x in counted)
                if tf := held[term]:
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (1000000000 * tf // (1000 * tf + 8 * m))
            scores.append((-score, name))
        found |= {(item, i, name, -score) for i, (score, name) in enumerate(sorted(scores)[:k], 1) if score}
    return found


@pytest.fixture(scope="module")
def tables():
    draw = random.Random(5)
    words = [f"{a}{b}" for a in "abcdé漢" for b in ["", "x", "Y", "7", "\x85"]]
    weights = [1 / i for i in range(1, len(words) + 1)]
    text = lambda n: "".join(x + draw.choice(" ,\n-_") for x in draw.choices(words, weights, k=n))
    docs = [(i, text(draw.randint(0, 40))) for i in draw.sample(range(-500, 9000), 400)]
    docs += [(9001, None), (9002, " ?! "), (9003, docs[0][1]), (9004, docs[0][1]), (9005, text(9000)), (None, "a b c"), (9006, "a " * 500)]
    return docs, [(i, text(draw.randint(1, 12))) for i in range(30)] + [(50, ""), (51, None), (52, "unheard words"), (None, "a"), (53, "a a A")]


@pytest.mark.parametrize("shard, chars", [(1 << 20, 1 << 24), (900, 100)])
def test_best_documents_equal_a_full_scan(spark, tables, shard, chars):
    docs, queries = tables
    rows = spark.createDataFrame([(*x, 1) for x in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame([(*x, 1) for x in [*queries, queries[0]]], "item_id long, text string, rank int")
    found = ranked_documents(rows, asked, 10, shard=shard, query_chars=chars).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == all_scores(docs, queries, 10)


@pytest.mark.parametrize("leaf", [4, 1 << 9])
def test_a_shard_finds_the_best_of_many_postings(tables, leaf, monkeypatch):
    import numpy as np
    monkeypatch.setattr(ranked_search, "LEAF", leaf)
    draw = np.random.default_rng(1)
    counts = draw.integers(1, 9, 3000)
    words = np.concatenate([draw.choice(20, x, replace=False) for x in counts]).astype(np.int32)
    addends = draw.integers(0, 50, len(words))
    ids = draw.permutation(3000)
    index = ranked_search.Shard(ids, counts, words, addends)
    for query in ([0, 3, 5], [7], list(range(20))):
        best = []
        index.search(np.array(query), 10, best)
        scores = np.bincount(np.repeat(ids, counts), addends * np.isin(words, query), 3000).astype(int).tolist()
        assert sorted(best, reverse=True) == sorted(((x, -i) for i, x in enumerate(scores)), reverse=True)[:10]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert ranked_documents(docs.where("false"), items, 3).count() == ranked_documents(docs, items.where("false"), 3).count() == 0
