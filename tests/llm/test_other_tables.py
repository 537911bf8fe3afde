"""Toxicity, mixing, vector search and web archives on small rows."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm.source_mixing import BLOCK_ROWS, fair_slots, flattened_weights, in_mixed_order, mix_sources
from eventide.llm.toxicity import FactorizationMachine, document_toxicity, drop_toxic, term_slots
from eventide.llm.vector_search import nearest, whole_vectors
from eventide.llm.web_archive import chunked, page_records, parse_records, read_archives, unchunked, write_archives


def test_held_out_toxicity(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").select("score", "toxic").toPandas()
    ranks = rows["score"].rank()
    toxic = rows["toxic"] == 1
    area = (ranks[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / (toxic.sum() * (~toxic).sum())
    assert area > 0.95
    assert (rows["score"] >= 0.5)[~toxic].mean() < 0.01


def test_pairs_count_beyond_their_terms():
    # Made-up words: only the pair of an insult and a group is labelled.
    texts = ["insult group", "insult other", "praise group", "praise other"] * 100
    labels = np.array([1, 0, 0, 0] * 100)
    model = FactorizationMachine.fit([term_slots(x) for x in texts], labels)
    scores = [model.score(term_slots(x)) for x in texts[:4]]
    assert scores[0] > 0.5 > max(scores[1:])


def test_texts_without_terms_and_labels_of_one_kind(spark):
    model = FactorizationMachine.fit([term_slots("a b")], np.array([0]))
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "x")], "doc_id long, text string")
    assert drop_toxic(docs, model).count() == 3


@pytest.mark.parametrize("weights", [[1], [10, *[1] * 20], [0.1, 0.7, 2 ** 0.5, 1e-4], [x ** 0.5 for x in range(1, 200)]])
def test_sources_stay_within_one_block_of_their_weights(weights):
    blocks, total = 3_000_000 // BLOCK_ROWS, sum(weights)
    given, goal = np.zeros(len(weights)), np.array(weights) / total
    slots = fair_slots(weights, [blocks] * len(weights))
    for slot, (source, block) in enumerate(slots[:blocks], 1):
        assert block == given[source]
        given[source] += 1
        assert abs(given - slot * goal).max() < 1 + 1e-6


def test_every_block_has_one_slot():
    blocks = [7, 0, 100, 1, 13]
    slots = fair_slots([3, 5, 2, 4, 0.3], blocks)
    assert sorted(slots) == [(i, n) for i, size in enumerate(blocks) for n in range(size)]
    many = fair_slots([1 + i % 7 for i in range(1000)], [1 + i % 50 for i in range(1000)])
    assert len(set(many)) == sum(1 + i % 50 for i in range(1000))


def test_mixture_holds_every_row(spark):
    rows = [(i if i % 50 else None, ["a", "a", "a", "b", None, "c"][i % 6], i, 0) for i in range(3000)] + [(1, "a", 1, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, slot int, cell int")
    mixed = mix_sources(docs, {"a": 1, "b": 1, "gone": 5}).collect()
    assert len(mixed) == len(rows) == len({x.position for x in mixed})
    early = Counter(x.source for x in mixed if x.slot < 8)
    assert abs(early["a"] - early["b"]) <= BLOCK_ROWS
    assert Counter(map(tuple, in_mixed_order(docs, {"a": 1}).collect())) == Counter(map(tuple, docs.collect()))
    assert mix_sources(docs.where("doc_id < 0"), {}).count() == 0
    assert in_mixed_order(docs.where("doc_id < 0"), {}).count() == 0


def test_mixture_of_many_sources_keeps_all_weights(spark, monkeypatch):
    monkeypatch.setattr("eventide.llm.source_mixing.BLOCK_ROWS", 1)
    docs = spark.range(12_000).selectExpr("id AS doc_id", "IF(id % 3 = 0, NULL, CONCAT('s', id % 300)) AS source")
    weights = flattened_weights(docs, 1)
    assert len(weights) == 201
    rows = in_mixed_order(docs, weights).select("source", F.spark_partition_id().alias("part")).collect()
    assert [x.part for x in rows] == sorted(x.part for x in rows)
    given = Counter()
    for place, row in enumerate(rows[:11_700], 1):  # here the first source runs out
        given[row.source] += 1
        assert abs(given[row.source] - place * weights[row.source] / 12_000) < 1


def test_search_equals_all_scores(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(0, 0.3, (400, 16)).astype("float32")
    vectors[100:160] = vectors[7]  # ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [float("nan")] * 16), (1002, [None] * 16), (1003, [1.0]), (1004, []), (None, rows[0][1]), (1006, [float("inf")] * 16)]
    table = whole_vectors(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>"))
    found = nearest(table.repartition(3), table.where("id % 20 = 7 or id = 1003"), 10).collect()
    whole = np.floor(vectors.astype(float) * 1024).astype(int)
    want = set()
    for i in range(7, 400, 20):
        scores = whole @ whole[i]
        order = [j for j in np.lexsort((np.arange(400), -scores)) if j != i][:10]
        want |= {(i, rank, int(j), int(scores[j])) for rank, j in enumerate(order, 1)}
    assert {tuple(x) for x in found} == want and len(found) == len(want)
    assert nearest(table.where("id < 0"), table, 10).count() == 0


def test_repeated_rows_take_no_places(spark):
    rows = [(i, [100 - i, 1]) for i in range(30)] * 3 + [(0, [200 + i, 1]) for i in range(20)] + [(1, [99, 2])]
    table = spark.createDataFrame(rows, "id long, vector array<int>").coalesce(1)
    found = nearest(table, table.where("id = 0 and vector[0] = 100"), 10).orderBy("rank").collect()
    assert [(x.vec_id, x.score) for x in found] == [(1, 9902), (1, 9901), *((i, 100 * (100 - i) + 1) for i in range(2, 10))]


def test_archives_return_every_payload(spark, scratch):
    large = "<p>\r\n\r\nWARC/1.1 é</p>" * 9000
    rows = [(1, "http://a/ b", large), (2, None, large), (3, "x", "small"), (4, "x", "small"), (5, "x", None), (6, "x", ""), (7, "x", large + "."), (7, "x", large + "."),
            (None, "x", "no id")]
    path = os.path.join(scratch, "archives")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = read_archives(spark, path).withColumn("page", F.split("record_id", ":")[2]).collect()
    assert Counter(x.page for x in found) == Counter(str(i) if i else "none" for i, _, _ in rows)
    texts = {str(i) if i else "none": (html or "").encode() for i, _, html in rows}
    for x in found:
        assert x.payload_bytes == len(texts[x.page])
        assert x.record_type == ("revisit" if x.page == "1" else "response")
        assert bytes(x.payload) == (b"" if x.page == "1" else texts[x.page])


def test_broken_framing_is_an_error():
    assert unchunked(chunked(b"x" * 20_000)) == b"x" * 20_000 and unchunked(chunked(b"")) == b""
    with pytest.raises(ValueError):
        unchunked(b"5\r\nabc\r\n0\r\n\r\n")
    record = next(page_records("urn:x", None, b"page", None))
    with pytest.raises(ValueError):
        list(parse_records(record[:-3] + b"\r\n\r\n"))
