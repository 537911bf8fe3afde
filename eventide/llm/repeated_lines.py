"""Removal of lines and passages that an earlier document already has.

Two kinds of units are normalised and grouped by digest over all documents: lines, and pairs of neighbouring
sentences, which find a passage inside a longer line and one that is wrapped differently. Of equal units, the
first in the order of document id and place stays. Hot units are combined before the shuffle, and the
join that finds their copies lets Spark split them.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.batches import free_name
from eventide.llm.line_quality import bound
from eventide.session import materialize, ship_package, table_path

#: A sentence ends behind each of these marks.
SENTENCES = "(?<=[.!?\u3002\uff01\uff1f])"
#: Words that two neighbouring sentences have together at least to count as a passage.
PAIR_WORDS = 8


def normalised(line: Column) -> Column:
    """Lower case, with single spaces between words."""
    return F.trim(F.regexp_replace(F.lower(line), r"\s+", " "))


def units(text: Column) -> Column:
    """Numbered lines, from 0 on, and pairs of neighbouring sentences with PAIR_WORDS words or more, from -1 down."""
    lines = F.transform(F.split(text, "\n"), lambda line, i: F.struct(i.alias("number"), normalised(line).alias("unit")))
    pairs = bound(F.split(text, SENTENCES), lambda parts: F.transform(parts, lambda part, i: F.struct(
        (-1 - i).alias("number"), normalised(F.concat(part, F.get(parts, i + 1))).alias("unit"))))
    return F.concat(lines, F.filter(pairs, lambda pair: F.size(F.split(pair["unit"], " ")) >= PAIR_WORDS))


def cut(text: str, numbers: set[int]) -> tuple[list[list[int]], str]:
    """Offsets of the numbered units in a text, joined where they meet, and the text without them.

    A line that loses all its words goes with its line break.
    """
    gone, start = bytearray(len(text)), 0
    for i, sentence in enumerate(re.split(SENTENCES, text)):
        if -1 - i in numbers or -i in numbers and i:
            gone[start : start + len(sentence)] = b"\1" * len(sentence)
        start += len(sentence)
    kept, start = [], 0
    for i, line in enumerate(text.split("\n")):
        if i in numbers:
            gone[start : start + len(line)] = b"\1" * len(line)
        marks = gone[start : start + len(line)]
        left = "".join(x for x, y in zip(line, marks) if not y) if any(marks) else line
        if left is line or left.strip():
            kept.append(left)
        start += len(line) + 1
    return [[x.start(), x.end()] for x in re.finditer(b"\1+", gone)], "\n".join(kept)


def _without_units(texts: pd.Series, gone: pd.Series) -> pd.DataFrame:
    rows = [([], text) if numbers is None else cut(text, set(numbers)) for text, numbers in zip(texts, gone)]
    return pd.DataFrame(rows, columns=["removed", "kept_text"])


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with ``removed`` and ``kept_text`` for every row.

    ``removed`` lists the ``[start, end)`` character offsets, in the original text, of the lines
    that an earlier place has, and of the pairs of sentences that an earlier document has. Lines count whatever
    their length or script; only blank ones, which part paragraphs, always stay. Repeated rows of one id and text count as one document; a null
    ``doc_id`` comes before all others. Null texts stay null. Columns of ``docs`` that have one
    of the new names are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("removed", "kept_text")
    key, gone, made = (free_name(docs, x) for x in ("text_key", "gone", "made"))
    keyed = docs.withColumn(key, F.xxhash64("text"))
    lines = (keyed.select("doc_id", F.col(key).alias("text_key"), F.explode(units(F.col("text"))).alias("unit"))
             .select("doc_id", "text_key", "unit.*").where(F.col("unit").rlike(r"[^\s\p{Z}]"))
             .select(F.unhex(F.md5(F.concat(F.when(F.col("number") < 0, "pair ").otherwise("line "), "unit"))).alias("digest"), F.struct("doc_id", "text_key", "number").alias("place")))
    first = materialize(lines.groupBy("digest").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1"), "lines")
    numbers = (lines.join(first, "digest")
               .where("place != first AND (place.number >= 0 OR NOT (place.doc_id <=> first.doc_id AND place.text_key = first.text_key))").groupBy("place.doc_id", "place.text_key")
               .agg(F.collect_set("place.number").alias(gone)).withColumnsRenamed({"doc_id": "gone_id", "text_key": "gone_key"}))
    return (keyed.join(numbers, F.col("doc_id").eqNullSafe(F.col("gone_id")) & (F.col(key) == F.col("gone_key")), "left")
            .withColumn(made, F.pandas_udf(_without_units, "removed array<array<int>>, kept_text string")("text", gone)).select(*docs.columns, f"{made}.removed", f"{made}.kept_text"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines and passages of earlier ones, where they stood, and their characters."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    found = drop_repeated_lines(docs)
    return found.select("doc_id", F.aggregate("removed", F.lit(0), lambda n, span: n + span[1] - span[0]).alias("n_removed"), "removed", "kept_text")
