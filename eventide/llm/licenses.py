"""Licence notices in documents, by a trained classifier of sentences.

A multinomial logistic regression over hashed words and word pairs names the licence family of every
sentence that speaks of rights, or none. It is fitted on usual notices and on text of the corpus itself,
which also sets how sure the model must be of a licence. A prediction counts when the sentence holds
most of the word pairs of one of that family's notices. Notices may be wrapped, and stand behind comment marks;
version numbers do not count. The job uses Spark ML and built-in functions only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.line_quality import bound
from eventide.session import table_path

#: Usual notices of each licence family.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
                   "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS basis, without warranties or conditions of any kind."],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
            "Released under the BSD License.", "Use of this source code is governed by a BSD-style license.",
            "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
            "Licensed under the GNU GPL version 2.",
            "You should have received a copy of the GNU General Public License along with this program."],
    "mit": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
            "The software is provided as is, without warranty of any kind, express or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement."],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "reserved": ["All rights reserved."],
}
#: Sentences without any of these are not scored; every notice has one.
CUES = ("licens", "licenc", "reserved", "redistribution", "permission", "warrant", "endorse")
#: Paragraphs of the corpus, at most, that the class without a licence is fitted on.
PLAIN_ROWS = 5_000
FEATURES = 1 << 14
#: Share of the corpus' own sentences that the model may take for a licence before notices are compared.
FALSE_ALARMS = 0.001
#: Share of a notice's word pairs that a sentence must hold.
CONFIRMED = 0.8


def paragraph_words(text: Column) -> Column:
    """Lower-case letters and digits in runs, without version numbers; words parted at a hyphen are joined again."""
    lower = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    whole = F.regexp_replace(lower, r"(?<=\p{L})-[^\p{L}\p{N}]+(?=\p{L})", "-")
    plain = F.regexp_replace(whole, r"\b(?:version|v)\b|-?v?[0-9]+(?:[.-][0-9]+)*\b", " ")
    return F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), F.lit(0))


def word_pairs(words: Column) -> Column:
    """Each word with its next one; the last stands alone."""
    return F.transform(words, lambda word, i: F.concat_ws(" ", word, F.get(words, i + 1)))


def has_cue(text: Column) -> Column:
    return bound(F.lower(text), lambda lower: reduce(Column.__or__, [F.contains(lower, F.lit(cue)) for cue in CUES]))


def sentences(text: Column) -> Column:
    """A text in pieces that end behind an end mark or a line without a word. Marks before the first word of a line go."""
    bare = F.regexp_replace(text, r"(?md)^[^\p{L}\p{N}\n]+(?=[\p{L}\p{N}])", "")
    parted = F.regexp_replace(bare, r"(?md)^[^\p{L}\p{N}\n]*$", "\x01")
    return F.split(parted, r"(?<=\x01)|(?<=[.!?]\s)(?=\p{Lu})|(?<=[\u3002\uff01\uff1f])")


def line_breaks(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))


def cued_sentences(docs: DataFrame) -> DataFrame:
    """``doc_id, sentence`` (its number), ``part, line, paragraph``: every sentence with a cue as part 0, and its lines with one.

    A line may hold a notice among others that end without a mark.
    """
    found = (docs.where(has_cue(F.col("text"))).select("doc_id", sentences(F.col("text")).alias("sentences"))
             .withColumn("breaks", F.transform("sentences", line_breaks)))
    numbered = F.transform("sentences", lambda text, i: F.struct(i.alias("sentence"), text.alias("text")))
    found = (found.select("doc_id", "breaks", F.explode(F.filter(numbered, lambda x: has_cue(x["text"]))).alias("x"))
             .select("doc_id", "x.*", F.aggregate(F.slice("breaks", 1, F.col("x.sentence")), F.lit(0), lambda total, n: total + n).alias("first")))
    leading = line_breaks(F.regexp_extract("text", r"^[^\p{L}\p{N}]*", 0))
    lines = F.transform(F.split("text", "\n"), lambda text, i: F.struct((i + 1).alias("part"), (F.col("first") + i).alias("line"), text.alias("paragraph")))
    whole = F.struct(F.lit(0).alias("part"), (F.col("first") + leading).alias("line"), F.col("text").alias("paragraph"))
    parts = F.when(F.contains("text", F.lit("\n")), F.concat(F.array(whole), F.filter(lines, lambda x: has_cue(x["paragraph"])))).otherwise(F.array(whole))
    return found.select("doc_id", "sentence", F.explode(parts).alias("x")).select("doc_id", "sentence", "x.*")


def terms_of(text: Column) -> Column:
    """The words of a text and their pairs."""
    return bound(paragraph_words(text), lambda words: F.concat(words, word_pairs(words)))


def with_terms(rows: DataFrame) -> DataFrame:
    return rows.withColumn("terms", terms_of(F.col("paragraph")))


def fit_licenses(docs: DataFrame) -> PipelineModel:
    """Fit on the notices, and on sentences of at most PLAIN_ROWS paragraphs of ``docs`` without a licence as class 0.

    A fifth of these is kept from the fit. The model's thresholds are set so that it takes no more than FALSE_ALARMS of it for a licence.
    """
    phrases = "licen[sc]e|all rights reserved|permission is hereby|redistribution and use"
    chosen = docs.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id")).limit(PLAIN_ROWS).distinct()
    plain = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select(F.explode(sentences(F.col("text"))).alias("paragraph"))
             .where(F.col("paragraph").rlike(r"[\p{L}\p{N}]") & ~F.lower("paragraph").rlike(phrases))
             .orderBy(F.xxhash64("paragraph")).limit(PLAIN_ROWS).withColumn("label", F.lit(0.0)).cache())
    kept = F.pmod(F.xxhash64(F.lit("kept"), "paragraph"), F.lit(5)) == 0
    notices = docs.sparkSession.createDataFrame(
        [(notice, float(i)) for i, family in enumerate(NOTICES, 1) for notice in NOTICES[family]] + [("", 0.0)],
        "paragraph string, label double")
    rows = notices.unionByName(plain.where(~kept)).withColumn("weight", F.when(F.col("label") > 0, 20.0).otherwise(1.0))
    model = Pipeline(stages=[
        HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True),
        LogisticRegression(weightCol="weight", family="multinomial", regParam=0.001, maxIter=50),
    ]).fit(with_terms(rows).select("terms", "label", "weight"))
    scores = vector_to_array("probability")
    alarm = F.array_max(F.slice(scores, 2, len(NOTICES))) / (F.array_max(F.slice(scores, 2, len(NOTICES))) + F.get(scores, F.lit(0)))
    sure = model.transform(with_terms(plain.where(kept))).agg(F.percentile_approx(alarm, 1 - FALSE_ALARMS)).first()[0]
    plain.unpersist()
    sure = min(max(sure or 0.0, 0.5), 0.9)
    model.stages[-1].setThresholds([1 - sure, *[sure] * len(NOTICES)])
    return model


def find_licenses(docs: DataFrame, model: PipelineModel) -> DataFrame:
    """Licence notices of ``docs(doc_id, text)``: ``doc_id, line, family, probability, paragraph``.

    One row for each sentence of a notice: its first line (from 0), and its text. Documents without one
    have no row; repeated rows have theirs each. Null and empty texts have no sentences. Other columns of ``docs`` are ignored.
    """
    names = F.array(F.lit(None).cast("string"), *map(F.lit, NOTICES))
    # Worked out once here: inside the query, they would be for every comparison.
    known = docs.sparkSession.range(1).select(*[F.array(*[F.array_distinct(word_pairs(paragraph_words(F.lit(text)))) for text in texts])
                                                for texts in NOTICES.values()]).first()
    pairs = F.create_map(*[x for family, notices in zip(NOTICES, known)
                           for x in (F.lit(family), F.array(*[F.array(*map(F.lit, notice)) for notice in notices]))])
    held = F.exists(F.element_at(pairs, F.col("family")), lambda notice: F.size(F.array_intersect(notice, "terms")) >= CONFIRMED * F.size(notice))
    found = (model.transform(with_terms(cued_sentences(docs))).where("prediction > 0")
             .withColumn("family", F.get(names, F.col("prediction").cast("int"))).where(held)
             .withColumn("probability", F.get(vector_to_array("probability"), F.col("prediction").cast("int"))))
    # A line that holds a notice by itself names its place better than the sentence around it.
    by_line = F.max("part").over(Window.partitionBy("doc_id", "sentence")) > 0
    return found.withColumn("by_line", by_line).where((F.col("part") > 0) == F.col("by_line")).select("doc_id", "line", "family", "probability", "paragraph")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents table."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return find_licenses(docs, fit_licenses(docs))
