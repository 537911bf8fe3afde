"""Preparation of a text corpus for training: filter, de-duplicate, mix and tokenize.

Each stage is a function of ``(spark, docs, folder)`` that returns a table. ``run`` writes
every stage's table under the checkpoint folder and reads it back for the next one, so a stage
that fails can be repeated without those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.byte_pairs import tokenizer_file, with_tokens
from eventide.llm.near_duplicates import drop_near_duplicates
from eventide.llm.repeated_spans import drop_repeated_spans
from eventide.llm.source_mixing import flattened_weights, in_mixed_order
from eventide.llm.toxicity import drop_toxic, toxicity_model
from eventide.session import materialize, table_path


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are more likely toxic than not, by a model of the folder's labels."""
    return drop_toxic(docs, toxicity_model(spark, folder))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def without_repeated_spans(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages that earlier documents have."""
    return drop_repeated_spans(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Orders the documents so that small sources stand out of the shadow of large ones."""
    return in_mixed_order(docs, flattened_weights(docs))


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds the token ids of every text; the decoded text must equal it, or the job fails."""
    coded = with_tokens(docs, tokenizer_file())
    checked = F.when(F.col("decoded") == F.coalesce("text", F.lit("")), F.col("text")).otherwise(F.raise_error(F.lit("a decoded text differs")))
    return coded.withColumn("text", checked).drop("decoded")


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("repeated spans", without_repeated_spans),
    ("source mixing", mixed_sources),
    ("tokens", tokenized),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
