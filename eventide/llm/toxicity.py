"""Toxicity scores from a factorization machine over hashed terms.

The terms of a text are its words and the first letters of its longer words. The model
has a weight for every term and a vector for every term, whose products are the weights of
pairs: an insult can count more beside the mention of a group than alone, which a sum of
single weights cannot express.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.fingerprints import MIX_A, prefix_sums, span_hashes
from eventide.session import ship_package, table_path

#: Terms are hashed into 2 ** BITS slots.
BITS = 20
STEM_BYTES = 6
#: Rows that a model is fitted on at most, chosen by the hash of their id.
TRAINING_ROWS = 20_000
#: Slots that the model keeps at most, those that tell the labels apart best.
SLOTS = 4096

_SEPARATOR = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def term_slots(text: str | None) -> np.ndarray:
    """Distinct slots of a text's words and stems."""
    data = np.frombuffer((text or "").lower().encode("utf-8", "surrogatepass"), np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SEPARATOR[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = prefix_sums(data)
    long = ends - starts > STEM_BYTES
    hashes = np.concatenate([span_hashes(sums, starts, ends), span_hashes(sums, starts[long], starts[long] + STEM_BYTES) * MIX_A])
    return np.unique(hashes >> np.uint64(64 - BITS)).astype(np.int32)


@dataclass
class FactorizationMachine:
    """Weights of the kept slots: bias, one number and one vector each."""

    slots: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    @classmethod
    def fit(cls, rows: list[np.ndarray], labels: np.ndarray, *, rank: int = 4, steps: int = 300, decay: float = 0.02) -> FactorizationMachine:
        """Fit to rows of slots with labels 0 and 1, by logistic loss; without both labels the bias says it all."""
        labels = np.asarray(labels, float)
        n, hits = len(labels), labels.sum()
        bias = float(np.log((hits + 0.5) / (n - hits + 0.5)))
        owners = np.repeat(np.arange(n), [len(x) for x in rows])
        terms = np.concatenate([*rows, np.zeros(0, np.int32)])
        size = 1 << BITS
        there = np.bincount(terms, minlength=size)
        positive = np.bincount(terms, labels[owners], minlength=size)
        evidence = cls.evidence(there, positive, hits / max(n, 1))
        slots = np.sort(np.argsort(-evidence, kind="stable")[:SLOTS])
        slots = slots[evidence[slots] > 2 * np.log(max(2, (there > 0).sum()))]
        known = np.full(size, -1)
        known[slots] = np.arange(len(slots))
        columns = known[terms]
        owners, columns = owners[columns >= 0], columns[columns >= 0]
        random = np.random.default_rng(0)
        state = [np.array([bias]), np.zeros(len(slots)), random.normal(0, 0.05, (len(slots), rank))]
        means, squares = [np.zeros_like(x) for x in state], [np.zeros_like(x) for x in state]
        for step in range(1, steps + 1):
            bias_now, weights, vectors = state
            sums = np.stack([np.bincount(owners, vectors[columns, f], minlength=n) for f in range(rank)], axis=1)
            own = np.bincount(owners, (vectors[columns] ** 2).sum(axis=1), minlength=n)
            margin = bias_now[0] + np.bincount(owners, weights[columns], minlength=n) + ((sums**2).sum(axis=1) - own) / 2
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / n
            pull = error[owners]
            slopes = [np.array([error.sum()]), np.bincount(columns, pull, minlength=len(slots)) + decay * weights / n,
                      np.stack([np.bincount(columns, pull * (sums[owners, f] - vectors[columns, f]), minlength=len(slots)) for f in range(rank)], axis=1)
                      + decay * 10 * vectors / n]
            for i, slope in enumerate(slopes):
                means[i] = 0.9 * means[i] + 0.1 * slope
                squares[i] = 0.99 * squares[i] + 0.01 * slope**2
                state[i] = state[i] - 0.05 * (means[i] / (1 - 0.9**step)) / (np.sqrt(squares[i] / (1 - 0.99**step)) + 1e-10)
        return cls(slots, float(state[0][0]), state[1], state[2])

    @staticmethod
    def evidence(there: np.ndarray, positive: np.ndarray, rate: float) -> np.ndarray:
        """Log-likelihood ratio of each slot's own rate of label 1 against the common one.

        Among m slots without any effect, the largest is about 2 * log(m).
        """
        part = lambda count, share: count * np.log(np.where(count > 0, count / np.maximum(there, 1) / max(share, 1e-9), 1))
        return 2 * (part(positive, rate) + part(there - positive, 1 - rate))

    def score(self, slots: np.ndarray) -> float:
        """Probability of label 1."""
        at = np.flatnonzero(np.isin(self.slots, slots, assume_unique=True))
        vectors = self.vectors[at]
        margin = self.bias + self.weights[at].sum() + ((vectors.sum(axis=0) ** 2).sum() - (vectors**2).sum()) / 2
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def _slots_of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield pd.DataFrame({"label": frame["label"], "slots": [term_slots(x).tobytes() for x in frame["text"]]})


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """Fit on ``docs(doc_id, text)`` with ``labels(doc_id, toxic)``.

    Uses at most TRAINING_ROWS labelled rows. Null labels and ids take no part. Of several
    labels of one id the largest counts.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("label", "text").mapInPandas(_slots_of, "label int, slots binary").collect())
    return FactorizationMachine.fit([np.frombuffer(x.slots, np.int32) for x in rows], np.array([x.label for x in rows]))


def toxicity_score(model: FactorizationMachine, text: Column) -> Column:
    """Probability that the text is toxic; null and empty texts get the model's base rate."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(term_slots(x)) for x in texts], dtype="float64")
    return score(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from fitting, to measure the model: one in five, by the hash of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def drop_toxic(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``docs`` without the documents that are more likely toxic than not."""
    ship_package(docs.sparkSession)
    return docs.where(toxicity_score(model, F.col("text")) < 0.5)


def toxicity_model(spark: SparkSession, folder: str) -> FactorizationMachine:
    """The model of the documents table and its labels, without the held-out rows."""
    labels = spark.read.parquet(table_path(folder, "labels")).where(~held_out(F.col("doc_id")))
    return fit_toxicity(spark.read.parquet(table_path(folder, "documents")), labels)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was kept from fitting."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         toxicity_score(toxicity_model(spark, folder), F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
