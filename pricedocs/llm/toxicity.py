"""Toxicity scores by a factorization machine over hashed terms.

Terms are the words of the whole text and the beginnings of longer words, which catch
inflected and compound insults. Terms whose presence depends on the label are kept; the
machine gives each a weight and a short vector, and the product of two vectors is the
weight of the two terms occurring together, such as an insult and the group it is aimed at.

A null text scores like an empty one. Without labels of both kinds, every score is 0.
Label rows that disagree count as toxic. Columns other than those named are never read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from pricedocs.llm.batches import prepare_session
from pricedocs.llm.hashing import word_hashes

BUCKETS = 1 << 18
PREFIX_BYTES = (4, 5, 6, 8)
# Labelled texts of each kind: the bound of what the machine is fitted on.
SAMPLE_PER_LABEL = 4000
FACTORS = 4
# Chi-squared statistic that a term must reach to be kept.
LEAST_DEPENDENCE = 12.0
MOST_TERMS = 4000

_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def hashed_terms(text: str) -> np.ndarray:
    """Distinct buckets of a text's words and word beginnings."""
    data = text.lower().encode("utf-8", "replace").translate(_LETTERS)
    hashes = np.concatenate(word_hashes(data, PREFIX_BYTES))
    return np.unique((hashes >> np.uint64(40)).astype(np.int64) % BUCKETS)


class FactorizationMachine:
    """Weights of the kept terms; ``place`` finds a bucket's row, row 0 is for all others."""

    def __init__(self, kept: np.ndarray, seed: int = 7):
        self.place = np.zeros(BUCKETS, np.int32)
        self.place[kept] = np.arange(1, len(kept) + 1)
        self.bias = -2.0
        self.weights = np.zeros(len(kept) + 1)
        self.vectors = np.random.default_rng(seed).normal(0, 0.05, (len(kept) + 1, FACTORS))
        self.vectors[0] = 0

    def rows(self, terms: np.ndarray) -> np.ndarray:
        found = self.place[terms]
        return found[found > 0]

    def logit(self, rows: np.ndarray) -> float:
        vectors = self.vectors[rows]
        pairs = (vectors.sum(0) ** 2 - (vectors ** 2).sum(0)).sum() / 2
        return float(self.bias + self.weights[rows].sum() + pairs)

    def score(self, text: str) -> float:
        logit = self.logit(self.rows(hashed_terms(text)))
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))

    def fit(self, samples: list[np.ndarray], labels: np.ndarray, epochs: int = 12,
            rate: float = 0.1, decay: float = 1e-4) -> None:
        """Adaptive gradient steps on the logistic loss, a text at a time in a fixed order."""
        order = np.random.default_rng(11)
        weight_sums = np.full(len(self.weights), 1e-2)
        vector_sums = np.full(self.vectors.shape, 1e-2)
        for _ in range(epochs):
            for i in order.permutation(len(samples)):
                rows = samples[i]
                error = 1 / (1 + np.exp(-np.clip(self.logit(rows), -30, 30))) - labels[i]
                self.bias -= 0.02 * error
                if not len(rows):
                    continue
                vectors = self.vectors[rows]
                step = error + decay * self.weights[rows]
                weight_sums[rows] += step ** 2
                self.weights[rows] -= rate * step / np.sqrt(weight_sums[rows])
                step = error * (vectors.sum(0) - vectors) + decay * vectors
                vector_sums[rows] += step ** 2
                self.vectors[rows] -= 0.3 * rate * step / np.sqrt(vector_sums[rows])


def _dependent_terms(samples: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Buckets whose presence depends on the label, strongest first, by chi-squared."""
    toxic = np.zeros(BUCKETS)
    clean = np.zeros(BUCKETS)
    for terms, label in zip(samples, labels, strict=True):
        (toxic if label else clean)[terms] += 1
    positives, total = labels.sum(), len(labels)
    seen = toxic + clean
    expected = seen * positives / total
    spread = expected * (1 - positives / total) * (1 - seen / (total + 1))
    strength = np.where(seen >= 3, (toxic - expected) ** 2 / np.maximum(spread, 1e-9), 0)
    strongest = np.argsort(-strength, kind="stable")[:MOST_TERMS]
    return strongest[strength[strongest] >= LEAST_DEPENDENCE]


@F.pandas_udf(ArrayType(IntegerType()))
def _terms(texts: pd.Series) -> pd.Series:
    return pd.Series([hashed_terms(t or "").astype(np.int32) for t in texts], dtype=object)


def fit_toxicity_model(documents: DataFrame, labels: DataFrame, may_learn: Column,
                       per_label: int = SAMPLE_PER_LABEL) -> FactorizationMachine | None:
    """Learn from at most ``per_label`` texts of each kind that ``may_learn`` allows."""
    prepare_session(documents.sparkSession)
    known = (labels.filter(may_learn & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    chosen = None
    for wanted in (F.col("toxic") > 0, F.col("toxic") <= 0):
        part = known.filter(wanted).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        chosen = part if chosen is None else chosen.union(part)
    # At most twice per_label ids: small whatever the corpus holds.
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "toxic", _terms("text").alias("terms"))
            .toPandas().sort_values("doc_id", kind="stable"))
    targets = (rows["toxic"].to_numpy() > 0).astype(float)
    if not 0 < targets.sum() < len(targets):
        return None
    samples = [np.asarray(t, np.int64) for t in rows["terms"]]
    machine = FactorizationMachine(_dependent_terms(samples, targets))
    machine.fit([machine.rows(t) for t in samples], targets)
    return machine


def toxicity_score(text: Column, machine: FactorizationMachine | None) -> Column:
    """Score from 0 to 1 of every whole text; higher is likelier toxic."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([machine.score(t or "") for t in texts], dtype=float)

    return F.lit(0.0) if machine is None else scored(text)


def _tables(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame, Column]:
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    return (spark.read.parquet(f"{sf_dir}/documents.parquet"),
            spark.read.parquet(f"{sf_dir}/labels.parquet"), held_out)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    documents, labels, held_out = _tables(spark, sf_dir)
    machine = fit_toxicity_model(documents, labels, ~held_out)
    return (documents.select("doc_id", held_out.alias("held_out"),
                             toxicity_score(F.col("text"), machine).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def without_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The rows of ``docs`` that score under one half, with their columns unchanged."""
    documents, labels, held_out = _tables(spark, sf_dir)
    machine = fit_toxicity_model(documents, labels, ~held_out)
    return docs.filter(toxicity_score(F.col("text"), machine) < 0.5)
