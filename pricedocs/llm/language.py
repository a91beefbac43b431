"""Language identification in two steps: the language family, then the language within it.

Both steps use linear support vector machines, one for each pair of classes, on the
frequencies of hashed letter pairs and triples of the whole text. Machines that tell
close relatives apart are trained on those relatives only.

A text that is null or has no letter gets ``und`` with score 0. Rows without a label or
an id teach nothing, and without any labelled row every text is ``und``. Equal votes go
to the class that sorts first. Columns other than those named are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from pricedocs.llm.batches import prepare_session

# Families of widely written languages by ISO 639-1 code; any other code is its own family.
FAMILIES = {
    "germanic": "af da de en is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr uz",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "uralic": "et fi hu",
}
UNKNOWN = "und"
FEATURES = 2048
# Training texts per language: the bound of what the machines are fitted on.
SAMPLE_PER_LANGUAGE = 400
# Fitting is many short passes over that small sample, so it lies in few partitions.
SAMPLE_PARTITIONS = 4

# Every byte of ASCII that is no letter separates words.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
Machines = dict[tuple[str, str], tuple[np.ndarray, float]]


def family_of(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language in codes.split()), language)


def letter_frequencies(text: str) -> np.ndarray:
    """Unit vector of the hashed letter pairs and triples of a text, damped by a square root."""
    data = b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS).split())
    codes = np.frombuffer(b" " + data + b" ", np.uint8).astype(np.uint32)
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
    triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + codes[2:] * np.uint32(0x27D4EB2F)
    counts = np.zeros(FEATURES)
    for hashed in (pairs, triples):
        counts += np.bincount((hashed ^ (hashed >> 15)) % FEATURES, minlength=FEATURES)
    counts = np.sqrt(counts)
    return (counts / max(np.linalg.norm(counts), 1e-9)).astype(np.float32)


@F.pandas_udf(ArrayType(FloatType()))
def _frequencies(texts: pd.Series) -> pd.Series:
    return pd.Series([letter_frequencies(t or "") for t in texts], dtype=object)


def _fit_pairs(sample: DataFrame, label: str, classes: list[str]) -> Machines:
    machines = {}
    for first, second in combinations(sorted(classes), 2):
        rows = sample.filter(F.col(label).isin(first, second)).select(
            "features", (F.col(label) == first).cast("double").alias("label"))
        model = LinearSVC(regParam=1e-3, maxIter=30, standardization=False).fit(rows)
        machines[first, second] = model.coefficients.toArray(), model.intercept
    return machines


class LanguageModel:
    """Pairwise machines between families, and between the languages of each family."""

    def __init__(self, families: dict[str, list[str]], between: Machines,
                 within: dict[str, Machines]):
        self.families, self.between, self.within = families, between, within

    @staticmethod
    def _vote(classes: list[str], machines: Machines, x: np.ndarray) -> tuple[str, float]:
        votes = dict.fromkeys(sorted(classes), 0)
        sure = dict.fromkeys(votes, 1.0)
        for (first, second), (weights, bias) in machines.items():
            margin = float(weights @ x + bias)
            winner = first if margin > 0 else second
            votes[winner] += 1
            sure[winner] = min(sure[winner], 1 / (1 + np.exp(-2 * abs(margin))))
        best = max(votes, key=votes.get)
        return best, sure[best]

    def predict(self, text: str) -> tuple[str, float]:
        x = letter_frequencies(text)
        family, sure = self._vote(list(self.families), self.between, x)
        language, more = self._vote(self.families[family], self.within[family], x)
        return language, sure * more


def fit_language_model(documents: DataFrame, may_learn: Column,
                       per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Learn from at most ``per_language`` rows of each label that ``may_learn`` allows.

    The sample depends on the ids alone, so a rerun learns the same model. Returns None
    if there is nothing to learn from.
    """
    prepare_session(documents.sparkSession)
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (documents.filter(may_learn & F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", "lang")
              .withColumn("place", F.row_number().over(by_hash))
              .filter(F.col("place") <= per_language).drop("place"))
    languages = sorted(r.lang for r in chosen.select("lang").distinct().collect())
    if not languages:
        return None
    families: dict[str, list[str]] = {}
    for language in languages:
        families.setdefault(family_of(language), []).append(language)
    family = F.create_map(*[F.lit(x) for lang in languages for x in (lang, family_of(lang))])
    # At most per_language ids of each language: small whatever the corpus holds.
    sample = (documents.select("doc_id", "lang", "text").filter(F.col("text").rlike(r"\p{L}"))
              .join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi")
              .select("lang", family[F.col("lang")].alias("family"),
                      array_to_vector(_frequencies("text")).alias("features"))
              .repartition(SAMPLE_PARTITIONS).persist())
    try:
        present = {r.lang for r in sample.select("lang").distinct().collect()}
        families = {f: [x for x in langs if x in present] for f, langs in families.items()}
        families = {f: langs for f, langs in families.items() if langs}
        if not families:
            return None
        between = _fit_pairs(sample, "family", list(families))
        within = {f: _fit_pairs(sample, "lang", langs) for f, langs in families.items()}
    finally:
        sample.unpersist()
    return LanguageModel(families, between, within)


def predict_language(text: Column, model: LanguageModel | None) -> Column:
    """Struct of the predicted language and a score from 0 to 1, for every whole text."""

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t or "") for t in texts],
                               columns=["lang_pred", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predicted(text)).otherwise(unknown)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_language_model(documents, ~held_out)
    return documents.select("doc_id", held_out.alias("held_out"),
                            predict_language(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")
