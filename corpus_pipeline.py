"""Raw documents to training tokens, in stages that each write a Parquet table.

Toxic documents go, boilerplate lines are cut, one document of each group of near copies stays,
documents with benchmark passages go, and what is left is tokenized. Each stage works on all that
the one before it kept, and a failed run leaves the finished stages' tables behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricedocs.llm.bpe import tokenized
from pricedocs.llm.decontamination import without_benchmark_passages
from pricedocs.llm.jaccard import one_of_each_group
from pricedocs.llm.line_dedup import with_lines_deduplicated
from pricedocs.llm.toxicity import without_toxic_documents
from pricedocs.session import new_work_dir

# Each function takes (spark, documents so far, tables folder).
STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", with_lines_deduplicated),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark_passages),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the last stage's table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus-pipeline")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
