"""From raw documents to a training mix: five stages, each reading what the last has written.

Each stage takes (spark, docs, folder) and returns documents; ``folder`` holds the tables
``labels`` and ``benchmark``. The last stage adds how many words the mix takes of each document, and when it reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botwatch.llm import decontaminate, mixing, near_duplicates, quality_rules, secrets
from botwatch.llm.texts import read_documents
from botwatch.session import work_dir
from botwatch.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality_rules.keep_good_documents(docs, read_table(spark, folder, "labels"))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold benchmark passages."""
    return decontaminate.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts."""
    return secrets.redact_secrets(docs)


def weighted_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources by weight, in training order."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", distinct_texts),
    ("benchmark decontamination", without_benchmark),
    ("secret scan", without_secrets),
    ("source mix", weighted_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; the tables between them lie in the checkpoint folder."""
    docs, base = read_documents(spark, folder), work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{base}/{i}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
