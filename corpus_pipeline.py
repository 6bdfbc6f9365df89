"""From raw documents to training sequences, stage by stage.

Every stage takes (spark, docs, base_dir) and returns what it keeps; its result is
written as Parquet and read again as the next stage's documents. All stages but the
last keep the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcarbon.llm import decontamination, near_duplicates, packing, quality, secret_scan
from gridcarbon.llm.queries import LEARNING, table, tokenizer_file
from gridcarbon.session import new_run_dir


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    labels = table(spark, base_dir, "labels").where(LEARNING)
    return quality.good_documents(docs, quality.fit(docs, labels))


def distinct_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.without_copies(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents that hold benchmark items."""
    return decontamination.without_items(docs, table(spark, base_dir, "benchmark"))


def redacted_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Put a mark in place of every secret; n_chars follows the new text."""
    clean = secret_scan.redact_documents(docs, secret_scan.common_words(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def training_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences."""
    return packing.pack_documents(docs, tokenizer_file()).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", unseen_documents),
    ("secrets", redacted_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed sequences."""
    folder = new_run_dir(spark, "corpus")
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
