"""Corpus jobs over the tables of a folder: each takes (spark, base_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcarbon.llm import (
    decontamination, fingerprints, line_dedup, near_duplicates, ngram_scores, packing, quality, secret_scan, token_store,
    toxicity,
)
from gridcarbon.llm.text import id_fold, texts_of
from gridcarbon.session import new_run_dir


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One input table of a folder."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    packed = packing.pack_documents(table(spark, base_dir, "documents"), tokenizer_file())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def stored_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token store of all documents, read it back, and report each document's place and checksum."""
    folder = new_run_dir(spark, "token-store")
    token_store.write_tokens(table(spark, base_dir, "documents"), folder, tokenizer_file())
    return token_store.read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far fingerprints follow an edit of half the text, and how they tell neighbouring documents apart."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = fingerprints.edited_fingerprints(table(spark, base_dir, "documents"), buckets)
    return found.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                        fingerprints.as_string(F.col("hashes")).alias("fingerprint"),
                        fingerprints.as_string(F.col("edited_hashes")).alias("edited_fingerprint"),
                        "near_edited", "near_next")


LEARNING = "doc_id is not null and crc32(cast(cast(doc_id as string) as binary)) % 5 <> 0"


def _scored(spark: SparkSession, base_dir: str, fit, score, least: float, *more: str) -> DataFrame:
    """Fit on four fifths of the labelled documents and score all; the fifth left out is marked as held out."""
    docs, labels = table(spark, base_dir, "documents"), table(spark, base_dir, "labels")
    return score(docs, fit(docs, labels.where(LEARNING))).select(
        "doc_id", (id_fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= least).cast("int").alias("predicted"), *more)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance that each document is of good quality."""
    return _scored(spark, base_dir, quality.fit, quality.score_documents, 0.3)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance that each document is toxic, and the sentences to blame."""
    return _scored(spark, base_dir, toxicity.fit, toxicity.judge_documents, 0.5, "sentences")


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in each document: how many of each known format, and where all of them lie."""
    docs = table(spark, base_dir, "documents")
    found = secret_scan.scan_documents(docs, secret_scan.common_words(docs))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    base = F.filter("spans", lambda x: x["kind"] != "guess")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of near-duplicates that each document belongs to, on pairs of words, and which one to keep."""
    found = near_duplicates.near_duplicates(table(spark, base_dir, "documents"), shingle_words=2)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def leaked_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test items that training documents hold."""
    return decontamination.contaminated(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is under a model learned from six sevenths of the documents."""
    docs = texts_of(table(spark, base_dir, "documents"))
    held_out = id_fold("doc_id", 7) == 2
    return ngram_scores.katz_scores(docs.withColumn("learn", ~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def documents_without_common_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines each document loses because ten or more documents have them, and a digest of what stays."""
    stored = line_dedup.store_lines(table(spark, base_dir, "documents"))
    clean = line_dedup.without_common_lines(stored, line_dedup.count_lines(stored))
    return clean.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
