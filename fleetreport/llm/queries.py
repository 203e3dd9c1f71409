"""Corpus jobs over the tables of a folder; each returns its whole result as a DataFrame."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetreport.llm import (decontamination, languages, packing, quality, repeats, scoring, secrets, shards,
                             simhash, transducer)
from fleetreport.llm.tokens import tokenizer_path
from fleetreport.session import checkpoint_root

VOCABULARY, END_OF_TEXT = "byte_bpe_50k.json", 50256


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: certain patterns, and weak ones confirmed by their surroundings."""
    return secrets.secret_report(_table(spark, tables_dir, "documents"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdict of every document, with cutoffs learned from the labelled ones."""
    return quality.quality_verdicts(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain passages of the benchmark items."""
    return decontamination.contaminated(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as binary token shards in training order; returns where each sequence went."""
    folder = f"{checkpoint_root(spark)}/training-shards-{uuid.uuid4().hex}"
    return shards.write_shards(_table(spark, tables_dir, "documents"), folder, tokenizer_path(VOCABULARY),
                               end=END_OF_TEXT)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents cut and packed into sequences of 1024 tokens; one row per piece."""
    return packing.packed(_table(spark, tables_dir, "documents"), tokenizer_path(VOCABULARY)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training sequence."""
    return (transducer.token_counts(_table(spark, tables_dir, "documents"), tokenizer_path(VOCABULARY))
            .withColumn("over_limit", F.col("n_tokens") > packing.SEQUENCE))


def _held_out(parts: int, part: int):
    """Whether a document belongs to the part that is kept from learning, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def text_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    model = languages.fitted(docs.where(~_held_out(3, 1)))
    return languages.identified(docs, model).select("doc_id", _held_out(3, 1).alias("held_out"), "lang_pred", "score")


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document under a unigram and an attention model, learned from six sevenths of them."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", _held_out(7, 2))
    return scoring.scored(docs, tokenizer_path(VOCABULARY))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once strings of 100 bytes that start earlier in the corpus are removed."""
    return repeats.without_repeats(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
