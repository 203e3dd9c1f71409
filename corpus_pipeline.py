"""From raw documents to packed training sequences: reject poor texts, drop near duplicates and texts that contain
benchmark passages, redact secrets, then pack.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is written and read again before the
next stage.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetreport.llm import decontamination, packing, quality, secrets, simhash
from fleetreport.llm.queries import VOCABULARY
from fleetreport.llm.storage import stored
from fleetreport.llm.tokens import tokenizer_path


def good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without the texts that fail the quality rules."""
    return quality.keep_good(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One text of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def texts_without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without the texts that contain passages of the benchmark items."""
    return decontamination.without_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def texts_without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All texts, with secrets replaced by a mark."""
    return secrets.redacted(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all texts, packed into sequences, with their token ids."""
    return packing.packed(docs, tokenizer_path(VOCABULARY))


STAGES = [
    ("quality rules", good_texts),
    ("near duplicates", distinct_texts),
    ("benchmark decontamination", texts_without_benchmarks),
    ("secret scan", texts_without_secrets),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table of a folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
