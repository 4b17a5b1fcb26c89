"""Prepare the documents table for training, one operator after the other.

``STAGES`` lists the steps. Each takes the session, the documents left by the
step before and the folder of tables; all but the last return the same columns.
``run`` applies them all, writing every step's documents to the shared folder,
so that a lost executor costs no more than the step at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe, decontaminate, line_dedup, quality_rules, simhash
from tillroll.session import run_dir


def measured(docs: DataFrame) -> DataFrame:
    """The documents with n_chars as their texts are now."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop bad lines, and documents that break the quality rules."""
    return measured(quality_rules.clean_documents(docs))


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that repeat an earlier line, and documents that mostly consist of such lines."""
    return measured(line_dedup.drop_repeated_lines(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; adds tokens (packed ids), n_tokens and whether they decode to the text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    encoded = byte_bpe.encode(docs, ranks).select("row.*", "tokens", byte_bpe.count().alias("n_tokens"))
    text = F.coalesce("row.text", F.lit("")).cast("binary")
    return byte_bpe.decode(encoded, ranks).select("row.*", (F.col("decoded") == text).alias("decodes"))


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents table after all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
