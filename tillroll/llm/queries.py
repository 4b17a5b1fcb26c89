"""The text operators applied to a folder of tables, with production parameters.

Each function takes (spark, folder) and returns one row per document or
conversation, with digests in place of texts so that results stay small.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    byte_bpe,
    chat_format,
    decontaminate,
    filter_audit,
    license_scan,
    line_dedup,
    quality_model,
    quality_rules,
    secret_scan,
    simhash,
    substring_dedup,
    target_sampling,
    token_count,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return quality_rules.judge(docs).select(
        F.col("row.doc_id").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lost",
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names, by phrase and by notice."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in passages of benchmark items."""
    found = decontaminate.find_contamination(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"), keep=["doc_id"]
    )
    return found.select(
        F.col("row.doc_id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated().alias("contaminated"),
    )


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level tokens and of the text decoded from them."""
    ranks = byte_bpe.read_ranks(_tokenizer("byte_bpe_50k.tiktoken"))
    docs = _table(spark, folder, "documents")
    encoded = byte_bpe.encode(docs, ranks, keep=["doc_id"]).select("row.doc_id", "tokens")
    digests = encoded.select(
        "doc_id",
        "tokens",
        byte_bpe.count().alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
    )
    return byte_bpe.decode(digests, ranks, keep=["doc_id", "n_tokens", "ids_sha256"]).select(
        "row.*", F.sha2("decoded", 256).alias("decoded_sha256")
    )


def token_counts(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    counted = token_count.count_tokens(
        _table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), keep=["doc_id"]
    )
    return counted.select(
        "row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates it is in."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that repeats an earlier line of the corpus, with the line that is kept."""
    return line_dedup.repeated_lines(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """The quality score of every document, by a model learnt from the labels not held out."""
    docs = _table(spark, folder, "documents")
    model = quality_model.learn(docs, _table(spark, folder, "labels"))
    return quality_model.score(docs, model, keep=["doc_id"]).select(
        "row.doc_id",
        quality_model.is_held_out("row.doc_id").alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def conversation_digests(events: DataFrame) -> DataFrame:
    """Digests of each conversation's turns and loss text, read back from its formatted form."""

    def read_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, formatted in zip(batch["conv_id"], batch["formatted"], strict=True):
                turns = chat_format.parse(formatted)
                text = "".join(f"{role}\n{said}\n" for role, said in turns)
                loss = chat_format.unmasked_text(formatted, chat_format.loss_mask(formatted))
                digest = [hashlib.sha256(t.encode()).hexdigest() for t in (text, loss)]
                rows.append((conv_id, len(turns), digest[0], len(loss), digest[1], len(formatted)))
            yield pd.DataFrame(rows, columns=names)

    schema = (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
        " formatted_chars long"
    )
    names = [field.split()[0] for field in schema.split(",")]
    return chat_format.render(chat_format.final_turns(events)).mapInPandas(read_back, schema)


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document when passages that stand earlier are removed."""
    return substring_dedup.remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds passwords, tokens and keys, by kind."""
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    found = secret_scan.find_secrets(_table(spark, folder, "documents"), keep=["doc_id"])

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        named = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.array_join(named, ",")

    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    return found.select(
        "row.doc_id",
        *map(number, kinds),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes from every source, in every order of use."""
    counts = filter_audit.failure_counts(
        _table(spark, folder, "documents"), _table(spark, folder, "labels")
    )
    return filter_audit.audit_filters(counts)


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of all documents whose words are most like those of the benchmark, by rank."""
    drawn = target_sampling.draw_like_target(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"), keep=["doc_id"]
    )
    return drawn.select("row.doc_id", "n_features", "weight", "score", "rank")
