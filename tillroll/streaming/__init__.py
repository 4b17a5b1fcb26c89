"""Structured Streaming jobs that keep reports and tables current.

Every stream keeps its progress in a checkpoint folder and publishes each
micro-batch's output under its batch id as a committed attempt (see
:mod:`tillroll.sources.snapshot`); a batch replayed after a restart finds its
output already published and writes nothing, or, if the earlier try never
committed, writes a fresh attempt. A restart therefore neither loses nor
repeats updates, and no file is removed. Final state is read back from the
published batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.snapshot import commit, list_names, new_attempt, published_path


def read_stream(spark: SparkSession, folder: str, table: str, pattern: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """A table's files under ``folder`` as a stream, under its declared schema.

    ``pattern`` selects the files (default ``<table>*.parquet``);
    ``files_per_batch`` bounds how many new files one micro-batch takes."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("pathGlobFilter", pattern or f"{table}*.parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def batch_writer(folder: str):
    """A ``foreachBatch`` function publishing each micro-batch under
    ``folder/batch_id=N``; a batch already published is not written again."""

    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        target = f"{folder}/batch_id={batch_id}"
        if published_path(spark, target):
            return
        attempt = new_attempt(target)
        df.write.mode("errorifexists").parquet(attempt)
        commit(spark, attempt)

    return write


def published_batches(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    """(batch id, published attempt) of every published batch under ``folder``."""
    out = []
    for name in list_names(spark, folder):
        if name.startswith("batch_id="):
            path = published_path(spark, f"{folder}/{name}")
            if path:
                out.append((int(name.split("=", 1)[1]), path))
    return sorted(out)


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All published micro-batch outputs under ``folder`` with their batch_id."""
    paths = [p for _, p in published_batches(spark, folder)]
    rows = spark.read.parquet(*paths)
    batch = F.regexp_extract(F.col("_metadata.file_path"), r"batch_id=(\d+)", 1).cast("long")
    return rows.withColumn("batch_id", batch)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def sql_statements() -> dict[str, str]:
    """Plain SQL restating the final state of the streams, kept beside them as
    ``<name>.sql``; independent checks, never called by the streams."""
    from pathlib import Path

    return {p.stem: p.read_text() for p in sorted(Path(__file__).parent.glob("*.sql"))}
