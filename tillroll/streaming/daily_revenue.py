"""Per-merchant daily revenue kept current from the invoice stream.

Invoices may arrive days late and none may be dropped, so the aggregation
has no watermark; its state holds one row per merchant and day, which grows
with the calendar, not with the number of invoices. Each micro-batch emits
the days it changed (update mode) with their full current revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.exprs import money
from tillroll.streaming import batch_writer, read_batches, read_stream, run_to_end


def daily_revenue(invoices: DataFrame) -> DataFrame:
    """Revenue per merchant and UTC day; invoices without a time are left out.

    Works on a batch or a streaming DataFrame alike."""
    return (
        invoices.filter(F.col("timestamp").isNotNull())
        .groupBy("user_id", F.to_date("timestamp").alias("day"))
        .agg(money(F.sum("amount")).alias("revenue"))
    )


def start(spark: SparkSession, source: str, output: str, checkpoint: str, pattern: str | None = None,
          files_per_batch: int | None = None):
    """Start the stream over the invoice files in ``source``; runs until the
    files present at start have been read."""
    stream = read_stream(spark, source, "invoices", pattern, files_per_batch)
    return (
        daily_revenue(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(output))
        .trigger(availableNow=True)
        .start()
    )


def current(spark: SparkSession, output: str) -> DataFrame:
    """The latest revenue per merchant and day across all published batches."""
    updates = read_batches(spark, output)
    return updates.groupBy("user_id", "day").agg(F.max_by("revenue", "batch_id").alias("revenue"))


def run(spark: SparkSession, source: str, output: str, checkpoint: str, pattern: str | None = None,
        files_per_batch: int | None = None) -> DataFrame:
    run_to_end(start(spark, source, output, checkpoint, pattern, files_per_batch))
    return current(spark, output)
