"""Invitee click and conversion state kept current from two streams.

Coupon-link visits and invoices are unioned into one event stream, joined to
the (static) campaigns and invitee targets, and aggregated per target
invitee: the earliest counted visit and the latest converting invoice. Both
aggregates ignore order and repetition, so late and repeated events are
safe, and the state is bounded by the invitee list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.exprs import campaign_verdict, is_empty, norm
from tillroll.operators.campaigns import first_campaign_by_code
from tillroll.streaming import batch_writer, read_batches, read_stream


def _targets(invitees: DataFrame) -> DataFrame:
    return invitees.groupBy("campaign_id", "customer_email").agg(F.min("id").alias("target_id"))


def tracking_events(visits: DataFrame, invoices: DataFrame, campaigns: DataFrame, invitees: DataFrame) -> DataFrame:
    """Counted visits and conversions as (target_id, click_ts, sale_ts, sale_id)."""
    targets = _targets(invitees)
    camps = campaigns.select(F.col("id").alias("campaign_id"), "status", "start_date", "end_date")
    clicks = (
        visits.withColumn("customer_email", norm("email"))
        .join(camps, "campaign_id")
        .filter(campaign_verdict(F.col("status"), F.col("start_date"), F.col("end_date"), F.col("ts")) == "valid")
        .join(targets, ["campaign_id", "customer_email"])
        .select("target_id", F.col("ts").alias("click_ts"), F.lit(None).cast("timestamp_ntz").alias("sale_ts"),
                F.lit(None).cast("bigint").alias("sale_id"))
    )
    codes = first_campaign_by_code(campaigns).select(
        "user_id", F.col("coupon_code").alias("promo_code"), "campaign_id"
    )
    sales = (
        invoices.filter(~is_empty("promo_code"))
        .join(codes, ["user_id", "promo_code"])
        .withColumn("customer_email", norm("customer_email"))
        .join(targets, ["campaign_id", "customer_email"])
        .select("target_id", F.lit(None).cast("timestamp_ntz").alias("click_ts"),
                F.col("timestamp").alias("sale_ts"), F.col("id").alias("sale_id"))
    )
    return clicks.unionByName(sales)


def tracking_state(events: DataFrame) -> DataFrame:
    """Per target invitee: first counted click and the latest converting sale."""
    latest = F.when(F.col("sale_id").isNotNull(), F.struct("sale_ts", "sale_id"))
    return events.groupBy(F.col("target_id").alias("id")).agg(
        F.min("click_ts").alias("first_click_at"), F.max_by("sale_id", latest).alias("sale_id")
    )


def start(spark: SparkSession, source: str, campaigns: DataFrame, invitees: DataFrame, output: str,
          checkpoint: str, files_per_batch: int | None = None, sources: dict | None = None):
    """Start the stream over the visit and invoice files in ``source``;
    ``sources`` may give each table its own (folder, file pattern)."""
    sources = sources or {}
    visits_at, visits_pattern = sources.get("promo_visits", (source, None))
    invoices_at, invoices_pattern = sources.get("invoices", (source, None))
    visits = read_stream(spark, visits_at, "promo_visits", visits_pattern, files_per_batch)
    invoices = read_stream(spark, invoices_at, "invoices", invoices_pattern, files_per_batch)
    state = tracking_state(tracking_events(visits, invoices, campaigns, invitees))
    return (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(output))
        .trigger(availableNow=True)
        .start()
    )


def current(spark: SparkSession, output: str) -> DataFrame:
    """Latest state per target invitee across all published batches."""
    updates = read_batches(spark, output)
    return updates.groupBy("id").agg(
        F.max_by("first_click_at", "batch_id").alias("first_click_at"),
        F.max_by("sale_id", "batch_id").alias("sale_id"),
    )


def updated_invitees(invitees: DataFrame, state: DataFrame) -> DataFrame:
    """The invitee table with the tracked clicks and conversions applied."""
    j = invitees.join(state.withColumnRenamed("sale_id", "conv_sale"), "id", "left")
    clicked = F.col("first_click_at").isNotNull()
    converted = F.col("conv_sale").isNotNull()
    return j.select(
        "id", "campaign_id", "customer_email",
        F.when(clicked, F.lit(True)).otherwise(F.col("clicked")).alias("clicked"),
        F.when(clicked, F.coalesce("clicked_at", "first_click_at")).otherwise(F.col("clicked_at")).alias("clicked_at"),
        F.when(converted, F.lit(True)).otherwise(F.col("converted")).alias("converted"),
        F.when(converted, F.col("conv_sale")).otherwise(F.col("sale_id")).alias("sale_id"),
    )
