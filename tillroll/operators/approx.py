"""Cheap platform-wide figures: distinct customers, order-value quantiles and
best sellers.

* Distinct customers use mergeable HLL sketches (``hll_sketch_agg``) over a
  64-bit hash of the e-mail key (the sketch would skip an empty key); the
  sketch keeps exact coupons while a group is small, so small counts are
  exact, and at lg_k=16 the relative error stays well under 1 %. Sketches per
  merchant and month can be stored and unioned later without rescanning.
* Quantiles use ``percentile_approx`` (a Greenwald-Khanna summary); the
  returned value is always one of the group's amounts.
* Best sellers sum units per product with map-side partial aggregation, so
  each task forwards one row per product, and then keep the top k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.exprs import is_empty, norm
from tillroll.sources.tables import Tables


def customer_sketches(t: Tables, lg_k: int = 16) -> DataFrame:
    """An HLL sketch of distinct e-mail customers per merchant and month."""
    inv = t.invoices.filter(F.col("timestamp").isNotNull() & ~is_empty("customer_email"))
    month = F.trunc(F.to_date("timestamp"), "month")
    return inv.groupBy("user_id", month.alias("month")).agg(
        F.hll_sketch_agg(F.xxhash64(norm("customer_email")), lg_k).alias("sketch")
    )


def approx_distinct_customers(t: Tables, lg_k: int = 16) -> DataFrame:
    """Estimated distinct e-mail customers per merchant and calendar month."""
    return customer_sketches(t, lg_k).select(
        "user_id", "month", F.hll_sketch_estimate("sketch").cast("double").alias("customers_est")
    )


def approx_order_value_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Invoice count and approximate 50th, 90th and 99th percentile amounts per merchant."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    agg = t.invoices.groupBy("user_id").agg(F.count(F.lit(1)).alias("invoices"), q.alias("q"))
    return agg.select(
        "user_id", F.col("invoices").cast("bigint").alias("invoices"),
        F.col("q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("q")[1].cast("decimal(18,2)").alias("p90"),
        F.col("q")[2].cast("decimal(18,2)").alias("p99"),
    )


def approx_top_products(t: Tables, k: int = 20) -> DataFrame:
    """The ``k`` products with the most units sold across all merchants."""
    units = t.invoice_lines.groupBy("product_id").agg(
        F.sum(F.coalesce("quantity", F.lit(0))).cast("double").alias("units_est")
    )
    top = units.orderBy(F.col("units_est").desc(), F.col("product_id")).limit(k)
    w = Window.orderBy(F.col("units_est").desc(), F.col("product_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_id", "units_est")
