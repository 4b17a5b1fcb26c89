"""What stands on one invoice: products bought together, and amounts that don't add up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exprs import apply_discount, is_empty, money, scoped, zero_money
from tillroll.sources.tables import Tables


def products_bought_together(t: Tables) -> DataFrame:
    """Pairs of products that stand on the same invoice, per merchant.

    Returns user_id, product_a and product_b (the lower and the higher id), together
    (invoices with both), and invoices_a and invoices_b (with each of them). An invoice's
    products are listed once and paired within its row, so lines are shuffled only once.
    """
    listed = t.invoice_lines.groupBy(F.col("sale_id").alias("id")).agg(F.collect_set("product_id").alias("products"))
    sales = scoped(t.invoices, t.merchants).select("id", "user_id")
    baskets = sales.join(listed, "id").select("user_id", "products")
    sold = baskets.select("user_id", F.explode("products").alias("product")).groupBy("user_id", "product").agg(
        F.count("*").alias("invoices")
    )
    firsts = baskets.where(F.size("products") > 1).select("user_id", "products", F.explode("products").alias("product_a"))
    pairs = firsts.select(
        "user_id", "product_a", F.explode(F.filter("products", lambda p: p > F.col("product_a"))).alias("product_b")
    ).groupBy("user_id", "product_a", "product_b").agg(F.count("*").alias("together"))
    for side in ("a", "b"):
        named = sold.withColumnsRenamed({"product": f"product_{side}", "invoices": f"invoices_{side}"})
        pairs = pairs.join(named, ["user_id", f"product_{side}"])
    return pairs.select("user_id", "product_a", "product_b", "together", "invoices_a", "invoices_b")


def reconcile_invoices(t: Tables, tolerance: float = 0.01) -> DataFrame:
    """Invoices whose amount doesn't follow from their lines and the coupon they used.

    The coupon may be any campaign of the merchant with exactly that code; one that
    fits is enough. Without lines the total is 0, without such a campaign nothing is
    deducted. Returns id, user_id, promo_code, amount and line_total.
    """
    totals = t.invoice_lines.groupBy(F.col("sale_id").alias("id")).agg(F.sum("amount").alias("line_total"))
    takes_off = F.coalesce(F.col("discount_type").isin("percentage", "amount"), F.lit(False))
    # Coupons that take nothing off are all alike, whatever their type and value say.
    discount = F.struct(
        F.when(takes_off, F.col("discount_type")).alias("type"), F.when(takes_off, F.col("discount_value")).alias("value")
    )
    coupons = (
        t.campaigns.where(~is_empty("coupon_code"))
        .groupBy("user_id", F.col("coupon_code").alias("promo_code"))
        .agg(F.collect_set(discount).alias("discounts"))
    )
    total = money(F.coalesce("line_total", zero_money()))
    checked = (
        t.invoices.select("id", "user_id", "promo_code", "amount")
        .join(totals, "id", "left")
        .join(coupons, ["user_id", "promo_code"], "left")
        .withColumn("line_total", total)
    )

    def fits(expected):
        return F.abs(F.col("amount") - expected) <= F.lit(tolerance).cast("decimal(18,2)")

    by_coupon = F.exists("discounts", lambda d: fits(apply_discount(F.col("line_total"), d["type"], d["value"])))
    agrees = F.when(F.col("discounts").isNull(), fits(F.col("line_total"))).otherwise(by_coupon)
    return checked.where(~agrees).select("id", "user_id", "promo_code", "amount", "line_total")
