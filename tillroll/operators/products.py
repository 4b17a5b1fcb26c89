"""Product reports: line profit, per-product sales, best sellers, stock value.

Lines carry no merchant; they take it from their invoice. Cost is the
merchant's *current* buying price for the product id, 0 when the product is
gone or has no cost. Line-level revenue is before discount, so these figures
deliberately do not reconcile with invoice totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exprs import NOT_AVAILABLE, money, or_default, scoped, zero_money
from tillroll.functions.ranking import id_slice, rank_within, top_k
from tillroll.sources.tables import Tables


def cost_lookup(products: DataFrame) -> DataFrame:
    """Current unit cost per (merchant, product id)."""
    return products.select(
        "user_id",
        F.col("id").alias("product_id"),
        F.coalesce("buying_price", zero_money()).alias("unit_cost"),
    )


def sold_lines(t: Tables, invoices: DataFrame | None = None) -> DataFrame:
    """Invoice lines with their invoice's merchant, store and customer.

    Columns: line_id, sale_id, user_id, location_id, customer_email,
    product_id, quantity, amount, item_name.
    """
    inv = (t.invoices if invoices is None else invoices).select(
        F.col("id").alias("sale_id"), "user_id", "location_id", "customer_email"
    )
    lines = t.invoice_lines.select(
        F.col("id").alias("line_id"), "sale_id", "product_id", "quantity", "amount", "item_name"
    )
    return lines.join(inv, "sale_id")


def priced_lines(t: Tables, invoices: DataFrame | None = None) -> DataFrame:
    """:func:`sold_lines` with unit_cost and the gross profit at current cost."""
    joined = sold_lines(t, invoices).join(cost_lookup(t.products), ["user_id", "product_id"], "left")
    unit_cost = F.coalesce("unit_cost", zero_money())
    profit = money(F.col("amount") - unit_cost * F.coalesce("quantity", F.lit(0)))
    return joined.withColumn("unit_cost", unit_cost).withColumn("profit", profit)


def line_profit(t: Tables) -> DataFrame:
    """Every line of an existing invoice with its unit cost and gross profit."""
    return priced_lines(t).select(
        "line_id", "sale_id", "user_id", "product_id", "quantity", "amount", "unit_cost", "profit"
    )


def _first_line():
    return F.struct(F.col("sale_id"), F.col("line_id"))


def sold_by_product(lines: DataFrame, group: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """Units, gross revenue and first line per (merchant, product id), or per ``group``
    and product id; of priced lines also their profit."""
    profit = [F.sum("profit").alias("profit")] if "profit" in lines.columns else []
    return lines.groupBy(*group, "product_id").agg(
        F.sum(F.coalesce("quantity", F.lit(0))).cast("bigint").alias("units"),
        F.sum("amount").alias("revenue"),
        *profit,
        F.min(_first_line()).alias("first_line"),
        F.min_by("item_name", _first_line()).alias("first_item"),
    )


def sales_by_product(t: Tables) -> DataFrame:
    """Every catalogue product (sold or not) and every sold product missing from
    the merchant's catalogue, with units and gross revenue."""
    inv = scoped(t.invoices, t.merchants)
    sold = sold_by_product(sold_lines(t, inv))
    catalogue = scoped(t.products, t.merchants).select(
        "user_id", F.col("id").alias("product_id"), F.lit(True).alias("in_catalogue"),
        F.col("name").alias("cat_name"), F.col("sku").alias("cat_sku"),
        F.col("stock").alias("cat_stock"), F.col("price").alias("cat_price"),
    )
    rows = catalogue.join(sold, ["user_id", "product_id"], "full_outer")
    in_cat = F.coalesce("in_catalogue", F.lit(False))
    return rows.select(
        "user_id", "product_id", in_cat.alias("in_catalogue"),
        F.when(in_cat, F.col("cat_name")).otherwise(F.col("first_item")).alias("name"),
        F.when(in_cat, or_default("cat_sku", NOT_AVAILABLE)).otherwise(F.lit(NOT_AVAILABLE)).alias("sku"),
        F.when(in_cat, F.col("cat_stock")).otherwise(F.lit(0)).cast("int").alias("stock"),
        F.when(in_cat, F.col("cat_price")).otherwise(zero_money()).cast("decimal(18,2)").alias("price"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        money(F.coalesce("revenue", zero_money())).alias("revenue"),
        F.col("first_line"),
    )


def product_performance(t: Tables) -> DataFrame:
    """Every product of a merchant's catalogue or sales with units, gross revenue and
    the merchant's total units."""
    lines = sold_lines(t, scoped(t.invoices, t.merchants))
    totals = lines.groupBy("user_id").agg(F.sum("quantity").alias("merchant_units"))
    units = F.coalesce("merchant_units", F.lit(0)).cast("bigint")
    return sales_by_product(t).join(totals, "user_id", "left").withColumn("merchant_units", units)


def top_products(t: Tables, k: int = 5) -> DataFrame:
    """Each merchant's ``k`` products with most units; unsold catalogue products
    fill the list. Ties: catalogue products by id, then missing ones by first sale."""
    perf = sales_by_product(t)
    order = [
        F.col("units").desc(),
        F.when(F.col("in_catalogue"), 0).otherwise(1),
        F.when(F.col("in_catalogue"), F.col("product_id")).otherwise(F.col("first_line.sale_id")),
        F.when(F.col("in_catalogue"), F.lit(0)).otherwise(F.col("first_line.line_id")),
    ]
    return top_k(perf, ["user_id"], order, k).select(
        "user_id", "rank", "product_id", "name", "units", "revenue"
    )


def top_stock_value(t: Tables, k: int = 5) -> DataFrame:
    """Each merchant's ``k`` products with the most stock at selling price."""
    products = scoped(t.products, t.merchants)
    value = money(F.coalesce("price", zero_money()) * F.coalesce("stock", F.lit(0)))
    ranked = top_k(products.withColumn("value", value), ["user_id"], [F.col("value").desc(), F.col("id")], k)
    return ranked.select("user_id", "rank", F.col("id").alias("product_id"), "name", "value")


def leading_products(t: Tables, k: int = 10, location_id: int | None = None, per_store: bool = False) -> DataFrame:
    """Each merchant's ``k`` best-selling products by units, sold ones only, with
    gross revenue and profit at current cost. With ``per_store``, each store's
    ``k`` over its own invoices (the catalogue stays the merchant's)."""
    inv = scoped(t.invoices, t.merchants)
    if location_id is not None:
        inv = inv.filter(F.col("location_id") == location_id)
    group = ("user_id", "location_id") if per_store else ("user_id",)
    if per_store:
        inv = inv.filter(F.col("location_id").isNotNull())
    sold = sold_by_product(priced_lines(t, inv), group)
    skus = t.products.select("user_id", F.col("id").alias("product_id"), F.col("sku").alias("cat_sku"),
                             F.lit(True).alias("known"))
    rows = sold.join(skus, ["user_id", "product_id"], "left")
    sku = F.when(F.col("known"), F.col("cat_sku")).otherwise(F.lit(NOT_AVAILABLE))
    ranked = top_k(rows, list(group), [F.col("units").desc(), F.col("first_line")], k)
    return ranked.select(
        *group, "rank", "product_id", F.col("first_item").alias("name"), sku.alias("sku"),
        "units", money("revenue").alias("revenue"), money("profit").alias("profit"),
    )


def inventory_by_store(t: Tables) -> DataFrame:
    """Every product of in-scope merchants with its store's name and its position
    within the store by product id."""
    products = scoped(t.products, t.merchants)
    stores = t.stores.select(F.col("id").alias("location_id"), F.col("name").alias("store_name"))
    rows = products.join(stores, "location_id", "left").withColumnRenamed("id", "product_id")
    ranked = rank_within(rows, ["user_id", "location_id"], [F.col("product_id")], id_slice("product_id"))
    return ranked.select(
        "product_id", "user_id", "location_id", "store_name", "name", "sku", "stock", "price",
        "buying_price", "rank",
    )
