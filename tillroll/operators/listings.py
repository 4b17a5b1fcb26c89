"""Plain listings of a table's public columns with a stable position.

Positions are computed with :func:`tillroll.functions.ranking.rank_within`,
which numbers rows in bounded slices, so neither a busy merchant nor a
platform-wide list is sorted inside a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exprs import scoped
from tillroll.functions.ranking import hour_slice, id_slice, rank_within
from tillroll.sources.tables import Tables


def merchant_directory(t: Tables) -> DataFrame:
    """All merchants, pending ones included, newest sign-up first."""
    order = [F.col("created_at").desc_nulls_last(), F.col("id")]
    ranked = rank_within(t.merchants, [], order, hour_slice("created_at", descending=True))
    return ranked.select(
        F.col("id").alias("user_id"), "email", "business_name", "industry", "status", "created_at", "rank"
    )


def staff_listing(t: Tables) -> DataFrame:
    """Each merchant's staff in id order, flagging who counts in the payroll
    (status exactly 'Active')."""
    staff = scoped(t.staff, t.merchants).withColumn(
        "counts_in_payroll", F.coalesce(F.col("status") == "Active", F.lit(False))
    )
    ranked = rank_within(staff, ["user_id"], [F.col("id")], id_slice("id"))
    return ranked.select(
        "id", "user_id", "name", "role", "salary", "email", "phone", "status", "created_at",
        "counts_in_payroll", "rank",
    )


def expense_ledger(t: Tables) -> DataFrame:
    """Each merchant's expenses, newest first; categories as stored."""
    expenses = scoped(t.expenses, t.merchants)
    order = [F.col("date").desc_nulls_last(), F.col("id")]
    ranked = rank_within(expenses, ["user_id"], order, hour_slice("date", descending=True))
    return ranked.select("id", "user_id", "category", "amount", "description", "date", "rank")


LINE_TYPE = "array<struct<id:bigint,product_id:bigint,quantity:int,amount:decimal(18,2),item_name:string>>"


def sales_ledger(t: Tables) -> DataFrame:
    """Invoices of in-scope merchants with their lines nested in line order,
    newest invoice first (ties: higher id first).

    Positions are computed on (id, user_id, timestamp) only and joined back
    by id, so the wide invoice rows with their nested lines are shuffled once,
    by id, for both joins."""
    inv = scoped(t.invoices, t.merchants)
    entry = F.struct("id", "product_id", "quantity", "amount", "item_name")
    lines = t.invoice_lines.groupBy("sale_id").agg(F.array_sort(F.collect_list(entry)).alias("lines"))
    order = [F.col("timestamp").desc_nulls_last(), F.col("id").desc()]
    ranks = rank_within(
        inv.select("id", "user_id", "timestamp"), ["user_id"], order, hour_slice("timestamp", descending=True)
    ).select("id", "rank")
    rows = inv.join(lines, inv["id"] == lines["sale_id"], "left").drop("sale_id").join(ranks, "id")
    return rows.select(
        "id", "user_id", "location_id", "amount", "location", "customer_name", "customer_email",
        "customer_phone", "customer_address", "promo_code", "timestamp",
        F.coalesce("lines", F.array().cast(LINE_TYPE)).alias("lines"), "rank",
    )


# How each table is listed: grouping, order and the slice that bounds each sort.
LISTINGS = {
    "stores": (["user_id"], lambda: [F.col("id")], lambda: id_slice("id")),
    "products": (["user_id"], lambda: [F.col("id")], lambda: id_slice("id")),
    "staff": (["user_id"], lambda: [F.col("id")], lambda: id_slice("id")),
    "store_reviews": (["user_id"], lambda: [F.col("created_at").desc_nulls_last(), F.col("id")],
                      lambda: hour_slice("created_at", descending=True)),
    "campaigns": (["user_id"], lambda: [F.col("sent_at").desc_nulls_last(), F.col("id")],
                  lambda: hour_slice("sent_at", descending=True)),
    "expenses": (["user_id"], lambda: [F.col("date").desc_nulls_last(), F.col("id")],
                 lambda: hour_slice("date", descending=True)),
    "merchants": ([], lambda: [F.col("created_at").desc_nulls_last(), F.col("id")],
                  lambda: hour_slice("created_at", descending=True)),
}


def listing(t: Tables, table: str) -> DataFrame:
    """A table's rows for in-scope merchants (all merchants for the merchant
    list) with their position: by id for stores, products and staff, newest
    first for reviews, campaigns, expenses and merchants."""
    group, order, bucket = LISTINGS[table]
    df = getattr(t, table)
    if table != "merchants":
        df = scoped(df, t.merchants)
    return rank_within(df, group, order(), bucket())
