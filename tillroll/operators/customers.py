"""Customer reports: profiles, marketing header, directory, rankings, segments.

There is no customer table; customers are derived from invoices. Four keys
are in use and kept apart on purpose:

* e-mail key (trimmed, lower-cased; invoices without e-mail skipped): counts;
* guest key (as above, but each invoice without e-mail is its own guest):
  profiles, VIPs, segments, top customers;
* pooled key (invoices without e-mail pooled as the walk-in customer): the
  directory;
* pooled key together with the name: top spenders.

Lines are rolled up to their invoice first, so invoice amounts are never
multiplied by a join, and per-customer "first"/"last" values come from
``min_by``/``max_by`` partial aggregates instead of windows over a customer
(the walk-in customer alone can be a tenth of all invoices).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exprs import (
    DEFAULT_AS_OF,
    NOT_AVAILABLE,
    WALKIN_EMAIL,
    WALKIN_NAME,
    email_key,
    guest_key,
    in_scope,
    money,
    money_div_half_even,
    or_default,
    pooled_key,
    scoped,
    ts_literal,
    zero_money,
)
from tillroll.functions.ranking import top_k
from tillroll.operators.products import priced_lines
from tillroll.sources.tables import Tables

CAMPAIGN_ENTRY = "struct<campaign_name:string,coupon_code:string,clicked:boolean,converted:boolean>"


def invoice_rollup(t: Tables) -> DataFrame:
    """One row per invoice with lines: units, line count, and the item names on its lowest-
    and highest-id lines. Cost and profit would need the products as well."""
    return t.invoice_lines.groupBy(F.col("sale_id").alias("id")).agg(
        F.sum(F.coalesce("quantity", F.lit(0))).cast("bigint").alias("qty"),
        F.count(F.lit(1)).alias("n_lines"),
        F.min_by("item_name", "id").alias("first_item"),
        F.max_by("item_name", "id").alias("last_item"),
    )


def _invoices_with_rollup(t: Tables, invoices: DataFrame) -> DataFrame:
    return invoices.join(invoice_rollup(t), "id", "left")


def customer_profiles(t: Tables, location_id: int | None = None, per_store: bool = False) -> DataFrame:
    """Per merchant and guest key: first-invoice contacts, spend, units, profit,
    invoice count, latest purchase time and the distinct products bought.

    ``location_id`` keeps one store's invoices; ``per_store`` builds the
    profiles separately for every store (invoices without a store are left
    out) and adds ``location_id`` to the key."""
    inv = scoped(t.invoices, t.merchants)
    if location_id is not None:
        inv = inv.filter(F.col("location_id") == location_id)
    group = ["user_id", "location_id"] if per_store else ["user_id"]
    if per_store:
        inv = inv.filter(F.col("location_id").isNotNull())
    first = F.min_by(F.struct("customer_name", "customer_email", "customer_phone"), "id")
    agg = inv.groupBy(*group, guest_key().alias("customer_key")).agg(
        first.alias("first"),
        F.min("id").alias("first_id"),
        F.sum("amount").alias("total_spend"),
        F.count(F.lit(1)).alias("purchases_count"),
        F.max("timestamp").alias("last_purchased"),
    )
    # Per product first: a customer with very many purchases is then a short list.
    buyer = guest_key("customer_email", "sale_id").alias("customer_key")
    bought = (
        priced_lines(t, inv)
        .groupBy(*group, buyer, "product_id")
        .agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("qty"), F.sum("profit").alias("profit"))
        .groupBy(*group, "customer_key")
        .agg(
            F.sum("qty").alias("total_qty"),
            F.sum("profit").alias("total_profit"),
            F.array_sort(F.collect_list("product_id")).alias("products"),
        )
    )
    out = agg.join(bought, [*group, "customer_key"], "left")
    return out.select(
        *group, "customer_key",
        or_default("first.customer_name", WALKIN_NAME).alias("name"),
        or_default("first.customer_email", NOT_AVAILABLE).alias("email"),
        or_default("first.customer_phone", NOT_AVAILABLE).alias("phone"),
        money("total_spend").alias("total_spend"),
        F.coalesce("total_qty", F.lit(0)).cast("bigint").alias("total_qty"),
        money(F.coalesce("total_profit", zero_money())).alias("total_profit"),
        F.col("purchases_count").cast("bigint").alias("purchases_count"),
        "last_purchased",
        F.coalesce("products", F.array().cast("array<bigint>")).alias("products"),
        "first_id",
    )


def _marketing_header(t: Tables, group: list[str]) -> DataFrame:
    """Figures of every group; rows that miss a part of the group's key are left out."""
    inv = scoped(t.invoices, t.merchants)
    # Filtered after pricing, so that lines persisted for several reports serve here too.
    profits = priced_lines(t, inv).dropna(subset=group).groupBy(*group).agg(F.sum("profit").alias("profit"))
    customers = inv.dropna(subset=group).groupBy(*group, guest_key().alias("k")).agg(
        F.count(F.lit(1)).alias("c"), F.sum("amount").alias("s"), F.bool_or(email_key().isNotNull()).alias("known")
    )
    header = customers.groupBy(*group).agg(
        F.sum("s").cast("decimal(28,2)").alias("spend"),
        F.sum("c").alias("n"),
        F.count_if("known").alias("total_customers"),
        F.count_if((F.col("c") > 1) | (F.col("s") > 150)).alias("vip_count"),
    )
    return header.join(profits, group, "left")


def _header_columns(group: list[str]):
    avg = money_div_half_even(F.col("spend"), F.col("n"))
    return [
        *group,
        F.coalesce("total_customers", F.lit(0)).cast("bigint").alias("total_customers"),
        F.coalesce(avg, zero_money()).alias("avg_order_value"),
        money(F.coalesce("profit", zero_money())).alias("total_profit"),
        F.coalesce("vip_count", F.lit(0)).cast("bigint").alias("vip_count"),
    ]


def marketing_kpis(t: Tables) -> DataFrame:
    """Per merchant: customers with e-mail, average order value (half-even to
    cents), total gross profit and VIP count (more than one invoice or spend
    above 150)."""
    header = _marketing_header(t, ["user_id"])
    scope = in_scope(t.merchants).select("user_id")
    return scope.join(header, "user_id", "left").select(*_header_columns(["user_id"]))


def marketing_kpis_by_store(t: Tables) -> DataFrame:
    """The marketing header for every store that has invoices, counting only that
    store's invoices (the cost catalogue stays the merchant's)."""
    header = _marketing_header(t, ["user_id", "location_id"])
    return header.select(*_header_columns(["user_id", "location_id"]))


def customer_campaigns(t: Tables) -> DataFrame:
    """Per merchant and invited e-mail (as stored): the merchant's campaigns with
    click and conversion flags, in invitee id order."""
    camps = t.campaigns.select(
        F.col("id").alias("campaign_id"), "user_id", F.col("name").alias("campaign_name"), "coupon_code"
    )
    rows = t.campaign_invitees.join(camps, "campaign_id")
    entry = F.struct(
        F.col("id").alias("invitee_id"), "campaign_name", "coupon_code", "clicked", "converted"
    )
    listed = rows.groupBy("user_id", "customer_email").agg(F.array_sort(F.collect_list(entry)).alias("l"))
    drop_id = F.transform(
        "l",
        lambda e: F.struct(
            e["campaign_name"].alias("campaign_name"), e["coupon_code"].alias("coupon_code"),
            e["clicked"].alias("clicked"), e["converted"].alias("converted"),
        ),
    )
    return listed.select("user_id", "customer_email", drop_id.alias("campaigns"))


def customer_directory(t: Tables) -> DataFrame:
    """Per merchant and pooled key: first-invoice contacts, first known address,
    spend, line count, last item bought and campaign history."""
    inv = scoped(t.invoices, t.merchants).withColumn("customer_key", pooled_key())
    rows = _invoices_with_rollup(t, inv)
    address_order = F.when(~((F.col("customer_address").isNull()) | (F.col("customer_address") == "")), F.col("id"))
    agg = rows.groupBy("user_id", "customer_key").agg(
        F.min_by(F.struct("customer_name", "customer_email", "customer_phone"), "id").alias("first"),
        F.min_by("customer_address", address_order).alias("address"),
        F.sum("amount").alias("total_spend"),
        F.sum(F.coalesce("n_lines", F.lit(0))).alias("purchases_count"),
        F.max_by("last_item", "id").alias("last_item"),
    )
    camps = customer_campaigns(t).withColumnRenamed("customer_email", "customer_key")
    out = agg.join(camps, ["user_id", "customer_key"], "left")
    return out.select(
        "user_id", "customer_key",
        or_default("first.customer_name", WALKIN_NAME).alias("name"),
        or_default("first.customer_email", WALKIN_EMAIL).alias("email"),
        or_default("first.customer_phone", NOT_AVAILABLE).alias("phone"),
        F.coalesce("address", F.lit("")).alias("address"),
        money("total_spend").alias("total_spend"),
        F.col("purchases_count").cast("bigint").alias("purchases_count"),
        F.coalesce("last_item", F.lit(NOT_AVAILABLE)).alias("last_purchased"),
        F.coalesce("campaigns", F.array().cast(f"array<{CAMPAIGN_ENTRY}>")).alias("campaigns"),
    )


def top_spenders(t: Tables, k: int = 5) -> DataFrame:
    """Each merchant's ``k`` biggest spenders keyed by pooled e-mail and name."""
    inv = scoped(t.invoices, t.merchants)
    spend = inv.groupBy(
        "user_id", pooled_key().alias("email"), or_default("customer_name", WALKIN_NAME).alias("name")
    ).agg(F.sum("amount").alias("spend"), F.min("id").alias("first_id"))
    ranked = top_k(spend, ["user_id"], [F.col("spend").desc(), F.col("first_id")], k)
    return ranked.select("user_id", "rank", "email", "name", money("spend").alias("spend"))


def top_customers(t: Tables, k: int = 10, location_id: int | None = None, per_store: bool = False) -> DataFrame:
    """Each merchant's ``k`` customers (guest key) with the highest spend;
    with ``per_store``, each store's ``k`` customers over its own invoices."""
    group = ["user_id", "location_id"] if per_store else ["user_id"]
    prof = customer_profiles(t, location_id, per_store)
    ranked = top_k(prof, group, [F.col("total_spend").desc(), F.col("first_id")], k)
    return ranked.select(
        *group, "rank", "customer_key", "name", "total_spend", "total_qty", "total_profit",
        "purchases_count", F.date_format("last_purchased", "yyyy-MM-dd HH:mm:ss").alias("last_purchased"),
    )


def last_product(t: Tables, location_id: int | None = None) -> DataFrame:
    """Per customer (guest key): the item on the first line of their latest invoice
    by time (lowest invoice id on ties); 'N/A' for guests and when unknown.
    ``location_id`` keeps one store's invoices."""
    inv = scoped(t.invoices, t.merchants).withColumn("customer_key", guest_key())
    if location_id is not None:
        inv = inv.filter(F.col("location_id") == location_id)
    rows = _invoices_with_rollup(t, inv)
    latest = F.when(F.col("timestamp").isNotNull(), F.struct(F.col("timestamp"), -F.col("id")))
    agg = rows.groupBy("user_id", "customer_key").agg(F.max_by("first_item", latest).alias("item"))
    guest = F.col("customer_key").startswith("guest-")
    item = F.when(guest, F.lit(NOT_AVAILABLE)).otherwise(F.coalesce("item", F.lit(NOT_AVAILABLE)))
    return agg.select("user_id", "customer_key", item.alias("last_product"))


def customer_stats(t: Tables, key, in_scope_only: bool = True, location_id: int | None = None) -> DataFrame:
    """Per merchant and customer key: invoices, spend, units and latest time.

    Invoices whose key is NULL are left out; ``location_id`` keeps one store."""
    inv = scoped(t.invoices, t.merchants) if in_scope_only else t.invoices
    if location_id is not None:
        inv = inv.filter(F.col("location_id") == location_id)
    inv = inv.withColumn("customer_key", key)
    inv = inv.filter(F.col("customer_key").isNotNull())
    rows = _invoices_with_rollup(t, inv)
    return rows.groupBy("user_id", "customer_key").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("amount").alias("spend"),
        F.sum(F.coalesce("qty", F.lit(0))).alias("units"),
        F.max("timestamp").alias("last"),
    )


SEGMENTS = ["all", "vip", "inactive", "high_volume"]


def segment_flags(stats: DataFrame, as_of: str | datetime) -> DataFrame:
    """Adds an array ``segments`` with every marketing segment the customer is in.

    vip: more than one invoice or spend above 150; inactive: last purchase
    before ``as_of`` minus 5 days; high_volume: more than 5 units.
    """
    cutoff = ts_literal(as_of) - F.expr("INTERVAL 5 DAYS")
    member = F.array(
        F.lit("all"),
        F.when((F.col("invoices") > 1) | (F.col("spend") > 150), F.lit("vip")),
        F.when(F.col("last") < cutoff, F.lit("inactive")),
        F.when(F.col("units") > 5, F.lit("high_volume")),
    )
    return stats.withColumn("segments", F.filter(member, lambda s: s.isNotNull()))


def customer_segments(t: Tables, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per merchant, guest-keyed customer and segment it belongs to."""
    flagged = segment_flags(customer_stats(t, guest_key()), as_of)
    return flagged.select("user_id", "customer_key", F.explode("segments").alias("segment"))


def segment_customers(
    t: Tables,
    segment: str,
    as_of: str | datetime = DEFAULT_AS_OF,
    product_id: int | None = None,
    location_id: int | None = None,
) -> DataFrame:
    """Customer profiles (guest key) in one marketing segment, with the item on
    the first line of their latest invoice.

    Segments: all, vip, inactive, high_volume, and product_purchasers (bought
    ``product_id``, or everyone when none is given). An unknown segment gives
    no rows. ``location_id`` bases profiles and segments on one store's
    invoices.
    """
    prof = customer_profiles(t, location_id).drop("first_id")
    stats = segment_flags(customer_stats(t, guest_key(), location_id=location_id), as_of).select(
        "user_id", "customer_key", "segments"
    )
    last = last_product(t, location_id)
    rows = prof.join(stats, ["user_id", "customer_key"]).join(last, ["user_id", "customer_key"])
    if segment in SEGMENTS:
        rows = rows.filter(F.array_contains("segments", segment))
    elif segment == "product_purchasers":
        if product_id is not None:
            rows = rows.filter(F.array_contains("products", F.lit(product_id).cast("bigint")))
    else:
        rows = rows.filter(F.lit(False))
    return rows.drop("segments").withColumn("segment", F.lit(segment))


def marketing_segments(t: Tables, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every customer profile once per marketing segment it belongs to, with
    the segment name and the customer's last product."""
    prof = customer_profiles(t).drop("first_id")
    stats = segment_flags(customer_stats(t, guest_key()), as_of).select(
        "user_id", "customer_key", F.explode("segments").alias("segment")
    )
    return prof.join(stats, ["user_id", "customer_key"]).join(last_product(t), ["user_id", "customer_key"])
