"""Coupon campaigns: code checks, storefront page data, funnels, attribution,
audiences built from segments, and recording coupon-link visits.

A campaign is valid at time ``ts`` unless its status is exactly 'stopped' or
``ts`` lies outside ``[start_date, end_date]`` (NULL bounds are open). Coupon
codes are not unique: the lowest-id campaign of the merchant with the code
decides, even when a later one would be valid.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exprs import (
    DEFAULT_AS_OF,
    NOT_AVAILABLE,
    VALUED_CUSTOMER,
    WALKIN_EMAIL,
    campaign_verdict,
    email_key,
    norm,
    or_default,
    scoped,
    strip_ws,
    ts_literal,
    zero_money,
)
from tillroll.functions.ranking import number_in_order
from tillroll.operators.customers import SEGMENTS, customer_stats, segment_flags
from tillroll.sources.tables import Tables


def distinct_requests(feed: DataFrame) -> DataFrame:
    """One row per request_id; repeated deliveries of a request are identical."""
    return feed.dropDuplicates(["request_id"])


def first_campaign_by_code(campaigns: DataFrame) -> DataFrame:
    """The lowest-id campaign per (merchant, coupon code as stored)."""
    c = F.struct(
        F.col("id").alias("campaign_id"), "status", "start_date", "end_date", "discount_type", "discount_value"
    )
    return (
        campaigns.filter(F.col("coupon_code").isNotNull())
        .groupBy("user_id", "coupon_code")
        .agg(F.min_by(c, "id").alias("c"))
        .select("user_id", "coupon_code", "c.*")
    )


def validate_promos(t: Tables) -> DataFrame:
    """Verdict for each till request's coupon code at the request time.

    The presented code is trimmed; the stored code is compared exactly."""
    req = distinct_requests(t.checkout_requests).filter(F.col("channel") == "till")
    req = req.withColumn("code", strip_ws("promo_code")).filter(
        F.col("promo_code").isNotNull() & (F.col("code") != "")
    )
    camps = first_campaign_by_code(t.campaigns).withColumnRenamed("coupon_code", "code")
    rows = req.select("request_id", "ts", "user_id", "code").join(camps, ["user_id", "code"], "left")
    found = F.col("campaign_id").isNotNull()
    verdict = F.when(~found, F.lit("not_found")).otherwise(
        campaign_verdict(F.col("status"), F.col("start_date"), F.col("end_date"), F.col("ts"))
    )
    return rows.select("request_id", "campaign_id", verdict.alias("verdict"), "discount_type", "discount_value")


def campaign_status_board(t: Tables, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every campaign's verdict at ``as_of``."""
    at = ts_literal(as_of)
    return t.campaigns.select(
        F.col("id").alias("campaign_id"), "user_id", "coupon_code",
        campaign_verdict(F.col("status"), F.col("start_date"), F.col("end_date"), at).alias("verdict"),
    )


def valid_campaigns(campaigns: DataFrame, as_of: str | datetime) -> DataFrame:
    at = ts_literal(as_of)
    return campaigns.filter(
        campaign_verdict(F.col("status"), F.col("start_date"), F.col("end_date"), at) == "valid"
    )


def promo_catalog(t: Tables, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Storefront page data for every campaign valid at ``as_of``: merchant name,
    offer, the merchant's stores and in-stock products. Cost price never appears."""
    camps = valid_campaigns(t.campaigns, as_of)
    owners = camps.select("user_id").distinct()
    names = t.merchants.select(F.col("id").alias("user_id"), "business_name")
    store_entry = F.struct("id", "name", "address")
    stores = (
        t.stores.join(owners, "user_id", "left_semi")
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_list(store_entry)).alias("stores"))
    )
    product_entry = F.struct("id", "name", "sku", "stock", "price", "location_id", "image_path")
    products = (
        t.products.filter(F.col("stock") > 0)
        .join(owners, "user_id", "left_semi")
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_list(product_entry)).alias("products"))
    )
    rows = camps.join(names, "user_id", "left").join(stores, "user_id", "left").join(products, "user_id", "left")
    store_t = "array<struct<id:bigint,name:string,address:string>>"
    product_t = (
        "array<struct<id:bigint,name:string,sku:string,stock:int,price:decimal(18,2),"
        "location_id:bigint,image_path:string>>"
    )
    return rows.select(
        F.col("id").alias("campaign_id"), "business_name", F.col("name").alias("campaign_name"),
        "coupon_code", "discount_type", "discount_value",
        F.coalesce("stores", F.array().cast(store_t)).alias("stores"),
        F.coalesce("products", F.array().cast(product_t)).alias("products"),
    )


def promo_catalog_items(t: Tables, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """The storefront catalogue as flat rows: one row per valid campaign and
    in-stock product of its merchant, with the product's store name. Unlike
    :func:`promo_catalog` no row grows with the catalogue; the join fans out
    by merchant only as far as the output itself. Cost price never appears."""
    camps = valid_campaigns(t.campaigns, as_of).select(F.col("id").alias("campaign_id"), "user_id")
    stores = t.stores.select(F.col("id").alias("location_id"), F.col("name").alias("store_name"))
    items = t.products.filter(F.col("stock") > 0).select(
        "user_id", F.col("id").alias("product_id"), "name", "sku", "stock", "price", "location_id", "image_path"
    )
    return camps.join(items, "user_id").join(stores, "location_id", "left").select(
        "campaign_id", "product_id", "name", "sku", "stock", "price", "location_id", "store_name", "image_path"
    )


def campaign_funnel(t: Tables) -> DataFrame:
    """Clicks and conversions per campaign of an in-scope merchant; the two
    counts are independent and every invitee row counts."""
    camps = scoped(t.campaigns, t.merchants).select(F.col("id").alias("campaign_id"), "user_id", "name")
    counts = t.campaign_invitees.groupBy("campaign_id").agg(
        F.count_if(F.col("clicked")).alias("clicks"), F.count_if(F.col("converted")).alias("conversions")
    )
    return camps.join(counts, "campaign_id", "left").select(
        "user_id", "campaign_id", "name",
        F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce("conversions", F.lit(0)).cast("bigint").alias("conversions"),
    )


def _items_text(lines: DataFrame) -> DataFrame:
    entry = F.struct("id", "item_name", "quantity")
    text = F.array_join(
        F.transform(
            F.array_sort(F.collect_list(entry)),
            lambda e: F.concat(
                e["item_name"], F.lit(" (x"), F.coalesce(e["quantity"].cast("string"), F.lit("None")), F.lit(")")
            ),
        ),
        ", ",
    )
    return lines.groupBy("sale_id").agg(text.alias("items"))


def campaign_attribution(t: Tables, campaign_id: int | None = None) -> DataFrame:
    """Each invitee of an existing campaign (or of ``campaign_id`` only) with the
    linked sale's buyer, amount, items bought and whether the e-mail is new to
    the campaign's merchant (at most one invoice with exactly that e-mail)."""
    camps = t.campaigns.select(F.col("id").alias("campaign_id"), "user_id")
    if campaign_id is not None:
        camps = camps.filter(F.col("campaign_id") == campaign_id)
    inv_rows = t.campaign_invitees.join(camps, "campaign_id")
    sales = t.invoices.select(
        F.col("id").alias("sale_id"), F.col("customer_name").alias("buyer"), F.col("amount").alias("sale_amount"),
        F.lit(True).alias("sale_found"),
    )
    linked = inv_rows.filter(F.col("sale_id").isNotNull()).select("sale_id").distinct()
    items = _items_text(t.invoice_lines.join(linked, "sale_id", "left_semi"))
    per_email = t.invoices.groupBy("user_id", "customer_email").agg(F.count(F.lit(1)).alias("n_same_email"))
    rows = (
        inv_rows.join(sales, "sale_id", "left")
        .join(items, "sale_id", "left")
        .join(per_email, ["user_id", "customer_email"], "left")
    )
    found = F.coalesce("sale_found", F.lit(False))
    return rows.select(
        "id", "campaign_id", "customer_email", "clicked", "converted",
        F.when(found, or_default("buyer", VALUED_CUSTOMER)).otherwise(F.lit(NOT_AVAILABLE)).alias("customer_name"),
        F.when(found, F.col("sale_amount")).otherwise(zero_money()).alias("sale_amount"),
        F.when(found, F.coalesce("items", F.lit(NOT_AVAILABLE))).otherwise(F.lit(NOT_AVAILABLE)).alias("items"),
        (found & (F.coalesce("n_same_email", F.lit(0)) <= 1)).alias("is_new_customer"),
    )


EXCLUDED_TARGETS = ["", "n/a", WALKIN_EMAIL]


def build_segment_audiences(t: Tables, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Invitee rows for every campaign whose segment is one of the marketing
    segments: the merchant's e-mail customers in that segment, minus blank,
    'n/a' and walk-in addresses. Existing invitees are not consulted."""
    stats = customer_stats(t, email_key(), in_scope_only=False)
    members = (
        segment_flags(stats, as_of)
        .filter(~F.col("customer_key").isin(EXCLUDED_TARGETS))
        .select("user_id", "customer_key", F.explode("segments").alias("segment"))
    )
    camps = t.campaigns.filter(F.col("segment").isin(SEGMENTS)).select(
        F.col("id").alias("campaign_id"), "user_id", "segment"
    )
    return camps.join(members, ["user_id", "segment"]).select(
        "campaign_id", F.col("customer_key").alias("customer_email"),
        F.lit(False).alias("clicked"), F.lit(False).alias("converted"),
    )


def append_with_ids(existing: DataFrame, new: DataFrame, order_by: list[str]) -> DataFrame:
    """``new`` rows numbered after the highest existing id, in ``order_by`` order."""
    base = existing.agg(F.max("id")).first()[0] or 0
    ranked = number_in_order(new, [F.col(c) for c in order_by], "__n")
    return ranked.withColumn("id", F.lit(base) + F.col("__n")).drop("__n")


def build_audience(t: Tables, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Create campaigns with their audiences from explicit target lists.

    ``requests`` has request_id, user_id, name, segment, channel, coupon_code,
    discount_type, discount_value, message_body, recipients_count, sent_at,
    start_date, end_date and target_emails (array of e-mails). Each request
    becomes an 'active' campaign with a new id (in request_id order) and one
    unclicked, unconverted invitee per target, trimmed and lower-cased;
    blanks, 'n/a' and the walk-in address are dropped, repeats are kept.
    Returns (new campaigns, new invitees), ids following the highest existing.
    """
    numbered = append_with_ids(t.campaigns, requests, ["request_id"]).withColumnRenamed("id", "campaign_id")
    new_campaigns = numbered.select(
        *[F.col("campaign_id").alias("id") if c == "id" else
          (F.lit("active").alias("status") if c == "status" else F.col(c)) for c in t.campaigns.columns]
    )
    targets = numbered.select("campaign_id", F.posexplode("target_emails").alias("pos", "raw"))
    targets = targets.withColumn("customer_email", norm("raw")).filter(
        F.col("raw").isNotNull() & ~F.col("customer_email").isin(EXCLUDED_TARGETS)
    )
    ranked = append_with_ids(t.campaign_invitees, targets, ["campaign_id", "pos"])
    new_invitees = ranked.select(
        "id", "campaign_id", "customer_email",
        F.lit(False).alias("clicked"), F.lit(None).cast("timestamp_ntz").alias("clicked_at"),
        F.lit(False).alias("converted"), F.lit(None).cast("bigint").alias("sale_id"),
    )
    return new_campaigns, new_invitees


def judge_visits(t: Tables) -> DataFrame:
    """Each distinct coupon-link visit with its target invitee and a refusal
    reason (NULL when accepted)."""
    visits = distinct_requests(t.promo_visits)
    camps = t.campaigns.select(
        F.col("id").alias("campaign_id"), "status", "start_date", "end_date", F.lit(True).alias("known")
    )
    targets = t.campaign_invitees.groupBy("campaign_id", "customer_email").agg(F.min("id").alias("target_id"))
    v = visits.withColumn("customer_email", norm("email")).join(camps, "campaign_id", "left")
    v = v.join(targets, ["campaign_id", "customer_email"], "left")
    verdict = campaign_verdict(F.col("status"), F.col("start_date"), F.col("end_date"), F.col("ts"))
    reason = (
        F.when(F.col("known").isNull(), F.lit("campaign_not_found"))
        .when(verdict != "valid", verdict)
        .when(F.col("target_id").isNull(), F.lit("not_invited"))
    )
    return v.select("request_id", "ts", "campaign_id", "email", "target_id", reason.alias("reason"))


def apply_promo_visits(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Mark invited visitors clicked, keeping the first click time.

    Returns the full invitee table after the visits and the refused visits
    with their reason."""
    judged = judge_visits(t)
    first_click = (
        judged.filter(F.col("reason").isNull()).groupBy("target_id").agg(F.min("ts").alias("first_click"))
    )
    inv = t.campaign_invitees.join(first_click, F.col("id") == F.col("target_id"), "left")
    hit = F.col("first_click").isNotNull()
    updated = inv.select(
        "id", "campaign_id", "customer_email",
        F.when(hit, F.lit(True)).otherwise(F.col("clicked")).alias("clicked"),
        F.when(hit, F.coalesce("clicked_at", "first_click")).otherwise(F.col("clicked_at")).alias("clicked_at"),
        "converted", "sale_id",
    )
    refused = judged.filter(F.col("reason").isNotNull()).select("request_id", "ts", "campaign_id", "email", "reason")
    return updated, refused
